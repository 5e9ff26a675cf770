"""Exact and fuzzy player lookup by name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.spelling import find_fuzzy_matches

register_pickle_by_value(__name__)


def find_player_id(players: DataFrame, name: str) -> str | None:
    """Return the id of the player with exactly this name, or None if there is no match."""
    return players.where(F.col("name") == name).agg(F.min("registry")).first()[0]


def alias_player_columns(
    players: DataFrame, id_alias: str, name_alias: str
) -> DataFrame:
    """Select the player id and name under the given aliases, for use in a join."""
    return players.select(
        F.col("registry").alias(id_alias), F.col("name").alias(name_alias)
    )


def count_feed_names(ball_feed_df: DataFrame) -> DataFrame:
    """Count the `mentions` of each name in the live feed, after deduplicating messages."""
    role_cols = ["batter", "bowler", "non_striker"]
    messages_df = ball_feed_df.select("message_id", *role_cols).distinct()
    names_df = messages_df.select(F.explode(F.array(*role_cols)).alias("name")).dropna()
    return names_df.groupBy("name").agg(F.count("*").alias("mentions"))


def look_up_players(names: DataFrame, players: DataFrame) -> DataFrame:
    """Add each name's `registry` id or, if unmatched, the closest known name as a `suggestion`.

    Fuzzy matching ignores case, leading and trailing spaces and Unicode normalization form, and
    allows an edit `distance` of at most two. Ties go to the name that sorts first.
    """
    joined_df = materialize(
        names.join(players.select("name", "registry"), "name", "left")
    )
    unmatched_df = joined_df.where(F.col("registry").isNull()).select(
        "name", _normalize_name("name").alias("query")
    )
    unmatched_df = materialize(unmatched_df)
    known_names_df = players.select("name", _normalize_name("name").alias("known"))
    known_names_df = materialize(
        known_names_df.groupBy("known").agg(F.min("name").alias("suggestion"))
    )

    candidates_df = find_fuzzy_matches(unmatched_df, known_names_df).join(
        known_names_df, "known"
    )
    best_matches_df = candidates_df.groupBy("query").agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    suggestions_df = unmatched_df.join(best_matches_df, "query").select(
        "name", "best.suggestion", "best.distance"
    )
    return joined_df.join(suggestions_df, "name", "left")


def _normalize_name(name_col: str) -> Column:
    # Use a pandas UDF because Spark has no built-in function for Unicode normalization.
    return F.pandas_udf(_normalize_name_series, "string")(name_col)


def _normalize_name_series(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower().str.strip(" ")
