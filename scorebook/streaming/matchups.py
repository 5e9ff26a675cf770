"""Incrementally update the matchup graph from a stream of stored deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.scoring import bat_runs, has_both_players, strike_rate
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.skew import salted_join
from scorebook.streaming.sink import KeyedTable, commit_each_batch
from scorebook.warehouse.store import TableStore, Version

MATCHUPS = KeyedTable("matchups", ("batter_id", "bowler_id"))


def track_matchups(deliveries: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain balls, runs and strike rate per batter-bowler pair, upserting only changed pairs."""
    grouped = deliveries.where(has_both_players()).groupBy(*MATCHUPS.key)
    totals = grouped.agg(
        F.count("*").alias("balls"),
        F.sum(bat_runs()).alias("runs"),
        F.max("id").alias("last_ball_id"),
    )
    matchups = totals.withColumn("strike_rate", strike_rate())
    return commit_each_batch(matchups, store, MATCHUPS.upsert)


def current_matchups(version: Version, players: DataFrame) -> DataFrame:
    """Return the matchups written by `track_matchups`, with player names where available."""
    matchups = MATCHUPS.read(version)
    changelog = version.read(MATCHUPS.name)
    for role, opponent_col in (("batter", "bowler_id"), ("bowler", "batter_id")):
        player_lookup = alias_player_columns(players, f"{role}_id", role)
        matchups = salted_join(
            matchups,
            player_lookup,
            f"{role}_id",
            "left",
            spread_by=opponent_col,
            sized_by=changelog,
        )
    return matchups.select(
        *MATCHUPS.key,
        "batter",
        "bowler",
        "balls",
        "runs",
        "strike_rate",
        "last_ball_id",
    )
