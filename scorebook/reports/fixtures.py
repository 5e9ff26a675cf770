"""Match and innings helpers. No table lists a match's teams, so they are derived from `innings`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import is_non_empty
from scorebook.operators.ordering import top_n_per_group


def key_by_match_id(match_info: DataFrame) -> DataFrame:
    """Rename `id` to `match_id`, the join key used by the other tables."""
    return match_info.withColumnRenamed("id", "match_id")


def key_by_inning_id(innings: DataFrame) -> DataFrame:
    """Rename `id` to `inning_id`, the join key used by `deliveries`."""
    return innings.withColumnRenamed("id", "inning_id")


def get_opening_innings(innings: DataFrame, count: int = 1) -> DataFrame:
    """Return the first `count` innings of each match, numbered in `innings_no`."""
    return top_n_per_group(
        key_by_inning_id(innings), ["match_id"], ["inning_id"], count, "innings_no"
    )


def get_two_team_matches(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return matches in which exactly two named teams batted; `team_a` sorts first by name."""
    batting_teams = (
        innings.where(is_non_empty("team")).select("match_id", "team").distinct()
    )
    teams = batting_teams.groupBy("match_id").agg(
        F.min("team").alias("team_a"),
        F.max("team").alias("team_b"),
        F.count("*").alias("teams"),
    )
    return key_by_match_id(match_info).join(
        teams.where(F.col("teams") == 2).drop("teams"), "match_id"
    )


def get_decided_matches(match_info: DataFrame, innings: DataFrame) -> DataFrame:
    """Return two-team matches won by either team; `a_won` is 1 if `team_a` won, otherwise 0."""
    winner = F.col("winner")
    matches = get_two_team_matches(match_info, innings)
    decided = matches.where(winner.isin(F.col("team_a"), F.col("team_b")))
    return decided.withColumn("a_won", (winner == F.col("team_a")).cast("int"))
