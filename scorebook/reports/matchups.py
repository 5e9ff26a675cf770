"""Batter-versus-bowler matchup reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    bat_runs,
    has_both_players,
    is_wicket,
    strike_rate,
)
from scorebook.ingest.lookup import find_player_id, alias_player_columns
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import salted_join
from scorebook.reports.batting import batting_totals


def strike_rates_against(
    players: DataFrame, deliveries: DataFrame, bowler: str
) -> DataFrame:
    """Return each batter's record against `bowler` (exact name match), or no rows if not found."""
    # Filter on a literal ID so the predicate is pushed down to the scan. Using it as a join key
    # would shuffle all the bowler's deliveries to one task.
    bowler_deliveries = deliveries.where(
        F.col("bowler_id") == F.lit(find_player_id(players, bowler))
    )
    records = batting_totals(bowler_deliveries).join(
        alias_player_columns(players, "batter_id", "name"), "batter_id"
    )
    return records.select(
        "name",
        F.col("balls").alias("deliveries"),
        F.col("runs").alias("total_runs"),
        (F.col("runs") / F.col("balls") * 100).alias("strike_rate"),
    )


def all_matchups(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate each matchup of known players, with the batter's strike rate vs. other bowlers."""
    pairs = deliveries.where(has_both_players()).groupBy("batter_id", "bowler_id")
    pairs = pairs.agg(
        F.count("*").alias("balls"),
        F.sum(bat_runs()).alias("runs"),
        F.count_if(is_wicket() & (F.col("player_out") == F.col("batter_id"))).alias(
            "outs"
        ),
    )
    pairs = materialize(
        pairs.join(alias_player_columns(players, "bowler_id", "bowler"), "bowler_id")
    )
    career_totals = pairs.groupBy("batter_id").agg(
        F.sum("balls").alias("all_balls"), F.sum("runs").alias("all_runs")
    )
    career_totals = career_totals.join(
        alias_player_columns(players, "batter_id", "batter"), "batter_id"
    )
    rate_vs_others = strike_rate(
        F.col("all_runs") - F.col("runs"), F.col("all_balls") - F.col("balls")
    )
    return salted_join(pairs, career_totals, "batter_id", spread_by="bowler_id").select(
        "batter",
        "bowler",
        "balls",
        "runs",
        "outs",
        strike_rate().alias("strike_rate"),
        rate_vs_others.alias("rate_vs_others"),
    )
