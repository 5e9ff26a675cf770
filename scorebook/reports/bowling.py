"""Bowling reports: scorecards and wicket streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    bat_runs,
    is_bowler_wicket,
    is_legal_ball,
    run_rate,
)
from scorebook.functions.values import sum_columns
from scorebook.operators.ordering import order_groups

HAT_TRICK_WICKETS = 3


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return bowling figures with one row per innings and bowler.

    Runs conceded exclude byes, leg byes and penalties. A maiden is an over in which the bowler
    bowled six legal balls and conceded no runs.
    """
    balls = deliveries.where(F.col("bowler_id").isNotNull())
    over_totals = balls.groupBy("inning_id", "bowler_id", "over").agg(
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.sum(bat_runs() + F.col("wides") + F.col("no_balls")).alias("conceded"),
        F.count_if(is_bowler_wicket()).alias("wickets"),
    )
    is_complete_over = F.col("over").isNotNull() & (
        F.col("legal_balls") >= BALLS_PER_OVER
    )
    scorecards = over_totals.groupBy("inning_id", "bowler_id").agg(
        *sum_columns("legal_balls", "conceded", "wickets"),
        F.count_if(is_complete_over & (F.col("conceded") == 0)).alias("maidens"),
    )
    return scorecards.withColumn("economy", run_rate("conceded", "legal_balls"))


def wicket_streaks(deliveries: DataFrame) -> DataFrame:
    """Return streaks of two or more wickets on a bowler's consecutive deliveries in a match.

    A streak can span overs and innings. It ends at the bowler's next delivery without a wicket
    credited to them.
    """
    partition_cols = ["match_id", "bowler_id"]
    balls = deliveries.where(F.col("bowler_id").isNotNull())
    balls = balls.select(*partition_cols, "id", is_bowler_wicket().alias("struck"))
    # Gaps and islands: wickets in the same streak share a running count of non-wicket deliveries.
    with_streak_ids = (
        order_groups(balls, partition_cols, ["id"])
        .running_sum(misses=~F.col("struck"))
        .rows
    )
    streaks = with_streak_ids.where("struck").groupBy(*partition_cols, "misses")
    streaks = streaks.agg(
        F.min("id").alias("first_ball_id"),
        F.max("id").alias("last_ball_id"),
        F.count("*").cast("int").alias("wickets"),
    )
    is_hat_trick = (F.col("wickets") >= HAT_TRICK_WICKETS).alias("hat_trick")
    return streaks.where(F.col("wickets") > 1).select(
        "first_ball_id", "last_ball_id", *partition_cols, "wickets", is_hat_trick
    )
