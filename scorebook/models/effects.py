"""Estimate separate batter and bowler effects on runs scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import has_both_players, strike_rate
from scorebook.functions.values import sum_columns
from scorebook.models.training import HELD_OUT_FROM, mark_held_out_matches
from scorebook.operators.components import symmetrize_edges
from scorebook.operators.linear import solve_bipartite
from scorebook.operators.scratch import materialize, materialize_with_metrics
from scorebook.operators.skew import salted_join
from scorebook.reports.batting import batting_totals
from scorebook.warehouse.store import TableStore

# Regularization strength: shrink each effect as if the player had this many extra average balls.
PRIOR_BALLS = 60
MAX_STRIKE_RATE = 600.0


def compute_adjusted_rates(deliveries: DataFrame) -> DataFrame:
    """Return raw and opponent-adjusted runs per 100 balls for each batter and bowler."""
    pairs = batting_totals(deliveries.where(has_both_players()), "bowler_id")
    return fit_effects(pairs).select(
        "player_id",
        "role",
        "balls",
        strike_rate().alias("raw_rate"),
        ((F.col("mean") + F.col("effect")) * 100).alias("adjusted_rate"),
    )


def fit_effects(
    pairs: DataFrame, prior_balls: float = PRIOR_BALLS, tolerance: float = 1e-9
) -> DataFrame:
    """Fit a ridge regression of runs per ball on batter and bowler.

    `pairs` has the `balls` and `runs` of each `batter_id, bowler_id`. Returns one row per
    `player_id` and `role`. Expected runs per ball are the overall `mean` plus both `effect`s.
    """
    pairs, metrics = materialize_with_metrics(
        pairs, mean=F.sum("runs") / F.sum("balls")
    )
    mean = F.lit(metrics["mean"] or 0.0)
    # A player who both bats and bowls has two coefficients, so the role is part of the key.
    edges = symmetrize_edges(
        pairs.select(
            F.concat(F.lit("batter:"), "batter_id").alias("src"),
            F.concat(F.lit("bowler:"), "bowler_id").alias("dst"),
            "balls",
            "runs",
        )
    )
    totals = materialize(
        edges.groupBy(F.col("src").alias("id")).agg(*sum_columns("balls", "runs"))
    )
    equations = totals.select(
        "id",
        (F.col("balls") + prior_balls).alias("diagonal"),
        (F.col("runs") - F.col("balls") * mean).alias("target"),
    )
    couplings = edges.select("src", "dst", F.col("balls").alias("coupling"))
    effects = solve_bipartite(
        equations, couplings, tolerance, F.col("id").startswith("batter:")
    )
    role_and_player = F.split("id", ":", 2)
    return totals.join(effects, "id").select(
        role_and_player[1].alias("player_id"),
        role_and_player[0].alias("role"),
        "balls",
        "runs",
        mean.alias("mean"),
        F.col("x").alias("effect"),
    )


def forecast_new_matchups(
    deliveries: DataFrame,
    match_info: DataFrame,
    folder: str,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Return forecast and actual strike rates for matchups first seen in held-out matches.

    The effects are fitted on the earlier matches, saved in `folder` and read back for scoring.
    Matchups involving a player with no training data in that role are excluded.
    """
    pair_keys = ["batter_id", "bowler_id"]
    matchups = batting_totals(
        deliveries.where(has_both_players()), "bowler_id", "match_id"
    )
    matchups = matchups.join(
        mark_held_out_matches(match_info, held_out_from), "match_id"
    )
    pairs = materialize(
        matchups.groupBy(*pair_keys, "held_out").agg(*sum_columns("balls", "runs"))
    )
    train_pairs = pairs.where(~F.col("held_out"))

    fitted = fit_effects(train_pairs, tolerance=1e-3)
    effects = (
        TableStore(deliveries.sparkSession, folder)
        .publish(effects=fitted)
        .read("effects")
    )
    batters = effects.where("role = 'batter'")
    batters = batters.selectExpr("player_id AS batter_id", "mean + effect AS own")
    bowlers = effects.where("role = 'bowler'").selectExpr(
        "player_id AS bowler_id", "effect"
    )

    new_pairs = pairs.where("held_out").join(train_pairs, pair_keys, "left_anti")
    expected_rate = (F.col("own") + F.col("effect")) * 100
    forecast = F.least(F.greatest(expected_rate, F.lit(0.0)), F.lit(MAX_STRIKE_RATE))
    new_pairs = salted_join(
        new_pairs, batters, "batter_id", spread_by="bowler_id", sized_by=pairs
    )
    new_pairs = salted_join(
        new_pairs, bowlers, "bowler_id", spread_by="batter_id", sized_by=pairs
    )
    rates = strike_rate().alias("strike_rate"), forecast.alias("forecast")
    return new_pairs.select(*pair_keys, "balls", *rates)
