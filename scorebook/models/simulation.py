"""Monte Carlo match simulation for every pair of teams that have played each other.

A side's pool is every ball that it has faced or its opponent has bowled, in the first two innings
of limited-overs matches of the same gender and length. A simulated innings samples balls from the
pool until its overs are complete or ten wickets have fallen. Spark aggregates each pool into counts
per distinct outcome, so the cost of a pairing does not depend on how much the teams have played.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import (
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
    is_legal_ball,
    is_wicket,
    team_runs,
)
from scorebook.functions.values import (
    is_non_empty,
    alias_columns,
    or_blank,
    sum_columns,
)
from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions
from scorebook.reports.fixtures import key_by_match_id, get_opening_innings
from scorebook.sources.tables import Tables

register_pickle_by_value(__name__)

# Gives a standard error of at most 0.011 for a win probability, and 1% for a mean total.
TRIALS = 2_000

FORMAT_KEY = ["gender", "overs"]
SIDE_KEY = [*FORMAT_KEY, "batting", "bowling"]
OUTCOME_COLUMNS = ["runs", "out", "legal"]
PAIRING_KEY = [*FORMAT_KEY, "team_a", "team_b"]
ESTIMATE_COLUMNS = ["mean_a", "mean_b", "a_wins"]


def simulate_pairings(tables: Tables, trials: int = TRIALS, seed: int = 0) -> DataFrame:
    """Return the pool sizes, mean totals and `a_wins` for each format and pair of teams.

    `team_a` is the name that sorts first, and `a_wins` is the fraction of `trials` in which its
    total is strictly higher. A pair is excluded if either pool has no legal ball, as its innings
    might never end. Each pairing is seeded separately, so results are deterministic for a given
    input and `seed`.
    """
    pools = _build_outcome_pools(
        materialize(_get_innings_sides(tables)), tables.deliveries
    )
    is_team_a = F.col("batting") < F.col("bowling")
    teams = {
        "team_a": F.least("batting", "bowling"),
        "team_b": F.greatest("batting", "bowling"),
    }
    pairings = pools.groupBy(*FORMAT_KEY, *alias_columns(teams)).agg(
        *(
            F.first(F.when(is_side, F.col(name)), ignorenulls=True).alias(
                f"{name}_{side}"
            )
            for name in ("pool", "outcomes")
            for side, is_side in (("a", is_team_a), ("b", ~is_team_a))
        )
    )
    pairings = pairings.dropna().withColumn(
        "seed", F.xxhash64(*PAIRING_KEY, F.lit(seed))
    )

    passthrough_cols = [*PAIRING_KEY, "pool_a", "pool_b"]
    estimates = (F.lit(None).cast("double").alias(name) for name in ESTIMATE_COLUMNS)
    partitioned = pairings.repartition(get_shuffle_partitions(tables.spark), "seed")
    return partitioned.mapInArrow(
        partial(_simulate_batches, passthrough_cols, trials),
        partitioned.select(*passthrough_cols, *estimates).schema,
    )


def simulate_innings(
    outcomes: dict[str, np.ndarray], overs: int, trials: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run totals and delivery counts of innings sampled from `outcomes`.

    `outcomes` holds an array for each of `OUTCOME_COLUMNS` and `balls`. The results have exactly
    the same distribution as ball-by-ball sampling, but only the partnership lengths are sampled
    sequentially; the runs for each category of ball are then sampled in one multinomial draw.
    """
    out = outcomes["out"]
    legal = outcomes["legal"]
    balls = outcomes["balls"]
    category_masks = [~out & legal, out & legal, out & ~legal, ~out & ~legal]
    legal_not_outs, legal_outs, illegal_outs, illegal_not_outs = (
        balls[mask].sum() for mask in category_masks
    )
    outs = legal_outs + illegal_outs

    category_counts = np.zeros((len(category_masks), trials), np.int64)
    balls_left = np.full(trials, overs * BALLS_PER_OVER)
    for _ in range(WICKETS_PER_INNINGS):
        partnership_balls = (
            rng.geometric(outs / (outs + legal_not_outs), trials) - 1
            if outs
            else balls_left
        )
        wicket_falls = partnership_balls < balls_left
        is_legal = rng.random(trials) * outs < legal_outs
        category_counts[:3] += (
            np.minimum(partnership_balls, balls_left),
            wicket_falls & is_legal,
            wicket_falls & ~is_legal,
        )
        balls_left = np.where(
            wicket_falls, balls_left - partnership_balls - is_legal, 0
        )
    category_counts[3] = rng.negative_binomial(
        category_counts.sum(0), 1 - illegal_not_outs / balls.sum()
    )

    totals = sum(
        rng.multinomial(count, balls[mask] / balls[mask].sum()) @ outcomes["runs"][mask]
        for mask, count in zip(category_masks, category_counts)
        if mask.any()
    )
    return totals, category_counts.sum(0)


def _get_innings_sides(tables: Tables) -> DataFrame:
    """Return `inning_id` and the `SIDE_KEY` columns for the first two innings of eligible matches."""

    def select_innings(innings_no: int) -> Column:
        return F.max(
            F.when(F.col("innings_no") == innings_no, F.struct("inning_id", "team"))
        )

    def build_side(batting: Column, bowling: Column) -> Column:
        fields = {
            "inning_id": batting.inning_id,
            "batting": batting.team,
            "bowling": bowling.team,
        }
        return F.struct(*alias_columns(fields))

    first, second = F.col("first"), F.col("second")
    innings_pairs = get_opening_innings(tables.innings, 2).groupBy("match_id")
    innings_pairs = innings_pairs.agg(
        select_innings(1).alias("first"), select_innings(2).alias("second")
    )
    has_two_teams = (
        is_non_empty(first.team)
        & is_non_empty(second.team)
        & (first.team != second.team)
    )
    limited_overs_matches = key_by_match_id(tables.match_info).where(F.col("overs") > 0)
    both_sides = F.inline(F.array(build_side(first, second), build_side(second, first)))
    eligible_matches = limited_overs_matches.join(
        innings_pairs.where(has_two_teams), "match_id"
    )
    return eligible_matches.select(or_blank("gender"), "overs", both_sides)


def _build_outcome_pools(sides: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the `SIDE_KEY` columns, `pool` and `outcomes` for each side whose pool has a legal ball."""
    outcome_exprs = dict(
        zip(OUTCOME_COLUMNS, (team_runs(), is_wicket(), is_legal_ball()))
    )
    innings_counts = deliveries.groupBy("inning_id", *alias_columns(outcome_exprs)).agg(
        F.count("*").alias("balls")
    )
    head_to_head = materialize(
        innings_counts.join(sides, "inning_id")
        .groupBy(*SIDE_KEY, *OUTCOME_COLUMNS)
        .agg(*sum_columns("balls"))
    )

    # Head-to-head balls appear in both teams' counts, so subtract them once to avoid double counting.
    signed_counts = head_to_head.withColumn("balls", -F.col("balls"))
    for team_key in ([*FORMAT_KEY, "batting"], [*FORMAT_KEY, "bowling"]):
        team_counts = head_to_head.groupBy(*team_key, *OUTCOME_COLUMNS).agg(
            *sum_columns("balls")
        )
        signed_counts = signed_counts.unionByName(
            sides.select(SIDE_KEY).distinct().join(team_counts, team_key)
        )
    pool_counts = signed_counts.groupBy(*SIDE_KEY, *OUTCOME_COLUMNS).agg(
        *sum_columns("balls")
    )
    pools = pool_counts.groupBy(SIDE_KEY).agg(
        F.sum("balls").alias("pool"),
        F.sort_array(F.collect_list(F.struct(*OUTCOME_COLUMNS, "balls"))).alias(
            "outcomes"
        ),
    )
    return pools.where(F.array_contains("outcomes.legal", True))


def _simulate_batches(
    kept: list[str], trials: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        estimates = np.empty((len(ESTIMATE_COLUMNS), len(batch)))
        for row_idx, pairing in enumerate(batch.to_struct_array()):
            rng = np.random.default_rng(pairing["seed"].as_py() % 2**64)
            totals = []
            for side_idx, name in enumerate(("outcomes_a", "outcomes_b")):
                pool = pairing[name].values
                pool = {
                    c: pool.field(c).to_numpy(zero_copy_only=False)
                    for c in pool.type.names
                }
                runs, delivery_counts = simulate_innings(
                    pool, pairing["overs"].as_py(), trials, rng
                )
                # By Wald's identity, only the mean innings length has to be estimated.
                runs_per_ball = np.average(pool["runs"], weights=pool["balls"])
                estimates[side_idx, row_idx] = delivery_counts.mean() * runs_per_ball
                totals.append(runs)
            estimates[2, row_idx] = np.mean(totals[0] > totals[1])
        yield pa.record_batch(
            [*batch.select(kept).columns, *estimates], [*kept, *ESTIMATE_COLUMNS]
        )
