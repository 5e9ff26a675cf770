"""Bootstrap confidence intervals for strike rates."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import strike_rate
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions
from scorebook.reports.batting import batting_totals

register_pickle_by_value(__name__)

RESAMPLES = 1_000
INTERVAL_QUANTILES = (0.05, 0.95)
# Resamples are drawn in batches of about this many values, to bound memory use per task.
DRAWS_PER_BATCH = 1_000_000

INTERVALS_DDL = "batter_id STRING, innings_count BIGINT, strike_rate DOUBLE, rate_low DOUBLE, rate_high DOUBLE"


def compute_strike_rate_intervals(
    deliveries: DataFrame, min_innings: int = 5
) -> DataFrame:
    """Return each batter's strike rate with a 90% bootstrap interval, resampling whole innings.

    Innings with the same balls and runs are aggregated into counts, so memory per batter is
    bounded by the number of distinct scores rather than the number of innings. Sampling is seeded
    by the batter ID.
    """
    scores = (
        batting_totals(deliveries, "inning_id")
        .groupBy("batter_id", "balls", "runs")
        .count()
    )
    frequency = F.col("count")
    scores = scores.repartition(
        get_shuffle_partitions(scores.sparkSession), "batter_id"
    )
    runs = F.sum(F.col("runs") * frequency)
    balls = F.sum(F.col("balls") * frequency)
    batters = scores.groupBy("batter_id").agg(
        F.sum(frequency).alias("innings_count"),
        strike_rate(runs, balls).alias("strike_rate"),
        F.flatten(
            F.sort_array(F.collect_list(F.array("balls", "runs", frequency)))
        ).alias("scores"),
    )
    eligible_batters = batters.where(F.col("innings_count") >= min_innings)
    return eligible_batters.mapInPandas(_add_intervals, INTERVALS_DDL)


def _add_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batters in batches:
        bounds = list(
            map(_bootstrap_interval, batters["batter_id"], batters.pop("scores"))
        )
        batters[["rate_low", "rate_high"]] = np.reshape(
            bounds, (-1, len(INTERVAL_QUANTILES))
        )
        yield batters


def _bootstrap_interval(batter_id: str, scores: np.ndarray) -> np.ndarray:
    balls, runs, counts = scores.reshape(-1, 3).T
    rng = np.random.default_rng(zlib.crc32(batter_id.encode()))
    batch_size = max(DRAWS_PER_BATCH // len(counts), 1)
    rates = []
    for start in range(0, RESAMPLES, batch_size):
        samples = rng.multinomial(
            counts.sum(), counts / counts.sum(), min(batch_size, RESAMPLES - start)
        )
        rates.append((samples @ runs) * 100.0 / (samples @ balls))
    return np.quantile(np.concatenate(rates), INTERVAL_QUANTILES, method="inverted_cdf")
