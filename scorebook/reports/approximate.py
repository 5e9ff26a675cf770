"""Approximate reports that use fixed-size sketches with a small, known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import has_both_players, strike_rate
from scorebook.functions.values import or_blank, or_zero
from scorebook.reports.batting import batting_totals
from scorebook.reports.fixtures import key_by_match_id

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_COLUMNS = ("batters", "bowlers", "matchups")

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def build_season_sketches(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Build per-season ball counts and HyperLogLog sketches of batters, bowlers and matchups."""
    matchup_counts = deliveries.groupBy("match_id", "batter_id", "bowler_id").count()
    seasons = key_by_match_id(match_info).select("match_id", or_blank("season"))
    matchup_counts = matchup_counts.join(seasons, "match_id")
    # Hash the IDs first because sketches ignore empty strings.
    hashed_ids = {
        "batters": F.when(F.col("batter_id").isNotNull(), F.xxhash64("batter_id")),
        "bowlers": F.when(F.col("bowler_id").isNotNull(), F.xxhash64("bowler_id")),
        "matchups": F.when(has_both_players(), F.xxhash64("batter_id", "bowler_id")),
    }
    return matchup_counts.groupBy("season").agg(
        F.sum("count").alias("balls"),
        *(
            F.hll_sketch_agg(hashed_ids[name], SKETCH_BITS).alias(name)
            for name in SKETCH_COLUMNS
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per season (`level` 'season') and overall (`level` 'all')."""
    merged = sketches.agg(
        F.lit("all").alias("level"),
        F.lit("").alias("season"),
        or_zero(F.sum("balls")).alias("balls"),
        *(F.hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
    )
    all_levels = merged.unionByName(sketches.withColumn("level", F.lit("season")))
    return all_levels.withColumns(
        {name: F.hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def estimate_score_quantiles(deliveries: DataFrame, match_info: DataFrame) -> DataFrame:
    """Estimate percentiles of batters' per-innings runs and strike rates by format and gender."""
    group_cols = ["match_type", "gender"]
    matches = key_by_match_id(match_info).select("match_id", *map(or_blank, group_cols))
    batter_innings = batting_totals(deliveries, "match_id", "inning_id").join(
        matches, "match_id"
    )
    measures = batter_innings.withColumn("strike_rate", strike_rate())
    measures = measures.unpivot(group_cols, ["runs", "strike_rate"], "measure", "value")
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summaries = measures.groupBy(*group_cols, "measure").agg(
        F.count("*").alias("knocks"),
        F.percentile_approx("value", quantiles, RANK_ACCURACY).alias("estimates"),
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    exploded = summaries.select(
        "*", F.explode(percentile_map).alias("percentile", "estimate")
    )
    return exploded.select(*group_cols, "measure", "percentile", "knocks", "estimate")
