"""A denormalized ball-by-ball table for analysts, partitioned by season."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import team_runs
from scorebook.functions.values import or_blank
from scorebook.ingest.lookup import alias_player_columns
from scorebook.operators.parts import look_up_all
from scorebook.operators.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from scorebook.operators.skew import lookup_join
from scorebook.schemas import get_column_names
from scorebook.sources.filesystem import Location
from scorebook.sources.tables import Tables
from scorebook.warehouse.store import Draft, TableStore, Version

SEASON_TABLE = "season_balls"
PARTITION_COLUMN = "season_folder"
MATCH_DETAIL_COLUMNS = ("season", "gender", "date", "venue")


def denormalize_balls(tables: Tables, season: str | None = None) -> DataFrame:
    """Join balls to their match details, team and player names, optionally for a single season.

    Unmatched lookups yield null, except that an unknown season is ''. The last column is the
    partition column.
    """
    matches = tables.match_info.select(
        F.col("id").alias("match_id"), *MATCH_DETAIL_COLUMNS
    )
    matches = matches.withColumn(PARTITION_COLUMN, _partition_value(or_blank("season")))
    teams = tables.innings.select(F.col("id").alias("inning_id"), "team")
    lookups = [(matches, ["match_id"]), (teams, ["inning_id"])]
    for role in ("batter", "bowler"):
        lookups.append(
            (alias_player_columns(tables.players, f"{role}_id", role), [f"{role}_id"])
        )
    balls = (
        tables.deliveries if season is None else _filter_balls_by_season(tables, season)
    )
    balls = look_up_all(balls, lookups, together="match_id", spread_by="id")
    partition_col = F.coalesce(PARTITION_COLUMN, _partition_value(F.lit(""))).alias(
        PARTITION_COLUMN
    )
    return balls.fillna("", "season").select(
        *get_column_names("deliveries"),
        *MATCH_DETAIL_COLUMNS,
        "team",
        "batter",
        "bowler",
        partition_col,
    )


def publish_seasons(source: Tables, store: TableStore) -> Version:
    """Rebuild all season partitions."""
    with scratch_scope(store.spark), store.commit() as txn:
        _write_partitions(txn, denormalize_balls(source), kept=[])
    return store.latest()


def rewrite_season(source: Tables, store: TableStore, season: str) -> Version:
    """Overwrite one season's partition, even with no rows. Others are neither read nor modified."""
    with scratch_scope(store.spark), store.commit() as txn:
        other_partitions = sorted(
            set(txn.parts(SEASON_TABLE)) - set(_get_season_partitions(txn, season))
        )
        _write_partitions(txn, denormalize_balls(source, season), kept=other_partitions)
    return store.latest()


def read_season(version: Version, season: str) -> DataFrame:
    """Read one season's balls, scanning only its partition."""
    return version.read_parts(SEASON_TABLE, _get_season_partitions(version, season))


def season_totals(version: Version) -> DataFrame:
    """Aggregate the published table into per-season totals."""
    # Pre-aggregate, because three distinct counts would expand the input to three times its size.
    batter_totals = version.read(SEASON_TABLE).groupBy(
        "season", "match_id", "team", "batter"
    )
    batter_totals = batter_totals.agg(
        F.count("*").alias("balls"), F.sum(team_runs()).alias("runs")
    )
    return batter_totals.groupBy("season").agg(
        F.sum("balls").alias("balls"),
        F.count_distinct("match_id").alias("match_count"),
        F.sum("runs").alias("runs"),
        F.count_distinct("team").alias("teams"),
        F.count_distinct("batter").alias("batters"),
    )


def _filter_balls_by_season(tables: Tables, season: str) -> DataFrame:
    """Filter balls to one season before any shuffle. Season '' selects those with no known season."""
    season_col = F.col("season")
    match_ids = tables.match_info.where(
        season_col == season if season else season_col != ""
    )
    match_ids = match_ids.selectExpr("id AS match_id", "true AS is_listed").distinct()
    match_ids, match_count = materialize_with_count(match_ids)
    balls = lookup_join(
        tables.deliveries, match_ids, "match_id", match_count, spread_by="id"
    )
    # Materialize, because the lookups read these rows three times and would rescan all seasons.
    return materialize(
        balls.where(F.isnotnull("is_listed") == bool(season)).drop("is_listed")
    )


def _partition_value(season: Column) -> Column:
    """Build a readable, path-safe and unique partition value for a season.

    The raw season stays in the data files: as a partition value, '' would be read back as null and
    '2019' as a number.
    """
    slug = F.substring(F.regexp_replace(season, "[^0-9A-Za-z]", "-"), 1, 32)
    return F.concat_ws("_", slug, F.substring(F.sha2(season, 256), 1, 16))


def _get_season_partitions(version: Version, season: str) -> list[str]:
    value = version.spark.range(1).select(_partition_value(F.lit(season))).first()[0]
    return [
        part
        for part in version.parts(SEASON_TABLE)
        if part.endswith(f"/{PARTITION_COLUMN}={value}")
    ]


def _write_partitions(txn: Draft, balls: DataFrame, kept: list[str]) -> None:
    part = txn.new_part(SEASON_TABLE)
    output_path = f"{txn.folder}/{part}"
    # Don't repartition by season, so that even a very large season is written by all tasks.
    balls.write.partitionBy(PARTITION_COLUMN).parquet(output_path)
    new_partitions = [
        f"{part}/{name}" for name in Location(txn.spark, output_path).names()
    ]
    txn.set_parts(
        SEASON_TABLE, kept + new_partitions, balls.drop(PARTITION_COLUMN).schema
    )
