"""Bucketed joins between a wide and a narrow table that avoid shuffling the wide side.

Each wide row gets a surrogate key from its partition ID and its position in that partition. A shard
is a range of consecutive keys, and the table is bucketed by shard. Shards never span tasks, so the
write needs no shuffle and produces at most one file per shard. A join then shuffles only the narrow
side to match the buckets.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.scratch import new_scratch_path
from scorebook.operators.skew import get_shuffle_partitions

SHARD_COL = "_shard"
NARROW_KEY_COL = "_narrow_key"
SHARD_BITS = 10
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def new_row_key() -> Column:
    """Return a surrogate key that is unique even for duplicate rows. It is stable only once written."""
    return F.monotonically_increasing_id()


class ShardedTable:
    """A bucketed intermediate table of wide rows. Its `key` column must come from `new_row_key`."""

    def __init__(self, spark: SparkSession, name: str, key: str):
        self._spark = spark
        self._name = name
        self._key = key
        self._folder = new_scratch_path(spark)
        self._buckets = min(
            get_shuffle_partitions(spark), int(spark.conf.get(MAX_BUCKETS_SETTING))
        )

    def append(self, rows: DataFrame) -> None:
        writer = rows.withColumn(SHARD_COL, _shard_id(self._key)).write.bucketBy(
            self._buckets, SHARD_COL
        )
        writer.saveAsTable(self._name, "parquet", "append", path=self._folder)

    def append_counting(self, rows: DataFrame, condition: Column) -> int:
        """Append `rows` and return the number that match `condition`, counted in the same pass."""
        observation = Observation()
        self.append(rows.observe(observation, F.count_if(condition).alias("count")))
        return observation.get["count"]

    def read(self) -> DataFrame:
        """Return the rows appended so far, with `SHARD_COL`. Their lifetime is as for `materialize`."""
        return self._spark.table(self._name)


@contextmanager
def sharded_table(spark: SparkSession, key: str) -> Iterator[ShardedTable]:
    """Yield an empty sharded table and drop it from the catalog on exit.

    The catalog entry is needed because Spark reads bucketing metadata only from the catalog.
    """
    name = f"scorebook_{uuid.uuid4().hex}"
    try:
        yield ShardedTable(spark, name, key)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def materialize_sharded(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` as a sharded table, adding a surrogate `key` column for `join_colocated`."""
    with sharded_table(rows.sparkSession, key) as table:
        table.append(rows.withColumn(key, new_row_key()))
        return table.read()


def join_colocated(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the sharded table `wide_df` to `narrow_df` on `key` without shuffling `wide_df`."""
    # Compare by subtraction: with a plain equality, Spark would treat the key as an equi-join key
    # and partition both sides by it as well as by the shard.
    keys_match = F.col(key) - F.col(NARROW_KEY_COL) == 0
    join_condition = (F.col(SHARD_COL) == _shard_id(NARROW_KEY_COL)) & keys_match
    return wide_df.join(
        narrow_df.withColumnRenamed(key, NARROW_KEY_COL), join_condition, how
    ).drop(NARROW_KEY_COL)


def _shard_id(key: str) -> Column:
    return F.shiftright(key, SHARD_BITS)
