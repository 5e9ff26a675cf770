"""Hot key detection and salted joins for skewed data.

Players with the same name share an identifier, so one key can account for a large part of a table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.scratch import materialize_with_count, materialize_with_metrics

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.scorebook.maxRowsPerTask"
BROADCAST_ROWS_SETTING = "spark.scorebook.maxBroadcastRows"
DEFAULT_TASK_ROWS = 200_000
DEFAULT_BROADCAST_ROWS = 500_000
SMALL_PARTITION_ROWS = 50_000

KEY_HASH_COL = "_key_hash"
SALT_COL = "_salt"
SALT_COUNT_COL = "_salts"


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or group that a single task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose output is expensive to process."""
    configured_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def spread_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join `rows` to `right_df` on `key`, salting every key across all partitions.

    No key counts are needed up front. `right_df` is joined to the distinct (key, salt) pairs, of
    which each key has at most a few per partition. This suits keys that are mostly unique but may
    be skewed. It scans `rows` twice.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        SALT_COL, F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    replicated_df = salted_df.select(key, SALT_COL).distinct().join(right_df, key)
    return salted_df.join(replicated_df, [key, SALT_COL], how).drop(SALT_COL)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_row_count: int,
    *,
    spread_by: str,
) -> DataFrame:
    """Left-join a narrow lookup table, using a broadcast if it is small and `spread_join` otherwise."""
    max_broadcast_rows = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_row_count <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup_df), key, "left")
    return spread_join(rows, lookup_df, key, "left", spread_by=spread_by)


@dataclass(frozen=True)
class HotKeys:
    """The keys that exceed the per-task row limit, with the number of salts each one needs."""

    salts: DataFrame
    count: int

    def __bool__(self) -> bool:
        return self.count > 0

    @classmethod
    def of(cls, rows: DataFrame, keys: list[str]) -> "HotKeys":
        key_counts_df = rows.groupBy(F.xxhash64(*keys).alias(KEY_HASH_COL)).count()
        return cls(*materialize_with_count(_compute_salt_counts(key_counts_df)))

    @classmethod
    def written_with(
        cls, key_counts_df: DataFrame, key: str, count_col: str
    ) -> tuple[DataFrame, "HotKeys"]:
        """Materialize a table of per-key row counts and detect hot keys in the same pass."""
        is_hot = F.col(count_col) > get_task_row_limit(key_counts_df.sparkSession)
        key_counts_df, metrics = materialize_with_metrics(
            key_counts_df, hot=F.count_if(is_hot)
        )
        hashed_df = key_counts_df.select(
            F.xxhash64(key).alias(KEY_HASH_COL), F.col(count_col).alias("count")
        )
        return key_counts_df, cls(_compute_salt_counts(hashed_df), metrics["hot"])

    def mark(self, rows: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
        """Add `SALT_COUNT_COL`, the number of salts for each row's key (1 unless the key is hot)."""
        hashed_df = rows.withColumn(KEY_HASH_COL, F.xxhash64(*keys))
        joined_df = lookup_join(
            hashed_df, self.salts, KEY_HASH_COL, self.count, spread_by=spread_by
        )
        return joined_df.drop(KEY_HASH_COL).withColumn(
            SALT_COUNT_COL, F.coalesce(SALT_COUNT_COL, F.lit(1))
        )


class SaltedRows:
    """The large side of a join, with each hot key salted across as many tasks as it needs.

    The salt depends only on the row's own values, so task retries are deterministic. The other side
    replicates its hot key rows once per salt. Without hot keys this is a regular join. In both
    cases Spark broadcasts the other side if it is small.

    `sized_by` accepts precomputed hot keys, or a DataFrame that is cheaper to count and contains
    each key at least as often as `rows` does.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str | list[str],
        spread_by: str,
        sized_by: DataFrame | HotKeys | None = None,
    ):
        self._keys = keys = [key] if isinstance(key, str) else key
        if not isinstance(sized_by, HotKeys):
            sized_by = HotKeys.of(rows if sized_by is None else sized_by, keys)
        self._hot = sized_by
        self._on = [*keys, SALT_COL] if self._hot else keys
        self._pinned_width = None
        self._rows = rows
        if self._hot:
            salt = F.pmod(F.xxhash64(spread_by), F.col(SALT_COUNT_COL))
            self._rows = (
                self._hot.mark(rows, keys, spread_by)
                .withColumn(SALT_COL, salt)
                .drop(SALT_COUNT_COL)
            )

    def join(self, right_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `right_df` on the join key. `how` must be inner, left, left_semi or left_anti."""
        if self._hot:
            exploded_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COL) - 1))
            with_salt_counts_df = self._hot.mark(right_df, self._keys, KEY_HASH_COL)
            right_df = with_salt_counts_df.withColumn(SALT_COL, exploded_salts).drop(
                SALT_COUNT_COL
            )
        if self._pinned_width:
            right_df = right_df.repartition(self._pinned_width, *self._on)
        return self._rows.join(right_df, self._on, how).drop(SALT_COL)

    @contextmanager
    def pinned(self) -> Iterator["SaltedRows"]:
        """Cache the rows partitioned and sorted by join key, so loops shuffle only the other side."""
        uncached_df = self._rows
        spark = uncached_df.sparkSession
        # Adaptive query execution coalesces small partitions, but not those of a cached DataFrame.
        target_partitions = max(
            uncached_df.count() // SMALL_PARTITION_ROWS,
            spark.sparkContext.defaultParallelism,
        )
        self._pinned_width = min(target_partitions, get_shuffle_partitions(spark))
        partitioned_df = uncached_df.repartition(self._pinned_width, *self._on)
        self._rows = partitioned_df.sortWithinPartitions(*self._on).persist()
        try:
            # Materialize the cache so the optimizer knows its partitioning and actual size.
            self._rows.count()
            yield self
        finally:
            self._rows.unpersist()
            self._rows, self._pinned_width = uncached_df, None


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: str | list[str],
    how: str = "inner",
    *,
    spread_by: str,
    sized_by: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `right_df` on `key`, salting hot keys with a hash of the `spread_by` column."""
    return SaltedRows(rows, key, spread_by, sized_by).join(right_df, how)


def _compute_salt_counts(key_counts_df: DataFrame) -> DataFrame:
    row_limit = get_task_row_limit(key_counts_df.sparkSession)
    hot_keys_df = key_counts_df.where(F.col("count") > row_limit)
    return hot_keys_df.select(
        KEY_HASH_COL, F.ceil(F.col("count") / row_limit).alias(SALT_COUNT_COL)
    )
