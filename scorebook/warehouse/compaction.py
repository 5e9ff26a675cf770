"""Compaction of the small files produced by appends and corrections.

Each table is rewritten sorted by its lookup column. Every file then covers a narrow key range, so
a query for one bowler or one match can skip the other files using their footer statistics.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_zero
from scorebook.operators.parallel import run_concurrently
from scorebook.operators.skew import get_shuffle_partitions
from scorebook.schemas import get_column_names
from scorebook.warehouse.store import TableStore, Version

SORT_KEYS = {
    "players": "name",
    "match_info": "id",
    "innings": "match_id",
    "deliveries": "bowler_id",
}
MAX_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class TableSize:
    """A table's row count and number of non-empty files."""

    rows: int
    files: int


def measure_table_sizes(version: Version) -> dict[str, TableSize]:
    """Count each stored table's rows and files in one scan that reads no data columns."""
    is_first_in_file = F.col("_metadata.row_index") == 0

    def measure_table(name: str) -> TableSize:
        [counts] = (
            version.read(name)
            .select(F.count("*"), F.count_if(is_first_in_file))
            .collect()
        )
        return TableSize(*counts)

    sizes = run_concurrently(
        version.spark, [partial(measure_table, name) for name in SORT_KEYS]
    )
    return dict(zip(SORT_KEYS, sizes))


def compact(
    store: TableStore,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    sizes: dict[str, TableSize] | None = None,
) -> Version:
    """Rewrite the stored tables in key order, with at most `rows_per_file` per file, in one commit.

    The data is unchanged. Each table gets fewer than twice the minimum number of files, and the key
    ranges of two files overlap only at a boundary. Other tables in the store, such as the record of
    loaded files, are not rewritten. Tune `rows_per_file` to the storage system: ten million
    deliveries take about 130 MB.

    Pass the `measure_table_sizes` result for the latest version as `sizes` to avoid recomputing it.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    with store.commit() as txn:
        sizes = sizes or measure_table_sizes(txn)
        sorted_tables = {
            name: _range_partition_and_sort(
                name, txn.read(name), math.ceil(sizes[name].rows / rows_per_file)
            )
            for name in SORT_KEYS
        }
        txn.replace({"maxRecordsPerFile": rows_per_file}, **sorted_tables)
    return store.latest()


def compaction_report(
    before: Version, after: Version, sizes: dict[str, TableSize] | None = None
) -> DataFrame:
    """Report each table's file count before and after compaction, and its new key distribution.

    `key_files` sums the distinct keys of each file, so it exceeds `distinct_keys` by the number of
    times a key spans a file boundary. Empty files are ignored.

    Pass the `measure_table_sizes` result for `before` as `sizes` to avoid recomputing it.
    """
    sizes = sizes or measure_table_sizes(before)
    file_path = F.col("_metadata.file_path").alias("file")

    def get_file_metric(metric: str) -> Column:
        return F.when(F.isnotnull("file"), F.col(metric))

    def summarize_table(name: str) -> DataFrame:
        key = F.col(SORT_KEYS[name]).alias("key")
        file_key_counts = after.read(name).groupBy(file_path, key).count()
        # Grouping sets give per-file and per-key totals in one scan instead of two.
        totals = file_key_counts.groupingSets([["file"], ["key"]], "file", "key").agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(F.isnull("key"), F.col("count"))).alias("nulls"),
            F.count("key").alias("keys"),
        )
        return totals.select(
            F.lit(name).alias("table_name"),
            F.lit(sizes[name].files).cast("bigint").alias("files_before"),
            F.count("file").alias("files_after"),
            or_zero(F.sum(get_file_metric("rows"))).alias("row_count"),
            or_zero(F.sum(get_file_metric("nulls"))).alias("null_keys"),
            F.count("key").alias("distinct_keys"),
            or_zero(F.max(get_file_metric("rows"))).alias("largest_file"),
            or_zero(F.sum(get_file_metric("keys"))).alias("key_files"),
        )

    return reduce(DataFrame.union, map(summarize_table, SORT_KEYS))


def _range_partition_and_sort(name: str, df: DataFrame, min_files: int) -> DataFrame:
    # Adding the unique first column lets a skewed or null key be split across partitions.
    sort_columns = list(dict.fromkeys([SORT_KEYS[name], get_column_names(name)[0]]))
    # Only the last file of each partition can be partially filled.
    num_partitions = min(min_files // 2 + 1, get_shuffle_partitions(df.sparkSession))
    return df.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
