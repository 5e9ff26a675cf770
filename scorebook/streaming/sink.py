"""Exactly-once micro-batch writes to a table store, and upserts by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.operators.scratch import scratch_scope
from scorebook.warehouse.store import Draft, TableStore, Version

LAST_BATCH_KEY = "last_batch"
VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"
SEEN_IDS_TABLE = "arrived_ids"

# After this many batches, a table is compacted: sorted by key, with superseded rows removed.
MAX_CHANGE_SETS = 64
KEY_RANGES = 64


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Return an update-mode writer that runs `process_batch` in one transaction per micro-batch.

    Each commit records the batch ID, so a batch that Spark replays after a failure is not applied
    twice. The checkpoint is kept in the store, which must not be shared with another stream.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.commit() as txn:
            if batch_id <= txn.notes.get(LAST_BATCH_KEY, -1):
                # Streaming state only advances if the batch is evaluated, so run a no-op write.
                batch.write.format("noop").mode("append").save()
                return
            process_batch(txn, batch)
            txn.notes[LAST_BATCH_KEY] = batch_id

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.folder}/_progress")


def commit_deduplicated_batches(
    stream: DataFrame,
    key: str,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Like `commit_each_batch`, but deduplicate rows by `key` within and across batches.

    Streaming `dropDuplicates` sends all duplicates of a key to one task and, without a watermark,
    keeps every key in state indefinitely. Here duplicates are reduced before the shuffle, and the
    keys are written to `SEEN_IDS_TABLE` in the same commit. Each batch reads only the files that
    overlap its key ranges.
    """

    def process_new_rows(txn: Draft, batch: DataFrame) -> None:
        compact_if_due(txn, SEEN_IDS_TABLE, [key])
        keys = batch.select(key).distinct()
        if SEEN_IDS_TABLE in txn.names:
            keys = keys.join(
                filter_by_keys(txn.read(SEEN_IDS_TABLE), batch.select(key)),
                key,
                "left_anti",
            )
        new_keys = txn.append(**{SEEN_IDS_TABLE: keys})[SEEN_IDS_TABLE]
        new_rows = batch.dropDuplicates([key]).join(new_keys, key, "left_semi")
        process_batch(txn, new_rows.select(batch.columns))

    return commit_each_batch(stream, store, process_new_rows)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which new rows for a key replace all earlier rows for that key.

    Each batch appends only its changes, and readers select the latest rows for each key.
    """

    name: str
    key: tuple[str, ...]

    def upsert(
        self, txn: Draft, rows: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert `rows`, deleting keys where `delete_if` is true. Return the rows as written."""
        compact_if_due(txn, self.name, self.key, self._newest)
        is_deleted = F.lit(False) if delete_if is None else delete_if
        metadata_columns = {
            VERSION_COLUMN: F.lit(txn.number),
            DELETED_COLUMN: is_deleted,
        }
        return txn.append(**{self.name: rows.withColumns(metadata_columns)})[
            self.name
        ].drop(*metadata_columns)

    def read(self, version: Version, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those that match a row of `only`.

        Every column of `only` must be part of the table's key.
        """
        changes = version.read(self.name)
        changes = changes if only is None else filter_by_keys(changes, only)
        return self._newest(changes).drop(VERSION_COLUMN, DELETED_COLUMN)

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(F.desc(VERSION_COLUMN))
        latest = changes.withColumn("_age", F.rank().over(version_window)).where(
            "_age = 1"
        )
        return latest.drop("_age").where(~F.col(DELETED_COLUMN))


def compact_if_due(
    txn: Draft,
    name: str,
    key: Sequence[str],
    current: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Compact a table to its `current` rows once it has at least `MAX_CHANGE_SETS` parts.

    Rows are sorted by key so that each file covers a narrow key range.
    """
    if name in txn.names and len(txn.parts(name)) >= MAX_CHANGE_SETS:
        txn.replace(**{name: current(txn.read(name)).orderBy(*key)})


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`.

    A batch mostly contains recent matches, so range predicates on its first key column are pushed
    down to the scan to skip all other files. Integer keys are bucketed first, so a single late row
    adds its own narrow range instead of widening the others.
    """
    leading_key = F.col(keys.columns[0])
    bounds = F.min(leading_key), F.max(leading_key)
    ranges = keys.agg(*bounds).collect()
    if isinstance(ranges[0][0], int):
        bucket = F.width_bucket(leading_key, *map(F.lit, ranges[0]), KEY_RANGES)
        ranges = [row[1:] for row in keys.groupBy(bucket).agg(*bounds).collect()]
    in_range = reduce(
        or_, (leading_key.between(F.lit(low), F.lit(high)) for low, high in ranges)
    )
    matched_rows = rows.where(in_range).join(keys.distinct(), keys.columns, "left_semi")
    return matched_rows.select(rows.columns)
