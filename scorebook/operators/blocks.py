"""Sparse linear equations partitioned into cached blocks that exchange dense numeric arrays.

A block holds the equations for a subset of the unknowns and their outgoing couplings (off-diagonal
coefficients). During setup, it tells every other block which of that block's equations it
contributes to. Later messages need no ids: each is a single row with one value per such equation.
An iteration therefore shuffles at most about one value per coupling, whatever the sparsity pattern.

An unknown with too many couplings for one task is replicated to several blocks, and its couplings
are split between them.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import (
    SALT_COUNT_COL,
    SMALL_PARTITION_ROWS,
    HotKeys,
    get_task_row_limit,
)

register_pickle_by_value(__name__)

# Number of array-packed couplings that use roughly as much memory as one row.
COUPLINGS_PER_ROW = 5

PACKED_BLOCK_DDL = """block int, sender int, addressed array<{key}>, contents struct<
    ids: array<{key}>, is_original: array<boolean>, diagonal: array<double>, target: array<double>,
    degrees: array<int>, couplings: array<double>, reached: array<int>,
    sent: array<int>, receivers: array<int>, ends: array<int>
>"""


@dataclass(frozen=True)
class Block:
    """Executor-side view of a single block."""

    _row: pa.StructScalar

    @property
    def number(self) -> int:
        return self._row["block"].as_py()

    @property
    def messages(self) -> list[bytes]:
        """Incoming messages, sorted by sender."""
        return self._row["messages"].as_py()

    @property
    def ids(self) -> pa.Array:
        return self._row["ids"].values

    def __getitem__(self, name: str) -> np.ndarray:
        return self._row[name].values.to_numpy(zero_copy_only=False)

    def send(self, values: np.ndarray, dtype: type) -> dict[int, bytes]:
        """Multiply the couplings by `values` and return serialized partial sums per receiver."""
        partial_sums = np.bincount(
            self["reached"], self["couplings"] * values.repeat(self["degrees"])
        )
        payloads = np.split(partial_sums[self["sent"]].astype(dtype), self["ends"])
        return {
            int(receiver): payload.tobytes()
            for receiver, payload in zip(self["receivers"], payloads)
        }

    def add_up(self, messages: list[bytes], dtype: type) -> np.ndarray:
        """Sum the messages produced by every block's `send`, per equation of this block."""
        terms = np.frombuffer(b"".join(messages), dtype)
        return np.bincount(self["received"], terms, minlength=len(self["target"]))


@dataclass(frozen=True)
class CachedBlocks:
    """Cached blocks, stored as one row per partition."""

    _rows: DataFrame
    _count: int

    def empty_mail(self) -> DataFrame:
        """Return one empty message for each block."""
        return self._rows.select(
            "block", F.lit(0).alias("sender"), F.lit(b"").alias("message")
        )

    def deliver(
        self,
        messages: DataFrame,
        handler: Callable[[Block], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Route `block, sender, message` rows to their blocks and apply `handler` to each block.

        Only the messages are shuffled.
        """

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                handler(Block(row))
                for batch in batches
                for row in batch.to_struct_array()
            )

        inboxes = messages.repartitionById(self._count, "block").groupBy("block")
        inboxes = inboxes.agg(_collect_by_sender("message").alias("messages")).hint(
            "shuffle_hash"
        )
        return self._rows.join(inboxes, "block").mapInArrow(process_batches, schema)


@contextmanager
def cached_blocks(
    equations: DataFrame, couplings: DataFrame, hubs: HotKeys
) -> Iterator[CachedBlocks]:
    """Pack a linear system into blocks and cache them for the duration of the context.

    `equations` has columns `id, diagonal, target` and `couplings` has `src, dst, coupling`. Both
    endpoints of a coupling must have an equation. `hubs` are the hot keys of `src`.
    """
    spark = couplings.sparkSession
    num_couplings = couplings.count()
    min_blocks = min(
        num_couplings // SMALL_PARTITION_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    num_blocks = max(
        min_blocks,
        math.ceil(num_couplings / (COUPLINGS_PER_ROW * get_task_row_limit(spark))),
    )

    def assign_blocks(df: DataFrame, key: str, spread_by: str) -> DataFrame:
        num_replicas = F.least(F.col(SALT_COUNT_COL), F.lit(num_blocks))
        first_block = F.pmod(F.xxhash64(key), num_blocks - num_replicas + 1)
        block_ids = F.sequence(
            first_block.cast("int"), (first_block + num_replicas - 1).cast("int")
        )
        return hubs.mark(df, [key], spread_by).withColumn("homes", block_ids)

    replicas = assign_blocks(equations, "id", "id").selectExpr(
        "posexplode(homes) AS (copy, block)",
        "id",
        "double(diagonal) AS diagonal",
        "double(target) AS target",
    )
    block_couplings = assign_blocks(couplings, "src", "dst").selectExpr(
        "homes[pmod(hash(dst), size(homes))] AS block",
        "src",
        "dst",
        "double(coupling) AS coupling",
    )
    block_couplings = assign_blocks(
        block_couplings.repartitionById(num_blocks, "block"), "dst", "src"
    )
    cogrouped = block_couplings.groupBy("block").cogroup(
        replicas.repartitionById(num_blocks, "block").groupBy("block")
    )
    packed = cogrouped.applyInArrow(
        _pack_block, PACKED_BLOCK_DDL.format(key=dict(equations.dtypes)["id"])
    )

    blocks = packed.repartitionById(num_blocks, "block").groupBy("block")
    blocks = blocks.agg(
        F.first("contents", ignorenulls=True).alias("contents"),
        F.flatten(_collect_by_sender("addressed")).alias("addressed"),
    )
    receive_indices = F.arrow_udf(_find_positions, "array<int>")(
        "addressed", "contents.ids"
    )
    blocks = blocks.select("block", "contents.*", receive_indices.alias("received"))
    # Repartition again because Spark loses partitioning information after a Python UDF.
    blocks = blocks.repartitionById(num_blocks, "block").persist()
    try:
        # The optimizer only sees the partitioning of a cache once it is materialized.
        blocks.count()
        yield CachedBlocks(blocks, num_blocks)
    finally:
        blocks.unpersist()


def _collect_by_sender(name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("sender", name)))[name]


def _pack_block(couplings: pa.Table, equations: pa.Table) -> pa.Table:
    """Return one row of `addressed` ids per receiver, plus one row with this block's `contents`.

    Everything is sorted, so a block recomputed after a failure stays consistent with the others.
    """
    equations = equations.sort_by("id")
    block_id = equations["block"][0].as_py()
    ids = equations["id"].combine_chunks()
    dst_ids = couplings["dst"].unique().sort()
    src_indices = pc.index_in(couplings["src"], ids).to_numpy()
    dst_indices = pc.index_in(couplings["dst"], dst_ids).to_numpy()
    order = np.lexsort((dst_indices, src_indices))

    blocks_per_dst = (
        couplings["homes"]
        .take(np.unique(dst_indices, return_index=True)[1])
        .combine_chunks()
    )
    dst_blocks = blocks_per_dst.flatten().to_numpy()
    send_indices = blocks_per_dst.value_parent_indices().to_numpy()[
        np.argsort(dst_blocks, kind="stable")
    ]
    receivers, message_sizes = np.unique(dst_blocks, return_counts=True)
    end_offsets = message_sizes.cumsum(dtype=np.int32)
    contents = {
        "ids": ids,
        "is_original": equations["copy"].to_numpy() == 0,
        "diagonal": equations["diagonal"].to_numpy(),
        "target": equations["target"].to_numpy(),
        "degrees": np.bincount(src_indices, minlength=len(ids)).astype(np.int32),
        "couplings": couplings["coupling"].to_numpy()[order],
        "reached": dst_indices[order],
        "sent": send_indices.astype(np.int32),
        "receivers": receivers,
        "ends": end_offsets,
    }
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in contents.values()
    ]
    contents_struct = pa.StructArray.from_arrays(list_arrays, names=list(contents))
    return pa.table(
        {
            "block": pa.array([*receivers, block_id], pa.int32()),
            "sender": np.full(len(receivers) + 1, block_id, np.int32),
            "addressed": pa.ListArray.from_arrays(
                [0, *end_offsets, len(send_indices)], dst_ids.take(send_indices)
            ),
            "contents": pa.concat_arrays(
                [pa.nulls(len(receivers), contents_struct.type), contents_struct]
            ),
        }
    )


def _find_positions(wanted: pa.Array, among: pa.Array) -> pa.Array:
    matches = (
        pc.index_in(lookup_ids.values, all_ids.values)
        for lookup_ids, all_ids in zip(wanted, among)
    )
    return pa.array(
        [positions.to_numpy() for positions in matches], pa.list_(pa.int32())
    )
