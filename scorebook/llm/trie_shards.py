"""Build a prefix trie in range-partitioned shards and merge the nodes on shard boundaries.

When rows are sorted by turn ids, the members of any node are contiguous. A shard is a size-limited
range of that order, so only the nodes on its first and last paths can have members in other shards.
A task builds one ternary search tree per shard and finalizes all other nodes in a single traversal.
The boundary nodes form a small trie of their own, which Spark merges.

Each input row is a *segment*: `conv_id`, consecutive `turn_ids` and their `sizes`, the `depth` at
which they start, and a `stem` identifying the preceding prefix. If the conversation continues
(`goes_on`), `n_children, n_leaves, saved_tokens` are the descendant counts to add to its last node.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.functions.values import or_zero, sum_columns
from scorebook.llm.batches import chunk_by_size
from scorebook.llm.corpus import MAX_DOC_ID
from scorebook.llm.ternary_tree import TernaryTree
from scorebook.operators.scratch import (
    materialize_and_clean_shuffles,
    materialize_with_count,
)
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import lookup_join

register_pickle_by_value(__name__)

ROWS_PER_BATCH = 256

TOTAL_COLUMNS = ["n_leaves", "saved_tokens"]
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "turn_id",
    "n_convs",
    "n_children",
    *TOTAL_COLUMNS,
]
# Only boundary nodes have a `key` (stable across shards) and `borders` (their boundary path ids).
SHARD_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*NODE_COLUMNS, "size"], pa.int64()),
        "goes_on": pa.bool_(),
        "ending": pa.list_(pa.int64()),
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "borders": pa.list_(pa.int64()),
    }
)


def build_trie_nodes(
    segments: DataFrame, turns_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trie nodes (`NODE_COLUMNS`) and the conversations that end at each node.

    The second DataFrame has `conv_id, depth, ending`. A stem's node has no `turn_id` and no parent.
    `segments` is read twice.
    """

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch[start : start + ROWS_PER_BATCH].to_pylist()
        )
        shards = chunk_by_size(rows, turns_per_shard, lambda row: len(row["turn_ids"]))
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield _to_record_batch(_build_shard_nodes(shard, shard_id))

    # Including `conv_id` in the range key lets even duplicate conversations be split across tasks.
    sort_columns = ["stem", "turn_ids", "conv_id"]
    sorted_segments = segments.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    shard_nodes = materialize_and_clean_shuffles(
        sorted_segments.mapInArrow(
            build_partition, from_arrow_schema(SHARD_NODE_SCHEMA)
        )
    )
    merged, merged_count = materialize_with_count(
        _merge_boundary_nodes(shard_nodes.dropna(subset="key"))
    )

    def remap_conv_ids(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
        """Use each boundary node's global minimum `conv_id`, which may come from another shard."""
        min_ids = merged.select(
            F.col("key").alias(key_column), F.col("conv_id").alias("smallest")
        )
        joined = lookup_join(df, min_ids, key_column, merged_count, spread_by="conv_id")
        return joined.withColumn(id_column, F.coalesce("smallest", id_column))

    nodes = shard_nodes.where(F.isnull("key")).select(merged.columns).union(merged)
    endings = remap_conv_ids(shard_nodes.where(F.size("ending") > 0), "key", "conv_id")
    return (
        remap_conv_ids(nodes, "parent_key", "parent_conv_id").select(NODE_COLUMNS),
        endings.select("conv_id", "depth", "ending"),
    )


def _merge_boundary_nodes(partials: DataFrame) -> DataFrame:
    """Merge per-shard partials, whose totals exclude boundary nodes, into one row per node."""
    merged = partials.groupBy("key", "parent_key", "depth", "turn_id", "size").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
        *sum_columns("n_convs", "n_children", *TOTAL_COLUMNS),
        F.bool_or("goes_on").alias("goes_on"),
        F.min(F.array_min("borders")).alias("border"),
    )
    boundary_child_counts = merged.groupBy(F.col("parent_key").alias("key")).count()
    merged = merged.join(boundary_child_counts, "key", "left")
    merged = merged.withColumn("n_children", F.col("n_children") + or_zero("count"))

    # Assign each node's contribution to a single boundary path so each ancestor counts it once.
    is_leaf = (F.col("n_children") == 0) & ~F.col("goes_on")
    contributions = merged.select(
        "border",
        "depth",
        (F.col("n_leaves") + is_leaf.cast("int")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias(
            "saved_tokens"
        ),
    )
    paths = partials.select("key", "depth", F.explode("borders").alias("border"))
    bottom_up_window = Window.partitionBy("border").orderBy(F.desc("depth"))
    running_totals = paths.join(contributions, ["border", "depth"], "left").withColumns(
        {name: F.sum(name).over(bottom_up_window) for name in TOTAL_COLUMNS}
    )
    subtree_totals = running_totals.groupBy("key").agg(*sum_columns(*TOTAL_COLUMNS))
    return (
        merged.drop(*TOTAL_COLUMNS)
        .join(subtree_totals, "key")
        .select(*NODE_COLUMNS, "key", "parent_key")
    )


@dataclass(slots=True)
class _Node:
    parent: "_Node | None"
    depth: int
    turn_id: int | None
    size: int
    conv_id: int = MAX_DOC_ID
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    goes_on: bool = False
    ending: list[int] = field(default_factory=list)
    key: bytes | None = None
    borders: tuple[int, ...] = ()

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id

    @property
    def parent_key(self) -> bytes | None:
        return self.parent and self.parent.key

    def add_segment(self, segment: dict) -> None:
        """Count a segment that ends at this node."""
        self.conv_id = min(self.conv_id, segment["conv_id"])
        self.n_convs += 1
        if segment["goes_on"]:
            self.goes_on = True
            self._gain(*(segment[name] for name in ("n_children", *TOTAL_COLUMNS)))
        else:
            self.ending.append(segment["conv_id"])

    def finish(self) -> None:
        """Propagate this node's counts to its parent. All children must be finished first."""
        if not self.borders:
            self.n_leaves += not (self.n_children or self.goes_on)
            self.saved_tokens += (self.n_convs - 1) * self.size
        if parent := self.parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.n_convs += self.n_convs
            if not self.borders:
                parent._gain(1, self.n_leaves, self.saved_tokens)

    def _gain(self, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


def _build_shard_nodes(segments: list[dict], shard_id: int) -> list[_Node]:
    by_path = groupby(segments, lambda segment: [segment["stem"], *segment["turn_ids"]])
    paths, segment_groups = zip(*((path, list(group)) for path, group in by_path))
    tree, nodes = TernaryTree(paths), {}
    for node, parent, length in tree.walk():
        representative = segment_groups[tree.holders[node]][0]
        turn = length - 2
        last_turn = (
            (representative["turn_ids"][turn], representative["sizes"][turn])
            if turn >= 0
            else (None, 0)
        )
        nodes[node] = _Node(
            nodes.get(parent), representative["depth"] + turn + 1, *last_turn
        )
    for end, group in zip(tree.ends, segment_groups):
        for segment in group:
            nodes[end].add_segment(segment)

    for boundary_id, path_index in enumerate((0, -1), 2 * shard_id):
        _mark_boundary(nodes[tree.ends[path_index]], paths[path_index], boundary_id)
    for node in reversed(nodes.values()):
        node.finish()
    return list(nodes.values())


def _mark_boundary(node: _Node, path: list, boundary_id: int) -> None:
    prefix_hash = hashlib.blake2b(digest_size=16)
    keys = []
    for symbol in path:
        prefix_hash.update(f"{symbol};".encode())
        keys.append(prefix_hash.digest())
    for key in reversed(keys):
        node.key, node.borders = key, (*node.borders, boundary_id)
        node = node.parent


def _to_record_batch(nodes: list[_Node]) -> pa.RecordBatch:
    columns = [
        [getattr(node, name) for node in nodes] for name in SHARD_NODE_SCHEMA.names
    ]
    return pa.record_batch(columns, schema=SHARD_NODE_SCHEMA)
