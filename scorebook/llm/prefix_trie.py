"""Build a trie of shared conversation prefixes and measure the savings from prefix caching.

1. Dictionary-encode each distinct turn as an integer id. Texts are hashed at read time, and only
   those tied for the same position in a conversation are shuffled.
2. Convert each conversation to a path of turn ids, split into segments of bounded length.
3. Build the nodes with ternary search trees over ranges of the sorted paths (see `trie_shards`).
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.functions.values import or_blank
from scorebook.llm.corpus import MAX_DOC_ID
from scorebook.llm.trie_shards import TOTAL_COLUMNS, build_trie_nodes
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import (
    materialize,
    materialize_and_clean_shuffles,
    materialize_with_count,
    materialize_with_metrics,
)
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import lookup_join, spread_join

register_pickle_by_value(__name__)

SEGMENT_TURNS = 1_024
SHARD_TURNS = 100_000
DIGEST_BATCH_SIZE = 10_000
# Number of lanes in a prefix hash. Each lane sums 32-bit hashes of the turns and their positions.
PREFIX_HASH_LANES = 4
ROOT_PREFIX_HASH = ",".join("0" * PREFIX_HASH_LANES)

SEGMENT_FIELDS = ["depth", "stem", "goes_on", "turn_ids", "sizes"]
SUBTREE_STAT_COLUMNS = ["n_children", *TOTAL_COLUMNS]
ENDS_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, keyed by its lowest conversation id and its length.

    `nodes` has that key as `conv_id` and `depth`; `parent_conv_id` and the last `turn_id`, both null
    for the root; `n_convs`, the number of conversations with the prefix; and `n_children`. It also
    has two totals over the subtree, including the node itself: `n_leaves` and `saved_tokens`, which
    sums the UTF-8 byte length of each node's last text times (`n_convs` - 1).

    `endings` holds the ids of the conversations `ending` at each `conv_id, depth`, in ascending
    arrays of bounded length. `turns` is the turn dictionary, with columns `turn_id, role, text`.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from a table with one `conv_id, turn, role, text` row per turn.

    Turns are ordered by number (nulls first), then by role and text (null is treated as ''). Texts
    of any length are compared in full, using 128 bits of SHA-256. Duplicate rows count as repeated
    turns, rows with a null id form conversation 2^63 - 1, and other columns are ignored.
    `conversations` can supply additional ids, which belong to the root if they have no turns. With
    no conversations at all, the trie has no nodes, not even a root.

    `segment_turns` and `shard_turns` bound row size and task memory regardless of how long or
    frequent a conversation is. They do not affect the result.
    """
    conv_id = F.coalesce(F.col("conv_id").cast("bigint"), F.lit(MAX_DOC_ID)).alias(
        "conv_id"
    )
    role, text = or_blank("role"), or_blank("text")
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    turns_with_text = turns.select(
        conv_id, "turn", role, text, F.unhex(digest[1:32]).alias("digest")
    )
    hashed = turns_with_text.select(
        "conv_id", "turn", "digest", F.octet_length("text").alias("size")
    )
    hashed = materialize_and_clean_shuffles(hashed)

    dictionary = materialize(_build_turn_dictionary(hashed, turns_with_text))
    encoded = hashed.withColumn("row", F.struct("conv_id", "turn"))
    encoded = spread_join(encoded, dictionary, "digest", spread_by="row").drop(
        "row", "digest"
    )
    segments = _split_into_segments(encoded, hashed, segment_turns)
    if conversations is not None:
        ids_with_turns = hashed.select("conv_id").distinct()
        segments = segments.unionByName(
            _build_empty_segments(conversations.select(conv_id), ids_with_turns)
        )
    segments, metrics = materialize_with_metrics(segments, deepest=F.max("depth"))

    initial_segments = segments.withColumns(
        dict.fromkeys(SUBTREE_STAT_COLUMNS, F.lit(0))
    )
    segments = (
        _add_subtree_totals(initial_segments, shard_turns)
        if metrics["deepest"]
        else initial_segments
    )
    nodes, endings = build_trie_nodes(segments, shard_turns)
    # Drop the root node of each later segment: it duplicates the previous segment's last node.
    nodes = nodes.where(F.isnotnull("turn_id") | (F.col("depth") == 0))
    texts = turns_with_text.select("digest", "role", "text").dropDuplicates(["digest"])
    return PrefixTrie(nodes, endings, dictionary.join(texts, "digest").drop("digest"))


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Return `conv_id, depth, ends_sha256`, hashing each node's sorted, comma-joined ending ids.

    A node's id arrays are streamed through an incremental SHA-256, so they are never all in memory.
    """
    node_keys = ["conv_id", "depth"]
    id_lists = endings.select(
        *node_keys,
        F.array_min("ending").alias("first"),
        F.array_join(F.col("ending").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids"),
    )
    sorted_lists = id_lists.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "first"
    )
    return sorted_lists.drop("first").mapInArrow(
        _hash_id_lists, from_arrow_schema(ENDS_DIGEST_SCHEMA)
    )


def _build_turn_dictionary(hashed: DataFrame, turns_with_text: DataFrame) -> DataFrame:
    """Map `digest` to `turn_id`. Turns tied for a position get ids ordered by role and text."""
    positions = hashed.select(F.xxhash64("conv_id", "turn").alias("place"), "digest")
    ties = positions.distinct().groupBy("place").count().where(F.col("count") > 1)
    ties, tie_count = materialize_with_count(ties)
    dictionary = hashed.select("digest").distinct()
    dictionary = dictionary.withColumn("turn_id", F.monotonically_increasing_id())
    if not tie_count:
        return dictionary

    tied_digests = lookup_join(
        positions, ties, "place", tie_count, spread_by="digest"
    ).dropna()
    tied_turns = turns_with_text.select("digest", "role", "text").join(
        tied_digests, "digest", "left_semi"
    )
    ranked = (
        order_groups(materialize(tied_turns.distinct()), [], ["role", "text"])
        .numbered("rank")
        .rows
    )
    # Count up from the bottom of the negative range to avoid colliding with the other ids.
    turn_id = F.coalesce(F.col("rank") - MAX_DOC_ID, "turn_id").alias("turn_id")
    return dictionary.join(ranked, "digest", "left").select("digest", turn_id)


def _split_into_segments(
    encoded: DataFrame, sizing_df: DataFrame, segment_turns: int
) -> DataFrame:
    """Split each conversation into segments of at most `segment_turns` turns.

    A full segment always has a successor, even an empty one, so that each prefix hash (`stem`)
    covers every conversation with that prefix.
    """
    lanes = {
        f"lane_{lane}": F.shiftright(F.xxhash64(F.lit(lane), "place", "turn_id"), 32)
        for lane in range(PREFIX_HASH_LANES)
    }
    ordered = order_groups(
        encoded, ["conv_id"], ["turn", "turn_id"], sizing_df
    ).numbered("place")
    ordered = ordered.running_sum(**lanes).lag(-1, next_place="place").rows

    offset = (F.col("place") - 1) % segment_turns
    hash_before = F.concat_ws(
        ",", *(F.col(name) - turn_hash for name, turn_hash in lanes.items())
    )
    hash_after = F.concat_ws(",", *lanes)
    is_full = offset == segment_turns - 1
    segments = ordered.groupBy(
        "conv_id", (F.col("place") - 1 - offset).alias("depth")
    ).agg(
        F.max(F.when(offset == 0, hash_before)).alias("stem"),
        F.max(F.when(is_full & F.isnull("next_place"), hash_after)).alias("last_stem"),
        F.sort_array(F.collect_list(F.struct("place", "turn_id", "size"))).alias(
            "turns"
        ),
        F.bool_or(is_full).alias("goes_on"),
    )
    segment = _make_segment_struct(
        *map(F.col, ("depth", "stem", "goes_on", "turns.turn_id", "turns.size"))
    )
    empty_tail = _make_segment_struct(
        F.col("depth") + segment_turns, F.col("last_stem"), False, [], []
    )
    return segments.select("conv_id", F.inline(F.array(segment, empty_tail))).dropna(
        subset="stem"
    )


def _build_empty_segments(
    conversations: DataFrame, ids_with_turns: DataFrame
) -> DataFrame:
    """Return an empty segment for each conversation that has no turns."""
    empty_convs = conversations.distinct().join(ids_with_turns, "conv_id", "left_anti")
    return empty_convs.select(
        "conv_id",
        F.inline(F.array(_make_segment_struct(0, ROOT_PREFIX_HASH, False, [], []))),
    )


def _make_segment_struct(*values) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in zip(SEGMENT_FIELDS, values))
    )


def _add_subtree_totals(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Add the totals of descendant subtrees to the segments of multi-segment conversations.

    The tries of all later segments are first built independently. Each trie's totals then propagate
    up through the earlier segments of its lowest conversation id, so each ancestor counts them once.
    """
    subtree_nodes, _ = build_trie_nodes(segments.where(F.col("depth") > 0), shard_turns)
    subtree_roots = subtree_nodes.where(F.isnull("turn_id")).select(
        "conv_id", "depth", *SUBTREE_STAT_COLUMNS
    )
    parents = segments.where("goes_on").drop(*SUBTREE_STAT_COLUMNS)
    parents = parents.withColumn("end", F.col("depth") + F.size("turn_ids"))
    parents = parents.join(
        subtree_roots.withColumnRenamed("depth", "end"), ["conv_id", "end"], "left"
    )
    bottom_up = order_groups(
        parents.drop("end"), ["conv_id"], [F.desc("depth")], segments
    )
    with_totals = bottom_up.running_sum(
        **{f"all_{name}": name for name in TOTAL_COLUMNS}
    ).rows.drop(*TOTAL_COLUMNS)
    with_totals = with_totals.withColumnsRenamed(
        {f"all_{name}": name for name in TOTAL_COLUMNS}
    )
    final_segments = segments.where(~F.col("goes_on"))
    return materialize_and_clean_shuffles(
        with_totals.fillna(0, "n_children").unionByName(final_segments)
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(node_key: tuple, node_rows: Iterator[tuple]) -> tuple:
        digest = hashlib.sha256(next(node_rows)[-1])
        for *_, ids in node_rows:
            digest.update(b"," + ids)
        return *node_key, digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (hash_node(*group) for group in groupby(rows, lambda row: row[:2]))
    while chunk := list(islice(digests, DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(ENDS_DIGEST_SCHEMA))
        )
