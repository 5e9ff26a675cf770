"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with identical n-gram sets are deduplicated into one set.
2. The sets' labels are sorted into the tries of an LSH forest (see `forest`). Each set is verified
   against one of its trie neighbours, and these probes determine the prefix length to search.
3. Sets that differ only in n-grams that no other set contains are merged (see `twins`).
4. A scan finds the nodes that still contain multiple sets and splits large nodes into blocks. Near
   duplicates in a dense node are verified against their centre, which establishes all links between
   them without pairwise comparisons (see `cliques`).
5. Every remaining pair of blocks in a node forms a tile. A task verifies a tile's candidates exactly
   with a matrix product, and emits each set's link count and one spanning edge.
6. The clusters are the connected components of those edges.

Pairs are never materialized as rows, and no task holds more than two blocks, whatever the cluster
size.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from scorebook.functions.values import prevent_inlining, or_zero
from scorebook.llm.batches import run_start_mask, rebatch_by_key
from scorebook.llm.cliques import (
    build_clique_links,
    get_block_pairs,
    assign_blocks_by_clique,
)
from scorebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    deduplicate_documents,
    document_key,
    map_arrow_batches,
    sanitized_text,
)
from scorebook.llm.forest import LEVEL_BITS, LEVELS, Forest, Leaves, label_prefix
from scorebook.llm.twins import find_twins, propagate_to_twins, select_representatives
from scorebook.operators.components import compute_component_labels
from scorebook.operators.scratch import materialize, materialize_and_clean_shuffles
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions, spread_join

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
BLOCK_SETS = 1_024
# A set with more shingles than this counts as multiple sets towards a block's capacity.
SHINGLES_PER_SET = 1_024
MATRIX_CELLS = 1 << 22
SIMILARITY_DIGITS = 3

SKETCH_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "size": pa.int32(),
        "depth": pa.int32(),
        "labels": pa.list_(pa.int64()),
    }
)
# `neighbour` is the next set in the trie, or null if that set cannot be a candidate.
LEAF_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "label": pa.int64(),
        "set_no": pa.int64(),
        "size": pa.int32(),
        "neighbour": pa.int64(),
    }
)
# A block's id is its first `set_no`. `whole` is true if the block is known to cover its entire node.
BLOCK_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "block": pa.int64(),
        "whole": pa.bool_(),
        "set_no": pa.int64(),
    }
)
LINKS_SCHEMA = pa.schema(
    {"set_no": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)
BLOCK_KEY = ["tree", "block"]
TILE_KEY = ["tree", "low_block", "high_block"]


def cluster_near_duplicates(
    documents: DataFrame,
    forest: Forest = Forest(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id, class_id, n_links` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the forest's
    threshold. `n_links` counts a document's links, including those to exact duplicates, and
    `class_id` is the lowest `doc_id` in its connected component. Every link is verified on the full
    sets of 64-bit shingle hashes; the forest's recall is the fraction of links that are found.

    Words are split on whitespace and lowercased. A text with fewer than `shingle_words` words is a
    single shingle; a null or blank text has none and forms a singleton cluster. Long texts are not
    truncated, so at eight bytes per word they must fit within Spark's 2 GB row limit. Rows with the
    same id and text are one document. Different texts with the same id, null or not, are separate
    documents. Other columns are ignored, and empty input gives empty output. `block_sets` bounds
    per-task memory and does not affect the result.
    """
    clusters_df = _assign_clusters(documents, forest, shingle_words, block_sets)
    return clusters_df.select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: Forest = Forest(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the lowest-`doc_id` row, unchanged, of each cluster from `cluster_near_duplicates`."""
    clusters_df = _assign_clusters(documents, forest, shingle_words, block_sets)
    leaders_df = clusters_df.where(F.col("leader") == _document_key_struct()).select(
        DOCUMENT_KEY_COLUMNS
    )
    keyed_df = documents.select(
        *document_key(), F.struct("*").alias("row")
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return keyed_df.join(leaders_df, DOCUMENT_KEY_COLUMNS, "left_semi").select("row.*")


def _document_key_struct() -> Column:
    return F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")


def _hash_words() -> Column:
    words = F.array_remove(F.split(F.lower(sanitized_text()), r"(?U)\s"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _assign_clusters(
    documents: DataFrame, forest: Forest, words: int, block_sets: int
) -> DataFrame:
    """Return each document's key columns, `doc_id`, `n_links` and cluster `leader` (key and id)."""
    sketch = map_arrow_batches(
        _hash_words(), partial(_sketch_batches, forest, words), SKETCH_TYPE
    ).alias("sketch")
    sketched_df = documents.select(*document_key(), "doc_id", sketch)
    sketches_df = materialize_and_clean_shuffles(
        sketched_df.select(*DOCUMENT_KEY_COLUMNS, "doc_id", "sketch.*").distinct()
    )
    sets_df = sketches_df.dropna(subset="digest").groupBy(SKETCH_TYPE.names)
    sets_df = sets_df.agg(
        F.min(_document_key_struct()).alias("first"), F.count("*").alias("copies")
    )
    sets_df = materialize_and_clean_shuffles(
        sets_df.withColumn("set_no", F.monotonically_increasing_id())
    )

    linked_df = _link_similar_sets(sets_df, documents, forest, words, block_sets)
    clustered_df = materialize(
        sets_df.join(linked_df, "set_no", "left")
        .withColumn("n_links", F.col("copies") - 1 + or_zero("links"))
        .where(F.col("n_links") > 0)
        .select(
            "digest", "first", "n_links", F.coalesce("label", "set_no").alias("label")
        )
    )
    leaders_df = clustered_df.groupBy("label").agg(F.min("first").alias("leader"))
    with_leader_df = spread_join(
        clustered_df, leaders_df, "label", spread_by="digest"
    ).drop("first", "label")
    all_documents_df = sketches_df.select(*DOCUMENT_KEY_COLUMNS, "doc_id", "digest")
    return spread_join(
        all_documents_df, with_leader_df, "digest", "left", spread_by="doc_key"
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "doc_id",
        or_zero("n_links"),
        F.coalesce("leader", _document_key_struct()).alias("leader"),
    )


def _link_similar_sets(
    sets_df: DataFrame,
    documents: DataFrame,
    forest: Forest,
    words: int,
    block_sets: int,
) -> DataFrame:
    """Return `set_no, links, label` for linked sets: the count of similar documents and cluster."""
    leaves_df = sets_df.select(
        "set_no", "size", F.posexplode("labels").alias("tree", "label")
    )
    filter_leaves = partial(_filter_colliding_leaves, forest.safe_depth())
    leaves_df = materialize_and_clean_shuffles(
        _range_partition_leaves(leaves_df).mapInArrow(
            filter_leaves, from_arrow_schema(LEAF_SCHEMA)
        )
    )
    colliding_sets_df = sets_df.join(leaves_df.select("set_no").distinct(), "set_no")
    members = materialize_and_clean_shuffles(
        _add_shingles(colliding_sets_df, documents, words)
    )

    probes = _sample_neighbour_similarity(leaves_df, members, forest).collect()
    depth = forest.search_depth(probes)
    recall = forest.measured_recall(probes, depth)
    logging.getLogger(__name__).info(
        "prefixes of %d levels, measured recall %.8f", depth, recall
    )

    twins_df = materialize_and_clean_shuffles(find_twins(members, forest))
    members = members.drop("copies").join(select_representatives(twins_df), "set_no")
    leaves_df = leaves_df.join(select_representatives(twins_df), "set_no", "left_semi")
    assignments_df = materialize_and_clean_shuffles(
        _assign_blocks(leaves_df, members, depth, block_sets)
    )
    assignments_df, cliques_df = assign_blocks_by_clique(
        assignments_df, members, forest.threshold, block_sets
    )
    tile_links_df = _verify_tiles(
        members.join(cliques_df, "set_no", "left"), assignments_df, forest
    )
    clique_links_df = build_clique_links(
        select_representatives(twins_df).join(cliques_df, "set_no")
    )
    links_df = materialize_and_clean_shuffles(
        tile_links_df.unionByName(clique_links_df)
    )

    labels_df = compute_component_labels(
        links_df.selectExpr("set_no AS src", "root AS dst")
    )
    link_counts_df = links_df.groupBy("set_no").agg(F.sum("links").alias("links"))
    return propagate_to_twins(
        twins_df, link_counts_df.join(labels_df.toDF("set_no", "label"), "set_no")
    )


def _range_partition_leaves(leaves_df: DataFrame) -> DataFrame:
    sort_columns = ["tree", "label", "set_no"]
    return leaves_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _sample_neighbour_similarity(
    leaves_df: DataFrame, members: DataFrame, forest: Forest
) -> DataFrame:
    """Verify each set against a random neighbour, and count links by prefix length and similarity."""
    neighbour = F.min_by("neighbour", F.xxhash64("set_no", "tree")).alias("neighbour")
    pairs_df = leaves_df.dropna().groupBy("set_no").agg(neighbour)
    sets_df = members.select("set_no", "labels", "shingles")
    joined_df = pairs_df.join(sets_df, "set_no").join(
        sets_df.toDF("neighbour", "its_labels", "its"), "neighbour"
    )

    def common_prefix_length(a: Column, b: Column) -> Column:
        prefix_diffs = (
            F.shiftrightunsigned(a.bitwiseXOR(b), LEVEL_BITS * level)
            for level in range(LEVELS)
        )
        return sum((diff == 0).cast("int") for diff in prefix_diffs)

    overlap_df = joined_df.select(
        F.array_max(F.zip_with("labels", "its_labels", common_prefix_length)).alias(
            "levels"
        ),
        (F.size("shingles") + F.size("its")).alias("sizes"),
        prevent_inlining(F.size(F.array_intersect("shingles", "its"))).alias("shared"),
    )
    intersection_size = F.col("shared")
    union_size = F.col("sizes") - F.col("shared")
    links_df = overlap_df.where(forest.are_similar(intersection_size, union_size))
    return links_df.groupBy(
        "levels", F.round(intersection_size / union_size, SIMILARITY_DIGITS)
    ).count()


def _assign_blocks(
    leaves_df: DataFrame, sets_df: DataFrame, depth: int, block_sets: int
) -> DataFrame:
    """Assign each set to a block in every tree where it may have a candidate match."""
    assign_node_blocks = partial(_assign_shared_node_blocks, depth, block_sets)
    assignments_df = _range_partition_leaves(leaves_df).mapInArrow(
        assign_node_blocks, from_arrow_schema(BLOCK_ASSIGNMENT_SCHEMA)
    )

    labelled_df = assignments_df.join(
        sets_df.select("set_no", "labels", "depth"), "set_no"
    )
    # Only blocks that cover a whole node are pruned, so rows of other blocks need not be co-located.
    salt = F.when(~F.col("whole"), F.col("set_no"))
    partitioned_df = labelled_df.repartition(*BLOCK_KEY, salt).sortWithinPartitions(
        BLOCK_KEY
    )
    return partitioned_df.mapInArrow(
        _prune_redundant_assignments, from_arrow_schema(BLOCK_ASSIGNMENT_SCHEMA)
    )


def _add_shingles(sets_df: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """Add each set's `shingles` and `room`, the amount of block capacity it uses."""
    block_weight = F.greatest(F.col("size") / SHINGLES_PER_SET, F.lit(1.0)).alias(
        "room"
    )
    metadata_df = sets_df.select(
        "set_no", "labels", "depth", "copies", block_weight, "first.*"
    ).drop("doc_id")
    shingles = map_arrow_batches(
        _hash_words(), partial(_shingle_batches, words), pa.list_(pa.int64())
    )
    with_text_df = metadata_df.join(
        deduplicate_documents(documents), DOCUMENT_KEY_COLUMNS
    )
    return with_text_df.withColumn("shingles", shingles).drop(
        *DOCUMENT_KEY_COLUMNS, "doc_id", "text"
    )


def _verify_tiles(members: DataFrame, seats: DataFrame, forest: Forest) -> DataFrame:
    """Return `LINKS_SCHEMA` rows: each set's link count and lowest reachable set within each tile."""
    set_blocks_df = seats.groupBy("set_no").agg(
        F.collect_list(F.struct(*BLOCK_KEY)).alias("seats")
    )
    # A set that belongs to no clique is treated as a singleton clique.
    clique = F.coalesce("clique", "set_no").alias("clique")
    member = F.struct("set_no", "labels", "depth", "copies", "shingles", clique).alias(
        "set"
    )
    block_members_df = members.join(set_blocks_df, "set_no").select(
        F.inline("seats"), member
    )
    blocks_df = block_members_df.groupBy(BLOCK_KEY).agg(
        F.collect_list("set").alias("sets")
    )

    ordered_block_ids = F.least("block", "rival"), F.greatest("block", "rival")
    tile_blocks_df = blocks_df.join(get_block_pairs(seats), BLOCK_KEY)
    tile_blocks_df = tile_blocks_df.select("tree", *ordered_block_ids, "sets").toDF(
        *TILE_KEY, "sets"
    )
    tiles_df = tile_blocks_df.repartition(
        get_shuffle_partitions(seats.sparkSession), *TILE_KEY
    ).sortWithinPartitions(TILE_KEY)
    return tiles_df.mapInArrow(
        partial(_verify_candidate_pairs, forest), from_arrow_schema(LINKS_SCHEMA)
    )


def _iter_shingle_sets(word_hashes: pa.ListArray, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    flat_hashes = word_hashes.values.to_numpy().view(np.uint64)
    offsets = word_hashes.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        width = min(words, end - start)
        hashes = np.zeros(end - start - width + 1 if width else 0, np.uint64)
        for offset in range(start, start + width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + flat_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        yield hashes[run_start_mask(hashes)]


def _sketch_batches(
    forest: Forest, words: int, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    depth_by_size = {}

    def build_sketch(shingles: np.ndarray) -> tuple:
        if (size := len(shingles)) not in depth_by_size:
            depth_by_size[size] = forest.safe_depth(size)
        return (
            xxh3_128_digest(shingles),
            size,
            depth_by_size[size],
            forest.labels(shingles),
        )

    for batch in batches:
        shingle_sets = _iter_shingle_sets(batch, words)
        yield pa.array(
            [
                build_sketch(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            SKETCH_TYPE,
        )


def _shingle_batches(words: int, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        shingle_sets = [
            shingles.view(np.int64) for shingles in _iter_shingle_sets(batch, words)
        ]
        yield pa.array(shingle_sets, pa.list_(pa.int64()))


def _filter_colliding_leaves(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_node_start = run_start_mask(
            batch["tree"].to_numpy(), label_prefix(batch["label"].to_numpy(), depth)
        )
        is_node_end = np.append(is_node_start[1:], True)
        neighbours = pa.array(np.roll(batch["set_no"].to_numpy(), -1), mask=is_node_end)
        # The first and last nodes of a batch may continue in adjacent batches.
        is_singleton = is_node_start & is_node_end
        is_singleton[[0, -1]] = False
        columns = [*batch.select(LEAF_SCHEMA.names[:-1]).columns, neighbours]
        yield pa.record_batch(columns, schema=LEAF_SCHEMA).filter(~is_singleton)


def _assign_shared_node_blocks(
    depth: int, block_sets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        trees = batch["tree"].to_numpy()
        set_ids = batch["set_no"].to_numpy()
        nodes = label_prefix(batch["label"].to_numpy(), depth)
        is_node_start = run_start_mask(trees, nodes)
        node_index = np.cumsum(is_node_start) - 1

        weights = np.maximum(batch["size"].to_numpy(), SHINGLES_PER_SET).astype(
            np.int64
        )
        batch_offsets = np.cumsum(weights) - weights
        node_offsets = batch_offsets - batch_offsets[is_node_start][node_index]
        is_block_start = run_start_mask(
            node_index, node_offsets // (block_sets * SHINGLES_PER_SET)
        )
        block_ids = set_ids[is_block_start][np.cumsum(is_block_start) - 1]

        # The first and last nodes of a batch may continue in adjacent batches.
        is_whole = np.bincount(node_index, is_block_start) == 1
        is_whole[[0, -1]] = False
        is_shared = ~is_whole | (np.bincount(node_index) > 1)
        assignments = pa.record_batch(
            [trees, nodes, block_ids, is_whole[node_index], set_ids],
            schema=BLOCK_ASSIGNMENT_SCHEMA,
        )
        yield assignments.filter(is_shared[node_index])


def _to_leaves(sets: pa.RecordBatch) -> Leaves:
    labels = sets["labels"].flatten().to_numpy().reshape(len(sets), -1)
    return Leaves(labels, sets["depth"].to_numpy())


def _prune_redundant_assignments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop block assignments for sets whose candidate pairs all collide first in other trees."""
    for assignments in rebatch_by_key(batches, BLOCK_KEY, BLOCK_SETS):
        leaves = _to_leaves(assignments)
        trees = assignments["tree"].to_numpy()
        is_needed = ~assignments["whole"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            run_start_mask(trees, assignments["block"].to_numpy())
        ).tolist()
        for block in map(slice, starts, [*starts[1:], len(assignments)]):
            if not is_needed[block.start]:
                block_leaves = Leaves(leaves.labels[block], leaves.depths[block])
                candidates = block_leaves.first_met(block_leaves, trees[block.start])
                np.fill_diagonal(candidates, False)
                is_needed[block] = candidates.any(1)
        yield assignments.select(BLOCK_ASSIGNMENT_SCHEMA.names).filter(is_needed)


def _verify_candidate_pairs(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_key(batches, TILE_KEY):
        blocks = [
            pa.RecordBatch.from_struct_array(sets.values) for sets in tile["sets"]
        ]
        left, right = blocks[0], blocks[-1]
        candidates = _to_leaves(left).first_met(
            _to_leaves(right), tile["tree"][0].as_py()
        )
        candidates &= np.not_equal.outer(
            left["clique"].to_numpy(), right["clique"].to_numpy()
        )
        if left is right:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            continue

        intersections = _intersection_sizes(left["shingles"], right["shingles"])
        sizes = [side["shingles"].value_lengths().to_numpy() for side in (left, right)]
        left_idx, right_idx = np.nonzero(
            candidates
            & forest.are_similar(intersections, np.add.outer(*sizes) - intersections)
        )
        set_ids, copies = (
            np.concatenate([block[name].to_numpy() for block in blocks])
            for name in ("set_no", "copies")
        )
        right_idx += len(set_ids) - len(right)
        src = np.concatenate([left_idx, right_idx])
        dst = np.concatenate([right_idx, left_idx])
        link_counts = np.bincount(src, copies[dst], len(set_ids)).astype(np.int64)
        roots = set_ids.copy()
        while (roots[left_idx] != roots[right_idx]).any():
            np.minimum.at(roots, src, roots[dst])
        yield pa.record_batch(
            [set_ids, roots, link_counts], schema=LINKS_SCHEMA
        ).filter(link_counts > 0)


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    sets = left if left.equals(right) else pa.concat_arrays([left, right])
    _, columns, shingle_counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
    is_common = shingle_counts > 1
    is_common_entry = is_common[columns]
    rows = rows[is_common_entry]
    columns = (np.cumsum(is_common) - 1)[columns[is_common_entry]]

    intersections = np.zeros((len(left), len(right)), np.int64)
    num_columns = is_common.sum()
    chunk_width = MATRIX_CELLS // len(sets) + 1
    for start in range(0, num_columns, chunk_width):
        in_chunk = (start <= columns) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    return intersections
