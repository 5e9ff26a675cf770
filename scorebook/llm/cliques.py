"""Link large groups of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
a centroid are pairwise linked. Such a clique needs one exact comparison per member, and its links
are counted rather than enumerated. Centroids are computed from oversized LSH forest nodes (the
`crowd` column), which have more sets than fit in a block. A poor centroid only affects performance:
a set outside any clique is still compared with every set in its node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import top_n_per_group
from scorebook.operators.scratch import (
    materialize_and_clean_shuffles,
    materialize_with_count,
)
from scorebook.operators.skew import lookup_join, spread_join

# Number of sets sampled per oversized node for the majority vote on each centroid shingle.
CENTROID_SAMPLE_SIZE = 31

NODE_KEY = ["tree", "node"]


def assign_blocks_by_clique(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes into new blocks by clique.

    `assignments` has `tree, node, block, set_no`. `shingle_sets` has each set's `shingles` and
    `room`, the block capacity it uses.

    Returns the updated assignments and the `set_no, clique` memberships. The assignments gain a
    `clique` column: the clique shared by all sets in the block, or null.
    """
    null_clique = F.lit(None).cast("bigint").alias("clique")
    assignments = assignments.select(
        *NODE_KEY, "block", "set_no", null_clique, F.xxhash64(*NODE_KEY).alias("crowd")
    )
    node_sizes = assignments.groupBy("crowd").count()
    oversized_nodes, num_oversized = materialize_with_count(
        node_sizes.where(F.col("count") > block_size)
    )
    if not num_oversized:
        return assignments.drop("crowd"), assignments.select("set_no", "clique").limit(
            0
        )

    with_sizes = lookup_join(
        assignments, oversized_nodes, "crowd", num_oversized, spread_by="set_no"
    )
    oversized_df = with_sizes.dropna(subset="count").drop("block", "clique")
    centroids = materialize_and_clean_shuffles(
        _compute_centroids(oversized_df, shingle_sets)
    )
    cliques = materialize_and_clean_shuffles(
        _find_sets_near_centroids(oversized_df, centroids, shingle_sets, threshold)
    )
    set_metadata = shingle_sets.select("set_no", "room").join(cliques, "set_no", "left")
    reassigned = materialize_and_clean_shuffles(
        _reassign_blocks(oversized_df.join(set_metadata, "set_no"), block_size)
    )
    return (
        with_sizes.where(F.isnull("count"))
        .select(reassigned.columns)
        .union(reassigned),
        cliques,
    )


def get_block_pairs(assignments: DataFrame) -> DataFrame:
    """Return `tree, block, rival` for each pair of blocks that must be compared.

    A block is paired with every block in its node, including itself, except those in its clique.
    """
    blocks = assignments.select(
        *NODE_KEY, "block", F.struct("clique").alias("party")
    ).distinct()
    other_blocks = blocks.withColumnsRenamed({"block": "rival", "party": "rival_party"})
    candidates = blocks.join(other_blocks.drop("rival").distinct(), NODE_KEY)
    is_same_clique = (F.col("party.clique") == F.col("rival_party.clique")).eqNullSafe(
        True
    )
    pairs = candidates.where(~is_same_clique).join(
        other_blocks, [*NODE_KEY, "rival_party"]
    )
    return pairs.select("tree", "block", "rival")


def build_clique_links(cliques: DataFrame) -> DataFrame:
    """Convert `set_no, clique, copies` rows to `set_no, root, links`.

    `root` is the clique's lowest `set_no`, and `links` is the total `copies` of its other sets.
    """
    totals = cliques.groupBy("clique").agg(
        F.min("set_no").alias("root"), F.sum("copies").alias("total")
    )
    with_totals = spread_join(cliques, totals, "clique", spread_by="set_no")
    return with_totals.select(
        "set_no", "root", (F.col("total") - F.col("copies")).alias("links")
    )


def _compute_centroids(oversized_df: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return `crowd, centre, clique`: the shingles in most of a node's sampled sets, and their hash.

    The majority vote cancels out individual edits, so nodes in different trees that hold the same
    near-duplicates get the same centroid.
    """
    sampled_sets = top_n_per_group(
        oversized_df, ["crowd"], [F.xxhash64("set_no")], CENTROID_SAMPLE_SIZE
    )
    sampled_shingles = sampled_sets.join(shingle_sets, "set_no").withColumn(
        "shingle", F.explode("shingles")
    )
    shingle_counts = sampled_shingles.groupBy("crowd", "count", "shingle").agg(
        F.count("*").alias("votes")
    )
    majority_shingles = shingle_counts.where(
        2 * F.col("votes") > F.least("count", F.lit(CENTROID_SAMPLE_SIZE))
    )
    centroids = majority_shingles.groupBy("crowd").agg(
        F.sort_array(F.collect_list("shingle")).alias("centre")
    )
    return centroids.withColumn("clique", F.xxhash64("centre"))


def _find_sets_near_centroids(
    oversized_df: DataFrame,
    centroids: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return `set_no, clique` for sets close enough to the most common centroid of their nodes."""
    candidate_cliques = spread_join(
        oversized_df, centroids.drop("centre"), "crowd", spread_by="set_no"
    )
    top_cliques = candidate_cliques.groupBy("set_no").agg(
        F.mode("clique", deterministic=True).alias("clique")
    )
    candidate_sets = top_cliques.join(
        shingle_sets.select("set_no", "shingles"), "set_no"
    )
    distinct_centroids = centroids.drop("crowd").dropDuplicates(["clique"])
    with_centroids = spread_join(
        candidate_sets, distinct_centroids, "clique", spread_by="set_no"
    )

    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    union_size = F.size(F.array_union("shingles", "centre"))
    return with_centroids.where(
        2 * intersection_size >= (1 + threshold) * union_size
    ).select("set_no", "clique")


def _reassign_blocks(oversized_df: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each clique in a node, and the remaining sets, into as many blocks as needed."""
    with_groups = oversized_df.withColumn("party", F.xxhash64("crowd", "clique"))
    block_counts = with_groups.groupBy("party").agg(
        F.ceil(F.sum("room") / block_size).alias("blocks")
    )
    block = F.xxhash64("party", F.pmod(F.xxhash64("set_no"), "blocks")).alias("block")
    with_block_counts = spread_join(
        with_groups, block_counts, "party", spread_by="set_no"
    )
    return with_block_counts.select(*NODE_KEY, block, "set_no", "clique")
