"""Group shingle sets that differ only in shingles found in no other set.

Pages generated from one template are distinct but all similar, so comparing them pairwise takes
quadratic time. A shingle unique to one set affects only that set's size. Sets with the same size
and the same shared shingles (*twins*) therefore have the same similarity to any third set, and one
representative can replace the whole group. A template then needs only one representative per
combination of size and shared shingles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_zero
from scorebook.llm.forest import Forest
from scorebook.operators.scratch import materialize_and_clean_shuffles
from scorebook.operators.skew import spread_join


def find_twins(shingle_sets: DataFrame, forest: Forest) -> DataFrame:
    """Group `set_no, copies, shingles` rows, returning `set_no, stand_in, family, twin_links`.

    `stand_in` is the group's representative and `family` is its total `copies`. `twin_links` counts
    the copies of the set's twins if they meet the similarity threshold, and is 0 otherwise. Sets
    with too many unique shingles to match any other set are dropped.
    """
    exploded = shingle_sets.select("set_no", F.explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("shingle").agg(
        F.min("set_no").alias("set_no"), F.count("*")
    )
    unique_shingles = shingle_counts.toDF("shingle", "set_no", "holders").where(
        F.col("holders") == 1
    )
    unique_shingles = unique_shingles.groupBy("set_no").agg(
        F.count("*").alias("private"),
        F.bit_xor(F.xxhash64("shingle")).alias("of_private"),
    )
    # XOR is its own inverse, so the unique shingles can be removed from the set hash afterwards.
    zero = F.lit(0).cast("bigint")
    set_hash = F.aggregate(
        "shingles", zero, lambda acc, shingle: acc.bitwiseXOR(F.xxhash64(shingle))
    )
    hashed_sets = shingle_sets.withColumns(
        {"size": F.size("shingles"), "of_all": set_hash}
    )

    size = F.col("size")
    shared_count = F.col("size") - or_zero("private")
    signature = F.xxhash64(
        size, shared_count, F.col("of_all").bitwiseXOR(or_zero("of_private"))
    )
    candidates = hashed_sets.join(unique_shingles, "set_no", "left").where(
        forest.are_similar(shared_count, size)
    )
    twins_are_similar = forest.are_similar(shared_count, 2 * size - shared_count).alias(
        "is_mutual"
    )
    candidates = candidates.select(
        "set_no", "copies", signature.alias("profile"), twins_are_similar
    )
    candidates = materialize_and_clean_shuffles(candidates)

    groups = candidates.groupBy("profile").agg(
        F.min("set_no").alias("stand_in"), F.sum("copies").alias("family")
    )
    link_count = F.when(
        F.col("is_mutual"), F.col("family") - F.col("copies")
    ).otherwise(0)
    twins = spread_join(candidates, groups, "profile", spread_by="set_no")
    return twins.select("set_no", "stand_in", "family", link_count.alias("twin_links"))


def select_representatives(twins: DataFrame) -> DataFrame:
    """Return the `set_no` of each group's representative, with the group's total `copies`."""
    representatives = twins.where(F.col("set_no") == F.col("stand_in"))
    return representatives.select("set_no", F.col("family").alias("copies"))


def propagate_to_twins(twins: DataFrame, representative_links: DataFrame) -> DataFrame:
    """Return `set_no, links, label` for all linked sets, given those of the representatives."""
    linked = representative_links.where(F.col("links") > 0).withColumnRenamed(
        "set_no", "stand_in"
    )
    propagated = spread_join(
        twins, linked, "stand_in", "left", spread_by="set_no"
    ).select(
        "set_no",
        (F.col("twin_links") + or_zero("links")).alias("links"),
        F.coalesce("label", "stand_in").alias("label"),
    )
    return propagated.where(F.col("links") > 0)
