"""Locality-aware partitioning and caching of graph arcs for iterative message passing.

With hash-partitioned vertices, nearly every arc crosses partitions, so each iteration shuffles one
row per arc. Here a vertex's incoming arcs are stored in the partition of its region, a densely
connected cluster of vertices. A vertex's value is then sent once to each of the few partitions
holding its outgoing arcs. Regions only affect arc placement: in a graph with no community
structure, an iteration still shuffles at most one row per arc.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ordering import top_n_per_group
from scorebook.operators.scratch import materialize
from scorebook.operators.skew import (
    SALT_COUNT_COL,
    SMALL_PARTITION_ROWS,
    HotKeys,
    salted_join,
    get_shuffle_partitions,
    get_task_row_limit,
)

PARTITION_COL = "_partition"
SHARES_COL = "_shares"

# Vertices above this multiple of the mean degree span many regions, so label propagation skips them.
HUB_DEGREE = 8
MAX_SAMPLED_NEIGHBOURS = 8
PROPAGATION_STEPS = 2
VOTING_STEPS = 2


@dataclass(frozen=True)
class PartitionedArcs:
    """Cached arcs with a routing table of the partitions that hold each vertex's outgoing arcs."""

    _arcs: DataFrame
    _routes: DataFrame
    _width: int
    _has_divided_vertices: bool

    def join(self, values: DataFrame) -> DataFrame:
        """Join `values` to the arcs on `src`. Only the values are shuffled."""
        routed = values.join(self._routes, "src").withColumn(
            PARTITION_COL, F.explode(PARTITION_COL)
        )
        routed = routed.repartitionById(self._width, PARTITION_COL).hint("shuffle_hash")
        return self._arcs.join(routed, [PARTITION_COL, "src"])

    def gather(
        self, values: DataFrame, aggregate: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Join `values` to the arcs and aggregate by `dst`, within partitions where possible.

        `aggregate` receives the joined arcs and the columns its grouping keys must include.
        """
        joined = self.join(values)
        local_agg = aggregate(
            joined.where(F.col(SHARES_COL) == 1), [PARTITION_COL, "dst"]
        ).drop(PARTITION_COL)
        if not self._has_divided_vertices:
            return local_agg
        return local_agg.unionByName(
            aggregate(joined.where(F.col(SHARES_COL) > 1), ["dst"])
        )


@contextmanager
def placed_arcs(
    arcs: DataFrame, details: DataFrame | None = None
) -> Iterator[PartitionedArcs]:
    """Partition and cache `src, dst` arcs for the duration of the context.

    `arcs` must list each edge in both directions. A vertex's incoming arcs are co-located in one
    partition unless there are too many for one task. `details` optionally supplies extra columns
    for the arcs and must have one row for every `dst`.
    """
    spark, arc_count = arcs.sparkSession, arcs.count()
    target_partitions = max(
        arc_count // SMALL_PARTITION_ROWS, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    hot_keys = None
    if arc_count > get_task_row_limit(spark):
        degrees = arcs.groupBy("dst").agg(F.count("*").alias("degree"))
        degrees, hot_keys = HotKeys.written_with(degrees, "dst", "degree")
        assignments = _assign_home_partitions(
            arcs, degrees, mean_degree=arc_count / degrees.count()
        )
        assignments = (
            assignments if details is None else assignments.join(details, "dst")
        )
        arcs = salted_join(arcs, assignments, "dst", spread_by="src", sized_by=hot_keys)
    else:
        arcs = arcs if details is None else arcs.join(details, "dst")
        arcs = arcs.withColumns({"_home": F.col("dst"), SHARES_COL: F.lit(1)})

    partition_hash = F.xxhash64("_home", F.pmod(F.xxhash64("src"), F.col(SHARES_COL)))
    partitioned = arcs.withColumn(
        PARTITION_COL, F.pmod(partition_hash, F.lit(num_partitions)).cast("int")
    ).drop("_home")
    partitioned = partitioned.repartitionById(num_partitions, PARTITION_COL).persist()
    try:
        routes = partitioned.groupBy("src").agg(
            F.collect_set(PARTITION_COL).alias(PARTITION_COL)
        )
        yield PartitionedArcs(
            partitioned, materialize(routes), num_partitions, bool(hot_keys)
        )
    finally:
        partitioned.unpersist()


def _assign_home_partitions(
    arcs: DataFrame, degrees: DataFrame, mean_degree: float
) -> DataFrame:
    """Return each `dst` with its partition key (`_home`) and its arcs' split count (`SHARES_COL`).

    Vertices in a region share a partition key, except that oversized regions are salted.
    """
    row_limit = get_task_row_limit(arcs.sparkSession)
    vertices = degrees.withColumn("id", F.hash("dst"))
    non_hubs = vertices.where(
        F.col("degree") <= min(HUB_DEGREE * mean_degree, row_limit)
    )
    regions = _assign_regions(arcs, non_hubs.select("id").distinct())
    vertices = vertices.join(regions, "id", "left").withColumn(
        "region", F.coalesce("region", "id")
    )
    vertices = materialize(vertices.drop("id"))

    region_sizes = vertices.groupBy("region").agg(F.sum("degree").alias("arcs"))
    _, hot_regions = HotKeys.written_with(region_sizes, "region", "arcs")
    salt = F.pmod(F.xxhash64("dst"), F.col(SALT_COUNT_COL))
    return hot_regions.mark(vertices, ["region"], spread_by="dst").select(
        "dst",
        F.hash("region", salt).alias("_home"),
        F.ceil(F.col("degree") / row_limit).alias(SHARES_COL),
    )


def _assign_regions(arcs: DataFrame, non_hubs: DataFrame) -> DataFrame:
    """Compute `id, region` by label propagation, where `id` is the hash of the vertex.

    Each vertex receives labels from itself and a sample of its neighbours, those with the lowest
    ids. Early iterations take the minimum label, which spreads labels quickly. Later ones take the
    most frequent label, which smooths region boundaries.
    """
    hashed_arcs = arcs.select(
        F.hash("src").alias("id"), F.hash("dst").alias("listener")
    )
    sampled_arcs = top_n_per_group(
        hashed_arcs, ["listener"], ["id"], MAX_SAMPLED_NEIGHBOURS
    ).join(non_hubs, "id")
    sampled_arcs = sampled_arcs.join(non_hubs.toDF("listener"), "listener")
    sampled_arcs = sampled_arcs.unionByName(
        non_hubs.withColumn("listener", F.col("id"))
    )
    adjacency = materialize(
        sampled_arcs.groupBy("id").agg(F.collect_set("listener").alias("listeners"))
    )

    def propagate_labels(labelled: DataFrame) -> DataFrame:
        return labelled.select(F.explode("listeners").alias("id"), "region")

    min_label = F.min("region").alias("region")
    mode_label = F.mode("region", deterministic=True).alias("region")
    labels = (
        propagate_labels(adjacency.withColumn("region", F.col("id")))
        .groupBy("id")
        .agg(min_label)
    )
    for label_agg in [min_label] * PROPAGATION_STEPS + [mode_label] * VOTING_STEPS:
        labels = (
            propagate_labels(adjacency.join(labels, "id")).groupBy("id").agg(label_agg)
        )
    return labels
