"""Community detection: infer leagues and circuits from the graph structure alone.

Communities are chosen to increase modularity, following the Louvain method (Blondel, Guillaume,
Lambiotte and Lefebvre, 2008): vertices move to better communities, communities become the vertices
of a coarsened graph, and the process repeats.

An id shared by many players with the same name is a hub with edges into every league. Ranking moves
by raw gain would let it attract a few players from each league while communities are still small,
merging those leagues. So among the moves that increase modularity, a vertex prefers the most
significant: its gain is divided by the square root of the community's volume (Noack and Rotta,
"Multi-level algorithms for modularity clustering", 2009). Every step uses all edges.
"""

from contextlib import AbstractContextManager
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_blank, sum_columns
from scorebook.graph.matchups import MatchupGraph
from scorebook.operators.components import symmetrize_edges, relabel_endpoints
from scorebook.operators.neighbourhoods import PartitionedArcs, placed_arcs
from scorebook.operators.ordering import top_n_per_group
from scorebook.operators.scratch import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)
from scorebook.operators.skew import HotKeys, salted_join, spread_join
from scorebook.reports.fixtures import key_by_match_id

# Minimum modularity gain per iteration. Any remaining gain is left to the next level.
TOLERANCE = 1e-3


def communities(graph: MatchupGraph) -> DataFrame:
    """Return `id`, `link_weight`, `community` and `community_size` for each non-isolated vertex.

    A community is identified by its lowest member id. The result is deterministic: nothing depends
    on randomness or summation order.
    """
    vertices_df = graph.vertices.where(F.col("link_weight") > 0).select(
        "id", "link_weight"
    )
    vertices_df, metrics = materialize_with_metrics(
        vertices_df, total=F.sum("link_weight")
    )
    total = metrics["total"] or 1

    with _build_candidate_arcs(vertices_df, graph.links) as candidate_arcs:
        labelled_df = materialize(
            _assign_communities(
                vertices_df, graph.links, candidate_arcs, total, level=1
            )
        )
        members_df, _ = _run_local_moves(labelled_df, candidate_arcs, total, level=0)
    communities_df = members_df.groupBy("label").agg(
        F.min("id").alias("community"), F.count("*").alias("community_size")
    )
    return salted_join(members_df, communities_df, "label", spread_by="id").drop(
        "label"
    )


def _build_candidate_arcs(
    vertices_df: DataFrame, edges_df: DataFrame
) -> AbstractContextManager[PartitionedArcs]:
    """Build the arcs that propagate candidate communities, with the `link_weight` of each `dst`."""
    # A zero-weight self-loop makes each vertex's current community one of its candidates.
    arcs_df = symmetrize_edges(edges_df.select("src", "dst", "weight"))
    arcs_df = arcs_df.union(vertices_df.selectExpr("id", "id", "0L"))
    return placed_arcs(arcs_df, vertices_df.selectExpr("id AS dst", "link_weight"))


def _assign_communities(
    vertices_df: DataFrame,
    edges_df: DataFrame,
    offers: PartitionedArcs,
    total: int,
    level: int,
) -> DataFrame:
    """Add a community `label` to each vertex, coarsening recursively while modularity improves."""
    members_df, improved = _run_local_moves(
        vertices_df.withColumn("label", F.col("id")), offers, total, level
    )
    if not improved:
        return members_df
    communities_df = members_df.groupBy(F.col("label").alias("id"))
    communities_df = communities_df.agg(
        *sum_columns("link_weight"), F.count("*").alias("size")
    )
    communities_df, hot_keys = HotKeys.written_with(communities_df, "id", "size")
    coarse_edges_df = (
        relabel_endpoints(edges_df, members_df)
        .where("src != dst")
        .groupBy("src", "dst")
    )
    coarse_edges_df = materialize(coarse_edges_df.agg(*sum_columns("weight")))

    with _build_candidate_arcs(communities_df, coarse_edges_df) as coarse_arcs:
        merged_df = _assign_communities(
            communities_df.drop("size"), coarse_edges_df, coarse_arcs, total, level + 1
        )
    merged_df = merged_df.selectExpr("id AS label", "label AS merged")
    members_df = salted_join(
        members_df, merged_df, "label", spread_by="id", sized_by=hot_keys
    )
    return members_df.selectExpr("id", "link_weight", "merged AS label")


def _run_local_moves(
    members_df: DataFrame, offers: PartitionedArcs, total: int, level: int
) -> tuple[DataFrame, bool]:
    """Move vertices until convergence; return the best assignment and whether modularity improved.

    Modularity is at most 1 and must increase for the loop to continue, so no iteration limit is
    needed.
    """
    current, best = F.col("home"), F.col("best")
    # Sum as decimals so that the result does not depend on summation order.
    modularity = F.sum((F.col("merit_at_home") / total).cast("decimal(28, 24)"))

    best_modularity = -1
    best_members_df = members_df
    improved = False
    for iteration in count():
        # Moving all vertices at once would make neighbours oscillate. Moves to a larger community
        # are always applied, but moves to a smaller one only for a hash-based sample of vertices.
        is_sampled = (
            F.pmod(F.xxhash64("id", F.lit(f"{level}.{iteration}")), F.lit(4)) == 0
        )
        chosen = F.when(
            (best > current) | (is_sampled & (iteration > 0)), best
        ).otherwise(current)
        moved_df, pre_move_metrics = checkpoint_with_metrics(
            _find_best_communities(members_df, offers, total).withColumn(
                "label", chosen.label
            ),
            modularity=modularity,
            restless=F.count_if(best != current),
        )
        gain = (pre_move_metrics["modularity"] or 0) - best_modularity
        if gain > 0:
            best_modularity = best_modularity + gain
            best_members_df = members_df
            improved = iteration > 0
        if gain < TOLERANCE or not pre_move_metrics["restless"]:
            return materialize(best_members_df), improved
        members_df = moved_df.select("id", "link_weight", "label")


def _find_best_communities(
    members_df: DataFrame, arcs: PartitionedArcs, total: int
) -> DataFrame:
    """Return each vertex's current community (`home`), its `merit_at_home` and its `best` one.

    `best` assumes that no other vertex moves. A community is represented as a struct of its
    `volume` (the summed link weight of its members) and its `label`.
    """
    volumes_df = members_df.groupBy("label").agg(F.expr("sum(link_weight) AS volume"))
    members_df = spread_join(
        members_df.select("id", "label"), volumes_df, "label", spread_by="id"
    )
    messages_df = members_df.selectExpr("id AS src", "label", "volume")
    return arcs.gather(messages_df, partial(_score_candidate_communities, total))


def _score_candidate_communities(
    total: int, offers: DataFrame, vertex: list[str]
) -> DataFrame:
    candidates_df = offers.groupBy(*vertex, "link_weight", "label", "volume").agg(
        F.expr("sum(weight) AS weight"), F.expr("bool_or(src = dst) AS is_home")
    )
    # Modularity gain: the vertex's edge weight into a community minus the null model's expectation.
    other_volume_sql = "(volume - if(is_home, link_weight, 0))"
    gain_sql = f"(weight - link_weight * ({other_volume_sql} / {total}))"
    scored_df = candidates_df.selectExpr(
        *vertex,
        "link_weight",
        "is_home",
        "struct(volume, label) AS option",
        f"{gain_sql} AS merit",
        f"{gain_sql} / sqrt({other_volume_sql} + link_weight) AS significance",
    )
    scored_df = scored_df.groupBy(*vertex, "link_weight").agg(
        F.expr("max(option) FILTER (WHERE is_home) AS home"),
        F.expr("max(merit) FILTER (WHERE is_home) AS merit_at_home"),
        F.expr("max(struct(significance, merit, option)) AS most_significant"),
        F.expr("max(struct(merit, is_home, option)).option AS most_gainful"),
    )
    improves_modularity = F.col("most_significant.merit") > F.col("merit_at_home")
    best = F.when(improves_modularity, F.col("most_significant.option")).otherwise(
        F.col("most_gainful")
    )
    scored_df = scored_df.withColumnRenamed("dst", "id")
    return scored_df.select(
        "id", "link_weight", "home", "merit_at_home", best.alias("best")
    )


def get_primary_events(deliveries_df: DataFrame, match_info_df: DataFrame) -> DataFrame:
    """Return the event with the most deliveries per non-isolated player, to help name communities."""
    matchups_df = deliveries_df.where(F.col("batter_id") != F.col("bowler_id"))
    endpoints_df = matchups_df.select(
        "match_id", F.explode(F.array("batter_id", "bowler_id")).alias("id")
    )
    match_counts_df = endpoints_df.groupBy("id", "match_id").count()
    match_counts_df = match_counts_df.join(
        key_by_match_id(match_info_df), "match_id", "left"
    )
    event_counts_df = match_counts_df.groupBy(
        "id", or_blank(F.col("event_name")).alias("home_event")
    )
    event_counts_df = event_counts_df.agg(F.sum("count").alias("balls"))
    return top_n_per_group(
        event_counts_df, ["id"], [F.desc("balls"), "home_event"]
    ).drop("balls")
