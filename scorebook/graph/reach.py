"""Reachability in the matchup graph: connected components and shortest paths."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.graph.matchups import MatchupGraph
from scorebook.operators.components import connected_components
from scorebook.operators.scratch import checkpoint_with_metrics, materialize
from scorebook.operators.skew import SaltedRows


def find_player_pools(graph: MatchupGraph) -> DataFrame:
    """Find the connected components. Player statistics are only comparable within a component."""
    return connected_components(graph.links_and_loops)


def compute_shortest_paths(graph: MatchupGraph, source_id: str | None) -> DataFrame:
    """Return each vertex's BFS distance from `source_id` (`hops`) and its predecessor (`via`).

    Ties between predecessors go to the lowest id. Both columns are null for unreachable vertices.
    """
    vertices_df = materialize(graph.vertices.select("id"))
    source_df = vertices_df.where(F.col("id") == F.lit(source_id))
    frontiers = [
        source_df.withColumns({"hops": F.lit(0), "via": F.lit(None).cast("string")})
    ]
    with SaltedRows(graph.arcs.drop("weight"), "src", spread_by="dst").pinned() as arcs:
        for hops in count(1):
            neighbours_df = arcs.join(frontiers[-1].selectExpr("id AS src")).groupBy(
                F.col("dst").alias("id")
            )
            neighbours_df = neighbours_df.agg(
                F.lit(hops).alias("hops"), F.min("src").alias("via")
            )
            # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
            visited_df = reduce(DataFrame.union, frontiers[-2:])
            unvisited_df = neighbours_df.join(visited_df, "id", "left_anti")
            frontier_df, metrics = checkpoint_with_metrics(
                unvisited_df, size=F.count("*")
            )
            if metrics["size"] == 0:
                break
            frontiers.append(frontier_df)
    return vertices_df.join(reduce(DataFrame.union, frontiers), "id", "left")
