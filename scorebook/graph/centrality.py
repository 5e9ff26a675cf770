"""PageRank, triangle counts and clustering coefficients for the matchup graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import or_zero
from scorebook.graph.matchups import MatchupGraph
from scorebook.operators.components import relabel_endpoints
from scorebook.operators.linear import solve_symmetric
from scorebook.operators.ordering import order_groups
from scorebook.operators.scratch import materialize, materialize_with_metrics
from scorebook.operators.skew import HotKeys, salted_join, get_shuffle_partitions


def pagerank(
    graph: MatchupGraph, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the weighted PageRank `score` of every vertex, normalized to a mean of 1.

    Isolated vertices distribute their score evenly over all vertices. On an undirected graph the
    scores per unit of edge weight solve a symmetric linear system, which converges in far fewer
    iterations than power iteration. `tolerance` is relative to the score of an average vertex.
    """
    weight = F.col("link_weight")
    vertices_df, metrics = materialize_with_metrics(
        graph.vertices,
        unlinked=F.avg((weight == 0).cast("int")),
        mean_weight=F.avg(weight),
    )
    # The teleport term that every vertex receives, and the entire score of an isolated vertex.
    base_score = (1 - damping) / (1 - damping * (metrics["unlinked"] or 0.0))
    equations_df = vertices_df.where(weight > 0)
    equations_df = equations_df.select(
        "id", weight.alias("diagonal"), F.lit(base_score).alias("target")
    )
    off_diagonal_df = graph.arcs.select(
        "src", "dst", (-damping * F.col("weight")).alias("coupling")
    )
    _, hot_keys = HotKeys.written_with(
        vertices_df.select("id", "degree"), "id", "degree"
    )
    tolerance /= metrics["mean_weight"] or 1.0
    solution_df = solve_symmetric(
        equations_df, off_diagonal_df, tolerance, damping, hot_keys
    )
    score = F.coalesce(F.col("x") * weight, F.lit(base_score))
    return vertices_df.join(solution_df, "id", "left").select(
        "id", weight, score.alias("score")
    )


def triangles(graph: MatchupGraph) -> DataFrame:
    """Compute each vertex's `degree`, `triangles` count and local `clustering` coefficient.

    Every edge is oriented towards its higher-degree endpoint. This bounds the out-degree by the
    square root of twice the edge count, and leaves the highest-degree vertex with no out-edges.
    Each triangle is found once, as a common out-neighbour of an edge's two endpoints.
    """
    ranked_df = materialize(
        order_groups(graph.vertices, [], ["degree", "id"]).numbered("label").rows
    )
    oriented_df = relabel_endpoints(graph.links, ranked_df)
    oriented_df = oriented_df.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    adjacency_df = materialize(
        oriented_df.groupBy("src").agg(F.collect_list("dst").alias("ahead"))
    )

    repartitioned_df = adjacency_df.repartition(
        get_shuffle_partitions(adjacency_df.sparkSession), "src"
    )
    edges_df = repartitioned_df.withColumn("dst", F.explode("ahead"))
    edges_df = salted_join(
        edges_df, adjacency_df.toDF("dst", "further"), "dst", spread_by="src"
    )
    triangles_df = edges_df.withColumn(
        "top", F.explode(F.array_intersect("ahead", "further"))
    )
    triangle_vertices_df = triangles_df.select(
        F.explode(F.array("src", "dst", "top")).alias("label")
    )
    counts_df = triangle_vertices_df.groupBy("label").agg(
        F.count("*").alias("triangles")
    )

    neighbour_pairs = F.col("degree") * (F.col("degree") - 1.0) / 2
    clustering = or_zero(F.try_divide("triangles", neighbour_pairs)).alias("clustering")
    vertices_df = ranked_df.join(counts_df, "label", "left")
    return vertices_df.select("id", "degree", or_zero("triangles"), clustering)
