"""FastRP node embeddings: players who face the same opponents get similar vectors.

Every player starts with a random vector, which is then repeatedly replaced by the weighted mean of
their opponents' vectors. The sum over these iterations is a random projection of the player's short
random-walk distributions (Chen, Sultan, Tian, Chen and Skiena, "Fast and Accurate Network
Embeddings via Very Sparse Random Projection", CIKM 2019). Unlike Word2Vec, it needs no model that
must fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.graph.matchups import MatchupGraph
from scorebook.operators.neighbourhoods import placed_arcs
from scorebook.operators.scratch import materialize


def embeddings(
    graph: MatchupGraph, dimensions: int = 32, num_iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return `id, degree, embedding` for every vertex. Vectors are unit-length and deterministic.

    An isolated vertex keeps its initial random vector, which is not similar to any other.
    """
    indices = range(dimensions)
    random_vector = F.array(
        *(F.xxhash64("id", F.lit(seed), F.lit(i)) / 2.0**63 for i in indices)
    )
    vertices_df = materialize(
        graph.vertices.select("id", "degree", random_vector.alias("vector"))
    )

    def aggregate_messages(received_df: DataFrame, vertex_keys: list[str]) -> DataFrame:
        vector = _weighted_vector_sum(F.sqrt("weight") * F.col("say"), indices).alias(
            "vector"
        )
        return received_df.groupBy(vertex_keys).agg(
            F.count("*").alias("degree"), vector
        )

    iteration_df = vertices_df.where(F.col("degree") > 0)
    iteration_dfs = []
    with placed_arcs(graph.arcs) as arcs:
        for _ in range(num_iterations):
            # Down-weight high-degree vertices, which carry little information about each neighbour.
            message_weight = 1 / (F.sqrt("degree") * _l2_norm("vector"))
            messages_df = iteration_df.select(
                F.col("id").alias("src"), message_weight.alias("say"), "vector"
            )
            iteration_df = materialize(
                arcs.gather(messages_df, aggregate_messages).withColumnRenamed(
                    "dst", "id"
                )
            )
            iteration_dfs.append(iteration_df)

    terms_df = vertices_df.where(F.col("degree") == 0)
    for iteration_df in iteration_dfs:
        terms_df = terms_df.union(iteration_df)
    terms_df = terms_df.withColumn("scale", 1 / _l2_norm("vector"))
    totals_df = terms_df.groupBy("id", "degree").agg(
        _weighted_vector_sum(F.col("scale"), indices).alias("vector")
    )
    unit_vector = F.transform("vector", lambda x: F.round(x / F.col("length"), 9))
    totals_df = totals_df.withColumn("length", _l2_norm("vector"))
    return totals_df.select("id", "degree", unit_vector.alias("embedding"))


def _weighted_vector_sum(weight: Column, indices: range) -> Column:
    return F.array(*(F.sum(weight * F.col("vector")[i]) for i in indices))


def _l2_norm(vector_col: str) -> Column:
    return F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x * x))
