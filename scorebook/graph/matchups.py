"""Build the matchup graph. Vertices are player ids, including ids missing from `players`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.scoring import has_both_players
from scorebook.operators.components import symmetrize_edges
from scorebook.operators.scratch import materialize


def vertices(deliveries: DataFrame) -> DataFrame:
    """Return each batter or bowler id, typed as 'bowler' if they ever bowled, else 'batsman'."""
    endpoints_df = deliveries.select(
        F.posexplode(F.array("batter_id", "bowler_id")).alias("bowled", "id")
    )
    node_type = F.when(F.max("bowled") == 1, "bowler").otherwise("batsman")
    return endpoints_df.dropna().groupBy("id").agg(node_type.alias("node_type"))


def edges(deliveries: DataFrame) -> DataFrame:
    """Return directed edges from batter (`src`) to bowler (`dst`), weighted by delivery count."""
    pairs_df = deliveries.where(has_both_players()).selectExpr(
        "batter_id AS src", "bowler_id AS dst"
    )
    return pairs_df.groupBy("src", "dst").agg(F.count("*").alias("weight"))


class MatchupGraph:
    """Undirected matchup graph, built in a single pass over the deliveries.

    Two distinct players share an edge if either bowled to the other. The edge weight counts
    deliveries in both directions.
    """

    def __init__(self, deliveries: DataFrame):
        # A delivery with only one player id becomes a self-loop, keeping that player as a vertex.
        endpoints_df = deliveries.select(
            F.least("batter_id", "bowler_id").alias("src"),
            F.greatest("batter_id", "bowler_id").alias("dst"),
        )
        edges_df = (
            endpoints_df.dropna()
            .groupBy("src", "dst")
            .agg(F.count("*").alias("weight"))
        )
        self.links_and_loops = materialize(edges_df)

    @property
    def links(self) -> DataFrame:
        """One `src, dst, weight` row per edge, excluding self-loops, with the lower id as `src`."""
        return self.links_and_loops.where(F.col("src") != F.col("dst"))

    @property
    def arcs(self) -> DataFrame:
        """Every edge of `links` in both directions."""
        return symmetrize_edges(self.links)

    @property
    def vertices(self) -> DataFrame:
        """Every `id` with its neighbour count (`degree`) and weighted degree (`link_weight`)."""
        is_not_self_loop = F.col("src") != F.col("dst")
        edges_by_vertex = symmetrize_edges(self.links_and_loops).groupBy(
            F.col("src").alias("id")
        )
        return edges_by_vertex.agg(
            F.count_if(is_not_self_loop).alias("degree"),
            F.sum(F.when(is_not_self_loop, F.col("weight")).otherwise(0)).alias(
                "link_weight"
            ),
        )
