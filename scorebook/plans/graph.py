"""Jobs that analyze the batter-bowler matchup graph."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.graph import centrality, matchups, reach
from scorebook.graph.communities import communities, get_primary_events
from scorebook.graph.embeddings import embeddings
from scorebook.graph.matchups import MatchupGraph
from scorebook.ingest.lookup import find_player_id
from scorebook.plans.defaults import BOWLER
from scorebook.warehouse.store import open_tables


def matchup_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's vertices: players labeled as batsman or bowler."""
    return matchups.vertices(open_tables(spark, data_dir).deliveries)


def matchup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batter-to-bowler edges, weighted by delivery count."""
    return matchups.edges(open_tables(spark, data_dir).deliveries)


def matchup_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the matchup graph."""
    return reach.find_player_pools(
        MatchupGraph(open_tables(spark, data_dir).deliveries)
    )


def matchup_hops(spark: SparkSession, data_dir: str, bowler: str = BOWLER) -> DataFrame:
    """Compute each player's shortest-path distance from `bowler`, in hops."""
    tables = open_tables(spark, data_dir)
    return reach.compute_shortest_paths(
        MatchupGraph(tables.deliveries), find_player_id(tables.players, bowler)
    )


def matchup_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank."""
    return centrality.pagerank(MatchupGraph(open_tables(spark, data_dir).deliveries))


def matchup_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degree, triangle count and clustering coefficient."""
    return centrality.triangles(MatchupGraph(open_tables(spark, data_dir).deliveries))


def matchup_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities, such as leagues and circuits, and add each player's primary event."""
    tables = open_tables(spark, data_dir)
    communities_df = communities(MatchupGraph(tables.deliveries))
    enriched_df = communities_df.join(
        get_primary_events(tables.deliveries, tables.match_info), "id"
    )
    return enriched_df.select(
        "id", "link_weight", "home_event", "community", "community_size"
    )


def player_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute player embeddings, in which players with the same opponents have similar vectors."""
    return embeddings(MatchupGraph(open_tables(spark, data_dir).deliveries), dimensions)
