"""Tests for the matchup graph algorithms."""

import random

import numpy as np
import pytest

from scorebook.graph.centrality import pagerank
from scorebook.graph.communities import communities
from scorebook.graph.embeddings import embeddings
from scorebook.graph.matchups import MatchupGraph
from scorebook.operators.skew import TASK_ROWS_SETTING
from scorebook.plans import graph
from scorebook.sources.tables import TableFolder
from tests.support.costs import last_shuffle_row_counts, stage_costs
from tests.support.graphs import (
    components_of,
    distances_from,
    make_league_balls,
    modularity,
    build_adjacency,
)
from tests.support.invented import ball_row
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    read_table,
    collect_dicts,
    run_duckdb,
    write_tables,
)

LEAGUES = "abc"


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a graph of three leagues sharing a hub, a chain, a disconnected pair and isolates."""
    edges = [
        (f"{x}{i}", f"{x}{j}") for x in LEAGUES for i in range(7) for j in range(7)
    ]
    edges += [(f"{x}{i}", "hub") for x in LEAGUES for i in range(7)] * 2
    edges += [("a0", "t0"), ("t0", "t1"), ("t2", "t1"), ("x", ""), ("self", "self")]
    edges += [("alone", None), (None, None)]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        deliveries=[ball_row(n, *edge) for n, edge in enumerate(edges)],
        players=[
            {"name": "T Quorvane", "registry": "hub"},
            {"name": "Idle", "registry": "idle"},
        ],
    )


@pytest.fixture(params=["realistic", "shapes"])
def graph_dir(request):
    if request.param == "realistic":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("shapes_dir")


def read_edges(data_dir):
    return [
        (ball["batter_id"], ball["bowler_id"])
        for ball in read_table(data_dir, "deliveries")
    ]


def test_connected_components(spark, graph_dir):
    expected = [
        (v, min(members), len(members))
        for v, members in components_of(read_edges(graph_dir)).items()
    ]
    assert_same_rows(graph.matchup_components(spark, graph_dir), expected)


def test_shortest_path_hops(spark, graph_dir):
    adjacency = build_adjacency(read_edges(graph_dir))
    source = group_rows(read_table(graph_dir, "players"), "name")["T Quorvane"][0][
        "registry"
    ]
    hops = distances_from(source, adjacency)
    expected = [
        (
            v,
            hops.get(v),
            min(
                (u for u in neighbours if v in hops and hops[u] < hops[v]), default=None
            ),
        )
        for v, neighbours in adjacency.items()
    ]
    assert_same_rows(graph.matchup_hops(spark, graph_dir), expected)


@pytest.mark.parametrize("name", ["Idle", "Nobody"])
def test_hops_are_null_when_source_is_not_in_graph(spark, shapes_dir, name):
    expected = [
        (vertex, None, None) for vertex in build_adjacency(read_edges(shapes_dir))
    ]
    assert_same_rows(graph.matchup_hops(spark, shapes_dir, name), expected)


def test_pagerank(spark, graph_dir):
    adjacency = build_adjacency(read_edges(graph_dir))
    weights = np.array(
        [[neighbours[v] for v in adjacency] for neighbours in adjacency.values()], float
    )
    weighted_degrees = weights.sum(axis=1).astype(int).tolist()
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(transition)) - 0.85 * transition.T, np.full(len(transition), 0.15)
    )
    expected = list(zip(adjacency, weighted_degrees, scores.tolist()))
    assert_same_rows(graph.matchup_pagerank(spark, graph_dir), expected)


def test_community_modularity_is_at_least_home_event_baseline(spark, small_dir):
    members = collect_dicts(graph.matchup_communities(spark, small_dir))
    adjacency = build_adjacency(read_edges(small_dir))
    components = components_of(read_edges(small_dir))
    weighted_degrees = {
        vertex: sum(weights.values())
        for vertex, weights in adjacency.items()
        if weights
    }
    assert {row["id"]: row["link_weight"] for row in members} == weighted_degrees
    for (community, size), rows in group_rows(
        members, "community", "community_size"
    ).items():
        ids = {row["id"] for row in rows}
        assert (community, size) == (min(ids), len(ids)) and ids <= components[
            community
        ]

    home_events = run_duckdb(
        small_dir,
        """
        SELECT DISTINCT ON (who) who, event FROM (
            SELECT unnest([batter_id, bowler_id]) AS who, coalesce(event_name, '') AS event
            FROM deliveries LEFT JOIN match_info AS m ON m.id = match_id
            WHERE batter_id <> bowler_id
        ) GROUP BY ALL ORDER BY count(*) DESC, event
        """,
    )
    home_event_by_player = dict(zip(*home_events.to_pydict().values()))
    assert {row["id"]: row["home_event"] for row in members} == home_event_by_player
    community_by_player = {row["id"]: row["community"] for row in members}
    assert modularity(adjacency, community_by_player) >= modularity(
        adjacency, home_event_by_player
    )


def test_hub_does_not_merge_leagues_regardless_of_partitioning(spark, shapes_dir):
    deliveries_df = TableFolder(spark, shapes_dir).deliveries
    members = collect_dicts(communities(MatchupGraph(deliveries_df)))
    community_by_player = {row["id"]: row["community"] for row in members}
    for league in LEAGUES:
        assert {community_by_player[f"{league}{n}"] for n in range(7)} == {f"{league}0"}
    assert community_by_player["x"] == ""
    assert_same_rows(communities(MatchupGraph(deliveries_df.repartition(5))), members)


def test_detects_large_dense_communities(spark):
    matchups_df = spark.range(2 * 200 * 200).selectExpr(
        "concat(id % 2, '-', id DIV 2 % 200) AS batter_id",
        "concat(id % 2, '-', id DIV 400) AS bowler_id",
    )
    bridged_df = matchups_df.union(spark.createDataFrame([("0-7", "1-7")]))
    sizes_df = (
        communities(MatchupGraph(bridged_df))
        .select("community", "community_size")
        .distinct()
    )
    assert_same_rows(sizes_df, [("0-0", 200), ("1-0", 200)])


def test_detects_high_weight_communities_among_many_low_degree_vertices(spark):
    rings = [
        (f"{e}-{n}", f"{e}-{(n + d) % 40}")
        for e in "abcd"
        for n in range(40)
        for d in (1, 2)
    ]
    edges = rings * 200 + [(f"{n}-0", f"{n}-1") for n in range(2_000)]
    result_df = communities(
        MatchupGraph(spark.createDataFrame(edges, ["batter_id", "bowler_id"]))
    )
    community_by_player = {
        row["id"]: row["community"] for row in collect_dicts(result_df)
    }
    event_by_player = {
        player: player.partition("-")[0] for player in community_by_player
    }
    adjacency = build_adjacency(edges)
    assert (
        modularity(adjacency, community_by_player)
        >= modularity(adjacency, event_by_player)
        > 0.76
    )


def test_embeddings_predict_held_out_edges(spark, small_dir):
    deliveries_df = TableFolder(spark, small_dir).deliveries
    is_holdout = (
        "pmod(hash(least(batter_id, bowler_id), greatest(batter_id, bowler_id)), 5) = 0"
    )
    rows = collect_dicts(
        embeddings(MatchupGraph(deliveries_df.where(f"NOT {is_holdout}")))
    )
    vectors = {row["id"]: np.array(row["embedding"]) for row in rows}
    holdout_edges = collect_dicts(MatchupGraph(deliveries_df.where(is_holdout)).links)
    holdout_edges = [(edge["src"], edge["dst"]) for edge in holdout_edges]
    positive_scores = [
        vectors[a] @ vectors[b]
        for a, b in holdout_edges
        if a in vectors and b in vectors
    ]

    rng = random.Random(0)
    adjacency = build_adjacency(read_edges(small_dir))
    pairs = (rng.sample(sorted(vectors), 2) for _ in range(2000))
    negative_scores = [
        vectors[a] @ vectors[b] for a, b in pairs if b not in adjacency[a]
    ]
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.9


def test_every_vertex_has_unit_norm_embedding(spark, shapes_dir, as_if_huge):
    rows = collect_dicts(graph.player_embeddings(spark, shapes_dir, dimensions=8))
    assert sorted(row["id"] for row in rows) == sorted(
        build_adjacency(read_edges(shapes_dir))
    )
    assert np.allclose(np.linalg.norm([row["embedding"] for row in rows], axis=1), 1)


def test_community_iterations_shuffle_vertices_not_edges(spark, configure):
    configure({TASK_ROWS_SETTING: 2_000})
    with stage_costs(spark) as stages:
        assert (
            len(
                collect_dicts(
                    communities(MatchupGraph(make_league_balls(spark, players=600)))
                )
            )
            == 600
        )
    assert max(last_shuffle_row_counts(stages, 12)) <= 3 * 600


def test_embedding_iterations_shuffle_vertices_not_edges(spark, configure):
    configure({TASK_ROWS_SETTING: 2_000})
    with stage_costs(spark) as stages:
        assert (
            len(
                collect_dicts(
                    embeddings(MatchupGraph(make_league_balls(spark, players=600)))
                )
            )
            == 600
        )
    assert max(last_shuffle_row_counts(stages, 4)) <= 3 * 600


def test_embeddings_are_unchanged_when_skewed_vertices_are_split(
    spark, shapes_dir, configure
):
    def compute_embeddings():
        embeddings_df = graph.player_embeddings(
            spark, shapes_dir, dimensions=4
        ).orderBy("id")
        return [
            [row["degree"], *row["embedding"]] for row in collect_dicts(embeddings_df)
        ]

    baseline = compute_embeddings()
    configure({TASK_ROWS_SETTING: 8})
    assert np.allclose(compute_embeddings(), baseline, rtol=0, atol=1e-8)


def test_pagerank_iterations_shuffle_vertices_not_edges(spark, configure):
    configure({TASK_ROWS_SETTING: 2_000})
    with stage_costs(spark) as stages:
        assert (
            len(
                collect_dicts(
                    pagerank(MatchupGraph(make_league_balls(spark, players=600)))
                )
            )
            == 600
        )
    assert max(last_shuffle_row_counts(stages, 6)) <= 3 * 600


def test_pagerank_shuffle_size_is_bounded_on_random_graph(spark, configure):
    configure({TASK_ROWS_SETTING: 2_000, "spark.sql.autoBroadcastJoinThreshold": -1})
    balls_df = spark.range(30_000).selectExpr(
        "concat('p', pmod(xxhash64(id, 1), 2500)) AS batter_id",
        "concat('p', pmod(xxhash64(id, 2), 2500)) AS bowler_id",
    )
    with stage_costs(spark) as stages:
        scores = [
            row["score"] for row in collect_dicts(pagerank(MatchupGraph(balls_df)))
        ]
    assert len(scores) == 2_500 and sum(scores) == pytest.approx(2_500)
    assert sum(stage.shuffled_bytes for stage in stages) <= 400 * 30_000
    assert sum(stage.shuffled_rows for stage in stages) <= 7 * 30_000


def test_pagerank_preserves_vertex_id_type(spark):
    balls_df = spark.createDataFrame([(1, 2), (3, 2)], "batter_id long, bowler_id long")
    scores = {
        row["id"]: row["score"]
        for row in collect_dicts(pagerank(MatchupGraph(balls_df), 0.5))
    }
    assert scores == pytest.approx({1: 5 / 6, 2: 4 / 3, 3: 5 / 6})
