"""Test the distributed operators against single-process reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from scorebook.operators.components import connected_components, relabel_endpoints
from scorebook.operators.neighbours import find_nearest_neighbours
from scorebook.operators.ordering import order_groups
from scorebook.operators.skew import (
    BROADCAST_ROWS_SETTING,
    SALT_COUNT_COL,
    TASK_ROWS_SETTING,
    HotKeys,
    salted_join,
)
from scorebook.operators.spelling import find_fuzzy_matches
from tests.support.graphs import components_of
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

quick_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
pair_lists = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=20, max_size=60
)


@quick_settings
@given(pair_lists)
@example(
    [(n, n + 1) for n in range(300)]
    + [(500, 500)]
    + [(600, 601 + n) for n in range(50)]
)
def test_connected_components(spark, as_if_huge, edges):
    expected = [
        (v, min(members), len(members)) for v, members in components_of(edges).items()
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "src INT, dst INT")
    )
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("limit", [5, 25, 1000])
def test_window_functions_are_independent_of_task_row_limit(
    spark, as_if_huge, configure, limit
):
    configure({TASK_ROWS_SETTING: limit})
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc") if n % 4 else None, n, rng.randrange(-9, 9))
        for n in range(120)
    ]
    expected = []
    for key in ("a", "b", "c", None):
        group = [row for row in reversed(rows) if row[0] == key]
        values = [value for _, _, value in group]
        lag_values = [None] * 20 + values
        lead_values = [*values[1:], None]
        window_columns = (
            accumulate(values),
            accumulate(values, max),
            lag_values,
            lead_values,
        )
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, *window_columns)
        ]

    result = (
        order_groups(
            spark.createDataFrame(rows, "key STRING, n INT, v INT"),
            ["key"],
            [F.desc("n")],
        )
        .running_sum(total="v")
        .running_max(best="v")
        .lag(20, back="v")
        .lag(-1, next="v")
    )
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, as_if_huge, how):
    skewed_df = spark.range(400).selectExpr(
        "id", "if(id < 200, 1, if(id < 300, id, NULL)) AS k"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (250, "z"), (999, "w")], ["k", "v"]
    )
    joined_df = salted_join(skewed_df, lookup_df, "k", how, spread_by="id")
    assert_same_rows(joined_df, collect_tuples(skewed_df.join(lookup_df, "k", how)))
    key_partitions = collect_tuples(joined_df.select("k", F.spark_partition_id()))
    assert (
        len({partition_id for key, partition_id in key_partitions if key in (1, None)})
        > 2
    )


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_salt_count_scales_with_hot_key_row_count(
    spark, as_if_huge, configure, broadcast_rows
):
    configure({BROADCAST_ROWS_SETTING: broadcast_rows})
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id < 36000, id % 1500, -1) AS k"
    )
    hot_keys = HotKeys.of(skewed_df, ["k"])
    assert_same_rows(
        hot_keys.salts.groupBy(SALT_COUNT_COL).count(), [(2, 1_500), (2_000, 1)]
    )

    joined_df = salted_join(
        skewed_df,
        spark.range(-1, 1_000).toDF("k"),
        "k",
        spread_by="id",
        sized_by=hot_keys,
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (broadcast_rows > hot_keys.count)
    assert_same_rows(joined_df, collect_dicts(skewed_df.where("k < 1000")))


def test_relabel_endpoints_distributes_hub_edges_across_partitions(spark, as_if_huge):
    edges_df = spark.range(1, 200).selectExpr("id AS src", "0L AS dst")
    relabelled_df = relabel_endpoints(
        edges_df, spark.range(200).selectExpr("id", "id + 1 AS label")
    )
    edge_partitions = collect_tuples(
        relabelled_df.select("src", "dst", F.spark_partition_id())
    )
    assert sorted(row[:2] for row in edge_partitions) == [
        (n + 1, 1) for n in range(1, 200)
    ]
    assert len({partition_id for *_, partition_id in edge_partitions}) > 4


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark):
    rng, alphabet = random.Random(0), "abcé🏏"

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )

    known = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(26), 40] * 2
    }
    queries = {
        mutate(mutate(mutate(text))) for text in sorted(known) for _ in range(12)
    }
    pairs = [(q, k) for q in queries for k in known if abs(len(q) - len(k)) <= 2]
    distances = [(*pair, edit_distance(*pair)) for pair in pairs]
    matches_df = find_fuzzy_matches(
        spark.createDataFrame(zip(queries), "query STRING"),
        spark.createDataFrame(zip(known), "known STRING"),
    )
    assert_same_rows(matches_df, [row for row in distances if row[2] <= 2])


@pytest.mark.parametrize("size", [1, 4, 400])
def test_nearest_neighbours_are_exact(spark, as_if_huge, size):
    rng = np.random.default_rng(0)
    sparse = rng.random((100, 4))
    dense = rng.random((150, 4)) / 1000
    identical = np.ones((150, 4))
    points = np.concatenate([sparse, dense, identical])[:size]
    expected = []
    for n, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1).tolist()
        neighbours = sorted(
            (distance, m) for m, distance in enumerate(distances) if m != n
        )
        expected += [
            (n, rank, m, distance)
            for rank, (distance, m) in enumerate(neighbours[:5], 1)
        ]
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id INT, point ARRAY<DOUBLE>"
    )
    assert_same_rows(find_nearest_neighbours(points_df, 5, grid_dimensions=3), expected)
