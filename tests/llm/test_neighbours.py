"""Test the block matrix nearest-neighbour join against a brute-force search."""

import math

import numpy as np

from scorebook.llm import jobs
from scorebook.llm.neighbours import QuantisedBlock, find_nearest_neighbours
from tests.llm.support import with_extra_columns
from tests.support.tables import assert_same_rows, read_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(rows, query_interval):
    for query_id, query in rows:
        if query_id % query_interval == 0:
            candidates = [
                row for row in rows if row[0] != query_id and len(row[1]) == len(query)
            ]
            ranked = sorted(
                (math.dist(query, vector), vec_id) for vec_id, vector in candidates
            )
            for rank, (distance, vec_id) in enumerate(ranked[:10], 1):
                yield query_id, rank, vec_id, distance


def test_distance_bounds_are_valid_and_tight():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 48)) * 10.0 ** rng.integers(-20, 20, (200, 1))
    lower, upper = QuantisedBlock.of(vectors).distance_bounds(
        QuantisedBlock.of(vectors)
    )
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower <= 0.03 * np.add.outer(norms, norms)).all()


def test_handles_ties_near_ties_and_edge_cases_across_tiles(spark, small_batches):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(150, 8))
    within_quantisation_step = 1 + rng.normal(size=(60, 8)) / 1e4
    vectors = np.concatenate(
        [scattered, within_quantisation_step, np.full((60, 8), -2.0)]
    )
    rows = [
        *enumerate(rng.permutation(vectors).tolist()),
        (-10, [1.0, 2.0]),
        (301, [1.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [-math.inf] + [1.0] * 7,
    ]
    edge_cases = [
        *zip(range(400, 500, 10), invalid_vectors),
        (None, [1.0] * 8),
        *rows[:20],
        (500, [1.0]),
    ]
    df = with_extra_columns(
        spark.createDataFrame(rows + edge_cases, SCHEMA), "score", "length", "queries"
    )
    result_df = find_nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, block_values=400
    )
    assert_same_rows(result_df, list(brute_force_neighbours(rows, 10)))


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        not find_nearest_neighbours(single_row_df, empty_df).collect()
        + find_nearest_neighbours(empty_df, single_row_df).collect()
    )


def test_job_matches_reference(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(small_dir, "embeddings")
    ]
    expected = brute_force_neighbours([row for row in rows if row[1]], 100)
    assert_same_rows(jobs.nearest_embeddings(spark, small_dir), list(expected))
