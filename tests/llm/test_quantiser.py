"""Test the LAESA pivot search and product quantiser codebooks against a brute-force search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm import jobs
from scorebook.llm.laesa import choose_pivots, nearest_entries, pivot_distances
from scorebook.llm.quantiser import ProductQuantiser, compress_vectors
from tests.llm.support import with_extra_columns
from tests.support.tables import assert_same_rows, read_table, collect_dicts

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def squared_distances(points, codebook):
    return ((points[:, None] - codebook) ** 2).sum(2)


def search(points, codebook, pivot_count):
    pivots = choose_pivots(codebook, pivot_count)
    result = nearest_entries(points, pivot_distances(points, pivots), codebook, pivots)
    distances = squared_distances(points, codebook)
    assert (result.entries == distances.argmin(1)).all() and (
        result.errors == distances.min(1)
    ).all()
    return result.evaluations / distances.size


def expected_report(rows, dimension):
    """Compute the expected job output by comparing every subvector with every codebook entry."""
    rows = [
        (vec_id is None, vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows.sort(key=lambda row: row[:3])
    points = np.array(
        [point + [0] * (dimension - len(point)) for _, _, point, _ in rows]
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(points, 4):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            nearest = squared_distances(subvectors, codebook).argmin(1)
            for entry in set(nearest):
                codebook[entry] = (
                    subvectors[nearest == entry].sum(0) // (nearest == entry).sum()
                )
        codes.append(squared_distances(subvectors, codebook).argmin(1))
        errors += squared_distances(subvectors, codebook).min(1)
        components += codebook.ravel().tolist()

    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[3]] += error
    encoded_rows = zip(rows, zip(*codes), errors.tolist())
    return [
        (r[1], bytes(code).hex(), error, error_by_label[r[3]], digest)
        for r, code, error in encoded_rows
    ]


@pytest.mark.parametrize("reach", [2, 100, 40_000, 2**28])
def test_search_is_exact_with_ties_and_across_magnitudes(reach):
    rng = np.random.default_rng(reach)
    for dimension, entry_count, pivot_count in [
        (1, 256, 3),
        (3, 200, 16),
        (16, 256, 16),
        (2, 1, 4),
    ]:
        search(
            *(rng.integers(-reach, reach, (n, dimension)) for n in (900, entry_count)),
            pivot_count,
        )


def test_pivots_prune_most_distance_evaluations_on_clustered_points():
    rng = np.random.default_rng(0)
    centres = rng.integers(-500, 500, (32, 16))
    points = centres[rng.integers(32, size=3_000)] + rng.integers(-30, 30, (3_000, 16))
    assert search(points, points[:256], 16) < 0.15


def test_job_matches_reference(spark, small_dir):
    rows = [tuple(row.values()) for row in read_table(small_dir, "embeddings")]
    assert_same_rows(
        jobs.vector_codes(spark, small_dir), expected_report(rows, len(rows[0][1]))
    )


@pytest.mark.parametrize("count", [3, 700])
def test_handles_edge_case_vectors_ties_and_label_skew(
    spark, small_batches, tmp_path, count
):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-4, 4, (count, 7)) / 700).tolist()
    rows = [(-n, vector, [0, 0, None, n][n % 4]) for n, vector in enumerate(vectors)]
    rows += [
        rows[-1],
        (None, vectors[0], 1),
        (0, vectors[1], 2),
        (5, [], 2),
        (6, [1e6], 0),
    ]
    rows += [
        (-999, invalid_vector, 0)
        for invalid_vector in (None, [1.0, None], [math.nan], [-math.inf] * 99)
    ]
    df = with_extra_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "code", "error", "row", "point"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(jobs.vector_codes(spark, str(tmp_path)), expected_report(rows, 8))


def test_reported_error_matches_reconstruction_error(spark):
    vectors = np.random.default_rng(1).integers(-99, 99, (60, 6)) / 8
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], VECTORS_SCHEMA
    )
    compressed = compress_vectors(
        df, ProductQuantiser(parts=3, entries=5, rounds=1, scale=8, pivots=2)
    )
    assert compressed.codebooks.shape == (3, 5, 2)
    for row in collect_dicts(
        compressed.codes.withColumn("decoded", compressed.decoded(F.col("code")))
    ):
        assert (
            np.square(8 * (vectors[row["vec_id"]] - row["decoded"])).sum()
            == row["error"]
        )


def test_no_valid_vectors_returns_empty_and_overflow_raises(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert not jobs.vector_codes(spark, str(tmp_path)).collect()
    assert not compress_vectors(
        spark.createDataFrame([], VECTORS_SCHEMA)
    ).codes.collect()
    with pytest.raises(ValueError, match="lower the scale"):
        compress_vectors(spark.createDataFrame([(1, [1e30], 1)], VECTORS_SCHEMA))
