"""Compress vectors to one byte per subvector using integer product quantisation.

Each subspace has a codebook, fitted to all vectors with k-means. The distances from every subvector
to a fixed set of pivots are precomputed and stored with it, which lets each iteration prune most
exact distance computations (see `laesa`). An iteration is a single scan of that table: each task
pre-aggregates its assignments, so only codebook-sized partial sums are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.functions.values import sum_columns
from scorebook.llm.corpus import map_arrow_batches
from scorebook.llm.laesa import (
    NearestEntries,
    choose_pivots,
    nearest_entries,
    pivot_distances,
)
from scorebook.operators.scratch import materialize
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounding the squared norm keeps the squared distance between any two vectors below 2^63.
MAX_SQUARED_NORM = 2.0**61 * 0.99

INT64_LIST_TYPE = pa.list_(pa.int64())
CODE_TYPE = pa.struct({"code": pa.binary(), "error": pa.int64()})
# A cell is the flat index of one component of one codebook entry.
CELL_SUM_SCHEMA = pa.schema(dict.fromkeys(["cell", "total", "members"], pa.int64()))


@dataclass(frozen=True)
class ProductQuantiser:
    """Quantiser settings. A component x becomes floor(`scale` * x); `pivots` only affects speed."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1_024
    pivots: int = 16

    def __post_init__(self):
        if min(self.parts, self.scale, self.pivots) < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "parts, scale and pivots must be positive, and entries 1 to 256"
            )


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded vectors and their codebooks.

    `codes` has `vec_id, code, error`. `codebooks` is an integer array indexed by subspace, entry and
    component. A code has one byte per subvector, the index of its codebook entry. The error is the
    squared distance between the integer-scaled vector and its reconstruction from those entries.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, at the original scale."""
        decode = partial(_decode_batches, self.codebooks / self.scale)
        return map_arrow_batches(code, decode, pa.list_(pa.float64()))


def compress_vectors(
    vectors: DataFrame,
    quantiser: ProductQuantiser = ProductQuantiser(),
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Fit codebooks to all `vec_id, embedding` rows and encode them, passing `keep` columns through.

    Codebooks are initialised from the vectors with the lowest ids. Each iteration assigns every
    subvector to its nearest entry (ties go to the lower index) and replaces each entry that has
    assignments with their mean, rounded down. A final assignment produces the codes.

    Vectors that are null or contain a null or non-finite component are dropped. The rest are
    zero-padded to the maximum dimension, rounded up to a multiple of `parts`, so an empty vector
    becomes all zeros. Duplicate rows are not removed. Null ids sort last, and vectors with the same
    id are ordered by their components. Empty input gives no codes and empty codebooks. If a norm is
    large enough for a squared distance to overflow 64 bits (over 1.4 million at the default scale),
    the job fails rather than return incorrect results.
    """
    # x - x is 0 only when x is finite.
    is_valid = F.forall("embedding", lambda x: (x - x).eqNullSafe(0))
    point = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * quantiser.scale)
    )
    passthrough = F.struct("vec_id", *keep).alias("row")
    points = vectors.where(is_valid).select(passthrough, point.alias("point"))

    codebooks = _init_codebooks(points, quantiser)
    if not codebooks.size:
        placeholder_columns = {"code": F.lit(b""), "error": F.lit(0).cast("bigint")}
        codes = points.limit(0).select("row.*").withColumns(placeholder_columns)
        return CompressedVectors(codes, codebooks, quantiser.scale)

    pivots = np.array(
        [choose_pivots(codebook, quantiser.pivots) for codebook in codebooks]
    )
    padding = F.array_repeat(F.lit(0), codebooks[:, 0].size - F.size("point"))
    padded = points.withColumn("point", F.concat("point", padding))
    pivot_dists = map_arrow_batches(
        F.col("point"), partial(_compute_pivot_distances, pivots), INT64_LIST_TYPE
    )
    with_distances = materialize(padded.withColumn("to_pivots", pivot_dists))

    for _ in range(quantiser.rounds):
        codebooks = _update_codebooks(with_distances, codebooks, pivots)
    encoded = map_arrow_batches(
        F.struct("point", "to_pivots"),
        partial(_encode_batches, codebooks, pivots),
        CODE_TYPE,
    )
    codes = with_distances.withColumn("found", encoded).select("row.*", "found.*")
    return CompressedVectors(materialize(codes), codebooks, quantiser.scale)


def _init_codebooks(points: DataFrame, quantiser: ProductQuantiser) -> np.ndarray:
    observation = Observation()
    observed = points.observe(observation, F.max(F.size("point")).alias("longest"))
    seed_rows = observed.orderBy(F.asc_nulls_last("row.vec_id"), "point").take(
        quantiser.entries
    )
    if not seed_rows:
        return np.zeros((quantiser.parts, 0, 1), np.int64)
    subvector_dim = -(-max(observation.get["longest"], 1) // quantiser.parts)
    padded = [
        row.point + [0] * (subvector_dim * quantiser.parts - len(row.point))
        for row in seed_rows
    ]
    return _split_subvectors(
        _validate_points(np.array(padded, np.int64)), quantiser.parts
    )


def _update_codebooks(
    with_distances: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    accumulate = partial(_accumulate_cell_sums, codebooks, pivots)
    partial_sums = with_distances.drop("row").mapInArrow(
        accumulate, from_arrow_schema(CELL_SUM_SCHEMA)
    )
    global_sums = (
        partial_sums.groupBy("cell").agg(*sum_columns("total", "members")).toArrow()
    )
    cells, totals, counts = (column.to_numpy() for column in global_sums.columns)
    updated = codebooks.copy()
    updated.flat[cells] = totals // counts
    return updated


def _compute_pivot_distances(
    pivots: np.ndarray, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for points in filter(len, batches):
        subvectors = _split_subvectors(
            _validate_points(_to_matrix(points)), len(pivots)
        )
        yield _to_list_array(np.hstack([*map(pivot_distances, subvectors, pivots)]))


def _accumulate_cell_sums(
    codebooks: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(codebooks)
    counts = np.zeros_like(codebooks)
    for batch in filter(len, batches):
        for subspace, (subvectors, nearest) in enumerate(
            _assign_nearest_entries(*batch.columns, codebooks, pivots)
        ):
            np.add.at(totals[subspace], nearest.entries, subvectors)
            counts[subspace] += np.bincount(
                nearest.entries, minlength=codebooks.shape[1]
            )[:, None]
    used_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [used_cells, totals.flat[used_cells], counts.flat[used_cells]],
        schema=CELL_SUM_SCHEMA,
    )


def _encode_batches(
    codebooks: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for batch in filter(len, batches):
        assignments = [
            nearest
            for _, nearest in _assign_nearest_entries(
                *batch.flatten(), codebooks, pivots
            )
        ]
        codes = np.column_stack([nearest.entries for nearest in assignments]).astype(
            np.uint8
        )
        errors = sum(nearest.errors for nearest in assignments)
        yield pa.StructArray.from_arrays(
            [[code.tobytes() for code in codes], errors], CODE_TYPE.names
        )


def _decode_batches(
    codebooks: np.ndarray, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for codes in filter(len, batches):
        entries = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        yield _to_list_array(
            codebooks[np.arange(len(codebooks)), entries].reshape(len(codes), -1)
        )


def _assign_nearest_entries(
    points: pa.ListArray,
    pivot_dists: pa.ListArray,
    codebooks: np.ndarray,
    pivots: np.ndarray,
) -> Iterator[tuple[np.ndarray, NearestEntries]]:
    """Return, for each codebook, the points' subvectors and their nearest entries."""
    subvectors, distances = (
        _split_subvectors(_to_matrix(lists), len(codebooks))
        for lists in (points, pivot_dists)
    )
    return zip(
        subvectors, map(nearest_entries, subvectors, distances, codebooks, pivots)
    )


def _validate_points(points: np.ndarray) -> np.ndarray:
    if np.square(points, dtype=float).sum(1).max() > MAX_SQUARED_NORM:
        raise ValueError(
            "a vector is too long for exact distances in 64 bits; lower the scale"
        )
    return points


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _split_subvectors(matrix: np.ndarray, num_subvectors: int) -> np.ndarray:
    return np.array(np.hsplit(matrix, num_subvectors))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
