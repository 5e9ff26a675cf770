"""Exact k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each pair of a query block and a candidate
block forms a tile. Multiplying their int8 codes gives lower and upper bounds on all distances in
the tile. Only pairs that the bounds cannot prune are recomputed in double precision, and a heap per
query merges the top-k results of the tiles.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.batches import chunk_by_size
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.operators.skew import get_shuffle_partitions

register_pickle_by_value(__name__)

DEFAULT_NUM_NEIGHBOURS = 10
BLOCK_VALUES = 1 << 21
MAX_MATRIX_CELLS = 1 << 20
OUTPUT_BATCH_ROWS = 10_000
MAX_QUANTISED_VALUE = 127
# Widens the bounds, relative to the vector norms, enough to cover floating-point rounding error.
ROUNDING_MARGIN = 1e-6

TILE_KEY = ["length", "queries_no", "candidates_no"]
TILE_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's `k` nearest candidates.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Candidates with the
    query's own `vec_id` are excluded. The score is the Euclidean distance between the original
    vectors in double precision, ranks start at 1, and ties go to the lower id. The bounds are
    conservative, so the result matches an exact brute-force search.

    A row is dropped if its id is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Identical rows are
    deduplicated; different queries with the same id share one result list. A query with no
    candidates produces no rows. A block holds about `block_values` components: larger blocks reduce
    replication in the shuffle but use more memory.
    """
    num_partitions = get_shuffle_partitions(candidates.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks = _block_count(queries, block_values)
    num_candidate_blocks = max(
        _block_count(candidates, block_values),
        math.ceil(num_partitions / num_query_blocks),
    )
    # Duplicate vectors tie on distance, so only those with the lowest ids can appear in any top k.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = candidates.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )

    def build_replicated_blocks(
        vectors: DataFrame,
        side: str,
        num_blocks: int,
        other_side: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = F.pmod(F.hash("vec_id", "embedding"), F.lit(num_blocks)).alias(
            f"{side}_no"
        )
        blocks = vectors.groupBy(F.size("embedding").alias("length"), block_id)
        blocks = blocks.agg(F.collect_set(F.struct("vec_id", "embedding")).alias(side))
        other_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return blocks.withColumn(f"{other_side}_no", other_block_id).repartition(
            num_partitions, *TILE_KEY
        )

    query_blocks_df = build_replicated_blocks(
        queries, "queries", num_query_blocks, "candidates", num_candidate_blocks
    )
    candidate_blocks_df = build_replicated_blocks(
        candidates, "candidates", num_candidate_blocks, "queries", num_query_blocks
    )
    tiles_df = query_blocks_df.hint("merge").join(candidate_blocks_df, TILE_KEY)
    tile_results_df = tiles_df.mapInArrow(
        partial(_search_tiles, k), from_arrow_schema(TILE_RESULT_SCHEMA)
    )
    sorted_df = tile_results_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        partial(_merge_top_k, k), from_arrow_schema(NEIGHBOURS_SCHEMA)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(is_valid)


def _block_count(vectors: DataFrame, block_values: int) -> int:
    # Count each vector as at least 32 components, which also caps the number of rows per block.
    total_values = vectors.select(
        F.sum(F.greatest(F.size("embedding"), F.lit(32)))
    ).first()[0]
    return math.ceil((total_values or 1) / block_values)


@dataclass(frozen=True)
class QuantisedBlock:
    """Vectors quantised as `scales` times int8 `codes`, with reconstruction and residual norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "QuantisedBlock":
        scales = np.maximum(
            np.abs(vectors).max(1) / MAX_QUANTISED_VALUE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms = np.linalg.norm(dequantised, axis=1)
        errors = np.linalg.norm(vectors - dequantised, axis=1) + ROUNDING_MARGIN * norms
        return cls(codes, scales, norms, errors)

    def distance_bounds(self, other: "QuantisedBlock") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise distances, by the triangle inequality."""
        # BLAS has no integer matrix multiplication, but floats hold these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = np.add.outer(self.norms**2, other.norms**2)
        squared_distances -= 2 * np.outer(self.scales, other.scales) * dot_products
        distances = np.sqrt(np.maximum(squared_distances, 0))
        max_errors = np.add.outer(self.errors, other.errors)
        return distances - max_errors, distances + max_errors


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    components = block.values.field("embedding").flatten().to_numpy().astype(np.float64)
    return block.values.field("vec_id").to_numpy(), components.reshape(len(block), -1)


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            results = list(
                _search_tile(
                    k, *_unpack_block(query_block), *_unpack_block(candidate_block)
                )
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(TILE_RESULT_SCHEMA))
            )


def _search_tile(
    k: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple]:
    quantised = QuantisedBlock.of(candidates)
    chunk_size = max(MAX_MATRIX_CELLS // len(candidate_ids), 1)
    kth = min(k, len(candidate_ids)) - 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(queries), chunk_size)
    ):
        lower, upper = QuantisedBlock.of(queries[chunk]).distance_bounds(quantised)
        is_self_match = query_ids[chunk, None] == candidate_ids
        upper[is_self_match] = np.inf
        is_pruned = is_self_match | (
            lower > np.partition(upper, kth, axis=1)[:, kth, None]
        )
        for query_id, query, keep_mask in zip(
            query_ids[chunk], queries[chunk], ~is_pruned
        ):
            # A cumulative sum fixes the summation order, so identical vectors tie exactly.
            scores = np.sqrt(
                np.cumsum((candidates[keep_mask] - query) ** 2, axis=1)[:, -1]
            )
            top_k = np.lexsort((candidate_ids[keep_mask], scores))[:k]
            yield query_id, scores[top_k], candidate_ids[keep_mask][top_k]


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_neighbours() -> Iterator[tuple]:
        tile_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, tiles in groupby(tile_results, itemgetter("query_id")):
            pairs = (
                pair for tile in tiles for pair in zip(tile["scores"], tile["vec_ids"])
            )
            for rank, (score, vec_id) in enumerate(heapq.nsmallest(k, pairs), 1):
                yield query_id, rank, vec_id, score

    for rows in chunk_by_size(iter_neighbours(), OUTPUT_BATCH_ROWS, lambda row: 0):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(NEIGHBOURS_SCHEMA))
        )
