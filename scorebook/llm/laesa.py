"""Exact nearest-neighbour search in a codebook that skips most distance computations (LAESA).

By the triangle inequality, |d(point, pivot) - d(entry, pivot)| is a lower bound on the distance
from a point to an entry. Given precomputed distances to fixed pivots, entries are visited in order
of that bound until it exceeds the best distance found (Micó, Oncina and Vidal, "A new version
of the nearest-neighbour approximating and eliminating search algorithm", Pattern Recognition
Letters 1994). All points have integer coordinates, so every comparison is exact.
"""

from dataclasses import dataclass

import numpy as np

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Distances are rounded down, and the square root of a very large value may be off by one more.
ROUNDING_MARGIN = 2
ENTRY_BATCH_SIZE = 16
COORDINATE_BATCH_SIZE = 1 << 13


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Select `count` pivots by farthest-first traversal, repeating points if there are too few."""
    min_distances = _squared_norms(points - points[0])
    pivots = []
    for _ in range(count):
        pivots.append(points[min_distances.argmax()])
        new_distances = _squared_norms(points - pivots[-1])
        min_distances = (
            np.minimum(min_distances, new_distances)
            if len(pivots) > 1
            else new_distances
        )
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the distance from each point to each pivot, rounded down."""
    squared_distances = np.column_stack(
        [_squared_norms(points - pivot) for pivot in pivots]
    )
    return np.sqrt(squared_distances).astype(np.int64)


@dataclass(frozen=True)
class NearestEntries:
    """Each point's nearest entry and squared distance, plus the number of distances computed."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def nearest_entries(
    points: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray, pivots: np.ndarray
) -> NearestEntries:
    """Find each point's nearest entry, given its `pivot_distances`. Ties go to the lower index."""
    entry_to_pivots = pivot_distances(codebook, pivots)
    # Computing the bounds dominates the runtime, and is fastest in the smallest dtype that fits.
    dtype = np.min_scalar_type(
        -max(entry_to_pivots.max(), to_pivots.max(initial=0)) - 1
    )
    entry_to_pivots, to_pivots = entry_to_pivots.T.astype(
        dtype, order="C"
    ), to_pivots.astype(dtype)

    step = COORDINATE_BATCH_SIZE // points.shape[1] + 1
    results = [
        _search_nearest(
            points[i : i + step],
            _distance_lower_bounds(to_pivots[i : i + step], entry_to_pivots),
            codebook,
        )
        for i in range(0, max(len(points), 1), step)
    ]
    entries, errors, evaluations = zip(*results)
    return NearestEntries(
        np.concatenate(entries), np.concatenate(errors), sum(evaluations)
    )


def _distance_lower_bounds(
    point_to_pivots: np.ndarray, entry_to_pivots: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each point to each entry."""
    max_diffs = np.full(
        (len(point_to_pivots), entry_to_pivots.shape[1]),
        ROUNDING_MARGIN,
        point_to_pivots.dtype,
    )
    for point_distances, entry_distances in zip(point_to_pivots.T, entry_to_pivots):
        np.maximum(
            max_diffs, np.abs(point_distances[:, None] - entry_distances), out=max_diffs
        )
    return max_diffs - ROUNDING_MARGIN


def _search_nearest(
    points: np.ndarray, bounds: np.ndarray, codebook: np.ndarray
) -> tuple:
    order = np.argsort(bounds, axis=1, kind="stable")
    best_entries = np.zeros(len(points), np.int64)
    best_distances = np.full(len(points), np.iinfo(np.int64).max)
    active, evaluations = np.arange(len(points)), 0
    for offset in range(0, len(codebook), ENTRY_BATCH_SIZE):
        # An entry whose bound equals the best distance could still win the tie-break.
        next_bound = bounds[active, order[active, offset]].astype(np.int64)
        active = active[next_bound**2 <= best_distances[active]]

        entries = order[active, offset : offset + ENTRY_BATCH_SIZE]
        distances = _squared_norms(
            codebook.take(entries, axis=0) - points[active, None]
        )
        evaluations += distances.size
        entries = np.column_stack([entries, best_entries[active]])
        distances = np.column_stack([distances, best_distances[active]])
        best_distances[active] = min_distances = distances.min(1)
        best_entries[active] = np.where(
            distances == min_distances[:, None], entries, len(codebook)
        ).min(1)
    return best_entries, best_distances, evaluations


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
