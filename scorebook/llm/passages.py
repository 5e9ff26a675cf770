"""Split texts into passages by mod-minimizer, so that identical windows share the same anchor.

A window's anchor is one of its w fixed-length substrings and depends only on the window's content.
Its offset is the position of the short seed with the lowest hash (leftmost on ties), modulo w.
Adjacent windows usually share an anchor, and a run of such windows is a passage (Groot Koerkamp and
Pibiri, "The mod-minimizer: a simple and efficient sampling algorithm for long k-mers", WABI 2024).
"""

import hashlib

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scorebook.llm.batches import run_start_mask
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POSITION_BITS = 32
MIN_SEED_BYTES = 4


def split_passages(
    texts: list[bytes], window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset, window count and anchor hash of each passage.

    Every text must be at least one window long. Each window belongs to exactly one passage.
    """
    concatenated = np.frombuffer(b"".join(texts), np.uint8)
    anchor_starts = _find_anchor_starts(concatenated, window_bytes, anchor_bytes)

    text_ends = np.cumsum([len(text) for text in texts])
    text_starts = np.append(0, text_ends[:-1])
    window_start_limits = text_ends - window_bytes + 1
    is_boundary = np.append(run_start_mask(anchor_starts), True)
    is_boundary[text_starts] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_indices = np.searchsorted(text_ends, starts, side="right")

    in_bounds = starts < window_start_limits[text_indices]
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    anchors = sliding_window_view(concatenated, anchor_bytes)[anchor_starts[starts]]
    hash_weights = np.frombuffer(hashlib.shake_128().digest(8 * anchor_bytes), "<i8")
    return (
        text_indices,
        starts - text_starts[text_indices],
        counts,
        anchors @ hash_weights,
    )


def _find_anchor_starts(
    text: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    num_positions = window_bytes - anchor_bytes + 1
    seed_bytes = min(
        MIN_SEED_BYTES + (anchor_bytes - MIN_SEED_BYTES) % num_positions, anchor_bytes
    )
    hashes = text.astype(np.uint32)
    for step in _doubling_steps(seed_bytes):
        hashes = (hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]) * np.uint32(
            0x85EBCA6B
        )
        hashes ^= hashes >> 15

    min_keys = hashes.astype(np.uint64) << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window_bytes - seed_bytes + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    seed_starts = min_keys.astype(np.int32)
    offsets = seed_starts - np.arange(len(min_keys), dtype=np.int32)
    return seed_starts - offsets // num_positions * num_positions


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from size 1 to `length` by doubling."""
    steps, covered = [], 1
    while covered < length:
        steps.append(min(covered, length - covered))
        covered += steps[-1]
    return steps
