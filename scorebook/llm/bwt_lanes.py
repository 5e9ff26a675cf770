"""Vectorized Burrows-Wheeler transform (BWT) and LCP array construction for many tiny collections.

The algorithm is the same as in `bwt`: each pass inserts one symbol of every string and streams the
arrays from one file to the next. Here, each collection has its own BWT, stored as one lane (column)
of a matrix. With a few hundred entries per lane, ranks and LCP minima can be computed by comparing
bytes across all lanes at once, whereas a single BWT of all strings needs a sort in every pass.

Lanes are also run-length encoded. They cannot gain runs during construction, so a run consists of
adjacent identical strings and is detected before the first pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scorebook.llm.batches import run_start_mask
from scorebook.llm.bwt import concat_bytes, workspace
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The cost of a lane is quadratic in its run count, and each LCP must fit in one byte.
MAX_LANE_RUNS = 2
MAX_STRING_BYTES = 254
BLOCK_ENTRIES = 1 << 19


@dataclass(frozen=True)
class LaneIndex:
    """The sorted suffixes of each collection, with runs of strings as in a `CollectionIndex`."""

    blocks: list["_Block"]
    firsts: np.ndarray
    lengths: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, offset and content ID of each window of the `firsts` strings.

        Equal windows in the same lane have the same content ID.
        """
        results, id_offset = [], 0
        for block in self.blocks:
            lanes = np.arange(block.lcp.shape[1])
            content_ids = np.cumsum(block.lcp.T < size, dtype=np.int32) + id_offset
            id_offset += block.lcp.size
            suffix_lengths = (
                np.arange(len(block.places))[:, None, None] + block.shortest
            )
            offsets = self.lengths[block.members] - suffix_lengths
            is_window = (offsets >= 0) & (suffix_lengths >= size)
            entry_indices = (block.places + lanes * len(block.lcp))[is_window]
            string_indices = np.broadcast_to(self.firsts[block.members], offsets.shape)[
                is_window
            ]
            results.append(
                (string_indices, offsets[is_window], content_ids[entry_indices])
            )
        return tuple(map(np.concatenate, zip(*results)))


def fits_lane(strings: pa.BinaryArray, collections: np.ndarray) -> np.ndarray:
    """Return a mask of the strings whose collection is small enough for `build_lane_index`."""
    group_ids = np.unique(collections, return_inverse=True)[1]
    fits = (
        np.bincount(group_ids[_find_run_starts(strings, collections)]) <= MAX_LANE_RUNS
    )
    fits[group_ids[pc.binary_length(strings).to_numpy() > MAX_STRING_BYTES]] = False
    return fits[group_ids]


def build_lane_index(
    strings: pa.BinaryArray,
    collections: np.ndarray,
    folder: str,
    min_length: int = 0,
    block_entries: int = BLOCK_ENTRIES,
) -> LaneIndex:
    """Index the strings of each collection, using a temporary directory under `folder`.

    Requires at least one string, and every string must have at least `min_length` bytes. Shorter
    suffixes are sorted too, but the index does not record where they start.
    """
    run_starts = _find_run_starts(strings, collections)
    strings = strings.take(run_starts)
    collections = collections[run_starts]
    lengths = pc.binary_length(strings).to_numpy()
    # Right-align the strings. Bytes before a short string add suffixes but do not alter its own.
    text = np.frombuffer(bytes(MAX_STRING_BYTES + 1) + concat_bytes(strings), np.uint8)
    ends = np.cumsum(lengths) + MAX_STRING_BYTES + 1
    blocks = []
    for members in _iter_lane_matrices(collections, lengths, block_entries):
        width = lengths[members].max() + 1
        columns = sliding_window_view(text, width)[ends[members] - width].transpose(
            2, 0, 1
        )
        blocks.append(_Block(members, columns[::-1].copy(), min_length))

    with workspace(folder) as (filesystem, path):
        with filesystem.open_output_stream(f"{path}/0") as writer:
            for block in blocks:
                writer.write(block.empty_suffixes())
        active_blocks, suffix_length = blocks, 0
        while active_blocks:
            with (
                filesystem.open_input_stream(f"{path}/{suffix_length}") as reader,
                filesystem.open_output_stream(f"{path}/{suffix_length + 1}") as writer,
            ):
                for block in active_blocks:
                    entries = block.read(reader, suffix_length)
                    if suffix_length + 1 < len(block.columns):
                        for array in block.extend(entries, suffix_length):
                            writer.write(array)
                    else:
                        block.bwt, block.lcp = entries
            filesystem.delete_file(f"{path}/{suffix_length}")
            active_blocks, suffix_length = [
                block for block in active_blocks if block.lcp is None
            ], suffix_length + 1
    return LaneIndex(blocks, run_starts, lengths)


def _find_run_starts(strings: pa.BinaryArray, collections: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(collections)
    is_run_start[1:] |= pc.not_equal(strings[1:], strings[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.flatnonzero(is_run_start)


def _iter_lane_matrices(
    collections: np.ndarray, lengths: np.ndarray, block_entries: int
) -> Iterator[np.ndarray]:
    """Yield matrices of string indices with one collection per column.

    The collections in a matrix have the same size and a similar maximum string length.
    """
    order = np.argsort(collections, kind="stable")
    _, starts, sizes = np.unique(
        collections[order], return_index=True, return_counts=True
    )
    for size in np.unique(sizes):
        members = order[starts[sizes == size] + np.arange(size)[:, None]]
        max_lengths = lengths[members].max(axis=0)
        members = members[:, np.argsort(max_lengths)]
        num_lanes = max(block_entries // (size * (max_lengths.max() + 1)), 1)
        yield from (
            members[:, start : start + num_lanes]
            for start in range(0, len(max_lengths), num_lanes)
        )


class _Block:
    """A batch of lanes that are built together. The last axis of every array is the lane.

    `columns[n]` holds the byte preceding each string's suffix of n bytes, and `places[n]` holds the
    position of its suffix of `shortest + n` bytes. `bwt` and `lcp` stay in a file until complete.
    """

    def __init__(self, members: np.ndarray, columns: np.ndarray, min_length: int):
        self.members = members
        self.columns = columns
        self.shortest = min_length
        self.bwt = self.lcp = None
        self._newest = np.indices(members.shape, np.uint16)[0]
        self.places = np.repeat(self._newest[None], len(columns) - min_length, axis=0)

    def empty_suffixes(self) -> np.ndarray:
        return np.stack([self.columns[0], np.zeros_like(self.columns[0])])

    def read(self, file: pa.NativeFile, suffix_length: int) -> np.ndarray:
        buffer = file.read_buffer(2 * (suffix_length + 1) * self.members.size)
        return np.frombuffer(buffer, np.uint8).reshape(2, -1, self.members.shape[1])

    def extend(self, entries: np.ndarray, suffix_length: int) -> np.ndarray:
        """Insert the suffixes of `suffix_length + 1` bytes and return the new BWT and LCP."""
        (num_strings, num_lanes), num_entries = self.members.shape, entries.shape[1]
        rows = np.arange(
            num_entries + num_strings,
            dtype=np.min_scalar_type(num_entries + num_strings),
        )[:, None]
        bwt, inverted_lcp = entries[0], ~entries[1]
        latest_suffixes = zip(
            self.columns[suffix_length], self._newest.astype(rows.dtype)
        )
        results = [
            _extend_lane_suffixes(bwt, inverted_lcp, rows[:num_entries], *suffix)
            for suffix in latest_suffixes
        ]
        ranks, prev_lcp, next_lcp = map(np.stack, zip(*results))
        self._newest = ranks + num_strings

        # The extra row absorbs the successor LCP written for an entry in the last position.
        extended = np.empty((2, len(rows) + 1, num_lanes), np.uint8)
        extended[:, :num_entries] = entries
        tracked_positions = self.places[: max(suffix_length + 1 - self.shortest, 0)]
        for end, position in enumerate(np.sort(self._newest, axis=0), num_entries):
            # Shift entries down from the insert position. Arithmetic is far faster than `np.where`.
            delta = extended[:, :end] - extended[:, 1 : end + 1]
            delta *= (rows[:end] >= position).view(np.uint8)
            extended[:, 1 : end + 1] += delta
            tracked_positions += tracked_positions >= position
        if suffix_length + 1 >= self.shortest:
            self.places[len(tracked_positions)] = self._newest

        flat_indices = self._newest.astype(np.intp) * num_lanes + np.arange(num_lanes)
        bwt, lcp = extended.reshape(2, -1)
        bwt[flat_indices], lcp[flat_indices + num_lanes], lcp[flat_indices] = (
            self.columns[suffix_length + 1],
            next_lcp,
            prev_lcp,
        )
        return extended[:, :-1]


def _extend_lane_suffixes(
    bwt: np.ndarray,
    inverted_lcp: np.ndarray,
    rows: np.ndarray,
    symbol: np.ndarray,
    position: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend `symbol` to the suffix at `position`; return its rank and LCP with each neighbour.

    The neighbours are the extensions of the nearest entries with the same symbol. Unsigned
    distances wrap around, so on each side the nearest such entry has the largest value.
    """
    is_same = bwt == symbol
    row_offsets = position - rows
    is_smaller = (bwt < symbol) | (is_same & (rows < position))
    rank = is_smaller.view(np.uint8).sum(axis=0, dtype=rows.dtype)
    distances = row_offsets * is_same.view(np.uint8)
    prev_distance = (-distances).max(axis=0)
    next_distance = distances.max(axis=0)

    def min_lcp_plus_one(in_range: np.ndarray) -> np.ndarray:
        return -(inverted_lcp * in_range.view(np.uint8)).max(axis=0)

    prev_lcp = min_lcp_plus_one(row_offsets < -prev_distance) * (
        prev_distance >= len(rows) - position
    )
    next_lcp = min_lcp_plus_one(row_offsets >= next_distance) * (
        next_distance > position
    )
    return rank, prev_lcp, next_lcp
