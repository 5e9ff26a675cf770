"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for many short strings.

The strings are read from their last column to their first. Each pass inserts one more suffix of
every string, that is, one symbol into the BWT, and updates the adjacent longest common prefix (LCP)
values. Both arrays are stored in a file, which each pass reads and writes once, sequentially
(Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets", WABI 2012).

The file is run-length encoded. Adjacent strings that match in all columns so far have adjacent
entries, which a pass inserts as one run; the run is split at the first column where they differ.
A duplicate of the previous string therefore costs one comparison per column and no storage.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem

from scorebook.llm.batches import concat_ranges, run_start_mask
from scorebook.operators.shipping import register_pickle_by_value
from scorebook.sources.task_files import resolve_uri

register_pickle_by_value(__name__)

CHUNK_ENTRIES = 1 << 17
# Pack a symbol and its chunk position into a 32-bit key: sorting keys is much faster than argsort.
POSITION_BITS = 24


@dataclass(frozen=True)
class CollectionIndex:
    """The sorted suffixes of a string collection, as runs of equal suffixes, empty ones first.

    `bwt` is the byte preceding a run's suffix, and `lcp` is its LCP with the previous run; within
    a run, the LCP is the full suffix length. An LCP never extends past the end of a string.
    `heads` are the runs of complete strings, which have no preceding byte. Head n covers the
    strings from `firsts[n]` up to the next such index, each `lengths[n]` bytes long. `forks`
    records run splits; see `_ranks_to_file_positions`.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    forks: np.ndarray
    heads: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    def suffixes(
        self, min_length: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Invert the BWT to get the head, offset and run of each suffix of `min_length` or more."""
        has_preceding_byte = np.ones(len(self.bwt), bool)
        has_preceding_byte[self.heads] = False
        symbol_order = np.argsort(self.bwt, kind="stable")
        inverse_lf = symbol_order[has_preceding_byte[symbol_order]]
        split_positions = self.forks + np.arange(1, len(self.forks) + 1)
        num_empty = len(self.heads) - len(self.forks)

        results = []
        heads = np.arange(len(self.heads))
        runs = self.heads
        for offset in range(max(self.lengths.max() - min_length, 0) + 1):
            is_long_enough = self.lengths[heads] - offset >= min_length
            heads = heads[is_long_enough]
            runs = runs[is_long_enough]
            if offset:
                runs = inverse_lf[
                    runs - np.searchsorted(split_positions, runs, "right") - num_empty
                ]
            results.append((heads, np.full(len(heads), offset), runs))
        return tuple(map(np.concatenate, zip(*results)))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, offset and content ID of each window of the `firsts` strings.

        Equal windows have the same content ID.
        """
        heads, offsets, runs = self.suffixes(size)
        return (
            self.firsts[heads],
            offsets,
            np.cumsum(self.lcp < size, dtype=np.int32)[runs],
        )


def build_index(
    strings: pa.BinaryArray, folder: str, chunk_entries: int = CHUNK_ENTRIES
) -> CollectionIndex:
    """Index one or more strings, using a temporary directory under `folder` for scratch files."""
    lengths = pc.binary_length(strings).to_numpy()
    columns = _build_symbol_columns(strings, lengths)
    runs = _RunTracker(lengths)

    with workspace(folder) as (filesystem, path):
        entry_file = _EntryFile(filesystem, path, len(columns) - 1, chunk_entries)
        run_ids = ranks = lcp_ranks = lcps = forks = np.empty(0, np.int64)
        num_empty = 0
        for column, symbols in reversed(list(enumerate(columns))):
            # Add the empty suffixes of strings that end here, after those of longer strings.
            new_run_ids = runs.firsts[lengths[runs.firsts] == column]
            num_empty += len(new_run_ids)
            ranks = np.concatenate([np.arange(-len(new_run_ids), 0), ranks]) + num_empty
            is_boundary = run_start_mask(symbols) & (lengths >= column)
            run_ids, split_indices = runs.split(
                np.concatenate([new_run_ids, run_ids]), is_boundary
            )

            forks += np.searchsorted(ranks - np.arange(len(ranks)), forks, "right")
            forks = np.sort(
                np.concatenate([forks, ranks[split_indices]]), kind="stable"
            )
            subrun_counts = np.bincount(split_indices, minlength=len(ranks)) + 1
            positions = np.repeat(
                _ranks_to_file_positions(ranks, forks), subrun_counts
            ) + concat_ranges(subrun_counts)
            # For a run that was split off, the LCP with the previous run is the full suffix length.
            entries = (lengths[run_ids] - column) << 8 | symbols[run_ids]
            chunks = entry_file.insert(
                positions,
                entries,
                _ranks_to_file_positions(lcp_ranks + num_empty, forks),
                lcps,
            )
            if column:
                order, ranks, lcp_ranks, lcps = _extend_suffixes(chunks, positions)
                run_ids = run_ids[order]
        entries = np.concatenate(list(chunks))
    bwt = entries.astype(np.uint8)
    lcp = entries >> 8
    heads = positions[np.argsort(run_ids)]
    return CollectionIndex(bwt, lcp, forks, heads, runs.firsts, lengths[runs.firsts])


@contextmanager
def workspace(folder: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory under `folder` and delete it on exit."""
    filesystem, parent = resolve_uri(folder)
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield filesystem, path
    finally:
        filesystem.delete_dir(path)


def concat_bytes(strings: pa.BinaryArray) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return pc.binary_join(list_array, b"")[0].as_py()


def _build_symbol_columns(strings: pa.BinaryArray, lengths: np.ndarray) -> np.ndarray:
    """Return columns where column j holds the byte preceding each string's suffix at offset j.

    Values past the end of a string are arbitrary.
    """
    padded = b"\0" + concat_bytes(strings) + bytes(lengths.max())
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), lengths.max() + 1)
    columns = windows[np.cumsum(lengths) - lengths].T.copy()
    columns[0] = 0
    return columns


def _ranks_to_file_positions(ranks: np.ndarray, forks: np.ndarray) -> np.ndarray:
    """Convert run ranks, which do not count splits, to positions in the file.

    A run is extended as a unit before it can be split. `forks` lists its rank once per split.
    """
    return ranks + np.searchsorted(forks, ranks)


class _RunTracker:
    """Tracks runs of adjacent strings that have equal length and match in all columns so far."""

    def __init__(self, lengths: np.ndarray):
        self._opens = run_start_mask(lengths)
        self.firsts = np.flatnonzero(self._opens)

    def split(
        self, run_ids: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs before each string flagged in `is_boundary`.

        A run's ID is the index of its first string. Returns the IDs of the resulting runs in the
        order of `run_ids`, and for each split, the index in `run_ids` of the run that was split.
        """
        split_points = np.flatnonzero(is_boundary > self._opens)
        next_runs = np.searchsorted(self.firsts, split_points)
        index_by_run_id = np.empty(len(self._opens), np.int32)
        index_by_run_id[run_ids] = np.arange(len(run_ids))
        split_indices = index_by_run_id[self.firsts[next_runs - 1]]
        self._opens[split_points] = True
        self.firsts = np.insert(self.firsts, next_runs, split_points)
        return np.insert(run_ids, split_indices + 1, split_points), np.sort(
            split_indices
        )


class _EntryFile:
    """The partial BWT and LCP arrays, stored in a file that is only accessed sequentially."""

    def __init__(self, filesystem, folder: str, max_length: int, chunk_entries: int):
        self._filesystem = filesystem
        self._folder = folder
        # Each entry packs its symbol into the lowest byte and its LCP into the higher bits.
        self._type = np.min_scalar_type(max_length << 8 | 0x1FF)
        self._chunk_entries = chunk_entries
        self._entries = 0
        filesystem.open_output_stream(self._path()).close()

    def insert(
        self,
        positions: np.ndarray,
        entries: np.ndarray,
        lcp_positions: np.ndarray,
        lcps: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Rewrite the file with new entries and LCPs at ascending positions; yield each chunk."""
        old_path = self._path()
        self._entries += len(positions)
        with (
            self._filesystem.open_input_stream(old_path) as reader,
            self._filesystem.open_output_stream(self._path()) as writer,
        ):
            for start in range(0, self._entries, self._chunk_entries):
                size = min(self._chunk_entries, self._entries - start)
                inserted, updated = _slice_for_range(
                    positions, start, size
                ), _slice_for_range(lcp_positions, start, size)
                is_old = np.ones(size, bool)
                is_old[positions[inserted] - start] = False
                old_bytes = (size - len(positions[inserted])) * self._type.itemsize

                chunk = np.empty(size, self._type)
                chunk[is_old] = np.frombuffer(reader.read_buffer(old_bytes), self._type)
                chunk[positions[inserted] - start] = entries[inserted]
                lcp_offsets = lcp_positions[updated] - start
                chunk[lcp_offsets] = lcps[updated] << 8 | chunk[lcp_offsets] & 0xFF
                writer.write(chunk)
                yield chunk
        self._filesystem.delete_file(old_path)

    def _path(self) -> str:
        return f"{self._folder}/entries-{self._entries}"


def _extend_suffixes(
    chunks: Iterator[np.ndarray], new_positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank the suffixes at `new_positions` after prepending their preceding bytes (LF mapping).

    The rank of cX among suffixes starting with c equals the rank of X among entries with symbol c.
    Its LCP with its predecessor cY is one more than the LCP of X and Y, which is the range minimum
    of the LCP array between Y and X.

    Returns the new order of `new_positions`, their ascending ranks among the non-empty suffixes,
    the ascending ranks whose LCP must be updated, and the new LCP values.
    """
    symbol_counts = np.zeros(256, np.int64)
    # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
    running_min_lcp = np.full(256, -1)
    results = []
    start = 0
    positions = np.empty(0, np.uint32)
    for chunk in chunks:
        if len(positions) < len(chunk):
            positions = np.arange(len(chunk), dtype=np.uint32)
            key_buffer = np.empty(len(chunk), "u4")
        keys = np.left_shift(
            chunk, POSITION_BITS, out=key_buffer[: len(chunk)], dtype=np.uint32
        )
        keys |= positions[: len(chunk)]
        chunk_slice = _slice_for_range(new_positions, start, len(chunk))
        new_keys = keys[new_positions[chunk_slice] - start]
        key_order = np.argsort(new_keys)
        keys.sort()
        bounds = np.searchsorted(keys, np.arange(256, dtype=np.uint32) << POSITION_BITS)
        counts = np.append(bounds[1:], len(chunk)) - bounds
        present_symbols = np.flatnonzero(counts)

        # A new suffix also changes its successor's LCP, and the successor may be in a later chunk.
        new_indices = np.searchsorted(keys, new_keys[key_order])
        affected = np.sort(
            np.concatenate(
                [new_indices, new_indices + 1, bounds[present_symbols]]
            ).astype(np.int32)
        )
        affected = affected[run_start_mask(affected) & (affected < len(chunk))]
        source_indices = np.full(len(affected), -1)
        source_indices[np.searchsorted(affected, new_indices)] = (
            key_order + chunk_slice.start
        )
        symbols = (keys[affected] >> POSITION_BITS).astype(np.uint8)
        is_first = run_start_mask(symbols)

        # The LCP is stored in the high bits, so the minimum entry also has the minimum LCP.
        range_starts = np.where(is_first, 0, _unpack_positions(keys[affected - 1]) + 1)
        padded = np.append(chunk, chunk.dtype.type(np.iinfo(chunk.dtype).max))
        min_lcps = (
            _range_minima(padded, range_starts, _unpack_positions(keys[affected]) + 1)
            >> 8
        )
        min_lcps[is_first] = np.minimum(
            min_lcps[is_first], running_min_lcp[present_symbols]
        )
        results.append(
            (
                symbols,
                affected + (symbol_counts - bounds)[symbols],
                min_lcps + 1,
                source_indices,
            )
        )

        range_starts = (
            _unpack_positions(keys[(bounds + counts - 1)[present_symbols]]) + 1
        )
        np.minimum(running_min_lcp, chunk.min() >> 8, out=running_min_lcp)
        running_min_lcp[present_symbols] = (
            _range_minima(padded, range_starts, np.full(len(range_starts), len(chunk)))
            >> 8
        )
        symbol_counts += counts
        start += len(chunk)

    symbols, ranks, lcps, source_indices = map(np.concatenate, zip(*results))
    ranks += (np.cumsum(symbol_counts) - symbol_counts)[symbols]
    order = np.argsort(symbols, kind="stable")
    ranks = ranks[order]
    source_indices = source_indices[order]
    new_indices = np.flatnonzero(source_indices >= 0)
    return source_indices[new_indices], ranks[new_indices], ranks, lcps[order]


def _unpack_positions(keys: np.ndarray) -> np.ndarray:
    return (keys & (1 << POSITION_BITS) - 1).astype(np.intp)


def _slice_for_range(positions: np.ndarray, start: int, size: int) -> slice:
    return slice(*np.searchsorted(positions, [start, start + size]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # reduceat also reduces from each end to the next start. Reversing makes those ranges empty.
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2].astype(np.int64)
