"""Helpers for rebatching a partition's Arrow batches to bound the memory used by each task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Item = TypeVar("Item")


def chunk_by_size(
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each as soon as its size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 1
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def values(array: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow array to Python objects."""
    return (value.as_py() for value in array)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(length)` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: list[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys`, splitting at the first key change after `min_rows` rows."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        key_columns = [batch[key].to_numpy() for key in keys]
        is_run_start = run_start_mask(*key_columns)
        is_run_start[0] = last_key != [column[0] for column in key_columns]
        last_key = [column[-1] for column in key_columns]

        split_points = [0]
        for start in np.flatnonzero(is_run_start).tolist():
            if buffered_rows + start - split_points[-1] >= min_rows:
                split_points.append(start)
                buffered_rows = 0
        for begin, end in pairwise(split_points):
            yield (
                pa.concat_batches([*buffer, batch[begin:end]])
                if buffer
                else batch[begin:end]
            )
            buffer = []
        buffer.append(batch[split_points[-1] :])
        buffered_rows += len(buffer[-1])
    if buffer:
        yield pa.concat_batches(buffer)
