"""Find the passages that share their anchor with at least one other passage.

A text has roughly one passage per twenty bytes, and most anchors are unique. Spark's per-row
overhead far exceeds the cost of a passage's few integers, so passages are packed for the shuffle:
anchors are hashed into bins, and the passages of a bin that were produced together form one row.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.batches import chunk_by_size, run_start_mask
from scorebook.llm.bwt import concat_bytes
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PASSAGES_PER_BATCH = 1 << 18

# A passage starts at an `offset` in a `piece`, which is a whole text or a passage being split again.
PASSAGE_DTYPE = np.dtype(
    [("piece", "<i8"), ("offset", "<i4"), ("length", "<i4"), ("anchor", "<i8")]
)
PASSAGE_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(PASSAGE_DTYPE[name]) for name in PASSAGE_DTYPE.names}
)
# A negative bin holds passages already known to share their anchor.
PACKED_BIN_SCHEMA = pa.schema({"bin": pa.int64(), "passages": pa.binary()})


def pack_passages(passages: np.ndarray, num_bins: int) -> pa.RecordBatch:
    """Pack a non-empty matrix of passages (columns as in `PASSAGE_DTYPE`) into one row per bin."""
    anchors = passages[:, -1]
    order = np.argsort(anchors)
    is_duplicate = np.zeros(len(anchors), bool)
    # Avoid skew: at most two passages per anchor go to its bin, enough to match locally and globally.
    is_duplicate[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
    bin_ids = np.where(is_duplicate, ~passages[:, 0], anchors % num_bins)

    order = np.argsort(bin_ids)
    starts = np.flatnonzero(run_start_mask(bin_ids[order]))
    records = np.rec.fromarrays(passages[order].T, PASSAGE_DTYPE)
    offsets = (np.append(starts, len(order)) * PASSAGE_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    packed_bins = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        [bin_ids[order[starts]], packed_bins], schema=PACKED_BIN_SCHEMA
    )


def with_rivals(
    parcels: Iterator[pa.RecordBatch], at_once: int = PASSAGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that share an anchor, given batches of packed rows sorted by bin.

    Apart from the current chunk, memory holds one passage per distinct anchor in a bin.
    """

    def iter_matches() -> Iterator[np.ndarray]:
        for bin_id, bin_chunks in groupby(_iter_bin_chunks(parcels), itemgetter(0)):
            chunk_groups = chunk_by_size(
                map(itemgetter(1), bin_chunks), at_once * PASSAGE_DTYPE.itemsize
            )
            passages = (
                np.frombuffer(b"".join(packed), PASSAGE_DTYPE)
                for packed in chunk_groups
            )
            yield from passages if bin_id < 0 else _filter_shared_anchors(passages)

    for passages in filter(len, iter_matches()):
        yield pa.record_batch(
            [passages[name] for name in PASSAGE_DTYPE.names], schema=PASSAGE_SCHEMA
        )


def _iter_bin_chunks(parcels: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield `(bin, packed passages)` for each bin in each batch, merging negative bins into -1."""
    for batch in parcels:
        bin_ids = np.maximum(batch["bin"].to_numpy(), -1)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(bin_ids)).tolist(), len(batch)]
        ):
            yield bin_ids[start], concat_bytes(batch["passages"][start:end])


def _filter_shared_anchors(bin_chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    unmatched = np.empty(0, PASSAGE_DTYPE)
    shared_anchors = np.empty(0, np.int64)
    for passages in bin_chunks:
        passages = np.concatenate([unmatched, passages])
        anchors = np.sort(passages["anchor"])
        shared_anchors = np.union1d(shared_anchors, anchors[~run_start_mask(anchors)])
        is_shared = np.asarray(
            pc.is_in(pa.array(passages["anchor"]), pa.array(shared_anchors))
        )
        unmatched = passages[~is_shared]
        yield passages[is_shared]
