"""Test detection of passages that share an anchor against a simple frequency count."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.rivals import PASSAGE_DTYPE, pack_passages, with_rivals

ANCHOR_IDS = st.one_of(st.integers(-5, 5), st.integers(-(2**63), 2**63 - 1))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(ANCHOR_IDS, min_size=1, max_size=20), min_size=1, max_size=6),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_finds_shared_anchors_regardless_of_batch_size(
    anchor_lists, num_bins, batch_size
):
    passages_by_chunk = [
        [
            (chunk_id, offset, 100 + offset, anchor)
            for offset, anchor in enumerate(anchors)
        ]
        for chunk_id, anchors in enumerate(anchor_lists)
    ]
    packed = pa.Table.from_batches(
        [pack_passages(np.array(passages), num_bins) for passages in passages_by_chunk]
    ).sort_by("bin")
    batches = with_rivals(iter(packed.to_batches(batch_size)), batch_size)
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]

    counts = Counter(anchor for anchors in anchor_lists for anchor in anchors)
    assert sorted(actual) == [
        passage
        for passages in passages_by_chunk
        for passage in passages
        if counts[passage[3]] > 1
    ]


def test_frequent_anchor_sends_only_two_passages_to_its_bin():
    packed_rows = pack_passages(
        np.array([(chunk_id, 0, 100, 42) for chunk_id in range(1_000)]), 7
    ).to_pylist()
    assert (
        max(len(row["passages"]) for row in packed_rows) == 2 * PASSAGE_DTYPE.itemsize
    )
    assert len({row["bin"] for row in packed_rows}) == 999


def test_empty_input():
    assert not list(with_rivals(iter([])))
