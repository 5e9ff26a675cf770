"""Test the BWT index against sorted suffixes and substring deduplication against brute force."""

import hashlib
import os
import random
import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scorebook.llm import jobs, substrings
from scorebook.llm.bwt import build_index
from scorebook.llm.bwt_lanes import (
    MAX_STRING_BYTES,
    MAX_LANE_RUNS,
    build_lane_index,
    fits_lane,
)
from scorebook.llm.passages import split_passages
from scorebook.llm.substrings import remove_repeated_strings
from tests.llm.support import make_documents_df, random_text
from tests.support.tables import assert_same_rows, read_table, collect_tuples


def small_alphabet_bytes(min_size=0):
    return st.lists(st.sampled_from(b"\0ab\xff"), min_size=min_size, max_size=30).map(
        bytes
    )


def brute_force_deduplicate(rows, window):
    """Yield the expected `doc_id, n_bytes, removed, kept` by scanning every window in order."""
    seen = set()
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        removed = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(data), removed, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    strings=st.lists(small_alphabet_bytes(), min_size=1, max_size=8),
    chunk=st.sampled_from([3, 16, 999]),
)
@example(strings=[b"aaab", b"baab", b"bbab", b"abab", b"ab", b"bb", b"aaab"], chunk=3)
def test_index_matches_sorted_suffixes(tmp_path_factory, strings, chunk):
    tmp_dir = tmp_path_factory.mktemp("index")
    strings = [string for string in strings for _ in range(1 + len(string) % 3)]
    index = build_index(pa.array(strings), str(tmp_dir), chunk)
    string_ranges = [
        range(*bounds) for bounds in pairwise([*index.firsts, len(strings)])
    ]
    entries = sorted(
        (run, n, pos)
        for head, pos, run in zip(*index.suffixes())
        for n in string_ranges[head]
    )
    positions = [entry[1:] for entry in entries]
    assert sorted(positions) == [
        (n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    ]

    suffixes = [strings[n][pos:] for n, pos in positions]
    assert suffixes == sorted(suffixes)
    runs = [None, *(run for run, *_ in entries)]
    for (prev_run, run), pair in zip(pairwise(runs), pairwise([b"", *suffixes])):
        lcp = len(pair[1]) if run == prev_run else index.lcp[run]
        assert len(os.path.commonprefix(pair)) == lcp
    assert all(index.bwt[run] == strings[n][pos - 1] for run, n, pos in entries if pos)
    assert (
        len(index.bwt)
        == len(set(runs)) - 1
        <= sum(len(s) + 1 for s, _ in groupby(strings))
    )
    assert not os.listdir(tmp_dir)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(small_alphabet_bytes(), min_size=1, max_size=3), min_size=1, max_size=6
    ),
    block=st.sampled_from([1, 200, 9999]),
    size=st.integers(1, 5),
)
@example(
    groups=[[b"a" * MAX_STRING_BYTES] * 2, [b"ab" * 127, b"", b"ab" * 127]],
    block=999,
    size=150,
)
def test_each_lane_matches_sorted_suffixes_of_its_collection(
    tmp_path_factory, groups, block, size
):
    tmp_dir = tmp_path_factory.mktemp("lanes")
    group_ids, strings = zip(
        *((n, string) for n, group in enumerate(groups) for string in group)
    )
    index = build_lane_index(
        pa.array(strings), np.array(group_ids), str(tmp_dir), block_entries=block
    )
    for index_block in index.blocks:
        for lane, padded in enumerate(index_block.columns[::-1].T):
            offsets = [
                (n, pos) for n in range(len(padded)) for pos in range(padded.shape[1])
            ]
            entries = sorted(
                (bytes(padded[n, pos + 1 :]), n, padded[n, pos]) for n, pos in offsets
            )
            suffix_pairs = pairwise([b"", *(suffix for suffix, *_ in entries)])
            assert list(index_block.bwt[:, lane]) == [symbol for *_, symbol in entries]
            assert list(index_block.lcp[:, lane]) == [
                len(os.path.commonprefix(p)) for p in suffix_pairs
            ]

    windows = sorted(zip(*index.windows(size)))
    members = list(zip(group_ids, strings))
    assert [members[n] for n in index.firsts] == [
        member for member, _ in groupby(members)
    ]
    positions = [
        (n, pos) for n in index.firsts for pos in range(len(strings[n]) - size + 1)
    ]
    assert [window[:2] for window in windows] == positions
    id_pairs = {
        ((group_ids[n], strings[n][pos : pos + size]), content_id)
        for n, pos, content_id in windows
    }
    assert (
        len(id_pairs)
        == len(dict(id_pairs))
        == len({content_id for _, content_id in id_pairs})
    )
    assert not os.listdir(tmp_dir)


def test_fits_lane_rejects_large_collections_and_long_strings():
    distinct_strings = [bytes([n]) for n in range(MAX_LANE_RUNS + 1)]
    strings = [
        b"a",
        b"a",
        b"a",
        b"b",
        b"b",
        bytes(MAX_STRING_BYTES + 1),
        *distinct_strings,
    ]
    fits = fits_lane(
        pa.array(strings), np.array([7, 7, 7, 7, 3, 3, *[5] * len(distinct_strings)])
    )
    assert np.flatnonzero(fits).tolist() == [0, 1, 2, 3]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(small_alphabet_bytes(6), min_size=1, max_size=5), st.integers(1, 6))
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    positions, anchors = [], {}
    for n, start, count, anchor in zip(*split_passages(texts, 6, anchor_bytes)):
        for pos in range(start, start + count):
            positions.append((n, pos))
            assert anchors.setdefault(texts[n][pos : pos + 6], anchor) == anchor
    assert positions == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 5)
    ]


def test_matches_brute_force_on_duplicates_and_edge_cases(
    spark, small_batches, odd_rows
):
    passage = random_text(20, 60)
    line = random_text(21, 30).encode()[:99].decode(errors="ignore")
    rows = [
        *odd_rows,
        *((100 + n, passage) for n in range(120)),
        (None, passage),
        (30, f"{random_text(30, 9)} {passage} {random_text(31, 9)}"),
        (31, f"A{line}B"),
        (32, f"C{line}D"),
        (33, "a" * 450),
        (34, "ab" * 51 + "c"),
        (35, passage[:60]),
        (36, passage[60:120]),
        (37, random_text(9, 30_000)[60_000:70_000]),
    ]
    documents_df = make_documents_df(
        spark, rows, "bytes", "start", "doc_key", "anchor", "kept"
    )
    assert_same_rows(
        remove_repeated_strings(documents_df), list(brute_force_deduplicate(rows, 100))
    )


def test_splitting_skewed_anchors_does_not_change_result(spark, small_batches):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(80)]
    rows += [(100 + n, rows[1][1]) for n in range(30)]
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), 12, 60, passages_per_anchor=20
    )
    assert_same_rows(result_df, list(brute_force_deduplicate(rows, 12)))


def test_removes_nothing_when_index_finds_no_repeats(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_repeats", lambda *_: np.empty((3, 0), int))
    duplicates_df = make_documents_df(
        spark, [(n, random_text(1, 50)) for n in range(9)]
    )
    assert remove_repeated_strings(duplicates_df).where("size(removed) > 0").isEmpty()


def test_texts_with_same_doc_id_keep_one_copy_of_shared_substring(spark):
    shared = "0123456789abcdefghij"
    documents_df = make_documents_df(spark, [(1, f"{shared}x"), (1, f"{shared}y")])
    kept_rows = collect_tuples(
        remove_repeated_strings(documents_df, window=10).select("kept")
    )
    assert sorted(len(text) for (text,) in kept_rows) == [1, 21]


def test_empty_input_returns_no_rows(no_documents):
    assert not remove_repeated_strings(no_documents).collect()


def test_repeated_strings_job_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    expected = [
        (doc_id, size, size - len(kept), len(removed), hashlib.sha256(kept).hexdigest())
        for doc_id, size, removed, kept in brute_force_deduplicate(rows, 100)
    ]
    assert_same_rows(jobs.repeated_strings(spark, small_dir), expected)


def test_remaining_passages_of_skewed_anchor_run_in_one_wave(spark, monkeypatch):
    original_passages = substrings._passages
    wave_counts = []

    def passages_spy(*args):
        waves, has_skew = original_passages(*args)
        wave_counts.append(len(waves))
        assert len(waves) == 1
        return waves, has_skew

    monkeypatch.setattr(substrings, "_passages", passages_spy)
    rng = random.Random(0)
    rows = list(
        enumerate([rng.randbytes(100).hex()] * 60 + [rng.randbytes(60_000).hex()])
    )
    result_df = remove_repeated_strings(
        make_documents_df(spark, rows), passages_per_anchor=20
    )
    assert_same_rows(result_df, list(brute_force_deduplicate(rows, 100)))
    assert len(wave_counts) > 1
