"""Test the automaton against a brute-force search for every pattern at every position."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.automaton import Automaton


def to_string_array(chars):
    return pa.array(list(chars), pa.string())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    patterns=st.lists(st.text("abc", min_size=1, max_size=6), max_size=12),
    text=st.text("aabbc?", max_size=80),
    lane_words=st.sampled_from([1, 4, 128]),
)
def test_occurrences_and_labels_match_brute_force(patterns, text, lane_words):
    text += "".join(patterns[::2])
    lengths = np.array([len(pattern) for pattern in patterns], int)
    starts = np.cumsum(lengths) - lengths
    labels = np.arange(len(patterns))
    automaton = Automaton.of(
        to_string_array("".join(patterns)), starts, lengths, labels
    )
    with patch("scorebook.llm.automaton.LANE_WORDS", lane_words):
        spans, states = automaton.occurrences(to_string_array(text))

    actual = [
        (*span, automaton.labels_of([state]))
        for span, state in zip(spans.tolist(), states)
    ]
    expected = [
        (
            start,
            start + len(pattern),
            [i for i, other in enumerate(patterns) if other == pattern],
        )
        for pattern in set(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]
    assert sorted(actual) == sorted(expected)
    assert (np.diff(spans[:, 0]) >= 0).all()
