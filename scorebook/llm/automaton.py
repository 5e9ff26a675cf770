"""A word-level Aho-Corasick automaton stored in flat arrays.

Each state is a pattern prefix and takes 16 bytes. States are numbered in breadth-first order, so
their incoming edges, keyed by (parent, word), form one sorted array that supports binary search
(Aho and Corasick, "Efficient string matching: an aid to bibliographic search", CACM 1975).
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from scorebook.llm.batches import concat_ranges
from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT = 0
UNKNOWN_WORD = -1
WORD_BITS = 32
LANE_WORDS = 128


@dataclass(frozen=True)
class Automaton:
    """Finds all occurrences of multiple word patterns in a single pass over a text."""

    vocabulary: pa.Array
    # Transitions from the root, indexed by word. The last entry is for unknown words.
    from_root: np.ndarray
    # Indexed by state: the incoming edge, the failure link (longest proper suffix), and the output
    # link (longest pattern that is a suffix of the state).
    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    # Cumulative number of states, indexed by depth.
    level_ends: np.ndarray
    # The final state and label of each pattern, sorted by final state.
    finals: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        starts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> "Automaton":
        """Build an automaton from the non-empty patterns `words[start : start + length]`."""
        encoded = words.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        final_states = np.full(len(starts), ROOT)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=1)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = _pack_edge_keys(
                final_states[active], symbols[starts[active] + depth]
            )
            level, level_indices = np.unique(edge_keys, return_inverse=True)
            final_states[active] = level_indices + sum(map(len, levels))
            levels.append(level)

        from_root = np.full(len(encoded.dictionary) + 1, ROOT, np.int32)
        from_root[levels[1]] = 1 + np.arange(len(levels[1]))
        edges = np.concatenate(levels)
        order = np.argsort(final_states)
        automaton = cls(
            vocabulary=encoded.dictionary,
            from_root=from_root,
            edges=edges,
            failures=np.full(len(edges), ROOT, np.int32),
            outputs=np.full(len(edges), ROOT, np.int32),
            level_ends=np.cumsum([len(level) for level in levels]),
            finals=final_states[order].astype(np.int32),
            labels=labels[order].astype(np.int32),
        )
        automaton._link_suffixes()
        return automaton

    def occurrences(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the `start, end` span and final state of every match, sorted by start."""
        symbols = pc.index_in(words, self.vocabulary).fill_null(UNKNOWN_WORD).to_numpy()
        states = self.outputs[self._visit(symbols)]
        ends, matches = 1 + np.arange(len(states)), []
        while not matches or len(states):
            ends = ends[states != ROOT]
            states = states[states != ROOT]
            matches.append((ends, states))
            states = self.outputs[self.failures[states]]
        ends, states = map(np.concatenate, zip(*matches))
        starts = ends - np.searchsorted(self.level_ends, states, side="right")
        order = np.argsort(starts)
        return np.column_stack([starts, ends])[order], states[order]

    def labels_of(self, states: np.ndarray) -> list[int]:
        """Return the distinct labels of the patterns that end in any of the given states."""
        states = np.unique(states)
        offsets = np.searchsorted(self.finals, states)
        counts = np.searchsorted(self.finals, states, side="right") - offsets
        return np.unique(
            self.labels[np.repeat(offsets, counts) + concat_ranges(counts)]
        ).tolist()

    def _link_suffixes(self) -> None:
        """Compute `failures` and `outputs` by level. Each level depends only on shallower ones."""
        self.outputs[self.finals] = self.finals
        for level in (slice(*bounds) for bounds in pairwise(self.level_ends[1:])):
            parents, symbols = np.divmod(self.edges[level], 1 << WORD_BITS)
            self.failures[level] = self._step(self.failures[parents], symbols)
            suffix_outputs = self.outputs[self.failures[level]]
            self.outputs[level] = np.maximum(self.outputs[level], suffix_outputs)

    def _visit(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends on at most as many words as the longest pattern has. The text can therefore
        be split into vectorized lanes, each warmed up on the words that precede it.
        """
        warmup_length = len(self.level_ends) - 1
        padding = warmup_length, LANE_WORDS - len(symbols) % LANE_WORDS
        padded = np.pad(symbols, padding, constant_values=UNKNOWN_WORD)
        lanes = sliding_window_view(padded, warmup_length + LANE_WORDS)[::LANE_WORDS]
        lane_states = accumulate(
            lanes.T.copy(), self._step, initial=np.full(len(lanes), ROOT)
        )
        return np.array(list(lane_states)[-LANE_WORDS:]).T.ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until a transition matches."""
        next_states = self.from_root[symbols]
        pending = np.flatnonzero((states != ROOT) & (symbols != UNKNOWN_WORD))
        states = states[pending]
        while len(pending):
            edge_keys = _pack_edge_keys(states, symbols[pending])
            children = np.searchsorted(self.edges, edge_keys, side="right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            states = self.failures[states]
            still_pending = ~has_edge & (states != ROOT)
            pending = pending[still_pending]
            states = states[still_pending]
        return next_states


def _pack_edge_keys(parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return parents.astype(np.int64) << WORD_BITS | symbols
