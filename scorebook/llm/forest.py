"""An LSH forest that uses MinHash signatures as labels.

Each tree is a prefix trie with one label per set, and each level of a label is a byte derived from
one MinHash value. Two sets with Jaccard similarity s collide on a level with probability at least
s, so more similar sets share longer prefixes (Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning
Indexes for Similarity Search", WWW 2005). A trie is stored as its sorted labels, so each node is a
contiguous run.

A search starts with full labels and shortens the prefix one level at a time, which produces more
candidate pairs. It stops when the recall estimated from verified links reaches the target, so a
corpus of very close duplicates is searched with longer prefixes, and fewer candidates, than one
whose duplicates are less similar.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LEVELS = 8
LEVEL_BITS = 8
SHINGLE_BATCH_SIZE = 512
LABEL_BATCH_SIZE = 1 << 20
# Prevents floating-point rounding from putting a ratio such as 4 / 5 below the threshold 0.8.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds pairs with similarity of at least `threshold` at a target `recall`."""

    threshold: float = 0.8
    recall: float = 0.999_999
    trees: int = 40

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.recall_at(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )
        rng = np.random.default_rng(0)
        multipliers = rng.integers(2**32, size=self.trees * LEVELS, dtype=np.uint32) | 1
        object.__setattr__(self, "_multipliers", multipliers)

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a non-empty set's label in each tree from the 64-bit hashes of its elements."""
        keys = (shingles >> 32).astype(np.uint32)[:, None]
        batches = (
            keys[start : start + SHINGLE_BATCH_SIZE]
            for start in range(0, len(keys), SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.minimum.reduce(
            [(batch * self._multipliers).min(0) for batch in batches]
        )
        levels = (min_hashes * np.uint32(0x9E3779B1)) >> (32 - LEVEL_BITS)
        return levels.astype(np.uint8).view("<i8")

    def recall_at(self, similarity, depth):
        """Return the probability that two sets share a `depth`-level prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def measured_recall(
        self, probes: Sequence[tuple[int, float, int]], depth: int
    ) -> float:
        """Estimate the recall of `depth`-level prefixes from a sample of verified links.

        `probes` holds link counts grouped by longest common prefix in any tree and by similarity.
        A link found with probability p is weighted by 1 / p, which accounts for misses even when
        the sample is too small to contain one. One extra link is assumed at the threshold.
        """
        found_probes = [
            (similarity, links)
            for levels, similarity, links in probes
            if levels >= depth
        ]
        found_links = sum(links for _, links in found_probes)
        observed_misses = sum(links for *_, links in probes) - found_links
        estimated_misses = sum(
            n / self.recall_at(s, depth) - n
            for s, n in [*found_probes, (self.threshold, 1)]
        )
        return (
            found_links / (found_links + max(observed_misses, estimated_misses))
            if found_links
            else 0.0
        )

    def search_depth(self, probes: Sequence[tuple[int, float, int]]) -> int:
        """Return the longest prefix whose measured recall meets the target, at least `safe_depth`."""
        depth = LEVELS
        while (
            depth > self.safe_depth()
            and self.measured_recall(probes, depth) < self.recall
        ):
            depth -= 1
        return depth

    def safe_depth(self, size: int | None = None) -> int:
        """Return the longest prefix that is safe for sets of `size` elements, or of any size if None.

        At this depth, even the set's least similar possible match is found with the target recall.
        """
        min_similarity = self.threshold
        if size is not None:
            intersection_sizes = np.arange(np.ceil(size * self._floor), size + 1)
            min_similarity = (
                intersection_sizes / np.floor(intersection_sizes / self._floor)
            ).min()
        depth = LEVELS
        while self.recall_at(max(min_similarity, self.threshold), depth) < self.recall:
            depth -= 1
        return depth

    def are_similar(self, intersection_size, union_size):
        """Check whether the Jaccard similarity reaches the threshold. Accepts arrays or columns."""
        return intersection_size >= self._floor * union_size

    @property
    def _floor(self) -> float:
        return self.threshold - TOLERANCE


@dataclass(frozen=True)
class Leaves:
    """A group of sets under one trie node, with each set's per-tree labels and safe depth."""

    labels: np.ndarray
    depths: np.ndarray

    def first_met(self, other: "Leaves", tree: int) -> np.ndarray:
        """Return a mask of the pairs that collide first in `tree` as prefixes shorten in all trees.

        That is the tree in which their labels share the longest prefix. This assigns each candidate
        pair to a single node, so no pair is verified or counted twice.
        """
        pair_mask = np.empty((len(self.labels), len(other.labels)), bool)
        step = max(LABEL_BATCH_SIZE // other.labels.size, 1)
        for rows in (
            slice(start, start + step) for start in range(0, len(pair_mask), step)
        ):
            differences = (self.labels[rows, None] ^ other.labels).view(np.uint64)
            depths = np.maximum.outer(self.depths[rows], other.depths).astype(np.uint64)
            shares_prefix = label_prefix(differences[:, :, tree], depths) == 0
            pair_mask[rows] = shares_prefix & (differences.argmin(2) == tree)
        return pair_mask


def label_prefix(labels: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
    """Return the first `depth` levels of each label, which identify a trie node."""
    return labels >> (LEVEL_BITS * (LEVELS - depth))
