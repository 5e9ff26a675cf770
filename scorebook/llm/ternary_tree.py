"""A ternary search tree over sequences of comparable symbols.

Each node represents a prefix. Its one-symbol extensions form a binary search tree below it, so even
a prefix with a million continuations needs no child lookup table (Bentley and Sedgewick, "Fast
Algorithms for Sorting and Searching Strings", SODA 1997). All operations are iterative.
"""

from collections.abc import Iterator, Sequence

from scorebook.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The empty prefix. Nothing links to the root, so this value doubles as the null link.
ROOT = 0


class TernaryTree:
    """A prefix tree of sorted sequences, balanced by inserting medians first.

    `ends` maps each sequence to its terminal node. `holders` maps each node to the index of a
    sequence that passes through it.
    """

    def __init__(self, sequences: Sequence[Sequence]):
        self.symbols, self.holders = [None], [None]
        self.lower = [ROOT]
        self.equal = [ROOT]
        self.higher = [ROOT]
        self.ends = [ROOT] * len(sequences)
        for index in iter_medians_first(len(sequences)):
            self.ends[index] = self._insert(sequences[index], index)

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield `(node, parent prefix node, prefix length)` for each non-root node, in preorder."""
        stack = [(self.equal[ROOT], ROOT, 1)]
        while stack:
            node, parent, length = stack.pop()
            if node != ROOT:
                yield node, parent, length
                stack.append((self.higher[node], parent, length))
                stack.append((self.lower[node], parent, length))
                stack.append((self.equal[node], node, length + 1))

    def _insert(self, sequence: Sequence, index: int) -> int:
        node, symbols = ROOT, self.symbols
        for symbol in sequence:
            links = self.equal
            while (child := links[node]) != ROOT and symbols[child] != symbol:
                node = child
                links = self.lower if symbol < symbols[child] else self.higher
            if child == ROOT:
                child = links[node] = len(symbols)
                symbols.append(symbol)
                self.holders.append(index)
                for link_array in (self.lower, self.equal, self.higher):
                    link_array.append(ROOT)
            node = child
        return node


def iter_medians_first(count: int) -> Iterator[int]:
    """Yield the indices below `count`, each range's midpoint before those of its two halves."""
    ranges = [(0, count)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            yield (middle := (start + stop) // 2)
            ranges += (middle + 1, stop), (start, middle)
