"""Build a bin-packing plan for sequences from a histogram of piece lengths.

Each step repeats a combination of lengths as often as the remaining counts allow, so runtime and
plan size depend on the sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Lengths = tuple[int, ...]

_SLACK_FRACTIONS = (0, 0.001, 0.002, 0.004, 0.008, 0.016, 0.032, 0.064)


class PackingPattern(NamedTuple):
    """An ordered combination of piece lengths shared by ``repeats`` sequences."""

    lengths: Lengths
    repeats: int


def plan_patterns(length_counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``length_counts[length]`` pieces of each length.

    Pieces that fill a sequence exactly in pairs are matched first, which is always optimal. The
    rest are packed longest first, filling gaps exactly with pairs and triples. If a gap has no
    exact complement, the best-fit piece is added and the search repeats on the remaining space.

    When short pieces are scarce, they can be conserved by accepting a single piece that nearly
    fills a gap. Several slack tolerances are therefore tried, and the first plan with the fewest
    sequences is returned.
    """
    if any(not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Piece lengths must be from 1 to {capacity}")
    slack_values = sorted({int(fraction * capacity) for fraction in _SLACK_FRACTIONS})
    plans = (_plan_with_slack(length_counts, capacity, slack) for slack in slack_values)
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _plan_with_slack(
    length_counts: dict[int, int], capacity: int, slack: int
) -> list[PackingPattern]:
    index = _SumIndex(length_counts, capacity)
    patterns = []
    lengths_desc = sorted(length_counts, reverse=True)
    for length in lengths_desc:
        if index.available(pair := (length, capacity - length)):
            patterns.append(index.consume(pair))
    for length in lengths_desc:
        while index.available(selected := (length,)):
            while best_fit := index.best_fit(selected):
                within_slack = sum(selected + best_fit) >= capacity - slack
                selected += (
                    best_fit
                    if within_slack
                    else index.exact_complement(selected) or best_fit
                )
            patterns.append(index.consume(selected))
    return patterns


class _SumIndex:
    """A subset-sum index over singles, pairs and triples of the remaining piece lengths.

    Sums are small integers, so they index the arrays directly. Each entry counts the ordered
    combinations with that sum, and is updated as lengths are exhausted.
    """

    def __init__(self, length_counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(length_counts)] = list(length_counts.values())
        self.singles = np.sign(self.stock)
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def available(self, lengths: Lengths) -> int:
        """Return how many times the combination can be formed from the remaining pieces."""
        return min(
            int(self.stock[length]) // n for length, n in Counter(lengths).items()
        )

    def exact_complement(self, selected: Lengths) -> Lengths:
        """Return the fewest lengths (up to three) that fill ``selected`` to capacity, or ``()``."""
        gap = self.capacity - sum(selected)
        searches = (self._singles(gap), self._pairs(gap), self._triples(gap))
        return self._first_available(
            selected, (candidate for search in searches for candidate in search)
        )

    def best_fit(self, selected: Lengths) -> Lengths:
        """Return the longest available piece that fits alongside ``selected``, or ``()``."""
        candidates = np.flatnonzero(self.singles[: self.capacity - sum(selected) + 1])
        return self._first_available(
            selected, ((int(length),) for length in candidates[::-1])
        )

    def consume(self, lengths: Lengths) -> PackingPattern:
        """Allocate the combination as many times as possible and return the resulting pattern."""
        repeats = self.available(lengths)
        for length in lengths:
            self.stock[length] -= repeats
            if not self.stock[length]:
                self._remove(length)
        return PackingPattern(lengths, repeats)

    def _first_available(
        self, selected: Lengths, candidates: Iterator[Lengths]
    ) -> Lengths:
        return next(
            (
                candidate
                for candidate in candidates
                if self.available(selected + candidate)
            ),
            (),
        )

    def _singles(self, total: int) -> Iterator[Lengths]:
        if self.singles[total]:
            yield (total,)

    def _pairs(self, total: int) -> Iterator[Lengths]:
        """Yield pairs summing to ``total``, most plentiful first to avoid exhausting lengths."""
        if self.pairs[total]:
            first_lengths = self._splits(total, self.singles, parts=2)
            pair_counts = np.minimum(
                self.stock[first_lengths], self.stock[total - first_lengths]
            )
            for first in first_lengths[
                np.argsort(-pair_counts, kind="stable")
            ].tolist():
                yield first, total - first

    def _triples(self, total: int) -> Iterator[Lengths]:
        if self.triples[total]:
            for first in self._splits(total, self.pairs, parts=3).tolist():
                yield from ((first, *pair) for pair in self._pairs(total - first))

    def _splits(
        self, total: int, remainder_counts: np.ndarray, parts: int
    ) -> np.ndarray:
        """Return the available lengths for which ``remainder_counts[total - length]`` is non-zero.

        Lengths closest to ``total / parts`` come first.
        """
        lengths = np.flatnonzero(
            self.singles[: total + 1] * remainder_counts[total::-1]
        )
        return lengths[np.argsort(abs(parts * lengths - total), kind="stable")]

    def _remove(self, length: int) -> None:
        """Remove all combinations containing ``length`` from the index."""

        def shift_by_length(table: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [np.zeros(length, np.int64), table[: len(table) - length]]
            )

        old_singles = self.singles.copy()
        old_pairs = self.pairs
        self.singles[length] = 0
        # Count combinations by the first position of this length to avoid double counting.
        pairs_with_other_first = old_pairs - shift_by_length(old_singles)
        self.pairs = pairs_with_other_first - shift_by_length(self.singles)
        self.triples -= shift_by_length(old_pairs + pairs_with_other_first + self.pairs)
