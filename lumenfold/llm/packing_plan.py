"""Bin packing on a length histogram: exact complements first, then best fit for the remainder.

The plan is a list of patterns, each a combination of lengths and the number of sequences that use it. Plan size and
planning time depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, order=True)
class Pattern:
    lengths: tuple[int, ...]
    sequences: int


class SumIndex:
    """Index of the sums reachable with one, two or three of the available lengths.

    `ways[n][total]` counts the ordered choices of `n` available lengths with that total. An exhausted
    length is removed from these tables in linear time. The tables ignore how many pieces of each length
    remain, so `complement` checks that.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        singles = (counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: len(counts)]
        self.ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: len(counts)],
        }

    def take(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return

        def shift(multiple: int, ways: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), ways])[
                : len(ways)
            ]

        identity = np.eye(1, len(self.counts), dtype=np.int64)[0]
        self.ways[1][length] = 0
        self.ways[2] -= 2 * shift(1, self.ways[1]) + shift(2, identity)
        self.ways[3] -= (
            3 * shift(1, self.ways[2]) + 3 * shift(2, self.ways[1]) + shift(3, identity)
        )

    def complement(
        self, chosen: tuple[int, ...], gap: int, num_parts: int
    ) -> tuple[int, ...] | None:
        """Extend `chosen` with `num_parts` available lengths that sum to `gap`, none longer than the last chosen.

        The most even split is tried first, which saves the short pieces for small gaps.
        """
        if num_parts == 0:
            return None if gap else chosen
        if not self.ways[num_parts][gap]:
            return None
        candidates = np.arange(-(-gap // num_parts), min(gap, chosen[-1]) + 1)
        is_feasible = self.counts[candidates] > 0
        if num_parts > 1:
            is_feasible &= self.ways[num_parts - 1][gap - candidates] > 0
        for length in candidates[is_feasible].tolist():
            if self.counts[length] > chosen.count(length):
                if solution := self.complement(
                    (*chosen, length), gap - length, num_parts - 1
                ):
                    return solution
        return None


def _fill_gap_exactly(
    index: SumIndex, prefix: tuple[int, ...], gap: int
) -> Iterator[Pattern]:
    """Exactly fill the gap after a prefix of equal lengths, using as few pieces as possible, while pieces remain."""
    for num_parts in range(4):
        while index.counts[prefix[0]] >= len(prefix) and (
            lengths := index.complement(prefix, gap, num_parts)
        ):
            required = Counter(lengths)
            num_sequences = int(
                min(
                    index.counts[length] // repeats
                    for length, repeats in required.items()
                )
            )
            for length, repeats in required.items():
                index.take(length, repeats * num_sequences)
            yield Pattern(lengths, num_sequences)


def _find_exact_patterns(index: SumIndex, length: int) -> Iterator[Pattern]:
    """Yield the patterns that fill a sequence exactly and whose longest piece has the given length."""
    capacity = len(index.counts) - 1
    # Start with several copies of a short piece, so that three more of at most that length can fill the sequence.
    for repeats in range(capacity // length, max(capacity // length - 3, 0), -1):
        yield from _fill_gap_exactly(
            index, (length,) * repeats, capacity - repeats * length
        )


def _reserve_pieces(
    index: SumIndex, gap: int, num_pieces: int, reserved: np.ndarray
) -> None:
    """Move the `num_pieces` longest pieces that fit in `gap` from the index to the `reserved` counts."""
    while num_pieces and len(candidates := np.flatnonzero(index.counts[: gap + 1])):
        num_taken = min(num_pieces, index.counts[candidates[-1]])
        index.take(candidates[-1], num_taken)
        reserved[candidates[-1]] += num_taken
        num_pieces -= num_taken


def best_fit_patterns(counts: np.ndarray) -> list[Pattern]:
    """Run best-fit decreasing, processing all sequences of a pattern at once."""
    capacity, by_gap = len(counts) - 1, []
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect_left(by_gap, (length,))
            gap, pattern = (
                by_gap.pop(best_idx)
                if best_idx < len(by_gap)
                else (capacity, Pattern((), remaining))
            )
            repeats = min(gap // length, remaining)
            num_sequences = min(pattern.sequences, remaining // repeats)
            insort(
                by_gap,
                (
                    gap - repeats * length,
                    Pattern(pattern.lengths + (length,) * repeats, num_sequences),
                ),
            )
            if pattern.lengths and num_sequences < pattern.sequences:
                insort(
                    by_gap,
                    (gap, Pattern(pattern.lengths, pattern.sequences - num_sequences)),
                )
            remaining -= repeats * num_sequences
    return [pattern for _, pattern in by_gap]


def _pack_residuals(exact: list[Pattern], residual: np.ndarray) -> list[Pattern]:
    """Pack the `residual` counts by best fit.

    Exact patterns may have used up the short pieces that the residual ones need, so backtrack by repeatedly undoing
    the second half of them. Return the plan with the fewest sequences, breaking ties by the most exact patterns.
    """
    plans = []
    capacity = len(residual) - 1
    residual = residual.copy()
    while True:
        best_fit = best_fit_patterns(residual)
        plans.append(exact + best_fit)
        if (
            not exact
            or sum((capacity - sum(p.lengths)) * p.sequences for p in best_fit)
            < capacity
        ):
            return min(plans, key=lambda plan: sum(p.sequences for p in plan))
        exact, reverted = exact[: len(exact) // 2], exact[len(exact) // 2 :]
        for pattern in reverted:
            np.add.at(residual, list(pattern.lengths), pattern.sequences)


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that cover exactly the pieces in `histogram`, a mapping of length to count."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    index = SumIndex(counts)
    reserved = np.zeros_like(counts)
    exact = []
    for length in range(capacity, 0, -1):
        exact += _find_exact_patterns(index, length)
        if 2 * length > capacity:
            # Leftovers of this length need their own sequences anyway, so keep their fillers from starting new ones.
            _reserve_pieces(index, capacity - length, index.counts[length], reserved)
    return _pack_residuals(exact, index.counts + reserved)
