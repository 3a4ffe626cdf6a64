"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of a single task.

Only a sample of the suffixes is ranked up front: those whose position modulo `PERIOD` is in `DIFFERENCE_COVER`.
For any two suffixes, some shift below `PERIOD` moves both into the sample. Suffixes that share their first
`PERIOD` bytes can therefore be ordered by comparing two ranks, however long their common prefix is. This lets
each bucket of suffixes be sorted independently, without holding the full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from lumenfold.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
)

PERIOD = 32
# Every residue modulo `PERIOD` is the difference of two of these numbers.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 2**17

_WORD_BYTES = 8
_COVER_INDEX = np.array(
    [
        DIFFERENCE_COVER.index(residue) if residue in DIFFERENCE_COVER else -1
        for residue in range(PERIOD)
    ]
)
_SAMPLED_AFTER = (
    _COVER_INDEX[(np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD] >= 0
)
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)


class _SortState:
    """Partially sorted items. `starts_group` marks the start of each run of items that are still tied."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.starts_group = np.arange(len(items)) == 0
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using one more sort key per index in `tied`. Groups whose keys are all equal are skipped."""
        tied = self.tied
        is_group_start = self.starts_group[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(tied) + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        unsorted_indices = np.flatnonzero(needs_sort[group_ids])
        key_order = unsorted_indices[np.argsort(keys[unsorted_indices])]
        order = key_order[stable_argsort(group_ids[key_order])]
        self.items[tied[unsorted_indices]] = self.items[tied[order]]
        is_group_start[unsorted_indices] |= run_start_mask(keys[order])
        self.starts_group[tied] = is_group_start
        self.tied = (
            tied[~(is_group_start & np.append(is_group_start[1:], True))]
            if len(tied)
            else tied
        )

    def group_places(self, indices: np.ndarray) -> np.ndarray:
        """Return the start index of the group containing each of `indices`, which must cover whole groups."""
        return np.maximum.accumulate(indices * self.starts_group[indices])


class SuffixSorter:
    """Sorts suffixes of `text` as if it were zero-padded, with the shorter suffix first on ties."""

    def __init__(self, text: np.ndarray):
        num_periods = len(text) // PERIOD + 2
        padded = np.pad(text, (0, (num_periods + 1) * PERIOD + _WORD_BYTES - len(text)))
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES + 1, "<u8", padded, strides=(1,)
        )
        self._ranks = self._rank_sample(num_periods)

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
        return self._words[positions].byteswap()

    def _by_period(self, positions: np.ndarray) -> _SortState:
        state = _SortState(positions)
        for depth in range(0, PERIOD, _WORD_BYTES):
            state.refine(self._word_at(state.items[state.tied] + depth))
        return state

    @staticmethod
    def _sample_number(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & (PERIOD - 1)]
        )

    def _rank_sample(self, num_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Steps are whole periods, so they stay within the sample."""
        state = self._by_period(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )
        state.items = self._sample_number(state.items)
        sample_size = len(state.items)
        step = len(DIFFERENCE_COVER)
        ranks = np.zeros(sample_size, np.int32)
        stale_indices = np.arange(sample_size)
        while len(stale_indices):
            ranks[state.items[stale_indices]] = state.group_places(stale_indices) + 1
            stale_indices = state.tied
            lookahead = state.items[stale_indices] + step
            state.refine(
                np.where(
                    lookahead < sample_size,
                    ranks.take(lookahead, mode="clip"),
                    -lookahead,
                )
            )
            step *= 2
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _COMMON_SHIFT[left & (PERIOD - 1), right & (PERIOD - 1)]
        return np.sign(
            self._ranks[self._sample_number(left + shift)]
            - self._ranks[self._sample_number(right + shift)]
        )

    def _sort_bucket(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort on sample ranks, vectorized across all tied groups."""
        state = self._by_period(positions)
        while len(state.tied):
            suffixes = state.items[state.tied]
            offsets = run_offsets(state.group_places(state.tied))
            sizes = np.diff(offsets)
            pivot_offsets = (
                mix64(suffixes[offsets[:-1]] + sizes) % sizes.astype(np.uint64)
            ).view(np.int64)
            state.refine(
                self._compare_tied(
                    suffixes, np.repeat(suffixes[offsets[:-1] + pivot_offsets], sizes)
                )
            )
        return state.items

    def sorted_buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield `positions` in suffix order, bucket by bucket. Suffixes with the same first word share a bucket."""
        num_buckets = len(positions) // bucket_suffixes + 1
        sample = np.sort(
            self._word_at(positions[:: max(len(positions) // (32 * num_buckets), 1)])
        )
        splitters = sample[np.arange(1, num_buckets) * len(sample) // num_buckets]
        bucket_ids = np.searchsorted(splitters, self._word_at(positions))
        for bucket in np.split(
            positions[stable_argsort(bucket_ids)],
            lengths_to_offsets(np.bincount(bucket_ids))[1:-1],
        ):
            if len(bucket):
                yield self._sort_bucket(bucket)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each pair of suffixes shares its first `length` bytes. `length` must be at least 8."""
        matching_pairs = np.arange(len(left))
        for depth in [
            length - _WORD_BYTES,
            *range(0, length - _WORD_BYTES, _WORD_BYTES),
        ]:
            matching_pairs = matching_pairs[
                self._words[left[matching_pairs] + depth]
                == self._words[right[matching_pairs] + depth]
            ]
        return np.bincount(matching_pairs, minlength=len(left)) > 0


def find_duplicate_positions(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return, in ascending order, the `positions` whose next `length` bytes also occur at an earlier one of them."""
    sorter = SuffixSorter(text)
    duplicates = [positions[:0]]
    for suffixes in sorter.sorted_buckets(positions):
        starts = np.flatnonzero(
            np.append(True, ~sorter.share_prefix(suffixes[:-1], suffixes[1:], length))
        )
        first_occurrences = np.repeat(
            np.minimum.reduceat(suffixes, starts), np.diff(starts, append=len(suffixes))
        )
        duplicates.append(suffixes[suffixes != first_occurrences])
    return np.sort(np.concatenate(duplicates))
