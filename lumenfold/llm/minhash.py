"""Compute shingle sets and their MinHash signatures, one chunk of texts at a time.

Each shingle is represented by a 64-bit hash. Signatures use one-permutation hashing (Li et al., 2012) with
densification (Shrivastava, 2017), which needs only one hash per shingle regardless of the signature length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumenfold.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from lumenfold.llm.corpus import Words

_EMPTY_BIN = np.uint64(2**64 - 1)
# Unlike a `functools.cache`, a plain dict is serialized to the executors along with the code.
_PROBE_OFFSETS_CACHE: dict[int, np.ndarray] = {}


def as_ratio(threshold: float) -> tuple[int, int]:
    """Return a threshold as (numerator, denominator), so that a similarity of exactly 4/5 meets a threshold of 0.8."""
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


def _get_probe_offsets(num_bins: int) -> np.ndarray:
    """Return a fixed pseudorandom probe sequence per bin. Row `n` holds each bin's offset to its `n`-th probe."""
    if num_bins not in _PROBE_OFFSETS_CACHE:
        _PROBE_OFFSETS_CACHE[num_bins] = np.argsort(
            mix64(np.arange(1, num_bins * num_bins + 1)).reshape(num_bins, num_bins),
            axis=0,
        ) - np.arange(num_bins)
    return _PROBE_OFFSETS_CACHE[num_bins]


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts. Text `i` has the shingles `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_symbols(
        cls, symbols: np.ndarray, offsets: np.ndarray, width: int
    ) -> "Shingles":
        """Hash every sliding window of `width` symbols. A shorter row yields one shingle, and an empty row none."""
        lengths = np.diff(offsets)
        short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
        if len(short_rows):
            symbols = np.insert(
                symbols,
                np.repeat(offsets[short_rows + 1], width - lengths[short_rows]),
                0,
            )
            lengths[short_rows] = width
        num_windows = max(len(symbols) - width + 1, 0)
        hashes = symbols.copy()
        for shift in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes[:num_windows] += symbols[shift : shift + num_windows]
        ends = np.cumsum(lengths)[lengths > 0]
        is_full_window = np.ones(len(symbols), bool)
        is_full_window[
            concat_ranges(ends - width + 1, np.full(len(ends), width - 1))
        ] = False
        return cls(
            mix64(hashes[is_full_window]),
            lengths_to_offsets(np.maximum(lengths - width + 1, 0)),
        )

    @classmethod
    def of_words(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build word shingles after lowercasing A-Z and splitting on ASCII whitespace."""
        words = Words.of(pc.ascii_lower(texts))
        return cls.of_symbols(
            words.vocabulary_hashes()[words.codes], words.offsets, width
        )

    @classmethod
    def of_characters(cls, texts: pa.Array, width: int) -> "Shingles":
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) + np.uint64(1)
        return cls.of_symbols(
            code_points,
            lengths_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings))),
            width,
        )

    @classmethod
    def joined(cls, parts: Sequence["Shingles"]) -> "Shingles":
        sizes = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.concatenate([part.hashes for part in parts]), lengths_to_offsets(sizes)
        )

    def as_sets(self) -> "Shingles":
        """Return each text's shingles deduplicated and sorted in ascending order."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[self.offsets[self.offsets < len(hashes)]] = True
        return Shingles(
            hashes[is_first],
            self.offsets - np.searchsorted(np.flatnonzero(~is_first), self.offsets),
        )

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return `num_bins` MinHash values per text. Each value's collision probability is the Jaccard similarity."""
        bins = (
            (self.hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
        ).view(np.int64)
        min_hashes = np.full((len(self.offsets) - 1) * num_bins, _EMPTY_BIN)
        bins += np.repeat(
            np.arange(0, len(min_hashes), num_bins), np.diff(self.offsets)
        )
        np.minimum.at(min_hashes, bins, self.hashes)
        # Densification: fill each empty bin from the first non-empty bin in its probe sequence.
        is_filled = min_hashes != _EMPTY_BIN
        empty_indices = np.flatnonzero(
            ~is_filled & np.repeat(np.diff(self.offsets) > 0, num_bins)
        )
        bin_ids = empty_indices % num_bins
        for probe_offsets in _get_probe_offsets(num_bins):
            if not len(empty_indices):
                break
            source_indices = empty_indices + probe_offsets[bin_ids]
            min_hashes[empty_indices] = min_hashes[source_indices]
            unresolved = np.flatnonzero(~is_filled[source_indices])
            empty_indices = empty_indices[unresolved]
            bin_ids = bin_ids[unresolved]
        return min_hashes.reshape(-1, num_bins)

    @cached_property
    def _parities(self) -> np.ndarray:
        """A 512-bit parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        word_indices = (self.hashes >> np.uint64(61)).astype(np.uint8)
        is_first = run_start_mask(word_indices)
        is_first[self.offsets[self.offsets < len(word_indices)]] = True
        starts = np.flatnonzero(is_first)
        parities = np.zeros((len(self.offsets) - 1, 8), np.uint64)
        parity_words = np.bitwise_xor.reduceat(
            np.uint64(1) << (self.hashes.astype(np.uint8) & 63), starts
        )
        parities[
            np.searchsorted(self.offsets, starts, "right") - 1, word_indices[starts]
        ] = parity_words
        return parities

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return whether each pair's Jaccard similarity is at least `threshold`. Call on the result of `as_sets`."""
        numerator, denominator = as_ratio(threshold)
        starts = self.offsets[np.stack([left, right], axis=1)]
        ends = self.offsets[np.stack([left, right], axis=1) + 1]
        sizes = ends - starts
        overlap = np.zeros(len(left), np.int64)
        hamming_distances = np.bitwise_count(
            self._parities[left] ^ self._parities[right]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            sizes.min(axis=1), (sizes.sum(axis=1) - hamming_distances) // 2
        )
        candidates = np.flatnonzero(
            denominator * max_overlap >= numerator * (sizes.sum(axis=1) - max_overlap)
        )
        bounds = np.hstack([starts, ends])[candidates].tolist()
        for pair, (left_start, right_start, left_end, right_end) in zip(
            candidates, bounds, strict=True
        ):
            merged = np.concatenate(
                (self.hashes[left_start:left_end], self.hashes[right_start:right_end])
            )
            # The stable sort detects the two sorted runs and only has to merge them.
            merged.sort(kind="stable")
            overlap[pair] = np.count_nonzero(merged[1:] == merged[:-1])
        return (overlap > 0) & (
            denominator * overlap >= numerator * (sizes.sum(axis=1) - overlap)
        )
