"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, in independently decodable blocks.

The top 4 bits of a 64-bit word select how many equal-width codes are packed into the other 60, lowest bits first.
Ids of `ESCAPE` or more are encoded as `ESCAPE` and stored separately, so that they do not occupy a whole word.
"""

from dataclasses import dataclass

import numpy as np

from lumenfold.llm.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE = 2**20 - 1
BLOCK_IDS = 1024
_PAYLOAD_BITS = np.uint64(60)


@dataclass(frozen=True)
class EncodedBlocks:
    """Encoded ids. Block `b` starts at position `b * BLOCK_IDS`; the offset arrays locate its words and escapes."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _find_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes starting at each position."""
    selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    max_widths = np.frexp(codes.astype(np.float32))[1].astype(np.uint8)
    window_size = 1
    for count, width in zip(
        COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist(), strict=True
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover the next window.
        max_widths = np.maximum(
            max_widths[: window_size - count], max_widths[count - window_size :]
        )
        window_size = count
        selectors[: len(max_widths)] -= max_widths <= width
    return selectors


def _split_into_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector. Vectorized across blocks, one word per iteration."""
    selectors = _find_densest_selectors(codes)
    is_word_start = np.zeros(len(codes), bool)
    selector_by_remaining = np.searchsorted(-COUNTS, -np.arange(BLOCK_IDS + 1)).astype(
        np.uint8
    )
    cursors = np.arange(0, len(codes), BLOCK_IDS)
    block_ends = np.minimum(cursors + BLOCK_IDS, len(codes))
    while len(cursors):
        word_selectors = np.maximum(
            selectors[cursors], selector_by_remaining[block_ends - cursors]
        )
        selectors[cursors], is_word_start[cursors] = word_selectors, True
        cursors = cursors + COUNTS[word_selectors]
        is_active = cursors < block_ends
        cursors = cursors[is_active]
        block_ends = block_ends[is_active]
    starts = np.flatnonzero(is_word_start)
    return starts, selectors[starts]


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, code count, bit width) for each selector in use that has a nonzero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(
            WIDTHS[selector]
        )


def encode(ids: np.ndarray) -> EncodedBlocks:
    codes = np.minimum(ids, ESCAPE)
    starts, selectors = _split_into_words(codes)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= codes[word_starts + slot].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] |= payload
    escape_positions = np.flatnonzero(codes == ESCAPE)
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return EncodedBlocks(
        np.searchsorted(starts, bounds),
        np.searchsorted(escape_positions, bounds),
        words,
        ids[escape_positions],
    )


def decode(encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions `[start, stop)`, unpacking only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            ids[word_starts + slot] = payload >> np.uint64(slot * width) & np.uint64(
                2**width - 1
            )
    ids[ids == ESCAPE] = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]
