"""SentencePiece byte-pair encoding (BPE) tokenization, one Arrow batch at a time.

Each text starts as a sequence of characters. A priority queue holds the adjacent symbol pairs that form a piece,
ordered by the piece's score and then by position, and the top pair is merged until the queue is empty. Characters that
are not adjacent in any piece never merge, so texts are split between them and each distinct segment is encoded once.
"""

import codecs
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lumenfold.llm.arrays import from_binary, lengths_to_offsets, to_binary
from lumenfold.llm.tokens import ID_TYPE

SPACE_MARK = "▁"
SEGMENT_CACHE_SIZE = 400_000
_CODE_POINTS = codecs.lookup("utf-32-le")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def apply_bpe_merges(segment: str, costs: Mapping[str, float]) -> list[str]:
    """Return a segment's symbols after all BPE merges. `costs` maps each piece to its negated score.

    The symbol starting at `i` ends at `ends[i]`, and the previous symbol starts at `prev_starts[i]`. The heap uses
    lazy deletion: a pair stays queued when one of its symbols is merged elsewhere, and is skipped when popped.
    """
    length, get_cost = len(segment), costs.get
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    pair_costs = enumerate(map(get_cost, map(add, segment, segment[1:])))
    heap = [(cost, i, i + 1, i + 2) for i, cost in pair_costs if cost is not None]
    heapify(heap)
    while heap:
        _, left, middle, right = heappop(heap)
        if ends[left] != middle or ends[middle] != right:
            continue
        ends[left], ends[middle], prev_starts[right] = right, 0, left
        if left and (cost := get_cost(segment[prev_starts[left] : right])) is not None:
            heappush(heap, (cost, prev_starts[left], left, right))
        if (
            right < length
            and (cost := get_cost(segment[left : ends[right]])) is not None
        ):
            heappush(heap, (cost, left, right, ends[right]))
    return [segment[start:end] for start, end in enumerate(ends) if end]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(_CODE_POINTS.encode(text)[0], "<u4")


def _decode_utf8(byte_strings: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return byte_strings.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in byte_strings.to_pylist()
        )
        return pa.array([_UNDECODED_BYTE.sub("�", text) for text in escaped])


@dataclass
class PieceModel:
    """A SentencePiece BPE model that holds the model file's contents, so executors do not need the file.

    The `sentencepiece` library parses the model and applies its normalization rules.
    """

    definition: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self.definition,)

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _pieces(self) -> dict[str, int]:
        """The mapping from piece to id, excluding control, unknown and byte pieces."""
        processor = self.library
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        return {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(self.library.is_byte, ids)):
            raise ValueError(
                "the vocabulary has no pieces for single bytes to fall back on"
            )
        return np.array(ids, ID_TYPE)

    @cached_property
    def _neighbors(self) -> tuple[np.ndarray, np.ndarray]:
        """A compact index for each code point, and a matrix marking the index pairs that are adjacent in any piece."""
        bigrams = {
            piece[i : i + 2] for piece in self._pieces for i in range(len(piece) - 1)
        }
        bigrams = _to_code_points("".join(bigrams)).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        char_to_index = np.zeros(0x110000, np.int32)
        char_to_index[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[*char_to_index[bigrams].T] = True
        return char_to_index, adjacency

    @cached_property
    def _encode_segment(self) -> Callable[[bytes], bytes]:
        """A memoized function that encodes a segment's code points as token ids."""
        costs = {
            piece: -self.library.get_score(piece_id)
            for piece, piece_id in self._pieces.items()
        }
        encoded_pieces = {
            piece: ID_TYPE.type(piece_id).tobytes()
            for piece, piece_id in self._pieces.items()
        }
        byte_ids = self._byte_ids

        @lru_cache(SEGMENT_CACHE_SIZE)
        def encode(segment: bytes) -> bytes:
            symbols = apply_bpe_merges(_CODE_POINTS.decode(segment)[0], costs)
            return b"".join(
                [
                    encoded_pieces.get(symbol)
                    or byte_ids[list(symbol.encode())].tobytes()
                    for symbol in symbols
                ]
            )

        return encode

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with each text wrapped in BOS and EOS, and each text's start offset."""
        normalized, (char_to_index, adjacency) = (
            self.library.normalize(texts),
            self._neighbors,
        )
        code_points = _to_code_points("".join(normalized))
        offsets = lengths_to_offsets([len(text) for text in normalized])
        char_indices = char_to_index.take(code_points)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary(code_points, boundaries).dictionary_encode()
        encoded_segments = list(
            map(
                self._encode_segment, segments.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids, segment_offsets = from_binary(
            pa.array(encoded_segments, pa.binary()).take(segments.indices), ID_TYPE
        )
        offsets = segment_offsets[np.searchsorted(boundaries, offsets)]
        bos_eos_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(texts)
        )
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """The decoded bytes of every id (mid-text forms, then text-initial forms), and a mask of ids with no output."""
        processor = self.library
        inner_forms = [b""] * len(processor)
        inner_forms[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            inner_forms[piece_id] = bytes([byte])
        initial_forms = inner_forms.copy()
        dummy_prefix = processor.normalize("a").removesuffix("a")
        for piece, piece_id in self._pieces.items():
            inner_forms[piece_id] = piece.replace(SPACE_MARK, " ").encode()
            initial_forms[piece_id] = (
                piece.removeprefix(dummy_prefix).replace(SPACE_MARK, " ").encode()
            )
        return pa.array(inner_forms + initial_forms), np.array(
            [not surface for surface in inner_forms]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode rows of token ids to text. A control id produces no text, but terminates a run of byte tokens."""
        surfaces, is_control = self._surfaces
        surface_indices = ids.astype(np.int64)
        control_mask = is_control[ids]
        visible_positions = np.append(np.flatnonzero(~control_mask), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        surface_indices[first_visible[first_visible < offsets[1:]]] += len(is_control)
        data, byte_offsets = from_binary(surfaces.take(surface_indices))
        boundaries = np.union1d(offsets, np.flatnonzero(control_mask))
        data, segment_offsets = from_binary(
            _decode_utf8(to_binary(data, byte_offsets[boundaries]))
        )
        return to_binary(
            data, segment_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.string())
