"""Encode a corpus as chunks of word ids, so that its texts are tokenized only once.

A token is a word with ASCII letters lowercased, or an end-of-text marker. The vocabulary assigns ids from 1 in
descending order of frequency, so ids compress well and a word's count can be derived from its id alone.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, sort_array

from lumenfold.llm.arrays import (
    hash_to_bucket,
    from_binary,
    from_list,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    build_records,
    to_binary,
)
from lumenfold.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    Words,
    prepare_documents,
    map_chunks,
)
from lumenfold.llm.exchange import BUCKET_RECORDS, settle, task_count
from lumenfold.llm.record_tables import (
    COUNT,
    DEALT,
    RECORDS,
    LookupRequest,
    pack_by_bucket,
    look_up,
    map_each_row,
    pack_records,
    count_records,
    sum_by_key,
    unpack_records,
)
from lumenfold.operators.timelines import with_running_values
from lumenfold.sources.folders import temporary_folder

# Sentinel id for out-of-vocabulary words and positions before the start of a text.
NO_WORD = 0
EMPTY_CONTEXT = np.uint64(0)
END_HASH = np.uint64(0)

# A chunk has one record per token: its id or, before ids are assigned, its index in the chunk's `alphabet`.
CHUNKS_SCHEMA = f"chunk bigint, doc_ids array<bigint>, lengths array<bigint>, {RECORDS}"
WORD_DTYPE = np.dtype([("key", "<u8"), ("id", "<u8")])
_CODE_DTYPE = np.dtype("<i4")
_LISTED_IDS = 2**18


def extend_contexts(
    contexts: np.ndarray | np.uint64, previous_ids: np.ndarray
) -> np.ndarray:
    """Return the keys of contexts extended by one preceding word.

    Keys are hashes, except that a single-word context stores a 32-bit id directly. Most keys in a model are of that
    kind, and they compress to less than half the size of a hash.
    """
    is_raw = (contexts == EMPTY_CONTEXT) & (previous_ids.itemsize <= 4)
    if not is_raw.any():
        return mix64(contexts + previous_ids)
    raw_keys = previous_ids.astype(np.uint64) << 32
    return (
        raw_keys
        if is_raw.all()
        else np.where(is_raw, raw_keys, mix64(contexts + previous_ids))
    )


@dataclass(frozen=True)
class WordCounts:
    """Word frequency histogram: `words[i]` distinct words occur `counts[i]` times each, sorted by descending count.

    A corpus of `n` tokens has at most `sqrt(2 n)` distinct counts, so this is always small enough to broadcast.
    """

    counts: np.ndarray
    words: np.ndarray

    @cached_property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    @cached_property
    def types(self) -> int:
        return int(self.words.sum())

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u4" if self.types + 1 < 2**32 else "<u8")

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(lengths_to_offsets(self.words), ids.astype(np.int64))
        ]

    @cached_property
    def _listed(self) -> np.ndarray:
        return self._searched(np.arange(min(self.types + 1, _LISTED_IDS)))

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._listed.take(ids.astype(np.intp), mode="clip")
        uncached = np.flatnonzero(ids >= _LISTED_IDS)
        counts[uncached] = self._searched(ids[uncached])
        return counts


@dataclass(frozen=True)
class Tokens:
    """A chunk's token `ids` and the token count of each of its texts."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch | pa.Table, counts: WordCounts) -> "Tokens":
        return cls(
            unpack_records(chunk, counts.id_type), from_list(chunk["lengths"])[0]
        )

    @cached_property
    def _history_lengths(self) -> np.ndarray:
        return concat_ranges(1, self.lengths).astype(np.int32)

    def before(self, positions: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
        """Return the ids `distance` tokens before `positions`.

        An end token precedes every text; the first text wraps around to the end token of the last.
        """
        return self.ids.take(positions - distance, mode="wrap") * (
            self._history_lengths[positions] >= distance
        )

    def contexts(
        self,
        max_depth: int,
        may_exist: Callable[[np.ndarray], np.ndarray],
        positions: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, yield the positions and context keys of tokens whose contexts so far may all exist."""
        words = np.roll(self.ids, 1) if positions is None else self.before(positions, 1)
        positions = np.arange(len(words)) if positions is None else positions
        contexts = EMPTY_CONTEXT
        for depth in range(1, max_depth + 1):
            words = self.before(positions, depth) if depth > 1 else words
            contexts = extend_contexts(contexts, words)
            candidates = np.flatnonzero((words != NO_WORD) & may_exist(contexts))
            positions = positions.take(candidates)
            contexts = contexts.take(candidates)
            yield positions, contexts


def split_words(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into `CHUNKS_SCHEMA` rows, each with an `alphabet` of distinct 64-bit token hashes."""

    def tokenize_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        doc_ids = chunk["doc_id"].to_numpy()
        codes = np.insert(
            words.codes.astype(_CODE_DTYPE, copy=False),
            words.offsets[1:],
            len(words.vocabulary),
        )
        alphabet = np.append(words.vocabulary_hashes(), END_HASH)
        packed_alphabet = to_binary(alphabet, lengths_to_offsets([len(alphabet)]))
        yield doc_ids[:1], [doc_ids], [np.diff(words.offsets) + 1], *pack_records(
            codes
        ), packed_alphabet

    return map_chunks(
        prepare_documents(docs),
        tokenize_chunk,
        f"{CHUNKS_SCHEMA}, alphabet binary",
        CHUNK_BYTES // 2,
    )


@dataclass(frozen=True)
class Vocabulary:
    """A `table` of `WORD_DTYPE` records that maps each distinct token's hash to its id."""

    table: DataFrame
    counts: WordCounts

    @classmethod
    def of(cls, chunks: DataFrame) -> "Vocabulary":
        """Build a vocabulary from materialized `split_words` output, deriving ranks from per-bucket histograms."""
        num_buckets = task_count(
            chunks.sparkSession, count_records(chunks), 4 * BUCKET_RECORDS
        )

        def count_tokens(chunk: pa.RecordBatch) -> Iterator[Columns]:
            alphabet, _ = from_binary(chunk["alphabet"], np.uint64)
            counts = np.bincount(unpack_records(chunk, _CODE_DTYPE))
            yield pack_by_bucket(
                build_records(COUNT, alphabet, counts)[counts > 0],
                hash_to_bucket(alphabet[counts > 0], num_buckets),
            )

        def add_histogram(row: pa.RecordBatch) -> Iterator[Columns]:
            if len(records := unpack_records(row, COUNT)):
                frequencies, num_words = np.unique(records["count"], return_counts=True)
                yield records["key"][:1].astype(np.int64), [frequencies], [
                    num_words
                ], *row.columns

        def assign_ids(row: pa.RecordBatch) -> Iterator[Columns]:
            (last_ids, _), (num_words, _) = from_list(row["last_ids"]), from_list(
                row["words"]
            )
            records = unpack_records(row, COUNT)
            keys = records["key"][np.argsort(records["count"], kind="stable")]
            yield pack_records(
                build_records(
                    WORD_DTYPE, keys, concat_ranges(last_ids - num_words + 1, num_words)
                )
            )

        with temporary_folder(chunks.sparkSession) as scratch:
            token_counts = sum_by_key(
                map_each_row(chunks, count_tokens, DEALT), num_buckets
            )
            with_histograms = map_each_row(
                token_counts,
                add_histogram,
                f"part bigint, times array<bigint>, words array<bigint>, {RECORDS}",
            )
            parts = settle(with_histograms, scratch / "parts")
            groups = parts.select(
                "part", inline(arrays_zip("times", "words"))
            ).withColumn("rarity", -col("times"))
            ranked = with_running_values(
                groups, [], ["rarity", "part"], sums={"last_id": col("words")}
            )
            last_ids = ranked.groupBy("part").agg(
                sort_array(collect_list("last_id"), asc=False).alias("last_ids")
            )
            table = settle(
                map_each_row(parts.join(last_ids, "part"), assign_ids, RECORDS)
            )
            histogram = (
                groups.groupBy("times")
                .sum("words")
                .toArrow()
                .sort_by([("times", "descending")])
            )
        return cls(
            table, WordCounts(*(column.to_numpy() for column in histogram.columns))
        )

    def number(self, chunks: DataFrame) -> DataFrame:
        """Map materialized `split_words` output to word ids, returning a materialized `CHUNKS_SCHEMA` table."""
        id_type = self.counts.id_type

        def build_request(chunk: pa.Table) -> LookupRequest:
            def apply_ids(words: np.ndarray) -> Columns:
                return *chunk.columns[:3], *pack_records(
                    words["id"].astype(id_type)[unpack_records(chunk, _CODE_DTYPE)]
                )

            return from_binary(chunk["alphabet"], np.uint64)[0], apply_ids

        return settle(
            look_up(chunks, build_request, self.table, WORD_DTYPE, CHUNKS_SCHEMA)
        )
