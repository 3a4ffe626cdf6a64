"""Corpus helpers shared by the operators: deduplication by id, size-bounded chunking and word tokenization."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from lumenfold.functions.columns import quoted
from lumenfold.llm.arrays import lengths_to_offsets, slices
from lumenfold.operators.batches import arrow_schema
from lumenfold.operators.sizes import spread

CHUNK_BYTES = 8 * 2**20
_LEAN_WORKERS = ContextVar("lean_workers", default=False)

Columns = Sequence[np.ndarray | pa.Array]


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Drop rows with a null key, and keep the row with the greatest `value` for each key.

    A scan of the key column checks for duplicates first. If there are none, the full rows are not shuffled.
    """
    non_null_df = df.where(col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return non_null_df
    row = struct(*map(quoted, df.columns))
    return (
        non_null_df.groupBy(key)
        .agg(max_by(row, struct(value, to_json(row))).alias("row"))
        .select("row.*")
    )


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text`, deduplicated by id and with enough partitions for all cores."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return spread(deduplicate_by_key(texts, "doc_id", "text"))


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key cast to a string, modulo `num_folds`, equals `fold`."""
    return crc32(col(key).cast("string").cast("binary")) % num_folds == fold


def byte_slices(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Split a string or binary column into row ranges of at most `limit` bytes. An oversized value is not split."""
    return slices(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy()), limit
    )


def release_memory() -> None:
    """Release the worker's unused Arrow pool memory to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def lean_workers() -> Iterator[None]:
    """Make Python transforms defined in this context call `release_memory` after each task, at some runtime cost.

    Otherwise idle workers retain their peak memory, which adds up on an executor that runs many different transforms.
    """
    reset_token = _LEAN_WORKERS.set(True)
    try:
        yield
    finally:
        _LEAN_WORKERS.reset(reset_token)


def map_columns(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns, and cast them to `schema`."""
    output_schema = arrow_schema(schema)
    should_release_memory = _LEAN_WORKERS.get()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if len(batch)):
            yield from pa.table(list(columns), names=output_schema.names).cast(
                output_schema
            ).to_batches()
        if should_release_memory:
            release_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    texts: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `function` to chunks of whole rows, bounded by `text` size, and return the columns it yields."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in byte_slices(batch["text"], chunk_bytes):
                yield from function(batch[start:end])

    return map_columns(texts, process_partition, schema)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. `texts` must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary,
            codes[is_word],
            offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, which identifies the word across chunks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
