"""Encode and decode documents with a SentencePiece vocabulary.

Rows are processed within their partitions in size-bounded Arrow batches, with no shuffle. `merge_agenda` computes
the results, and each batch is then validated against the `sentencepiece` library. A vocabulary that needs more than
BPE merges, such as a unigram model, therefore fails the job instead of producing different ids.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lumenfold.llm.arrays import from_binary, to_binary
from lumenfold.llm.corpus import (
    Columns,
    byte_slices,
    prepare_documents,
    map_chunks,
    map_columns,
)
from lumenfold.llm.exchange import share
from lumenfold.llm.merge_agenda import PieceModel
from lumenfold.llm.tokens import ID_TYPE

BATCH_BYTES = 2**19


def _require_reference_match(
    doc_ids: pa.Array, matches: Iterable[bool], operation: str
) -> None:
    for doc_id, is_equal in zip(doc_ids, matches, strict=True):
        if not is_equal:
            raise ValueError(
                f"the sentencepiece library {operation} document {doc_id} differently"
            )


def encode_documents(
    docs: DataFrame, model: PieceModel, *, check: bool = True
) -> DataFrame:
    """Encode `docs` (doc_id, text) as `doc_id, n_tokens, ids`, with ids stored as little-endian 32-bit integers.

    Every text is wrapped in BOS and EOS ids, so a null or empty text yields only those two. Out-of-vocabulary
    characters fall back to byte pieces, and the leftmost pair merges first when scores tie. Long texts are not
    truncated, and duplicate rows are encoded once. Disabling `check` roughly halves the runtime.
    """
    shared_model = share(docs.sparkSession, model)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["text"].to_pylist()
        ids, offsets = shared_model.value.encode(texts)
        if check:
            expected = shared_model.value.library.encode_as_numpy(
                texts, add_bos=True, add_eos=True, num_threads=1
            )
            _require_reference_match(
                batch["doc_id"],
                map(np.array_equal, np.split(ids, offsets[1:-1]), expected),
                "encodes",
            )
        yield batch["doc_id"], np.diff(offsets), to_binary(ids, offsets)

    return map_chunks(
        prepare_documents(docs),
        encode_batch,
        "doc_id bigint, n_tokens bigint, ids binary",
        BATCH_BYTES,
    )


def decode_documents(
    encoded_df: DataFrame, model: PieceModel, *, check: bool = True
) -> DataFrame:
    """Decode each row of `encoded_df` (doc_id, ids) and return `doc_id, ids, text`.

    The input need not come from `encode_documents`. Null ids decode to an empty text. Out-of-vocabulary ids map
    to the unknown piece, and each byte that is not part of a valid character becomes U+FFFD.
    """
    shared_model = share(encoded_df.sparkSession, model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        processor, (ids, offsets) = shared_model.value.library, from_binary(
            batch["ids"], ID_TYPE
        )
        ids = np.where(ids < len(processor), ids, processor.unk_id()).astype(np.int32)
        texts = shared_model.value.decode(ids, offsets)
        if check:
            expected = processor.decode(np.split(ids, offsets[1:-1]), num_threads=1)
            _require_reference_match(
                batch["doc_id"], map(str.__eq__, texts.to_pylist(), expected), "decodes"
            )
        return *batch.columns, texts

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            decode_batch(batch[start:end])
            for batch in batches
            for start, end in byte_slices(batch["ids"], BATCH_BYTES)
        )

    input_df = encoded_df.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_columns(
        input_df, decode_partition, "doc_id bigint, ids binary, text string"
    )
