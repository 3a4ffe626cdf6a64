"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    struct,
)

from lumenfold.llm.arrays import concat_ranges, to_binary
from lumenfold.llm.corpus import CHUNK_BYTES, Columns, prepare_documents, map_chunks
from lumenfold.llm.exchange import settle, share
from lumenfold.llm.packing_plan import Pattern, plan_patterns
from lumenfold.llm.tokens import TextEncoder
from lumenfold.operators.ordering import number_rows
from lumenfold.sources.folders import temporary_folder
from lumenfold.sources.local import from_rows

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into pieces of `capacity` tokens. Only a document's last piece may be shorter."""
    encoder_bc = share(docs.sparkSession, encoder)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = encoder_bc.value.encode(chunk["text"])
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            np.repeat(offsets[:-1], piece_counts) + piece_indices * capacity, len(ids)
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), piece_counts)
        yield doc_ids, piece_indices, piece_indices * capacity, np.diff(
            bounds
        ), to_binary(ids, bounds)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        prepare_documents(docs), tokenize_and_split, schema, CHUNK_BYTES // 2
    )


def _generate_slots(
    patterns: list[Pattern], histogram: dict[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOTS_SCHEMA` rows that map ranges of pieces, ranked by length, to sequences and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths, np.cumsum([0, *map(histogram.get, lengths)]).tolist(), strict=False
        )
    )
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_sequence in Counter(pattern.lengths).items():
            end_rank = next_rank[length] + pieces_per_sequence * pattern.sequences
            yield length, next_rank[
                length
            ], end_rank, pieces_per_sequence, first_sequence, offset
            next_rank[length], offset = end_rank, offset + pieces_per_sequence * length
        first_sequence += pattern.sequences


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces_df` (doc_id, piece, length, ...), which is scanned several times.

    Only the length histogram is collected to the driver. Pieces are ranked using range partitioning, so a
    frequent length is spread across many tasks, and each piece's position is derived from its rank.
    """
    histogram = dict(pieces_df.groupBy("length").count().collect())
    slots_df = from_rows(
        pieces_df.sparkSession,
        _generate_slots(plan_patterns(histogram, capacity), histogram),
        _SLOTS_SCHEMA,
    )
    ranked_df = number_rows(pieces_df, ["length", "doc_id", "piece"], "rank").rows
    return (
        ranked_df.join(broadcast(slots_df), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .select(
            *pieces_df.columns,
            expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
            expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    capacity: int = 2048,
    keep_ids: bool = True
) -> DataFrame:
    """Bin-pack `docs` (doc_id, text) into sequences of at most `capacity` tokens; see `packing_plan`.

    The result has one row per piece: `doc_id`, `piece`, `start` within the document, `length`, `ids_crc32`,
    `ids` if `keep_ids` is true, `sequence_id` and `offset` within the sequence (both contiguous from 0). Only
    the lengths are ranked, so the token ids are shuffled once, when they are joined to their assignments.

    A null or empty text yields one piece containing only the EOS id, and a long text is split into as many
    pieces as needed. Pieces of equal length are assigned in `doc_id` order, and duplicate rows count once.
    """
    pieces_df = split_into_pieces(docs, encoder, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    if not keep_ids:
        with temporary_folder(docs.sparkSession) as temp_dir:
            return assign_pieces_to_sequences(
                settle(pieces_df.drop("ids"), temp_dir / "pieces"), capacity
            )
    pieces_df = settle(pieces_df)
    assignments_df = assign_pieces_to_sequences(
        pieces_df.select("doc_id", "piece", "length"), capacity
    )
    return pieces_df.join(assignments_df.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
