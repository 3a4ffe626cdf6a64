"""Corpus-wide removal of exact and near-duplicate lines using MinHash on character shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from lumenfold.functions.columns import all_of
from lumenfold.llm.arrays import mix64
from lumenfold.llm.components import with_components
from lumenfold.llm.corpus import Columns, byte_slices, prepare_documents, map_chunks
from lumenfold.llm.exchange import BLOCKS_SCHEMA, BUCKET_RECORDS, settle, task_count
from lumenfold.llm.linking import (
    BLOCK_BYTES,
    SimilarityLinker,
    build_key_blocks,
    find_shared_keys,
)
from lumenfold.llm.minhash import Shingles
from lumenfold.llm.prefix_filter import PrefixFilter
from lumenfold.operators.rows import evaluate_once
from lumenfold.sources.folders import temporary_folder

_WHITESPACE = " \t\x0b\x0c\r"
# Shingle this many bytes of text at a time so that the hashes fit in the CPU cache.
_CACHED_BYTES = 2**17


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. The defaults give 99.6% recall at similarity 0.8 and nearly 100% at 0.85."""

    bands: int = 24
    rows: int = 7

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: Shingles) -> np.ndarray:
        num_hashes = self.bands * self.rows
        weighted = shingles.signatures(num_hashes) * (
            mix64(np.arange(1, num_hashes + 1)) | np.uint64(1)
        )
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2)


def _trim_line(line: Column) -> Column:
    """Strip surrounding whitespace. `btrim` scans the whole line, so it is applied only where needed."""
    is_trimmed = all_of(
        ~line.startswith(char) & ~line.endswith(char) for char in _WHITESPACE
    )
    return when(is_trimmed, line).otherwise(btrim(line, lit(_WHITESPACE)))


def _has_min_chars(line: Column, min_chars: int) -> Column:
    """Check for at least `min_chars` characters. Each is at most four bytes, so the byte length usually suffices."""
    return (octet_length(line) >= 4 * min_chars) | (length(line) >= min_chars)


def _distinct_lines(texts_df: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct line with its first position (`place`). Duplicates are combined before the shuffle."""
    return (
        texts_df.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("text", _trim_line(col("line")))
        .where(_has_min_chars(col("text"), min_chars))
        .groupBy("text")
        .agg(F.min(struct("doc_id", "line_no")).alias("place"))
        .withColumn("id", monotonically_increasing_id())
    )


def _line_components(
    lines_df: DataFrame,
    shingle_chars: int,
    threshold: float,
    banding: LshBanding,
    block_bytes: int,
) -> DataFrame:
    num_buckets = task_count(
        lines_df.sparkSession, lines_df.count() * banding.bands, BUCKET_RECORDS
    )

    def iter_shingles(texts: pa.Array) -> Iterator[Shingles]:
        for start, end in byte_slices(texts, _CACHED_BYTES):
            yield Shingles.of_characters(pc.utf8_lower(texts[start:end]), shingle_chars)

    def partition_band_keys(chunk: pa.RecordBatch) -> Iterator[Columns]:
        keys = [banding.keys(shingles) for shingles in iter_shingles(chunk["text"])]
        yield build_key_blocks(
            chunk["id"].to_numpy(), np.concatenate(keys), num_buckets
        )

    def build_shingle_sets(payloads: pa.Array) -> Shingles:
        return Shingles.joined(
            [shingles.as_sets() for shingles in iter_shingles(payloads)]
        )

    def build_matcher(payloads: pa.Array):
        shingle_sets = build_shingle_sets(payloads)
        return lambda left, right: shingle_sets.similar(left, right, threshold)

    members_df = find_shared_keys(
        map_chunks(lines_df.select("id", "text"), partition_band_keys, BLOCKS_SCHEMA),
        num_buckets,
    )
    candidates_df = settle(
        lines_df.join(members_df.select("id").distinct(), "id", "left_semi").select(
            "id", "text"
        )
    )
    sizes_df = candidates_df.select("id", octet_length("text").alias("bytes"))
    linker = SimilarityLinker(
        candidates_df.toDF("id", "payload"),
        sizes_df,
        build_matcher,
        block_bytes,
        PrefixFilter(build_shingle_sets, threshold),
    )
    return linker.components(members_df)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    min_chars: int = 1,
    banding: LshBanding = LshBanding(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines in `docs` (doc_id, text), returning `text`, the original `n_lines` and 0-based `removed_lines`.

    Texts are split on line feeds, and lines are compared ignoring case and surrounding whitespace. Two lines
    match if their character shingle sets have a Jaccard similarity of at least `threshold`. MinHash LSH
    generates candidate pairs, which are verified against the full sets. Each connected component keeps only
    its first line, ordered by `doc_id` and then line number, so duplicates within a single document are
    removed too.

    Blank lines and lines under `min_chars` characters are always kept; a line shorter than a shingle matches
    only exact duplicates. A null text is treated as a single blank line. Long lines are not truncated, and
    duplicate rows are counted once.
    """
    if banding.recall(threshold) < 0.9:
        raise ValueError(
            f"{banding} misses too many pairs of similarity {threshold}; use more bands or fewer rows"
        )
    texts_df, min_chars = prepare_documents(docs), max(min_chars, 1)
    with temporary_folder(docs.sparkSession) as scratch:
        lines_df = settle(_distinct_lines(texts_df, min_chars), scratch / "lines")
        components_df = _line_components(
            lines_df, shingle_chars, threshold, banding, block_bytes
        )
        retained_df = settle(
            with_components(lines_df.select("id", "place"), components_df)
            .groupBy("component")
            .agg(F.min("place").alias("place"))
            .groupBy("place.doc_id")
            .agg(collect_list("place.line_no").alias("staying"))
        )
    eligible_indices = transform(
        "lines",
        lambda line, idx: when(_has_min_chars(_trim_line(line), min_chars), idx),
    )
    removed_indices = array_except(
        array_compact(eligible_indices), coalesce("staying", array())
    )
    remaining_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    # Without `evaluate_once`, a downstream filter would make Spark re-split the whole text for every line.
    split_df = evaluate_once(
        texts_df.join(retained_df, "doc_id", "left"), "lines", split("text", "\n")
    )
    return evaluate_once(split_df, "removed_lines", removed_indices).select(
        "doc_id",
        array_join(
            transform(remaining_indices, lambda idx: get("lines", idx)), "\n"
        ).alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        "removed_lines",
    )
