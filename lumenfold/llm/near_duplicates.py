"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

A signature keeps an 8-bit symbol from each MinHash value (Li and König, 2010), and the Hamming distance
between two signatures is the number of differing symbols. When split into `chunks` parts, two signatures within
distance `chunks * (chunk_errors + 1) - 1` must have a part with at most `chunk_errors` differences (Norouzi et al.,
2012). Each part is therefore indexed once for every way of masking that many symbols, and an equi-join on these
keys finds every pair within the distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from lumenfold.llm.arrays import matrix_from_binary, matrix_to_binary, mix64, row_sums
from lumenfold.llm.components import with_components
from lumenfold.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    prepare_documents,
    map_chunks,
    map_columns,
)
from lumenfold.llm.exchange import BLOCKS_SCHEMA, BUCKET_RECORDS, settle, task_count
from lumenfold.llm.linking import (
    BLOCK_BYTES,
    SimilarityLinker,
    build_key_blocks,
    find_shared_keys,
)
from lumenfold.llm.minhash import Shingles
from lumenfold.llm.prefix_filter import PrefixFilter
from lumenfold.operators.joins import join_lookup


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme. The defaults (144 symbols, radius 47) give 99.98% recall at similarity 0.8."""

    chunks: int = 24
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 8:
            raise ValueError(
                "a chunk has at most 8 symbols, and fewer errors than symbols"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity falls within the radius."""
        mismatch_prob = (1 - similarity) * 255 / 256
        n = self.symbols
        return sum(
            comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(self.radius + 1)
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        return mix64(
            shingles.signatures(self.symbols) + np.arange(self.symbols, dtype=np.uint64)
        ).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        parts = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        parts[:, :, : self.chunk_symbols] = signatures.reshape(
            len(signatures), self.chunks, self.chunk_symbols
        )
        masked_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = np.array(
            [
                sum(255 << 8 * pos for pos in positions)
                for positions in masked_positions
            ],
            np.uint64,
        )
        keys = (parts.view("<u8") | masks).reshape(
            len(signatures), self.keys_per_signature
        )
        return keys ^ mix64(np.arange(1, self.keys_per_signature + 1))

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(left != right, axis=1) <= self.radius


def find_hamming_components(
    signatures_df: DataFrame, index: MultiIndex, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the `connected_components` of `signatures_df` (id, payload), linking pairs within the index's radius."""
    num_buckets = task_count(
        signatures_df.sparkSession,
        signatures_df.count() * index.keys_per_signature,
        BUCKET_RECORDS,
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield build_key_blocks(
                batch["id"].to_numpy(),
                index.keys(matrix_from_binary(batch["payload"])),
                num_buckets,
            )

    def build_matcher(payloads: pa.Array):
        signatures = matrix_from_binary(payloads)
        return lambda left, right: index.within_radius(
            signatures.take(left, 0), signatures.take(right, 0)
        )

    sizes_df = signatures_df.select("id", lit(index.symbols).alias("bytes"))
    candidates_df = find_shared_keys(
        map_columns(signatures_df, partition_keys, BLOCKS_SCHEMA), num_buckets
    )
    return SimilarityLinker(
        signatures_df, sizes_df, build_matcher, block_bytes
    ).components(candidates_df)


def _compute_sketches(
    texts_df: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    """Compute each document's shingle set size, a 128-bit digest of the set, and its signature."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        sets = Shingles.of_words(chunk["text"], shingle_words).as_sets()
        digests = np.stack(
            [
                row_sums(sets.hashes, sets.offsets),
                row_sums(mix64(sets.hashes), sets.offsets),
            ],
            axis=1,
        )
        signatures = matrix_to_binary(index.signatures(sets))
        yield chunk["doc_id"], chunk["bytes"], np.diff(sets.offsets), matrix_to_binary(
            digests
        ), signatures

    schema = "doc_id bigint, bytes bigint, n_shingles bigint, digest binary, signature binary"
    return map_chunks(
        texts_df.withColumn("bytes", octet_length("text")),
        sketch_chunk,
        schema,
        CHUNK_BYTES // 2,
    )


def near_duplicate_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: MultiIndex = MultiIndex(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate `docs` (doc_id, text), returning each one's `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least `threshold`. A
    component's id is its smallest `doc_id`, and that document is kept. Identical sets are deduplicated first.
    The Hamming join then forms candidate groups, and only the candidates' texts are shuffled to verify each
    link against the full sets. Group size is not capped: a group larger than `block_bytes` is split across
    tasks. If its documents are similar but not linked, such as pages generated from one template, it is
    split by its rarest shingles (prefix filtering).

    A text with fewer than `shingle_words` words yields one shingle. A null or blank text yields none and is
    never linked. Long texts are not truncated, and duplicate rows count once.
    """
    if index.recall(threshold) < 0.9:
        raise ValueError(
            f"{index} misses too many pairs of similarity {threshold}; use shorter chunks or more errors"
        )
    texts_df = prepare_documents(docs)
    sketches_df = settle(_compute_sketches(texts_df, shingle_words, index))
    distinct_df = settle(
        sketches_df.where("n_shingles > 0")
        .groupBy("digest", "signature")
        .agg(
            F.min("doc_id").alias("id"),
            F.max("bytes").alias("bytes"),
            count("*").alias("copies"),
        )
    )
    hamming_components_df = find_hamming_components(
        distinct_df.select("id", col("signature").alias("payload")), index, block_bytes
    )
    candidates_df = hamming_components_df.selectExpr(
        "component AS group", "explode(array(id, component)) AS id"
    ).distinct()

    def build_shingle_sets(payloads: pa.Array) -> Shingles:
        return Shingles.of_words(payloads, shingle_words).as_sets()

    def build_matcher(payloads: pa.Array):
        sets = build_shingle_sets(payloads)
        signatures = index.signatures(sets)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = index.within_radius(
                signatures.take(left, 0), signatures.take(right, 0)
            )
            is_match[is_match] = sets.similar(
                left[is_match], right[is_match], threshold
            )
            return is_match

        return is_similar

    payloads_df = texts_df.toDF("id", "payload")
    sizes_df = distinct_df.select("id", "bytes")
    linker = SimilarityLinker(
        payloads_df,
        sizes_df,
        build_matcher,
        block_bytes,
        PrefixFilter(build_shingle_sets, threshold),
    )
    components_df = with_components(
        distinct_df, linker.components(settle(candidates_df))
    )
    duplicates_df = settle(
        components_df.where("copies > 1 OR component != id").select(
            "digest", "component"
        )
    )
    return (
        join_lookup(
            sketches_df.select("doc_id", "n_shingles", "digest"),
            duplicates_df,
            "digest",
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )
