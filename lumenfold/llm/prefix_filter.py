"""Prefix filtering: exact candidate groups for a Jaccard threshold, from the rarest shingles (Xiao et al., 2008).

Pages generated from one template share most of their signatures, whether or not they meet the threshold. Only their
rare shingles distinguish them. With each set sorted by ascending frequency, the first shingle two similar sets share
precedes the rest of their overlap. It must therefore fall in a prefix of both, and in a shorter one of the smaller set.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from lumenfold.llm.arrays import (
    hash_to_bucket,
    from_binary,
    from_list,
    lengths_to_offsets,
    concat_ranges,
    build_records,
    to_binary,
)
from lumenfold.llm.corpus import Columns, map_chunks
from lumenfold.llm.exchange import BUCKET_RECORDS, settle, task_count
from lumenfold.llm.minhash import Shingles, as_ratio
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
from lumenfold.operators.joins import join_lookup
from lumenfold.sources.folders import temporary_folder

# Chunks are dictionary-encoded: one record per shingle per set, indexing into the distinct shingles in `alphabet`.
_CHUNKS_SCHEMA = (
    f"chunk bigint, ids array<bigint>, sizes array<bigint>, {RECORDS}, alphabet binary"
)
_CODE_DTYPE = np.dtype("<i4")
_CHUNK_BYTES = 2**20
_PREFIX_SCHEMA = "shingle bigint, id bigint, leads boolean"


def _read_alphabet(chunk: pa.RecordBatch | pa.Table) -> np.ndarray:
    return from_binary(chunk["alphabet"], np.uint64)[0]


def _count_shingle_frequencies(chunks: DataFrame) -> DataFrame:
    """Count the sets that contain each shingle. Counts are pre-aggregated per chunk before the shuffle."""
    num_buckets = task_count(chunks.sparkSession, count_records(chunks), BUCKET_RECORDS)

    def count_shingles(chunk: pa.RecordBatch) -> Iterator[Columns]:
        alphabet = _read_alphabet(chunk)
        yield pack_by_bucket(
            build_records(
                COUNT, alphabet, np.bincount(unpack_records(chunk, _CODE_DTYPE))
            ),
            hash_to_bucket(alphabet, num_buckets),
        )

    return sum_by_key(map_each_row(chunks, count_shingles, DEALT), num_buckets)


@dataclass(frozen=True)
class PrefixFilter:
    """Jaccard prefix filter. `sets_of` returns the distinct shingles of each text, at least one per text."""

    sets_of: Callable[[pa.Array], Shingles]
    threshold: float

    def coded(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingle_sets = self.sets_of(chunk["text"])
        ids = chunk["id"].to_numpy()
        codes, alphabet = pd.factorize(shingle_sets.hashes)
        packed_alphabet = to_binary(alphabet, lengths_to_offsets([len(alphabet)]))
        yield ids[:1], [ids], [np.diff(shingle_sets.offsets)], *pack_records(
            codes.astype(_CODE_DTYPE)
        ), packed_alphabet

    def prefixes(self, chunk: pa.RecordBatch | pa.Table) -> LookupRequest:
        alphabet, (numerator, denominator) = _read_alphabet(chunk), as_ratio(
            self.threshold
        )

        def select_prefixes(frequencies: np.ndarray) -> Columns:
            (ids, _), (sizes, _) = from_list(chunk["ids"]), from_list(chunk["sizes"])
            by_frequency = np.lexsort((alphabet, frequencies["count"]))
            rows = np.repeat(np.arange(len(ids)), sizes)
            ranks = np.argsort(by_frequency)[unpack_records(chunk, _CODE_DTYPE)]
            codes = by_frequency[np.sort(rows * len(alphabet) + ranks) % len(alphabet)]
            max_overlap = sizes[rows] - concat_ranges(0, sizes)
            scaled_min_overlap = numerator * sizes[rows]
            in_prefix = (denominator * max_overlap >= scaled_min_overlap) & (
                frequencies["count"][codes] > 1
            )
            in_index_prefix = (
                numerator + denominator
            ) * max_overlap >= 2 * scaled_min_overlap
            return (
                alphabet[codes[in_prefix]].view(np.int64),
                ids[rows[in_prefix]],
                in_index_prefix[in_prefix],
            )

        return alphabet, select_prefixes


def build_prefix_groups(items: DataFrame, prefix_filter: PrefixFilter) -> DataFrame:
    """Group `items` (id, payload) by their prefix shingles and return a materialized table `group, id, leads`.

    Any two items that meet the threshold share a group in which at least one of them has `leads` set. Shingles
    with the same leaders form one group, so an empty template is paired with each of its pages only once.
    """
    with temporary_folder(items.sparkSession) as temp_dir:
        texts = items.selectExpr("id", "payload AS text")
        chunks = settle(
            map_chunks(texts, prefix_filter.coded, _CHUNKS_SCHEMA, _CHUNK_BYTES),
            temp_dir / "chunks",
        )
        frequencies = settle(
            _count_shingle_frequencies(chunks), temp_dir / "frequencies"
        )
        prefixes = settle(
            look_up(chunks, prefix_filter.prefixes, frequencies, COUNT, _PREFIX_SCHEMA),
            temp_dir / "early",
        )
        groups = (
            prefixes.where("leads")
            .groupBy("shingle")
            .agg(bit_xor(xxhash64("id")).alias("group"))
        )
        members = join_lookup(prefixes, settle(groups, temp_dir / "groups"), "shingle")
        return settle(members.select("group", "id", "leads").distinct())
