"""Count term frequencies per source, using a separate vocabulary for each language.

MLlib's `CountVectorizer` fits a language's vocabulary, with no size limit, and converts the documents into exact
sparse vectors, which are summed per source. The terms are written once, partitioned by language, so each vectorizer
reads only its own partition. A vectorizer holds its vocabulary on the driver and broadcasts it, so vocabulary sizes
are estimated first. Oversized vocabularies are sharded by term hash, with one vectorizer per shard.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    explode,
    inline,
    lit,
    octet_length,
    rtrim,
    split,
    unwrap_udt,
)

from lumenfold.llm.arrays import (
    from_binary,
    from_list,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
    to_list,
)
from lumenfold.llm.corpus import Columns, map_chunks, map_columns
from lumenfold.llm.exchange import phase_settings
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ordering import number_rows
from lumenfold.sources.folders import Folder, new_scratch_folder, temporary_folder

MAX_VOCABULARY_SIZE = 2**31 - 1
SHARD_BYTES = 32 * 2**20
MAX_CONCURRENT_SHARDS = 4
TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, lang_count bigint"
)

# Non-letter ASCII characters are term delimiters. This table maps them to spaces and lowercases A-Z.
_BYTE_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x40\x5B-\x60\x7B-\x7F]", b" ", bytes(range(256))
).lower()
_BYTE_HASHES = mix64(np.arange(256)).astype(np.uint32)
# Per-term memory overhead in a vectorizer (bytes), and the term sampling rate (1 in N) for size estimation.
_TERM_OVERHEAD = 100
_TERM_SAMPLE_MODULUS = 32
_CHUNK_BYTES = 2**18
_SLICES = 256
_NUMBERED_SCHEMA = "no bigint, lang string, source string, text string"


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms in `texts` (each with one trailing space), their row indices and their hashes."""
    data, offsets = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    in_term = data != ord(" ")
    follows_term = np.roll(in_term, 1)
    rows = offsets_to_row_indices(
        np.searchsorted(np.flatnonzero(in_term & ~follows_term), offsets)
    )
    data = data[in_term | follows_term]
    bounds = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    return (
        to_binary(data, bounds),
        rows,
        np.add.reduceat(_BYTE_HASHES.take(data), bounds[:-1], dtype=np.uint32),
    )


def _concat_terms(terms: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, bounds = from_binary(terms)
    return to_binary(data, bounds[offsets])


def _listed(column: str) -> Column:
    return split(rtrim(column), " ")


def _normalize(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Replace each text with its normalized terms, and add a column of hash-sampled terms for size estimation."""
    terms, rows, hashes = _tokenize(chunk["text"])
    sampled = np.flatnonzero(hashes < 2**32 // _TERM_SAMPLE_MODULUS)
    row_bounds = np.arange(len(chunk) + 1)
    yield (
        *chunk.select(["no", "lang", "source"]).columns,
        _concat_terms(terms, rows.searchsorted(row_bounds)),
        _concat_terms(terms.take(sampled), rows[sampled].searchsorted(row_bounds)),
    )


def _estimate_shard_counts(
    normalized: DataFrame, min_documents: int, shard_bytes: int
) -> dict[int, int]:
    """Estimate the shard count for each language that needs more than one shard.

    Only terms with at least `min_documents` occurrences are counted, since rarer ones cannot be in that many documents.
    """
    size = F.sum(octet_length("term") + _TERM_OVERHEAD) * _TERM_SAMPLE_MODULUS
    counts = (
        normalized.select("no", explode(_listed("measured")).alias("term"))
        .groupBy("no", "term")
        .count()
    )
    shards = (
        counts.where(col("count") >= min_documents)
        .groupBy("no")
        .agg(ceil(size / shard_bytes).alias("shards"))
    )
    return dict(shards.where("shards > 1").collect())


def _write_partitioned(
    df: DataFrame, folder: Folder, num_partitions: int
) -> list[Folder]:
    """Write `df` partitioned by `no` and sorted by source. Folders for empty partitions are returned but not created."""
    df.sortWithinPartitions("no", "source").write.parquet(folder.path, partitionBy="no")
    return [folder / f"no={partition_id}" for partition_id in range(num_partitions)]


def _write_shards(
    lang_folder: Folder, num_shards: int, output_folder: Folder
) -> list[Folder]:
    """Shard a language's terms by hash, writing one row per document and shard."""

    def shard_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        terms, rows, hashes = _tokenize(chunk["text"])
        keys = rows * num_shards + hashes % num_shards
        order = np.argsort(keys, kind="stable")
        offsets = run_offsets(keys[order])
        rows, shard_ids = np.divmod(keys[order[offsets[:-1]]], num_shards)
        yield shard_ids, chunk["lang"].take(rows), chunk["source"].take(
            rows
        ), _concat_terms(terms.take(order), offsets)

    docs = lang_folder.spark.read.parquet(lang_folder.path).drop("measured")
    return _write_partitioned(
        map_chunks(docs, shard_terms, _NUMBERED_SCHEMA, _CHUNK_BYTES),
        output_folder,
        num_shards,
    )


def _iter_source_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["source"].dictionary_encode().indices.to_numpy())
        ):
            yield batch["source"][start].as_py(), batch[start:end]


def _sum_vectors(vectors: DataFrame, vocab_size: int) -> DataFrame:
    """Aggregate one language's sparse vectors (source, indices, values) into `source, index, count, lang_count`.

    Equivalent to `Summarizer.sum` by source, but avoids shuffling dense doubles for every source and task. Each task
    sums one source at a time, as integers, and emits only the nonzero entries, partitioned into index slices. This
    handles skew, such as one source holding a third of all documents.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for source, runs in groupby(_iter_source_runs(batches), itemgetter(0)):
            sums = np.zeros((vocab_size // _SLICES + 1, _SLICES), np.int64)
            for _, run in runs:
                np.add.at(
                    sums.ravel(),
                    from_list(run["indices"])[0],
                    from_list(run["values"])[0].astype(np.int64),
                )
            slices, positions = sums.T.nonzero()
            offsets = run_offsets(slices)
            entries = to_list(positions * _SLICES + slices, offsets), to_list(
                sums[positions, slices], offsets
            )
            yield pa.repeat(source, len(offsets) - 1), slices[offsets[:-1]], *entries

    return (
        map_columns(
            vectors,
            sum_partition,
            "source string, slice int, index array<int>, count array<bigint>",
        )
        .repartition("slice")
        .select("source", "slice", inline(arrays_zip("index", "count")))
        .groupBy("index", "slice", "source")
        .agg(F.sum("count").alias("count"))
        .select(
            "source",
            "index",
            "count",
            F.sum("count")
            .over(Window.partitionBy("index", "slice"))
            .alias("lang_count"),
        )
    )


def _count_shard(dealt: Folder, counted: Folder, min_documents: int) -> None:
    """Read the shard in `dealt` and write its term counts (`TERM_COUNTS_SCHEMA`), if any, to `counted`."""
    if not dealt.exists():
        return
    spark = dealt.spark
    docs = spark.read.parquet(dealt.path).withColumn("terms", _listed("text"))
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=min_documents,
        vocabSize=MAX_VOCABULARY_SIZE,
    ).fit(docs)
    if not (terms := vectorizer.vocabulary):
        return
    vectors = vectorizer.transform(docs).select(
        "source", unwrap_udt("vector").alias("vector")
    )
    sums = _sum_vectors(
        vectors.select("source", "vector.indices", "vector.values"), len(terms)
    )
    vocabulary = spark.createDataFrame(
        pa.table({"index": np.arange(len(terms), dtype=np.int32), "term": terms})
    )
    term_counts = sums.join(broadcast(vocabulary), "index").drop("index")
    term_counts.withColumn("lang", lit(docs.select("lang").first().lang)).write.parquet(
        counted.path
    )


def count_terms(
    docs: DataFrame, min_documents: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return nonzero counts (`TERM_COUNTS_SCHEMA`) for terms in at least `min_documents` documents of their language.

    `docs` must have non-null `lang`, `source` and `text`. A term is a run of ASCII letters (lowercased) and
    non-ASCII characters (unchanged). `lang_count` is its count across all sources. `shard_bytes` is the approximate
    vocabulary size limit per vectorizer and does not affect the result.
    """
    if min_documents < 1:
        raise ValueError("a term must be required in at least one document")
    spark = docs.sparkSession
    eligible_langs = docs.groupBy("lang").count().where(col("count") >= min_documents)
    languages = number_rows(eligible_langs.drop("count"), ["lang"], "no")
    output = new_scratch_folder(spark).create()
    indexed = join_lookup(docs, languages.rows, "lang")
    normalized = map_chunks(
        indexed, _normalize, f"{_NUMBERED_SCHEMA}, measured string", _CHUNK_BYTES
    ).where("text != ''")
    with temporary_folder(spark) as scratch, phase_settings(spark):
        lang_folders = _write_partitioned(
            normalized, scratch / "languages", languages.size
        )
        staged = spark.read.schema(normalized.schema).parquet(
            (scratch / "languages").path
        )
        shard_counts, shards = (
            _estimate_shard_counts(staged, min_documents, shard_bytes),
            [],
        )
        for i, folder in enumerate(lang_folders):
            shards += (
                _write_shards(folder, shard_counts[i], scratch / f"shards-{i}")
                if i in shard_counts
                else [folder]
            )
        jobs = (
            partial(_count_shard, shard, output / str(i), min_documents)
            for i, shard in enumerate(shards)
        )
        run_concurrently(spark, *jobs, at_once=MAX_CONCURRENT_SHARDS)
    return spark.read.schema(TERM_COUNTS_SCHEMA).parquet(
        output.path, recursiveFileLookup=True
    )
