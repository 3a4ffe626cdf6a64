"""Turn raw documents into packed training sequences: `python corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages
except the last preserve their input columns, regardless of their names. Every stage drops rows with a
null `doc_id`, deduplicates by `doc_id`, processes long texts without truncation, and returns an empty
result for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, xxhash64

from lumenfold.functions.columns import quoted
from lumenfold.llm.corpus import lean_workers, deduplicate_by_key
from lumenfold.llm.decontamination import find_benchmark_matches
from lumenfold.llm.exchange import settle
from lumenfold.llm.language_id import fit_language_model, identify_languages
from lumenfold.llm.line_dedup import remove_repeated_lines
from lumenfold.llm.near_duplicates import near_duplicate_classes
from lumenfold.llm.packing import assemble_sequences, pack_documents
from lumenfold.llm.queries import packing_encoder, read_table
from lumenfold.operators.sets import union_by_name
from lumenfold.session import build_session
from lumenfold.sources.folders import Folder, clear_scratch
from lumenfold.sources.store import Store


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text")


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`. The IDs are materialized first so Spark can decide whether to broadcast them."""
    excluded_ids = settle(excluded_docs.select("doc_id").distinct())
    return (
        _deduplicate_docs(docs)
        .join(excluded_ids, "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Unlabeled documents are scored like any other.
    A tie between two languages scores at most 0.5, so the document is dropped.
    """
    docs = _deduplicate_docs(docs)
    return _exclude_docs(
        docs, identify_languages(docs, fit_language_model(docs)).where("rejected")
    )


@lean_workers()
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute `n_chars`.

    Documents whose remaining text is null or only whitespace are dropped.
    """
    docs = _deduplicate_docs(docs)
    remaining = (
        remove_repeated_lines(docs).where(col("text").rlike(r"\S")).alias("remaining")
    )
    text = col("remaining.text")
    updates = {"text": text, "n_chars": length(text).cast("bigint")}
    joined = (
        docs.drop(*updates)
        .alias("docs")
        .join(remaining, col("docs.doc_id") == col("remaining.doc_id"))
    )
    return joined.select(
        *(
            updates.get(name, col(f"docs.{quoted(name)}")).alias(name)
            for name in docs.columns
        )
    )


@lean_workers()
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Null and blank texts never match and are kept.
    """
    return _exclude_docs(
        docs,
        near_duplicate_classes(docs, shingle_words=5, threshold=0.8).where("NOT kept"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and blank texts are kept, as are those with only a weak match, such as an item of just a few words.
    """
    return _exclude_docs(
        docs,
        find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).where(
            "NOT weak"
        ),
    )


@lean_workers()
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and its position in a 2,048-token sequence.

    Null text is treated as empty. Chunks of equal length are packed in `doc_id` order.
    """
    return pack_documents(docs, packing_encoder(), keep_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a marker name that changes whenever an input file is added, removed, moved or rewritten."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hashes = union_by_name(
        *(
            read_table(spark, sf_dir, name).select(file_hash)
            for name in ("documents", "benchmark")
        )
    )
    return f"_input_{hashes.distinct().agg(bit_xor('file')).first()[0]}"


def _write_with_marker(df: DataFrame, mark: str, path: str) -> None:
    df.write.parquet(path)
    (Folder(df.sparkSession, path) / mark).create()


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, each reading the previous stage's Parquet output.

    Stage outputs are written to `output_dir`, which defaults to a new scratch directory. A stage is skipped if its
    current output matches the input fingerprint, so rerunning with the same directory resumes an interrupted run.
    """
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    mark = _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        if (
            not store.versions(name)
            or mark not in Folder(spark, store.current_path(name)).names()
        ):
            store.publish_with(
                name, partial(_write_with_marker, stage(spark, docs, sf_dir), mark)
            )
        docs = store.current(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "input_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="the folder that receives a table per stage, and the sequences",
    )
    args, spark = parser.parse_args(), build_session()
    try:
        store = Store(spark, args.output_dir)
        store.publish(
            "sequences", assemble_sequences(run(spark, args.input_dir, args.output_dir))
        )
        for name in (*dict(STAGES), "sequences"):
            print(f"{name}: {store.current(name).count()} rows")
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
