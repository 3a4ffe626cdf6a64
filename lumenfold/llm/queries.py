"""Queries that apply each operator to a whole input table, as functions of (spark, data_dir).

The defaults are the production settings. Keyword arguments are exposed as command-line options.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lit, lower, sha2, size

from lumenfold.llm.corpus import in_fold
from lumenfold.llm.decontamination import flag_contaminated
from lumenfold.llm.embedding_dedup import cluster_duplicate_embeddings
from lumenfold.llm.language_id import (
    MAX_BYTES,
    MAX_DOCUMENTS,
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from lumenfold.llm.line_dedup import remove_repeated_lines
from lumenfold.llm.lm_scoring import (
    fit_suffix_tree,
    load_suffix_tree,
    save_suffix_tree,
    score_documents,
)
from lumenfold.llm.merge_agenda import PieceModel
from lumenfold.llm.near_duplicates import near_duplicate_classes
from lumenfold.llm.packing import pack_documents
from lumenfold.llm.sentence_pieces import decode_documents, encode_documents
from lumenfold.llm.source_divergence import audit_sources
from lumenfold.llm.substring_dedup import remove_repeated_substrings
from lumenfold.llm.token_files import read_token_files, write_token_files
from lumenfold.llm.tokens import ID_TYPE, TextEncoder, tokenizer_path
from lumenfold.llm.url_filter import apply_url_rules, create_rule_table
from lumenfold.llm.vector_codes import (
    encode_vectors,
    fit_codebooks,
    load_codebooks,
    save_codebooks,
    with_label_errors,
)
from lumenfold.sources.store import Store
from lumenfold.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Allowlist and blocklist rules: (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(spark, data_dir, name).path)


def packing_encoder() -> TextEncoder:
    return TextEncoder.from_file(tokenizer_path(VOCABULARY), end_id=0)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster the embeddings within each label by cosine similarity, and keep one per cluster."""
    return cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def repeated_substrings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_bytes: int = 100,
    keep_bytes: bool = False,
) -> DataFrame:
    """Deduplicate long substrings across the corpus, and report what is removed from each document.

    `keep_bytes` also returns the removed `spans` and the `kept` bytes.
    """
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        *(["spans", "kept"] if keep_bytes else []),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_from: str = "",
) -> DataFrame:
    """Score every document with a suffix tree. One seventh is `held_out` of training for evaluation.

    A newly trained model is saved in `output_dir`. If `model_from` names the output directory of an earlier run,
    that run's model is used and training is skipped.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 7, 2)
    if model_from:
        scores = score_documents(docs, load_suffix_tree(Store(spark, model_from)))
    else:
        model = fit_suffix_tree(docs.where(~is_held_out))
        if output_dir:
            save_suffix_tree(model, Store(spark, output_dir))
        scores = score_documents(docs.where(is_held_out), model, with_training=True)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(
    spark: SparkSession, data_dir: str, *, capacity: int = 2048, keep_ids: bool = False
) -> DataFrame:
    """Assign each document piece a position in a training sequence. `keep_ids` also returns its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, packing_encoder(), capacity=capacity, keep_ids=keep_ids)


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: str = "", default: str = "allow"
) -> DataFrame:
    """Check the URL of every page against allowlist and blocklist rules.

    Rules come from the input table (verdict, host, path) named by `rules`, or else from `URL_RULES`. Pages that
    match no rule get the `default` verdict.
    """
    rules_df = (
        read_table(spark, data_dir, rules)
        if rules
        else create_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df, default=default
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8, min_chars: int = 1
) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents"),
        threshold=threshold,
        min_chars=min_chars,
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("bigint"))


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 2,
    threshold: float = 0.8,
) -> DataFrame:
    """Cluster documents by the similarity of their word shingle sets, and keep one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(
        docs, shingle_words=shingle_words, threshold=threshold
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, count_weak: bool = False
) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names and units.

    Matches of very short items are listed separately, and mark a document `contaminated` only with `count_weak`.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark, count_weak=count_weak)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_from: str = "",
    min_score: float = 0.6,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Predict the language of every document. One quarter is `held_out` of training to measure accuracy.

    A newly trained model is saved in `output_dir`. If `model_from` names the output directory of an earlier run,
    that run's model is used and the `lang` column is not required. `max_documents` and `max_bytes` limit the training
    sample, which consists of whole texts.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 4, 2)
    if model_from:
        model = load_language_model(Store(spark, model_from))
    else:
        model = fit_language_model(
            docs.where(~is_held_out), max_documents=max_documents, max_bytes=max_bytes
        )
        if output_dir:
            save_language_model(model, Store(spark, output_dir))
    predictions = identify_languages(docs, model, min_score=min_score)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    encoder = TextEncoder.from_file(tokenizer_path(VOCABULARY), end_id=1)
    path = Store(spark, output_dir).publish_with(
        "token_files", partial(write_token_files, docs, encoder=encoder)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_divergences(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """For each source, rank its most distinctive terms and the other sources in its language by divergence."""
    return audit_sources(
        read_table(spark, data_dir, "documents"),
        min_documents=min_documents,
        top_terms=top_terms,
    )


def compressed_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_from: str = "",
    parts: int = 4,
    rounds: int = 4,
) -> DataFrame:
    """Quantize every embedding to one byte per subvector, and report the error per vector and per label.

    Newly trained codebooks are saved in `output_dir`. If `model_from` names the output directory of an earlier run,
    that run's codebooks are used and training is skipped.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = (
        load_codebooks(Store(spark, model_from))
        if model_from
        else fit_codebooks(vectors, parts=parts, rounds=rounds)
    )
    if output_dir and not model_from:
        save_codebooks(codebooks, Store(spark, output_dir))
    return with_label_errors(encode_vectors(vectors, codebooks)).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def piece_round_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = PIECE_VOCABULARY,
    keep_ids: bool = False,
) -> DataFrame:
    """Encode and decode every document with a SentencePiece vocabulary, and return the digests of both results.

    `keep_ids` also returns the `ids` and the decoded `text`.
    """
    model = PieceModel.from_file(tokenizer_path(vocabulary))
    return decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), model), model
    ).select(
        "doc_id",
        expr(f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        *(["ids", "text"] if keep_ids else []),
    )
