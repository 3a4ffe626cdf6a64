"""Jobs that load, clean, profile and encode programming language data."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
)

from lumenfold.functions.arrays import sort_by_key
from lumenfold.functions.columns import case_when
from lumenfold.functions.json_text import parse_json
from lumenfold.functions.numbers import parse_year
from lumenfold.functions.text import char_at, pieces, words
from lumenfold.learning.encoding import CodeBook
from lumenfold.operators.aggregates import group_count
from lumenfold.operators.charts import BLOCK_COLUMNS, crosstab_long, write_crosstab
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.describe import describe_categorical
from lumenfold.operators.rows import evaluate_once, filter_truthy
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.user_code import map_batches, map_rows, map_series
from lumenfold.operators.validation import apply_validation_rules
from lumenfold.plans.registry import job
from lumenfold.sources.files import read_large_files
from lumenfold.sources.folders import Folder, materialize
from lumenfold.sources.records import (
    parse_delimited_fields,
    parse_delimited_records,
    parse_json_records,
    filter_by_glob,
)
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table, load_text_parts

FIELDS = ("language_label", "release_year")
SEPARATORS = {"csv": ",", "tsv": "\t"}
LINE_FORMATS = (*SEPARATORS, "jsonl")
FILE_FORMATS = ("parquet", "orc", "csv")
CODE_NAMES = {"language_label": "language_code", "paradigm_label": "paradigm_code"}


@job
def languages_per_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the language JSON files into typed records and count releases per year.

    A valid record has a `languageLabel` and a `year` of one to four digits. Files that are not complete JSON
    arrays yield no records. `languages` includes duplicates; `distinct_labels` does not.
    """
    store = Store(spark, output_dir)
    files = filter_by_glob(
        load_table(spark, data_dir, "data_files"), "languages/*.json"
    )
    records = parse_json_records(files, "languageLabel string, year string").select(
        "file_path",
        "record_no",
        col("languageLabel").alias("language_label"),
        parse_year("year").alias("release_year"),
        "raw_text",
        "reason",
    )
    validated = apply_validation_rules(
        records,
        missing_label=col("language_label").isNotNull(),
        invalid_year=col("release_year").isNotNull(),
    )
    counts = (
        store.sift("languages", validated)
        .groupBy("release_year")
        .agg(
            count("*").alias("languages"),
            count_distinct("language_label").alias("distinct_labels"),
        )
    )
    return store.publish("yearly_counts", counts)


def _validate_fields(df: DataFrame) -> DataFrame:
    typed = df.withColumn("release_year", parse_year("release_year"))
    return apply_validation_rules(
        typed,
        missing_label=col("language_label") != "",
        invalid_year=isnotnull("release_year"),
    )


@job
def load_delimited_languages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the language CSV and TSV files into one typed table with duplicate counts.

    The first line of each file is a header. A valid line has exactly two fields: a non-empty name and a year
    of one to four digits. Whitespace is not trimmed.
    """
    files = load_text_parts(spark, data_dir)
    parsed_dfs = (
        parse_delimited_records(
            filter_by_glob(files, f"languages/*.{ext}"), FIELDS, sep
        )
        for ext, sep in SEPARATORS.items()
    )
    valid = Store(spark, output_dir).sift(
        "delimited_languages", _validate_fields(union_by_name(*parsed_dfs))
    )
    return group_count(valid, ["file_path", *FIELDS], name="copies")


def _parse_line_fields(lines: DataFrame, file_format: str) -> DataFrame:
    if file_format in SEPARATORS:
        return parse_delimited_fields(lines, FIELDS, SEPARATORS[file_format])
    parsed = evaluate_once(
        lines,
        "record",
        parse_json("line", "struct<language_label: string, release_year: string>"),
    )
    validated = apply_validation_rules(parsed, malformed_line=isnotnull("record"))
    return validated.selectExpr("file_path", "record.*", "line AS raw_text", "reason")


@job
def load_language_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Load CSV, TSV and JSON Lines files of any size into one typed table, and count lines by format and year.

    `files` maps `csv`, `tsv` or `jsonl` to paths, and defaults to the files in `data_dir` with those extensions.
    Each file is read in parallel splits. Empty lines are skipped. Invalid lines, including headers, are
    quarantined and counted under a null year. `label_chars` is the total length of the labels.
    """
    if files is None:
        file_names = Folder(spark, data_dir).names()
        files = {
            ext: [
                f"{data_dir}/{name}" for name in file_names if name.endswith(f".{ext}")
            ]
            for ext in LINE_FORMATS
        }
    if unknown_formats := set(files) - set(LINE_FORMATS):
        raise ValueError(
            f"unknown formats {sorted(unknown_formats)}; choose from {LINE_FORMATS}"
        )

    def read_records(file_format: str) -> DataFrame:
        lines = read_large_files(spark, files.get(file_format, [])).where("line != ''")
        return _parse_line_fields(lines, file_format).withColumn(
            "file_format", lit(file_format)
        )

    store = Store(spark, output_dir)
    valid = store.sift(
        "loaded_languages",
        _validate_fields(union_by_name(*map(read_records, LINE_FORMATS))),
    )
    return (
        union_by_name(
            valid, store.current("loaded_languages_rejected").select("file_format")
        )
        .groupBy("file_format", "release_year")
        .agg(
            count("*").alias("line_count"),
            count_distinct("language_label").alias("distinct_labels"),
            coalesce(F.sum(length("language_label")), lit(0)).alias("label_chars"),
        )
    )


@job
def convert_language_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the language table as Parquet, ORC and CSV, and return the rows read back from each format.

    Every format distinguishes nulls from empty strings and preserves quotes, newlines and surrounding whitespace.
    """
    store = Store(spark, output_dir)
    records = load_table(spark, data_dir, "language_records")

    def round_trip(file_format: str) -> DataFrame:
        reloaded = store.publish(f"languages_{file_format}", records, file_format)
        return reloaded.select(lit(file_format).alias("file_format"), "*")

    return union_by_name(
        *run_concurrently(spark, *(partial(round_trip, fmt) for fmt in FILE_FORMATS))
    )


@job
def paradigm_year_crosstab(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    block_columns: int = BLOCK_COLUMNS,
) -> DataFrame:
    """Count languages by paradigm and year, and write the crosstab and its transpose.

    A crosstab wider than `block_columns` is split by column into multiple tables.
    """
    store = Store(spark, output_dir)
    keys = ["release_year", "paradigm_label"]
    counts = materialize(
        group_count(
            load_table(spark, data_dir, "language_records"),
            keys,
            "language_label",
            "languages",
        )
    )

    def publish_crosstab(name: str, index_col: str, pivot_col: str) -> None:
        store.publish_with(
            name,
            partial(
                write_crosstab, counts, index_col, pivot_col, "languages", block_columns
            ),
        )

    run_concurrently(
        spark,
        partial(publish_crosstab, "years_by_paradigm", *keys),
        partial(publish_crosstab, "paradigms_by_year", *keys[::-1]),
    )
    return crosstab_long(counts, *keys, "languages").select(
        "paradigm_label", "release_year", "languages"
    )


@job
def clean_language_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records missing a name or year, and derive the decade, an even-year flag and a name category."""
    label = col("language_label")
    year = col("release_year")
    name_kind = case_when(
        [(label.contains("Query"), "query"), (label.contains("Language"), "language")],
        "other",
    )
    return filter_truthy(
        load_table(spark, data_dir, "language_records"),
        "language_label",
        "release_year",
    ).select(
        label.alias("language_name"),
        coalesce("paradigm_label", lit("unknown")).alias("paradigm"),
        year,
        (year - pmod(year, 10)).alias("decade"),
        (year % 2 == 0).alias("is_even"),
        name_kind.alias("name_kind"),
    )


@job
def describe_language_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the language table."""
    return describe_categorical(load_table(spark, data_dir, "language_records"))


@job
def label_encode_languages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode language and paradigm in sorted order, save the mappings, and decode back to labels."""
    records = load_table(spark, data_dir, "language_records")
    codebook = CodeBook.fit(records, list(CODE_NAMES)).published(
        Store(spark, output_dir), "language_codes"
    )
    encoded = codebook.encode(records, CODE_NAMES).drop(*CODE_NAMES)
    return codebook.decode(encoded, CODE_NAMES).select(
        *CODE_NAMES.values(), *records.columns
    )


@job
def label_string_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each label's caption, length, first character, lowercase form, comma-split tokens and sorted words."""
    labels = (
        load_table(spark, data_dir, "language_records")
        .select("language_label", "release_year")
        .dropna()
        .distinct()
    )
    return labels.withColumns(
        {
            "caption": expr("language_label || ' (' || release_year || ')'"),
            "label_length": length("language_label"),
            "first_char": char_at("language_label", 0),
            "lower_label": lower("language_label"),
            "comma_pieces": pieces("language_label", ","),
            "sorted_words": sort_by_key(
                words("language_label"), lower, descending=True
            ),
        }
    )


def century(years: pd.Series) -> pd.Series:
    """Return the 1-based century of each year, treating 2000 as the start of the 21st."""
    return years // 100 + 1


def language_mentions(label: str | None) -> int | None:
    return None if label is None else label.count("Language")


def released_in_1952(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (pdf[pdf["release_year"].eq(1952).fillna(False)] for pdf in frames)


@job
def user_function_centuries(
    spark: SparkSession,
    data_dir: str,
    *,
    of_years: Callable[[pd.Series], pd.Series] = century,
    of_label: Callable[[str | None], int | None] = language_mentions,
) -> DataFrame:
    """Apply the vectorized UDF `of_years` to the year column and the row-wise UDF `of_label` to each label."""
    records = load_table(spark, data_dir, "language_records").select(
        "language_label", "release_year"
    )
    records = map_series(records, of_years, "release_year", "century", "bigint")
    return map_rows(records, of_label, ["language_label"], "language_hits", "int")


@job
def user_function_year_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]] = released_in_1952,
) -> DataFrame:
    """Filter the language table by applying the user-defined function `keep` to pandas batches."""
    records = load_table(spark, data_dir, "language_records")
    return map_batches(records, keep, records.schema)
