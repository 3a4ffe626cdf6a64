"""Statistics over collections of text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    posexplode,
    posexplode_outer,
    reverse,
    size,
)

from lumenfold.functions.text import lines, words
from lumenfold.operators.rows import evaluate_once

FIRST_WORDS = 20


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per `line`, with its `line_no`. Empty text yields one row with a null line."""
    return files.select(
        "*", posexplode_outer(lines("file_text")).alias("line_no", "line")
    ).drop("file_text")


def line_totals(
    text_lines: DataFrame, total_label: str, **line_metrics: Column
) -> DataFrame:
    """Count lines and sum `line_metrics` per file, then append a grand total row labeled `total_label`."""
    aggregations = {
        "line_count": count("line"),
        **{name: F.sum(value) for name, value in line_metrics.items()},
    }
    file_totals = text_lines.groupBy("file_path").agg(
        *(value.alias(name) for name, value in aggregations.items())
    )
    grand_total = file_totals.agg(
        lit(total_label).alias("file_path"),
        *(F.sum(name).alias(name) for name in aggregations),
    )
    return file_totals.unionByName(grand_total).fillna(0, list(aggregations))


def text_stats(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return each text's character, line, word and distinct word counts and its first words. Null counts as empty."""
    text = coalesce(column, lit(""))
    return df.withColumn("_words", words(text)).select(
        *keys,
        length(text).cast("bigint").alias("char_count"),
        size(lines(text)).cast("bigint").alias("line_count"),
        size("_words").cast("bigint").alias("word_count"),
        size(array_distinct("_words")).cast("bigint").alias("distinct_words"),
        F.slice("_words", 1, FIRST_WORDS).alias("first_words"),
    )


def vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return each `word` with its total frequency (`occurrences`) and document frequency (`document_count`).

    Each document's words are concatenated with its distinct words, so a single aggregation
    computes both counts without shuffling (word, document) pairs.
    """
    documents = evaluate_once(df.select(column), "words", words(column))
    all_and_distinct_words = concat("words", array_distinct("words"))
    tokens = documents.withColumn("length", size("words")).select(
        "length", posexplode(all_and_distinct_words).alias("at", "word")
    )
    return tokens.groupBy("word").agg(
        count_if(col("at") < col("length")).alias("occurrences"),
        count_if(col("at") >= col("length")).alias("document_count"),
    )


def filter_palindromes(df: DataFrame, column: str, *, keep: bool = True) -> DataFrame:
    """Keep the rows where `column` is a palindrome, or drop them if `keep` is false."""
    is_palindrome = col(column) == reverse(column)
    return df.where(is_palindrome if keep else ~is_palindrome)
