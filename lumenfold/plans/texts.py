"""Jobs that compute text statistics for plain text files, web pages and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, explode, length, lit, split

from lumenfold.functions.text import html_tag_count, occurrences, token_count, words
from lumenfold.operators.aggregates import group_count
from lumenfold.operators.rows import cast_columns, with_totals
from lumenfold.operators.sizes import spread
from lumenfold.operators.text import (
    explode_lines,
    filter_palindromes,
    line_totals,
    text_stats,
    vocabulary,
)
from lumenfold.plans.registry import job
from lumenfold.sources.files import read_whole_text
from lumenfold.sources.folders import materialize
from lumenfold.sources.records import filter_by_glob
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table, load_text_parts


@job
def csv_text_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "**.csv",
    word: str = "Language"
) -> DataFrame:
    """Count lines, characters, tokens and occurrences of `word` per matching file, with an `ALL` row of totals.

    Files are treated as plain text: headers and empty lines are counted, and CSV quoting is not interpreted.
    Files in a plain directory are read in parallel splits.
    """
    return line_totals(
        explode_lines(filter_by_glob(load_text_parts(spark, data_dir), pattern)),
        "ALL",
        char_count=length("line"),
        comma_tokens=token_count("line", ","),
        space_tokens=token_count("line", " "),
        language_hits=occurrences("line", word),
    )


@job
def html_div_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's opening div tags, excluding and including those with attributes, and add grand totals."""
    html = coalesce("html", lit(""))
    counts = load_table(spark, data_dir, "pages").select(
        "page_id",
        html_tag_count(html, "div").alias("bare_divs"),
        html_tag_count(html, "div", attributes=True).alias("all_divs"),
    )
    return with_totals(
        materialize(counts),
        total_bare_divs=F.sum("bare_divs"),
        total_all_divs=F.sum("all_divs"),
    )


@job
def html_file_stats(
    spark: SparkSession, data_dir: str, *, pattern: str | None = None
) -> DataFrame:
    """Count characters, lines and words per page, or per matching file in `data_dir` if `pattern` is given."""
    if pattern:
        return text_stats(
            read_whole_text(spark, data_dir, pattern), "file_text", ["file_path"]
        )
    return text_stats(spread(load_table(spark, data_dir, "pages")), "html", ["page_id"])


@job
def word_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute word frequencies across the documents, export them as TSV, and return the export read back."""
    word_counts = vocabulary(spread(load_table(spark, data_dir, "documents")), "text")
    # Write the word last, because readers strip a byte order mark at the start of a file.
    lines = word_counts.select(
        concat_ws("\t", "occurrences", "document_count", "word").alias("value")
    )
    fields = (
        Store(spark, output_dir)
        .publish("vocabulary", lines, "text")
        .select(split("value", "\t").alias("at"))
    )
    parsed = fields.selectExpr(
        "at[2] AS word", "at[0] AS occurrences", "at[1] AS document_count"
    )
    return cast_columns(parsed, dict(word_counts.dtypes))


@job
def palindrome_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each palindromic word in the documents."""
    tokens = spread(load_table(spark, data_dir, "documents")).select(
        explode(words("text")).alias("word")
    )
    counts = group_count(
        filter_palindromes(tokens, "word"), ["word"], name="occurrences"
    )
    return counts.select("word", length("word").alias("word_length"), "occurrences")
