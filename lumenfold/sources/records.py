"""Parse records from a DataFrame of whole text files (`file_path, file_text`).

Unparseable input is retained as a row with a `reason` and its `raw_text`; see `operators.validation`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    substring,
    when,
)

from lumenfold.functions.json_text import array_elements
from lumenfold.operators.rows import evaluate_once
from lumenfold.operators.text import explode_lines
from lumenfold.operators.validation import apply_validation_rules

_WILDCARDS = {"**": ".*", "*": "[^/]*"}


def filter_by_glob(files_df: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose path matches a glob, where `*` matches within a path segment and `**` across segments."""
    tokens = re.split(r"(\*\*?)", pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
    path = col("file_path")
    # Only the literal prefix filter is pushed down to the scan.
    return files_df.where(path.startswith(tokens[0]) & path.rlike(rf"(?s)\A{regex}\z"))


def parse_json_records(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each file's JSON array into one row per element, with `record_no` and the fields of `schema`.

    A corrupt file yields no records, even if its first elements are valid. Elements are decoded individually,
    so a schema mismatch in one does not affect the others.
    """
    parsed_df = evaluate_once(files_df, "records", array_elements("file_text"))
    elements_df = (
        apply_validation_rules(parsed_df, unreadable_file=col("records").isNotNull())
        .select(
            "file_path",
            "reason",
            posexplode_outer("records").alias("record_no", "element"),
        )
        .where("record_no IS NOT NULL OR reason IS NOT NULL")
    )
    element_json = expr("IF(element.is_quoted, NULL, element.raw_text)")
    decoded_df = evaluate_once(elements_df, "record", from_json(element_json, schema))
    return decoded_df.select(
        "file_path", "record_no", "record.*", "element.raw_text", "reason"
    )


def parse_delimited_records(
    files_df: DataFrame,
    col_names: Sequence[str],
    separator: str,
    *,
    quotes: bool = True,
) -> DataFrame:
    """Parse each non-empty line after a file's header into a row with its `line_no`; see `parse_delimited_fields`.

    Also accepts files split into parts, as returned by `files.read_text_parts`.
    """
    after_header = (
        "line_no > 0 OR part_no > 0" if "part_no" in files_df.columns else "line_no > 0"
    )
    return parse_delimited_fields(
        explode_lines(files_df).where(after_header).where("line != ''"),
        col_names,
        separator,
        quotes=quotes,
    )


def parse_delimited_fields(
    lines_df: DataFrame,
    col_names: Sequence[str],
    separator: str,
    *,
    quotes: bool = True,
) -> DataFrame:
    """Replace the `line` column with one string column per name in `col_names`.

    With `quotes`, fields may be double-quoted, with embedded quotes escaped by doubling. Fields cannot span lines.
    Each line is validated against a full-line regex because `from_csv` would accept an unclosed quote.
    """
    separator_pattern = re.escape(separator)
    field_pattern = (
        rf'("[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator_pattern}]*+)'
        if quotes
        else rf"([^{separator_pattern}]*+)"
    )
    line_pattern = rf"\A{separator_pattern.join([field_pattern] * len(col_names))}\z"
    parsed_df = apply_validation_rules(
        lines_df, malformed_line=col("line").rlike(line_pattern)
    ).select(
        *lines_df.drop("line").columns,
        *(
            regexp_extract("line", line_pattern, group).alias(name)
            for group, name in enumerate(col_names, 1)
        ),
        col("line").alias("raw_text"),
        "reason",
    )
    if not quotes:
        return parsed_df

    def unquote(name: str):
        unquoted = replace(substring(name, 2, length(name) - 2), lit('""'), lit('"'))
        return when(col(name).startswith('"'), unquoted).otherwise(col(name))

    return parsed_df.withColumns({name: unquote(name) for name in col_names})
