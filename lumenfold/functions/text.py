"""String helpers for lines, words, tokens and tags. No function truncates its input."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
)

from lumenfold.functions.columns import ColumnOrName, as_column
from lumenfold.functions.numbers import floor_div

WORD_PATTERN = r"\P{IsWhite_Space}+"
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"


def words(text: ColumnOrName) -> Column:
    """Split `text` into non-empty words on Unicode whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lines(text: ColumnOrName) -> Column:
    """Split `text` on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 1)


def pieces(text: ColumnOrName, separator: str) -> Column:
    """Split `text` on a literal separator, keeping empty tokens."""
    return split(text, re.escape(separator))


def char_at(text: ColumnOrName, index: int) -> Column:
    """Return the code point at a zero-based index, or null if the index is past the end."""
    return nullif(F.substring(text, index + 1, 1), lit(""))


def occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return floor_div(removed_bytes, len(substring.encode()))


def token_count(text: ColumnOrName, separator: str) -> Column:
    """Count the tokens `pieces` would return, without building the array. An empty string counts as one token."""
    return occurrences(text, separator) + 1


def count_matching_tokens(text: ColumnOrName, separator: str, substring: str) -> Column:
    """Count the tokens that contain a literal substring. Each token is counted at most once."""
    return array_size(
        F.filter(pieces(text, separator), lambda token: token.contains(substring))
    ).cast("bigint")


def html_tag_count(html: ColumnOrName, tag: str, *, attributes: bool = False) -> Column:
    """Count `<tag>` and `<tag/>` occurrences, including tags with attributes if `attributes` is true."""
    suffix_pattern = r"[>/ \t\r\n]" if attributes else "/?>"
    return regexp_count(html, lit(f"<{re.escape(tag)}{suffix_pattern}")).cast("bigint")


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences."""
    return make_valid_utf8(as_column(content).cast("string"))


def clean_tag(tag: ColumnOrName) -> Column:
    """Normalize a user-entered tag: trim whitespace, strip leading `#` and lowercase. Return null if it is empty."""
    stripped = ltrim(btrim(tag, lit(" \t\r\n")), lit("#"))
    return nullif(lower(stripped), lit(""))
