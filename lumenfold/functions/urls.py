"""Helpers for URL encoding, file name extraction and storage naming."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
)

from lumenfold.functions.columns import ColumnOrName

# Captures the URL path, based on RFC 3986, appendix B. Unlike `parse_url`, it accepts unescaped spaces and quotes.
URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"

# Replacements that convert the form encoding produced by `url_encode` to path encoding.
FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def percent_decode(text: ColumnOrName) -> Column:
    """Percent-decode once as UTF-8, preserving plus signs and malformed escapes."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def percent_encode(path: ColumnOrName) -> Column:
    """Percent-encode every byte except ASCII letters, digits and `_ . - ~ /`."""
    encoded = url_encode(path)
    for form_token, path_token in FORM_TO_PATH.items():
        encoded = replace(encoded, lit(form_token), lit(path_token))
    return encoded


def url_file_name(url: ColumnOrName) -> Column:
    """Return the decoded last segment of the URL path, or an empty string if the path ends in a slash."""
    return percent_decode(
        substring_index(regexp_extract(url, URL_PATH_PATTERN, 1), "/", -1)
    )


def storage_names(file_name: ColumnOrName) -> dict[str, Column]:
    """Return columns for a file's name without double quotes, its download path and its metadata record name."""
    return {
        "plain_name": replace(file_name, lit('"')),
        "fetch_path": concat(lit("/getfile/"), percent_encode(file_name)),
        "record_name": concat(lit("metadata_"), file_name, lit(".json")),
    }
