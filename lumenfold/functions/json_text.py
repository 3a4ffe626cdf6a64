"""Strict JSON decoding and encoding."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from lumenfold.functions.columns import ColumnOrName, as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_OPENING = uuid.uuid4().hex
_CLOSING = uuid.uuid4().hex
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER_VALUE = r"(?<![0-9])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[ \t\r\n]*+[,\]}])"


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as exactly one well-formed JSON value of `data_type`, or return null.

    On its own, `from_json` ignores trailing content, reads an object as a one-element array and returns
    partial results for malformed input. Wrapping the input in an envelope makes each case a detectable error.
    The envelope's two sentinel keys are random, so input that escapes it cannot forge a valid envelope.
    """
    envelope = concat(
        lit(f'{{"parts":{{"{_OPENING}":['), text, lit(f'],"{_CLOSING}":[]}}}}')
    )
    parsed = from_json(
        envelope,
        f"parts map<string, array<{data_type}>>, flaw string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        is_valid = record.flaw.isNull() & (
            map_keys(record.parts) == lit([_OPENING, _CLOSING])
        )
        return when(
            is_valid & (size(record.parts[_OPENING]) == 1),
            get(record.parts[_OPENING], 0),
        )

    return let(parsed, unwrap)


def array_elements(text: ColumnOrName) -> Column:
    """Return a JSON array's elements as `raw_text`, with `is_quoted` flagging strings that may contain JSON.

    Once parsed, a stringified object is indistinguishable from a real one. Such strings need escaped quotes, so
    only inputs containing those are parsed a second time, with every string replaced by an empty one.
    """
    masked = from_json(regexp_replace(text, f'"{_STRING_BODY}"', '""'), "array<string>")
    is_quoted = when(
        as_column(text).rlike(r'\\(?:"|u0022)'),
        transform(masked, lambda element: element == ""),
    )
    elements = arrays_zip(
        parse_json(text, "array<string>"), coalesce(is_quoted, array())
    )
    return elements.cast("array<struct<raw_text: string, is_quoted: boolean>>")


def _expand_objects(nodes: Column) -> Column:
    """Flatten an array of `name, value` nodes by one level, replacing each object with its members."""

    def extract_members(node: Column) -> Column:
        return transform(
            map_entries(from_json(node.value, "map<string, string>")),
            lambda member: struct(
                concat_ws(".", node["name"], substr(member.key, lit(2))).alias("name"),
                member.value.alias("value"),
            ),
        )

    return flatten(
        transform(
            nodes,
            lambda node: when(
                node.value.startswith("{"), extract_members(node)
            ).otherwise(array(node)),
        )
    )


def _strip_markers(value: Column) -> Column:
    array_json = regexp_replace(
        value, rf'(") ({_STRING_BODY}")|"([^" ]++) "|[ \t\r\n]++', "$1$2$3"
    )
    return (
        when(value.startswith(" "), substr(value, lit(2)))
        .when(value.startswith("["), array_json)
        .otherwise(rtrim(value))
    )


def _deduplicate_by_name(nodes: Column) -> Column:
    def keep_last(sorted_nodes: Column) -> Column:
        deduped = F.filter(
            sorted_nodes,
            lambda node, i: ~get(sorted_nodes, i + 1)["name"].eqNullSafe(node["name"]),
        )
        return transform(
            deduped,
            lambda node: struct(
                node["name"].alias("name"), _strip_markers(node.value).alias("value")
            ),
        )

    indexed_nodes = transform(
        nodes,
        lambda node, i: struct(
            node["name"].alias("name"), i, node.value.alias("value")
        ),
    )
    return let(sort_array(indexed_nodes), keep_last)


def json_leaves(text: ColumnOrName, max_depth: int) -> Column:
    """Flatten one JSON value into a struct whose `leaves` field is null for non-objects. Return null for invalid JSON.

    A leaf is a non-object value up to `max_depth` levels deep; arrays are not traversed. Its `name` is the dotted key
    path, and only the last leaf with each name is kept. Its `value` is the unquoted text for a string, null for
    JSON null, and compact JSON otherwise, with numbers preserved as written.

    `from_json` returns both strings and objects as text, and loses precision on long numbers. To work around this,
    strings are marked with a leading space before parsing, and numbers become strings with a trailing space.
    """
    wrapped = concat(lit("["), text, lit("]"))
    marked = regexp_replace(
        wrapped, f'(?s)"({_STRING_BODY})"|({_NUMBER_VALUE})', '"$2 $1"'
    )

    def extract_leaves(values: Column) -> Column:
        root = array(
            struct(
                lit(None).cast("string").alias("name"), get(values, 0).alias("value")
            )
        )
        nodes = aggregate(
            array_repeat(lit(0), max_depth),
            root,
            lambda nodes, _: _expand_objects(nodes),
        )
        leaves = when(get(values, 0).startswith("{"), _deduplicate_by_name(nodes))
        return when(size(values) == 1, struct(leaves.alias("leaves")))

    return let(parse_json(marked, "array<string>"), extract_leaves)


def decode_json_string(text: ColumnOrName) -> Column:
    """Decode a JSON string literal, or return null for any other input."""
    return when(as_column(text).rlike(r'\A[ \t\r\n]*"'), parse_json(text, "string"))


def encode_json_string(text: ColumnOrName) -> Column:
    """Encode `text` as a JSON string literal, including the surrounding quotes."""
    return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)
