"""Parse raw JSON responses from a SPARQL endpoint and a page-history API into rows.

The parsers take a batch or streaming DataFrame of `reply_id, reply_body`. A malformed response is kept as
one row with a rejection `reason`; see `operators.validation`. Responses are parsed one level at a time, with
nested values initially left as strings, so that a schema mismatch only affects the element it occurs in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    posexplode_outer,
    when,
)

from lumenfold.functions.columns import all_of, quoted
from lumenfold.functions.json_text import parse_json
from lumenfold.functions.times import parse_utc_timestamp
from lumenfold.operators.rows import evaluate_once
from lumenfold.operators.validation import apply_validation_rules

# The SPARQL 1.1 JSON results format.
HEAD_FIELD = "head: struct<vars: array<string>>"
RESULTS_FIELD = "results: struct<bindings: array<string>>"
TERM_SCHEMA = "struct<value: string, `xml:lang`: string>"

HISTORY_REPLY_SCHEMA = "struct<query: struct<pages: map<string, string>>>"
PAGE_SCHEMA = "revisions array<string>"
REVISION_SCHEMA = "revid string, timestamp string, comment string"


def _parse_replies(replies: DataFrame, schema: str, *required_fields: str) -> DataFrame:
    parsed = evaluate_once(replies, "reply", parse_json("reply_body", schema))
    return apply_validation_rules(
        parsed,
        unreadable_reply=all_of(isnotnull(f"reply.{path}") for path in required_fields),
    )


def _entries(
    parsed: DataFrame, keep_cols: list, array_col: Column | str, position_col: str
) -> DataFrame:
    exploded = parsed.select(
        *keep_cols,
        "reason",
        posexplode_outer(array_col).alias(position_col, "raw_text"),
    )
    return exploded.where(f"{position_col} IS NOT NULL OR reason IS NOT NULL")


def explode_bindings(replies: DataFrame) -> DataFrame:
    """Return one row per binding and declared variable, with `bound_value` and `lang` (both null if unbound)."""
    parsed = _parse_replies(
        replies,
        f"struct<{HEAD_FIELD}, {RESULTS_FIELD}>",
        "head.vars",
        "results.bindings",
    )
    is_valid = col("reason").isNull()
    variable_names = when(is_valid, array_distinct(array_compact("reply.head.vars")))
    raw_bindings = when(is_valid, col("reply.results.bindings"))
    bindings = _entries(
        parsed.withColumn("names", variable_names),
        ["reply_id", "names"],
        raw_bindings,
        "binding_no",
    )
    terms = evaluate_once(
        bindings, "terms", from_json("raw_text", "map<string, string>")
    )
    term = from_json(col("terms")[col("variable_name")], TERM_SCHEMA)
    return (
        terms.withColumn("variable_name", explode_outer("names"))
        .where("variable_name IS NOT NULL OR reason IS NOT NULL")
        .withColumn("term", term)
        .select("reply_id", "binding_no", "variable_name", "term.*", "reason")
        .withColumnsRenamed({"value": "bound_value", "xml:lang": "lang"})
    )


def bindings_to_columns(replies: DataFrame, **variables: str) -> DataFrame:
    """Return one row per binding, with a string column for each `column=variable` (null if unbound)."""
    parsed = _parse_replies(replies, f"struct<{RESULTS_FIELD}>", "results.bindings")
    bindings = _entries(parsed, ["reply_id"], "reply.results.bindings", "binding_no")
    schema = ", ".join(
        f"{quoted(variable)} struct<value: string>" for variable in variables.values()
    )
    value_cols = (
        col("terms")[variable]["value"].alias(name)
        for name, variable in variables.items()
    )
    terms = evaluate_once(bindings, "terms", from_json("raw_text", schema))
    return terms.select("reply_id", "binding_no", *value_cols, "raw_text", "reason")


def parse_revisions(replies: DataFrame) -> DataFrame:
    """Return one row per revision entry of each page. `edited_at` is null if the timestamp is not valid UTC."""
    parsed = _parse_replies(replies, HISTORY_REPLY_SCHEMA, "query.pages")
    pages = parsed.select(
        "reply_id",
        "reason",
        explode_outer("reply.query.pages").alias("page_key", "page"),
    )
    revisions = _entries(
        pages,
        ["reply_id", "page_key"],
        from_json("page", PAGE_SCHEMA)["revisions"],
        "revision_no",
    )
    return evaluate_once(
        revisions, "entry", from_json("raw_text", REVISION_SCHEMA)
    ).select(
        "reply_id",
        "page_key",
        "revision_no",
        col("entry.revid").try_cast("bigint").alias("revid"),
        parse_utc_timestamp("entry.timestamp").alias("edited_at"),
        col("entry.comment").alias("comment_text"),
        "raw_text",
        "reason",
    )


def parse_validated_revisions(replies: DataFrame) -> DataFrame:
    """Like `parse_revisions`, but drop comments and also flag invalid timestamps with a rejection reason."""
    return apply_validation_rules(
        parse_revisions(replies).drop("comment_text"),
        invalid_timestamp=col("edited_at").isNotNull(),
    )


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions across responses and add `edit_date`."""
    return (
        revisions.select("page_key", "revid", "edited_at")
        .distinct()
        .withColumn("edit_date", expr("date(edited_at)"))
    )
