"""URL allowlists and blocklists, matched by a join on hash prefixes. Uses only built-in Spark functions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from lumenfold.functions.columns import let, nested_literal
from lumenfold.llm.corpus import deduplicate_by_key
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sizes import measured
from lumenfold.sources.local import from_rows

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    return from_rows(spark, rules, "verdict string, host string, path string")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _shape(host: Column, path: Column) -> Column:
    """Return an array of the host's label count and the path's length."""
    return array(size(split(host, r"\.")), length(path))


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return the distinct valid rules. The `ruling` fields are ordered by precedence, so `max` picks the rule to apply."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    rule = concat(host, path)
    return (
        rules.where((host != "") & verdict.isin(*VERDICTS))
        .select(
            _digest(host, path).alias("rule_digest"),
            _shape(host, path).alias("shape"),
            struct(length(rule).alias("length"), verdict, rule.alias("rule")).alias(
                "ruling"
            ),
        )
        .distinct()
    )


def _expression_digests(shapes: list[list[int]]) -> Column:
    """Hash the URL's host suffix and path prefix for each rule shape within its label count and path length."""
    host, path = col("host"), col("path")

    def filter_shapes(url_shape: Column) -> Column:
        rule_shapes = nested_literal(shapes, "array<array<int>>")
        return F.filter(
            rule_shapes,
            lambda shape: (shape[0] <= url_shape[0]) & (shape[1] <= url_shape[1]),
        )

    def compute_digest(shape: Column) -> Column:
        return _digest(
            call_function("substring_index", host, lit("."), -shape[0]),
            left(path, shape[1]),
        )

    return transform(let(_shape(host, path), filter_shapes), compute_digest)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return the `host`, `path`, matching `rule` and `verdict` for each page in `pages` (page_id, url).

    A rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence; ties prefer `block` over `allow`, then the rule that sorts last.
    If no rule matches, `rule` is null and the verdict is `default`.

    Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are joined
    to the rules on the first `prefix_bytes` of their SHA-256 digests and verified against the full digests.
    The rules are broadcast if they are small enough; otherwise skewed join keys are salted.

    The host follows the first `://`, with ASCII letters lowercased; the path ends before `?` or `#`. A null
    URL, or one without `://`, has an empty host and path. A null rule path is treated as empty, and rules with
    a missing host or unknown verdict are ignored. Rules and pages are deduplicated.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rule_index = measured(_index_rules(rules))
    shapes = sorted(
        row.shape for row in rule_index.select("shape").distinct().collect()
    )

    url = coalesce(col("url").cast("string"), lit(""))
    candidates = (
        deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
        .select(
            "page_id",
            _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn("digest", explode_outer(_expression_digests(shapes)))
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
    )
    lookup = rule_index.select(
        substring("rule_digest", 1, prefix_bytes).alias("prefix"),
        "rule_digest",
        "ruling",
    )
    matched_rule = when(col("digest") == col("rule_digest"), col("ruling"))
    return (
        join_lookup(candidates, lookup, "prefix", "left")
        .groupBy("page_id", "host", "path")
        .agg(F.max(matched_rule).alias("ruling"))
        .select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            coalesce("ruling.verdict", lit(default)).alias("verdict"),
        )
    )
