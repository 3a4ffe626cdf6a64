"""The URL fetcher interface and an implementation backed by recorded responses; see also `live_web`.

A `Fetcher` maps a DataFrame of distinct `url`s to `FETCH_SCHEMA`. Failures are returned as rows, never raised.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    col,
    concat,
    element_at,
    flatten,
    get,
    size,
    when,
)

from lumenfold.functions.arrays import or_empty
from lumenfold.operators.joins import join_lookup, bloom_filter_by_keys
from lumenfold.operators.sizes import fits_broadcast
from lumenfold.sources.folders import materialize

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

FETCH_SCHEMA = "url string, final_url string, redirects int, final_status int, failure string, content binary"

Fetcher = Callable[[DataFrame], DataFrame]


def with_failure_reason(final_responses: DataFrame) -> DataFrame:
    """Classify failures and project to `FETCH_SCHEMA`. The input must include a `still_redirects` flag."""
    failure = (
        when(col("still_redirects"), "too_many_redirects")
        .when(col("final_status").isNull(), "no_answer")
        .when(col("final_status") != 200, "http_error")
    )
    content = when(failure.isNull(), col("content"))
    return final_responses.select(
        "url",
        "final_url",
        "redirects",
        "final_status",
        failure.alias("failure"),
        content.alias("content"),
    )


def _is_redirect() -> Column:
    return col("http_status").isin(*REDIRECT_STATUSES) & col("redirect_to").isNotNull()


def _extend_redirect_loops(chain: Column) -> Column:
    """Extend a redirect chain that revisits a URL by repeating its cycle, avoiding further lookups."""
    distinct_urls = array_distinct(chain)
    cycle_start = array_position(distinct_urls, get(chain, size(distinct_urls))).cast(
        "int"
    )
    repeated_cycle = flatten(
        array_repeat(F.slice(distinct_urls, cycle_start, MAX_REDIRECTS), MAX_REDIRECTS)
    )
    return concat(distinct_urls, or_empty(repeated_cycle))


def _resolve_redirect_chains(responses: DataFrame) -> DataFrame:
    """Return the redirect chain (`trail`) of each redirecting `url`, up to `MAX_REDIRECTS` hops.

    Uses pointer doubling: each iteration extends every chain with the chain of its last URL, so at most
    five joins are needed instead of thirty. Response bodies are never read.
    """
    chains = responses.where(_is_redirect()).select(
        "url", array("redirect_to").alias("trail")
    )
    for iteration in range(1, MAX_REDIRECTS.bit_length() + 1):
        with_last_url = chains.withColumn("tip", element_at("trail", -1))
        joined = join_lookup(with_last_url, chains.toDF("tip", "onward"), "tip", "left")
        extended_chain = _extend_redirect_loops(concat("trail", or_empty("onward")))
        chains = materialize(
            joined.select(
                "url", F.slice(extended_chain, 1, MAX_REDIRECTS).alias("trail")
            )
        )
        if chains.where(size("trail") == 2**iteration).isEmpty():
            break
    return chains


def make_recorded_fetcher(responses: DataFrame) -> Fetcher:
    """Create a fetcher backed by a table of `url, http_status, redirect_to, body_bytes`, such as a crawl archive."""

    def fetch(urls: DataFrame) -> DataFrame:
        targets = urls.select("url").join(
            _resolve_redirect_chains(responses), "url", "left"
        )
        targets = targets.selectExpr(
            "url",
            "coalesce(element_at(trail, -1), url) AS final_url",
            "coalesce(array_size(trail), 0) AS redirects",
        )
        response_lookup = responses.select(
            col("url").alias("final_url"),
            col("http_status").alias("final_status"),
            _is_redirect().alias("still_redirects"),
            col("body_bytes").alias("content"),
        )
        if not fits_broadcast(response_lookup):
            # Prefilter to the requested URLs to avoid shuffling every response body in the archive.
            targets = materialize(targets)
            response_lookup = bloom_filter_by_keys(
                response_lookup, targets, "final_url"
            )
        return with_failure_reason(
            join_lookup(targets, response_lookup, "final_url", "left")
        )

    return fetch
