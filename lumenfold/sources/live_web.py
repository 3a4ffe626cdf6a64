"""Fetch URLs over persistent HTTP connections with per-host rate limiting.

Each host's URLs are hash-partitioned into lanes, and hosts with more URLs get more lanes. A lane is one HTTP session
in one task that sends requests sequentially at its share of the host's rate limit. This enforces the limit across
the cluster without coordination between tasks. A task runs a group of lanes (a wave) concurrently, so some make
progress while others wait. Cross-host redirects are reshuffled, so they count against the target host's limit.
"""

import re
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from math import inf
from operator import itemgetter
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    lit,
    lower,
    nvl,
    pmod,
    regexp_extract,
    xxhash64,
)

from lumenfold.operators.batches import map_row_stream
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.connections import HttpResult, HttpGetter, http_session
from lumenfold.sources.folders import materialize
from lumenfold.sources.web import MAX_REDIRECTS, REDIRECT_STATUSES, with_failure_reason

RETRY_STATUSES = (None, 429, 500, 502, 503, 504)
SESSIONS_PER_THREAD = 8

_HOST_PATTERN = r"://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"
_OUTCOME_SCHEMA = (
    "url string, final_url string, redirects int, final_status int, still_redirects boolean, content binary, "
    "is_handed_on boolean"
)


def _extract_host(url: str) -> str:
    return match[1].lower() if (match := re.search(_HOST_PATTERN, url)) else ""


@dataclass
class _RateLimitedSession:
    """An HTTP session that starts requests, including retries, at least `interval` seconds apart."""

    get: HttpGetter
    interval: float
    next_start: float
    lock: AbstractContextManager = field(default_factory=Lock)

    def ask(self, url: str) -> HttpResult:
        with self.lock:
            time.sleep(max(self.next_start - time.monotonic(), 0))
            self.next_start = time.monotonic() + self.interval
            return self.get(url)


@dataclass(frozen=True, kw_only=True)
class HttpFetcher:
    """A `web.Fetcher` that makes at most `tasks * threads` concurrent requests, with one task per core by default.

    Each host gets one lane per `urls_per_connection` URLs, up to `connections_per_host`, and its lanes share the
    `requests_per_second` limit. Concurrent attempts of the same task can exceed that limit, so keep speculative
    execution disabled. Transient failures are retried with exponential backoff, starting at `pause` seconds.

    `session` is the factory for each lane's HTTP session. It defaults to `http_session` with `timeout` and
    `headers`. The headers are sent to every host, including redirect targets.
    """

    session: Callable[[], AbstractContextManager[HttpGetter]] | None = None
    headers: Mapping[str, str] | None = None
    timeout: float = 30.0
    requests_per_second: float = inf
    connections_per_host: int = 8
    urls_per_connection: int = 32
    tasks: int | None = None
    threads: int = 4
    retries: int = 2
    pause: float = 1.0

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        pending_df = materialize(
            urls_df.selectExpr("url", "url AS final_url", "0 AS redirects")
        )
        completed_dfs = []
        while not completed_dfs or not pending_df.isEmpty():
            outcomes_df = materialize(
                map_row_stream(
                    self._dealt(pending_df), self._fetch_waves, _OUTCOME_SCHEMA
                )
            )
            completed_dfs.append(outcomes_df.where("NOT is_handed_on"))
            pending_df = outcomes_df.where("is_handed_on").select(*pending_df.columns)
        return with_failure_reason(union_by_name(*completed_dfs))

    def _dealt(self, pending_df: DataFrame) -> DataFrame:
        """Partition pending URLs, assigning each host's lanes to consecutive waves to spread them across tasks."""
        num_tasks = (
            self.tasks or pending_df.sparkSession.sparkContext.defaultParallelism
        )
        requests_df = pending_df.withColumn(
            "host", lower(regexp_extract(nvl("final_url", lit("")), _HOST_PATTERN, 1))
        )
        lanes_per_host = least(
            ceil(count("*") / self.urls_per_connection), lit(self.connections_per_host)
        )
        hosts_df = materialize(
            requests_df.groupBy("host").agg(lanes_per_host.alias("lanes"))
        )
        total_lanes = hosts_df.agg(F.sum("lanes")).first()[0] or 0
        num_waves = num_tasks * (
            total_lanes // (num_tasks * self.threads * SESSIONS_PER_THREAD) + 1
        )
        return (
            join_lookup(requests_df, hosts_df, "host")
            .withColumn("lane", pmod(xxhash64("url"), col("lanes")))
            .withColumn("wave", pmod(F.hash("host") + col("lane"), num_waves))
            .repartitionById(num_tasks, (col("wave") % num_tasks).cast("int"))
            .sortWithinPartitions("wave", F.hash("url"))
            .select("wave", "host", "lane", "lanes", *pending_df.columns)
        )

    def _fetch_waves(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, wave_rows in groupby(rows, itemgetter(0)):
            yield from self._fetch_wave(wave_rows)

    def _fetch_wave(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        session_factory = self.session or partial(
            http_session, self.timeout, self.headers
        )
        sessions = {}
        start_time = time.monotonic()
        request_interval = 1 / self.requests_per_second
        with ExitStack() as stack, ThreadPoolExecutor(self.threads) as pool:
            for batch in batched(rows, SESSIONS_PER_THREAD * self.threads):
                futures = []
                for _, host, lane_id, num_lanes, *request in batch:
                    if (host, lane_id) not in sessions:
                        sessions[host, lane_id] = _RateLimitedSession(
                            stack.enter_context(session_factory()),
                            num_lanes * request_interval,
                            start_time + (lane_id + 1) * request_interval,
                        )
                    futures.append(
                        pool.submit(self._follow, sessions[host, lane_id], *request)
                    )
                yield from (future.result() for future in futures)

    def _follow(
        self,
        session: _RateLimitedSession,
        url: str,
        current_url: str,
        redirect_count: int,
    ) -> tuple:
        """Follow redirects until they end, reach the limit or change host, and return an `_OUTCOME_SCHEMA` row."""
        while True:
            response = self._ask_patiently(session, current_url)
            is_redirect = (
                response.status in REDIRECT_STATUSES and response.location is not None
            )
            if not is_redirect or redirect_count == MAX_REDIRECTS:
                return (
                    url,
                    current_url,
                    redirect_count,
                    response.status,
                    is_redirect,
                    response.body,
                    False,
                )
            if _extract_host(response.location) != _extract_host(current_url):
                return (
                    url,
                    response.location,
                    redirect_count + 1,
                    None,
                    None,
                    None,
                    True,
                )
            current_url = response.location
            redirect_count = redirect_count + 1

    def _ask_patiently(self, session: _RateLimitedSession, url: str) -> HttpResult:
        response = session.ask(url)
        for attempt in range(self.retries):
            if response.status not in RETRY_STATUSES:
                break
            time.sleep(self.pause * 2**attempt)
            response = session.ask(url)
        return response
