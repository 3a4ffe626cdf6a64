"""Test HTTP fetching with mock transports. All hosts and responses are synthetic; no connection is opened."""

import io
import json
import time
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager, nullcontext
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext

from lumenfold.plans import acquisition, acquisition_sql
from lumenfold.sources.connections import HttpResult, http_session
from lumenfold.sources.live_web import HttpFetcher
from lumenfold.sources.local import from_rows
from lumenfold.sources.tables import load_table
from lumenfold.sources.web import make_recorded_fetcher
from tests.odd_tables import WEB_RESPONSES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_table,
    records,
    rows,
)

OK_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"


def make_stub_client_factory(responses):
    results_by_url = {url: HttpResult(*fields) for url, *fields in responses}
    return partial(nullcontext, lambda url: results_by_url.get(url, HttpResult(None)))


@contextmanager
def stand_in_socket(*responses: bytes):
    with mock.patch("socket.create_connection") as mock_connect:
        mock_connect.return_value.makefile.side_effect = map(io.BytesIO, responses)
        yield mock_connect


def test_live_fetcher_matches_recorded_fetcher(spark, odd_dir):
    urls_df = from_rows(
        spark,
        [*((url,) for url, *_ in WEB_RESPONSES), ("http://unlisted/",)],
        "url string",
    )
    live_df = HttpFetcher(session=make_stub_client_factory(WEB_RESPONSES), pause=0)(
        urls_df
    )
    assert rows(live_df) == rows(
        make_recorded_fetcher(load_table(spark, odd_dir, "web_responses"))(urls_df)
    )


def test_job_passes_settings_to_live_fetcher(spark, data_dir):
    columns = ("url", "http_status", "redirect_to", "body_bytes")
    session_factory = make_stub_client_factory(
        map(row.get, columns) for row in read_table(data_dir, "web_responses")
    )
    job = partial(
        acquisition.fetch_image_urls,
        live={"session": session_factory, "pause": 0, "tasks": 3},
    )
    assert (
        assert_matches_sql(spark, job, data_dir, sql=acquisition_sql.FETCH_IMAGE_URLS)
        > 0
    )


def test_retries_transient_errors_up_to_limit(spark):
    attempts = Counter()

    def flaky_get(url: str) -> HttpResult:
        attempts[url] += 1
        return (
            HttpResult(200, None, b"ok")
            if attempts[url] > int(url)
            else HttpResult(503)
        )

    fetcher = HttpFetcher(session=partial(nullcontext, flaky_get), retries=2, pause=0)
    fetched_df = fetcher(from_rows(spark, [("2",), ("3",)], "url string"))
    assert_rows_equal(
        fetched_df.select("url", "failure", "content"),
        [("2", None, b"ok"), ("3", "http_error", None)],
    )


def test_reuses_sessions_and_enforces_per_host_rate_limit(spark):
    @contextmanager
    def open_stub_session():
        def get(url: str) -> HttpResult:
            if "short" in url:
                return HttpResult(
                    302, f"http://target.example/{urlsplit(url).hostname[5:]}"
                )
            return HttpResult(
                200, None, json.dumps([time.time(), session_id, partition_id]).encode()
            )

        session_id = uuid.uuid4().hex
        partition_id = TaskContext.get().partitionId()
        yield get

    urls = [f"http://{'HOT' if i % 2 else 'me@hot'}.example:80/{i}" for i in range(120)]
    urls += [f"http://site{i % 5}.example/{i}" for i in range(30)] + [
        f"http://short{i}/" for i in range(30)
    ]
    fetcher = HttpFetcher(
        session=open_stub_session,
        requests_per_second=50,
        connections_per_host=3,
        tasks=4,
    )
    requests_by_host = defaultdict(list)
    for row in records(
        fetcher(from_rows(spark, [(url,) for url in urls], "url string"))
    ):
        requests_by_host[urlsplit(row["final_url"]).hostname].append(
            json.loads(row["content"])
        )

    assert sorted(map(len, requests_by_host.values())) == [6] * 5 + [30, 120]
    for host, requests in requests_by_host.items():
        timestamps, session_ids, partition_ids = zip(*sorted(requests), strict=True)
        num_connections = 3 if host == "hot.example" else 1
        assert len(set(session_ids)) == len(set(partition_ids)) == num_connections
        assert all(
            last - first
            <= 50 * (timestamps[last] - timestamps[first]) + 2 * num_connections
            for last in range(len(timestamps))
            for first in range(last)
        )


@pytest.mark.parametrize(
    ("response", "expected"),
    [
        (OK_RESPONSE, HttpResult(200, None, b"hi")),
        (
            b"HTTP/1.1 302 Found\r\nLocation: ../b.png\r\n\r\n",
            HttpResult(302, "http://host.example/b.png", b""),
        ),
        (b"HTTP/1.1 404 Not Found\r\n\r\ngone", HttpResult(404, None, b"gone")),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncut", HttpResult(None)),
    ],
)
def test_http_session_encodes_url_and_parses_response(response, expected):
    with stand_in_socket(response) as mock_connect, http_session() as get:
        assert get("http://host.example/a/é b%20.png") == expected
    assert (
        b"/a/%C3%A9%20b%20.png HTTP/1.1"
        in mock_connect.return_value.sendall.call_args.args[0]
    )


def test_reuses_connection_until_host_closes_it():
    with stand_in_socket(
        OK_RESPONSE, OK_RESPONSE, b"", OK_RESPONSE
    ) as mock_connect, http_session() as get:
        actual = [
            (get(f"http://host.example/{i}").body, mock_connect.call_count)
            for i in range(3)
        ]
    assert (
        actual == [(b"hi", 1), (b"hi", 1), (b"hi", 2)]
        and mock_connect.return_value.close.call_count == 2
    )


def test_requests_use_custom_headers_and_proxy(monkeypatch):
    monkeypatch.setenv("http_proxy", "http://proxy.example:3128/")
    with stand_in_socket(OK_RESPONSE) as mock_connect, http_session(
        headers={"user-agent": "collector/2", "Accept": "image/*"}
    ) as get:
        get("http://host.example?a=1#top")
    sent_lines = mock_connect.return_value.sendall.call_args.args[0].split(b"\r\n")
    assert {
        b"GET http://host.example/?a=1 HTTP/1.1",
        b"User-Agent: collector/2",
        b"Accept: image/*",
    } <= set(sent_lines)
    assert mock_connect.call_args.args[0] == ("proxy.example", 3128)


def test_rejects_local_file_and_malformed_urls():
    with http_session() as get:
        assert (
            get(Path(__file__).as_uri())
            == get("no url")
            == get("http://host:port/")
            == HttpResult(None)
        )
