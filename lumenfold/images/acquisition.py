"""Download files into a store and publish notifications to a queue.

Each step checks the store's existing contents and then writes one complete batch. Steps are therefore
idempotent: they can be rerun after an interruption without fetching, storing or enqueuing a file twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    isnotnull,
    lit,
    localtimestamp,
    when,
    xxhash64,
)

from lumenfold.functions.json_text import decode_json_string, encode_json_string
from lumenfold.functions.urls import url_file_name
from lumenfold.operators.joins import join_lookup, filter_new_rows
from lumenfold.operators.rows import evaluate_once
from lumenfold.operators.sizes import measured
from lumenfold.operators.validation import apply_validation_rules
from lumenfold.sources.folders import materialize
from lumenfold.sources.store import Store
from lumenfold.sources.web import Fetcher

IMAGES_TABLE = "images"
IMAGES_SCHEMA = (
    "file_name string, stored_at timestamp_ntz, file_bytes binary, url string"
)
PAGES_TABLE = "pages"
PAGES_SCHEMA = "url string, page_name string, content binary"
QUEUE_TABLE = "queue"
QUEUE_SCHEMA = "message_id bigint, message_body string, stored_at timestamp_ntz"
FAILURES_TABLE = "fetch_failures"


def _fetch_to_staging(store: Store, urls: DataFrame, fetch: Fetcher) -> DataFrame:
    """Fetch URLs into a staging table, log failures, and return `url, content` for successful requests."""
    responses = materialize(fetch(urls.select("url")))
    failures = responses.where("content IS NULL").drop("content")
    store.append(FAILURES_TABLE, failures.fillna("no_content", ["failure"]))
    return responses.where("content IS NOT NULL").select("url", "content")


def stored_images(store: Store) -> DataFrame:
    return store.appended(IMAGES_TABLE, IMAGES_SCHEMA)


def _store_deduplicated_images(store: Store, downloads: DataFrame) -> DataFrame:
    """Store one image per file name. Duplicates are resolved by URL alone to avoid sorting or shuffling image bytes."""
    candidates = downloads.withColumn("file_name", url_file_name("url"))
    selected_urls = candidates.groupBy("file_name").agg(F.min("url").alias("url"))
    duplicate_urls = measured(
        filter_new_rows(candidates.select("url"), selected_urls, "url")
    )
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    files = join_lookup(candidates, duplicate_urls, "url", "left_anti").withColumn(
        "stored_at", now
    )
    return store.append(
        IMAGES_TABLE,
        files.selectExpr("file_name", "stored_at", "content AS file_bytes", "url"),
    )


def download_images(
    store: Store, urls: DataFrame, fetch: Fetcher, known_files: DataFrame | None = None
) -> DataFrame:
    """Download and store images from distinct URLs, returning `url, file_name, outcome, byte_count`.

    File names already in the store or in `known_files` are skipped. If several URLs share a new file name,
    the smallest successfully fetched URL is marked `stored` and the other successful ones `duplicate`.
    """
    existing_names = stored_images(store).select("file_name")
    if known_files is not None:
        existing_names = existing_names.union(
            known_files.select("file_name")
        ).distinct()
    candidates = urls.select("url", url_file_name("url").alias("file_name"))
    candidates = join_lookup(
        candidates,
        existing_names.withColumn("outcome", lit("known")),
        "file_name",
        "left",
    )
    candidates = materialize(
        candidates.withColumn(
            "outcome", expr("IF(file_name = '', 'bad_name', outcome)")
        )
    )

    downloads = _fetch_to_staging(store, candidates.where("outcome IS NULL"), fetch)
    stored = _store_deduplicated_images(store, downloads)
    status = (
        when(isnotnull("byte_count"), "stored")
        .when(col("answered"), "duplicate")
        .otherwise("failed")
    )
    return (
        candidates.join(downloads.selectExpr("url", "true AS answered"), "url", "left")
        .join(
            stored.selectExpr("url", "bigint(length(file_bytes)) AS byte_count"),
            "url",
            "left",
        )
        .select(
            "url",
            "file_name",
            coalesce("outcome", status).alias("outcome"),
            "byte_count",
        )
    )


def download_pages(
    store: Store, urls: DataFrame, fetch: Fetcher, table: str = PAGES_TABLE
) -> DataFrame:
    """Download each distinct `url` that is not stored yet, and return the stored rows for all requested URLs."""
    new_urls = filter_new_rows(urls, store.appended(table, PAGES_SCHEMA), "url")
    downloads = _fetch_to_staging(store, new_urls, fetch)
    store.append(
        table,
        downloads.select("url", url_file_name("url").alias("page_name"), "content"),
    )
    return store.appended(table, PAGES_SCHEMA).join(urls, "url", "left_semi")


def parse_file_messages(messages: DataFrame) -> DataFrame:
    """Decode each message body as a JSON string into `file_name`, setting `reason` for invalid messages."""
    decoded = evaluate_once(messages, "file_name", decode_json_string("message_body"))
    return apply_validation_rules(
        decoded,
        no_json_string=col("file_name").isNotNull(),
        empty_name=col("file_name") != "",
    )


def read_queued_messages(store: Store) -> DataFrame:
    return store.appended(QUEUE_TABLE, QUEUE_SCHEMA)


def announce(
    store: Store, files: DataFrame, previous_messages: DataFrame | None = None
) -> DataFrame:
    """Enqueue a message for each `file_name, stored_at` row whose file is not in the queue or `previous_messages`.

    Return the new messages as read back from the queue. Each message ID is a hash of the file name.
    """
    sent = read_queued_messages(store).select("message_body")
    if previous_messages is not None:
        sent = sent.union(previous_messages.select("message_body"))
    new_files = filter_new_rows(
        files.where("file_name != ''"),
        parse_file_messages(sent.distinct()),
        "file_name",
    )
    messages = new_files.select(
        xxhash64("file_name").alias("message_id"),
        encode_json_string("file_name").alias("message_body"),
        "stored_at",
    )
    return store.append(QUEUE_TABLE, messages)
