"""Jobs that download images and pages, publish image notifications to a queue and consume that queue.

Responses are replayed from the `web_responses` table, unless a job is given `live=True`, or options for
`sources.live_web.HttpFetcher` such as `live={"requests_per_second": 5, "headers": {"User-Agent": "..."}}`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from lumenfold.functions.text import count_matching_tokens, decode_utf8
from lumenfold.images.acquisition import (
    QUEUE_TABLE,
    QUEUE_SCHEMA,
    announce,
    download_images,
    download_pages,
    parse_file_messages,
    stored_images,
)
from lumenfold.images.exif import TAGS
from lumenfold.images.metadata import content_summary
from lumenfold.images.palettes import extract_palettes
from lumenfold.operators.joins import prune_scan_by_keys
from lumenfold.operators.rows import with_totals
from lumenfold.operators.sizes import spread
from lumenfold.operators.validation import check_not_null
from lumenfold.plans.graph import city_images
from lumenfold.plans.registry import job, run_stages
from lumenfold.plans.replies import load_topic_replies
from lumenfold.sources.folders import Folder, materialize
from lumenfold.sources.live_web import HttpFetcher
from lumenfold.sources.replies import bindings_to_columns
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_named_images, load_table
from lumenfold.sources.web import Fetcher, make_recorded_fetcher
from lumenfold.streaming.arrivals import read_ingested_images, start_metadata_stream
from lumenfold.streaming.folders import WatchedFolder
from lumenfold.streaming.images import (
    copy_once,
    extract_metadata,
    read_metadata_outcomes,
    read_stored_copies,
)
from lumenfold.streaming.runner import (
    MAX_FILES_PER_BATCH,
    await_queries,
    read_table_stream,
    stream_input,
)

ENTITY_BASE_URL = "https://kb.example.org/data/"
ENCYCLOPEDIA_DOMAIN = "encyclopedia.example"

LiveConfig = bool | Mapping[str, object]


def _create_fetcher(spark: SparkSession, data_dir: str, live: LiveConfig) -> Fetcher:
    if isinstance(live, Mapping):
        return HttpFetcher(**live)
    return (
        HttpFetcher()
        if live
        else make_recorded_fetcher(load_table(spark, data_dir, "web_responses"))
    )


def _load_image_urls(store: Store, data_dir: str) -> DataFrame:
    bindings = bindings_to_columns(
        load_topic_replies(store.spark, data_dir, "city_images"), url="image"
    )
    return (
        store.sift("picture_links", check_not_null(bindings, "url"))
        .select("url")
        .distinct()
    )


def load_all_images(store: Store, data_dir: str) -> DataFrame:
    """Return the union of the input images and the images downloaded to the store."""
    return load_table(store.spark, data_dir, "image_files").unionByName(
        stored_images(store).drop("url")
    )


def _load_downloads_by_name(store: Store, names: DataFrame) -> DataFrame:
    return prune_scan_by_keys(stored_images(store), names, "file_name").select(
        "file_name", "file_bytes"
    )


def named_images(store: Store, data_dir: str, names: DataFrame) -> DataFrame:
    """Load the subset of `load_all_images` matching the distinct `names`. The result may include a few extra images."""
    return load_named_images(store.spark, data_dir, names).unionByName(
        _load_downloads_by_name(store, names)
    )


@job
def fetch_image_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: LiveConfig = False,
) -> DataFrame:
    """Fetch every image URL in the knowledge graph, following redirects, and report each result or failure.

    `failure` is `too_many_redirects` (more than 30, e.g. a redirect loop), `no_answer`, `http_error` or null.
    The published table includes the response content.
    """
    urls = (
        load_table(spark, data_dir, "graph_triples")
        .where("pred = 'image'")
        .selectExpr("obj AS url")
        .distinct()
    )
    responses = Store(spark, output_dir).publish(
        "fetched", _create_fetcher(spark, data_dir, live)(urls)
    )
    return responses.withColumn("content_sha256", sha2("content", 256)).drop("content")


@job
def download_city_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: LiveConfig = False,
) -> DataFrame:
    """Download the images listed in query responses, skipping existing file names, and enqueue notifications.

    Each URL's `outcome` is `bad_name` (its path has no file name), `known` (the file name is already stored),
    `failed`, `duplicate` (a URL that sorts earlier supplied the same file name) or `stored`.
    """
    store = Store(spark, output_dir)
    existing_images = load_table(spark, data_dir, "image_files")
    report = download_images(
        store,
        _load_image_urls(store, data_dir),
        _create_fetcher(spark, data_dir, live),
        existing_images,
    )
    announce(
        store,
        load_all_images(store, data_dir).join(
            report.select("file_name").distinct(), "file_name", "left_semi"
        ),
    )
    return report


@job
def collect_images_to_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] | None = None,
    live: LiveConfig = False,
) -> DataFrame:
    """Find images of large cities in the graph, download and enqueue them, and extract their metadata.

    `stages` selects a subset of `find`, `download`, `announce` and `extract`. The result has one row for
    each stored file whose queue message has been consumed.
    """
    store = Store(spark, output_dir)
    load_images = partial(stored_images, store)

    def find() -> None:
        image_links = city_images(load_table(spark, data_dir, "graph_triples"))
        store.publish(
            "picture_urls", image_links.select(col("image_url").alias("url")).distinct()
        )

    def download() -> None:
        download_images(
            store,
            store.current("picture_urls", "url string"),
            _create_fetcher(spark, data_dir, live),
        )

    def extract() -> None:
        await_queries(
            extract_metadata(
                store,
                read_table_stream(store, QUEUE_TABLE, QUEUE_SCHEMA),
                partial(_load_downloads_by_name, store),
            )
        )

    stage_functions = {
        "find": find,
        "download": download,
        "announce": lambda: announce(store, load_images()),
        "extract": extract,
    }
    run_stages(store, "collection", stage_functions, stages)
    image_metadata = read_metadata_outcomes(store).join(load_images(), "file_name")
    return image_metadata.select(
        "file_name", "url", "file_size", "image_format", "width", "height"
    )


@job
def city_image_two_colors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    live: LiveConfig = False,
) -> DataFrame:
    """Download every image listed in query responses, and extract its two dominant colors."""
    store = Store(spark, output_dir)
    downloads = download_pages(
        store,
        _load_image_urls(store, data_dir),
        _create_fetcher(spark, data_dir, live),
        "pictures",
    )
    palettes = extract_palettes(
        spread(downloads.withColumnRenamed("content", "file_bytes")), 2, key="url"
    )
    return store.sift("picture_colors", palettes).select(
        "url", "pixel_total", "colors", "pixel_counts"
    )


@job
def download_entity_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    site: str = ENTITY_BASE_URL,
    link: str = ENCYCLOPEDIA_DOMAIN,
    live: LiveConfig = False,
) -> DataFrame:
    """Download all entity pages of a site, and count the comma-separated tokens that link to the encyclopedia.

    A rerun fetches only the pages that are not saved yet. `link_tokens` is null for a page that could not
    be saved.
    """
    urls = (
        load_table(spark, data_dir, "web_responses")
        .select("url")
        .where(col("url").startswith(site))
    )
    downloads = download_pages(
        Store(spark, output_dir), urls, _create_fetcher(spark, data_dir, live)
    )
    link_counts = downloads.select(
        "url",
        count_matching_tokens(decode_utf8("content"), ",", link).alias("link_tokens"),
    )
    pages = urls.join(link_counts, "url", "left").select(
        "url", isnotnull("link_tokens").alias("saved"), "link_tokens"
    )
    return with_totals(
        materialize(pages), total_link_tokens=coalesce(F.sum("link_tokens"), lit(0))
    )


@job
def publish_new_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a queue message for every input image that does not have one yet."""
    images, existing_messages = (
        load_table(spark, data_dir, name) for name in ("image_files", "queue_messages")
    )
    published_messages = announce(Store(spark, output_dir), images, existing_messages)
    return parse_file_messages(published_messages).select(
        "file_name", "stored_at", "message_body"
    )


def _consume_queue(
    store: Store, data_dir: str, consumer: Callable[..., StreamingQuery]
) -> None:
    messages = stream_input(store, data_dir, "queue_messages", "message_id")
    await_queries(
        consumer(store, messages, partial(load_named_images, store.spark, data_dir))
    )


@job
def stream_image_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the queue, and store one metadata record with size, format and EXIF data per queued image.

    Each message is a file name encoded as a JSON string. Each file's `outcome` is `ok`, `missing` or `unreadable`; the
    metadata columns are null unless it is `ok`.
    """
    store = Store(spark, output_dir)
    _consume_queue(store, data_dir, extract_metadata)
    return read_metadata_outcomes(store).selectExpr(
        "file_name",
        "outcome",
        "IF(outcome = 'ok', file_size, NULL) AS file_size",
        "* EXCEPT (file_name, outcome, file_size)",
    )


@job
def stream_store_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the queue, and copy each queued image into the store exactly once."""
    store = Store(spark, output_dir)
    _consume_queue(store, data_dir, copy_once)
    return read_stored_copies(store).select(
        "file_name", *content_summary("file_bytes"), "message_id"
    )


@job
def watch_image_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    tags: Mapping[int | str, str] = TAGS,
    escaped: bool = False,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally ingest the new images under a folder, storing one metadata record per image.

    Images are read directly from `folder`. `tags` maps the IDs of the EXIF tags to extract to their names, and
    `exif_tags` lists `name=value` for those present in an image. Files that are not a complete PNG, JPEG or BMP are
    recorded separately. `escaped` unescapes the names of files written by `sources.files.deliver_files`.
    """
    store = Store(spark, output_dir)
    tag_names_by_id = {int(tag_id): name for tag_id, name in tags.items()}
    await_queries(
        start_metadata_stream(
            WatchedFolder(store, Folder(spark, folder), files_per_batch),
            tag_names_by_id,
            escaped=escaped,
        )
    )
    return read_ingested_images(store)
