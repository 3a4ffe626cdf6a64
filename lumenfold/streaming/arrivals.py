"""Extract metadata from images arriving in a watched folder. Each micro-batch reads only its own files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    map_entries,
    regexp_extract,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from lumenfold.images.metadata import inspect_images
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.validation import filter_valid_rows, rejected
from lumenfold.sources.files import unescape_path
from lumenfold.sources.folders import cached
from lumenfold.sources.store import Store
from lumenfold.streaming.folders import WatchedFolder
from lumenfold.streaming.runner import start

RECORDS_TABLE = "arrived_metadata"
UNREADABLE_TABLE = "arrived_unreadable"
RECORD_SCHEMA = (
    "Filename string, Metadata struct<Folder: string, `File Size`: bigint, `Image Format`: string, "
    "`Image Size`: array<int>, EXIF: map<string, string>>"
)


def _to_metadata_records(inspected: DataFrame) -> DataFrame:
    metadata = struct(
        col("folder").alias("Folder"),
        col("file_size").alias("File Size"),
        col("image_format").alias("Image Format"),
        array("width", "height").alias("Image Size"),
        col("exif").alias("EXIF"),
    )
    return filter_valid_rows(inspected).select(
        col("file_name").alias("Filename"), metadata.alias("Metadata")
    )


def start_metadata_stream(
    source: WatchedFolder,
    tags: Mapping[int, str],
    *,
    escaped: bool = False,
    every: str | None = None
) -> StreamingQuery:
    """Write a JSON record for each new image, including any of the EXIF `tags` present, ordered by tag ID.

    Unreadable files go to `UNREADABLE_TABLE` with a rejection reason. Set `escaped` if the names on disk were
    escaped, e.g. by `files.deliver_files`, to record the original names.
    """
    if len(set(tags.values())) < len(tags):
        raise ValueError("each tag needs a name of its own")
    store, path = source.store, col("file_name")
    path_parts = regexp_extract(path, r"(?s)\A(.*)/", 1), substring_index(path, "/", -1)
    folder, name = unescape_path(path) if escaped else path_parts

    def process_batch(files: DataFrame, batch_id: int) -> None:
        inspected = inspect_images(files, tags, skip_cut_texts=True).withColumns(
            {"folder": folder, "file_name": name}
        )
        with cached(inspected):
            unreadable = rejected(inspected).select(
                "folder", "file_name", "file_size", "reason"
            )
            run_concurrently(
                store.spark,
                lambda: store.append(
                    RECORDS_TABLE, _to_metadata_records(inspected), batch_id, "json"
                ),
                lambda: store.append(UNREADABLE_TABLE, unreadable, batch_id),
            )
        if every:
            source.note_overlooked()

    source.note_overlooked()
    return start(store, RECORDS_TABLE, source.files(), process_batch, every=every)


def read_ingested_images(store: Store) -> DataFrame:
    """Read and flatten the stored metadata records, with EXIF tags as an array of `name=value` strings."""
    metadata = col("Metadata")
    return store.appended(RECORDS_TABLE, RECORD_SCHEMA, file_format="json").select(
        metadata["Folder"].alias("folder"),
        col("Filename").alias("file_name"),
        metadata["File Size"].alias("file_size"),
        metadata["Image Format"].alias("image_format"),
        metadata["Image Size"][0].alias("width"),
        metadata["Image Size"][1].alias("height"),
        transform(
            map_entries(metadata["EXIF"]),
            lambda tag: concat_ws("=", tag.key, tag.value),
        ).alias("exif_tags"),
    )
