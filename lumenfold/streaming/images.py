"""Queue consumers for stored-image notifications.

Each micro-batch is deduplicated by file name, then checked against the store for files already
processed. As a result, there is no state to expire, repeated messages for a file collapse to one
row, and no file is reprocessed even if the checkpoint is lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from lumenfold.images.acquisition import parse_file_messages
from lumenfold.images.metadata import (
    INSPECTION_SCHEMA,
    inspect_images_by_name,
    metadata_records,
    flatten_metadata,
)
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.joins import join_lookup, filter_new_rows
from lumenfold.operators.validation import filter_valid_rows, rejected
from lumenfold.sources.folders import materialize
from lumenfold.sources.store import Store
from lumenfold.streaming.keyed import KeyIndex
from lumenfold.streaming.runner import start

INSPECTED_FILES_TABLE = "inspected_files"
METADATA_TABLE = "metadata"
METADATA_ERRORS_TABLE = "metadata_errors"
COPIES_TABLE = "copies"
COPIES_SCHEMA = "file_name string, message_id bigint, file_bytes binary"

# Returns the current `file_name, file_bytes` for a DataFrame of distinct file names. May include extra files.
ImageSource = Callable[[DataFrame], DataFrame]


def _export_pending_batches(store: Store) -> None:
    """Write the JSON records and errors for each batch of inspected files not yet exported."""
    for name, file_format, transform in (
        (METADATA_TABLE, "json", metadata_records),
        (
            METADATA_ERRORS_TABLE,
            "parquet",
            lambda files: rejected(files).select("file_name", "file_size", "reason"),
        ),
    ):
        for batch_id in sorted(
            set(store.batches(INSPECTED_FILES_TABLE)) - set(store.batches(name))
        ):
            store.append(
                name,
                transform(
                    store.appended(INSPECTED_FILES_TABLE, INSPECTION_SCHEMA, [batch_id])
                ),
                batch_id,
                file_format,
            )


def extract_metadata(
    store: Store, messages: DataFrame, images: ImageSource, every: str | None = None
) -> StreamingQuery:
    """Write one JSON metadata record per image named in `messages`, routing failed files to an error table.

    A missing file is retried the next time a message references it.
    """
    index = KeyIndex(
        store, INSPECTED_FILES_TABLE, "file_name string, reason string", "file_name"
    )

    def inspect_new_files(batch_df: DataFrame) -> None:
        file_names = filter_valid_rows(batch_df).select("file_name").distinct()
        previous_results = index.near(file_names)
        is_missing = col("reason").eqNullSafe("missing")
        new_files = materialize(
            filter_new_rows(
                file_names, previous_results.where(~is_missing), "file_name"
            )
        )
        inspected = inspect_images_by_name(images(new_files), new_files)
        store.append(
            INSPECTED_FILES_TABLE,
            filter_new_rows(
                inspected, previous_results.where(is_missing), "file_name", "reason"
            ),
        )
        _export_pending_batches(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: inspect_new_files(batch_df),
            lambda: store.append(
                f"{METADATA_TABLE}_rejected_messages", rejected(batch_df), batch_id
            ),
        )

    return start(
        store, METADATA_TABLE, parse_file_messages(messages), process_batch, every=every
    )


def read_metadata_outcomes(store: Store) -> DataFrame:
    """Return one row per requested file name with its `outcome`: `ok` (with metadata), `unreadable` or `missing`."""
    inspected = store.appended(INSPECTED_FILES_TABLE, INSPECTION_SCHEMA)
    records = flatten_metadata(metadata_records(inspected))
    failed = (
        filter_new_rows(rejected(inspected), records, "file_name")
        .groupBy("file_name")
        .agg(F.max("file_size").alias("file_size"))
        .withColumn("outcome", expr("nvl2(file_size, 'unreadable', 'missing')"))
    )
    return records.withColumn("outcome", lit("ok")).unionByName(
        failed, allowMissingColumns=True
    )


def read_stored_copies(store: Store) -> DataFrame:
    return store.appended(COPIES_TABLE, COPIES_SCHEMA)


def copy_once(
    store: Store, messages: DataFrame, images: ImageSource, every: str | None = None
) -> StreamingQuery:
    """Copy each referenced file to the store (first write wins). Reject invalid messages and those for missing files."""
    index = KeyIndex(store, COPIES_TABLE, "file_name string", "file_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_messages = (
            filter_valid_rows(batch_df)
            .groupBy("file_name")
            .agg(F.min("message_id").alias("message_id"))
        )
        new_files = materialize(
            filter_new_rows(first_messages, index.near(first_messages), "file_name")
        )
        file_contents = images(new_files.select("file_name")).select(
            "file_name", "file_bytes"
        )
        copies = store.append(
            COPIES_TABLE, new_files.join(file_contents.hint("merge"), "file_name")
        )
        missing = filter_new_rows(new_files, copies, "file_name").select(
            "file_name", lit("missing").alias("reason")
        )
        rejected_messages = rejected(batch_df).unionByName(
            join_lookup(filter_valid_rows(batch_df), missing, "file_name")
        )
        store.append(f"{COPIES_TABLE}_rejected_messages", rejected_messages, batch_id)

    return start(
        store, COPIES_TABLE, parse_file_messages(messages), process_batch, every=every
    )
