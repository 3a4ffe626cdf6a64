"""Incrementally maintain daily edit counts from a stream of overlapping page-history responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from lumenfold.operators.validation import filter_valid_rows, rejected
from lumenfold.sources.replies import deduplicate_revisions, parse_validated_revisions
from lumenfold.sources.store import Store
from lumenfold.streaming.keyed import KeyedTable
from lumenfold.streaming.runner import start


def daily_edits_table(store: Store) -> KeyedTable:
    schema = (
        "page_key string, edit_date date, edits bigint, last_edited_at timestamp_ntz"
    )
    return KeyedTable(store, "daily_edits", schema, ["page_key", "edit_date"])


def track_daily_edits(
    store: Store, replies: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Start two queries: one upserts into `daily_edits_table`, the other writes rejected rows to a separate table.

    Responses can repeat revisions that are years old, so deduplication state is kept without a watermark.
    """
    table = daily_edits_table(store)
    revisions = parse_validated_revisions(replies)
    counts = (
        deduplicate_revisions(filter_valid_rows(revisions))
        .groupBy(*table.keys)
        .agg(count("*").alias("edits"), F.max("edited_at").alias("last_edited_at"))
    )
    rejected_table = f"{table.name}_rejected"
    return [
        start(store, table.name, counts, table.upsert, "update", every),
        start(
            store,
            rejected_table,
            rejected(revisions),
            lambda batch_df, batch_id: store.append(rejected_table, batch_df, batch_id),
            every=every,
        ),
    ]
