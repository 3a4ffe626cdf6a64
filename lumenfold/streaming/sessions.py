"""Incremental sessionization of a feedback stream, with support for arbitrarily late ratings.

Spark's session windows emit a session only after the watermark closes it, and then drop its late rows. This module
stores sessions in a table instead. Each micro-batch merges its ratings with its users' stored sessions, re-aggregates
the affected sessions from their ratings, and deletes sessions that were merged into another.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, some
from pyspark.sql.streaming import StreamingQuery

from lumenfold.operators.sessions import (
    END,
    START,
    compute_active_periods,
    number_sessions,
)
from lumenfold.recommend.history import RATING_COLUMNS, summarize_sessions
from lumenfold.sources.folders import materialize
from lumenfold.sources.store import Store
from lumenfold.streaming.keyed import KeyedTable, KeyIndex
from lumenfold.streaming.runner import append_stateful, start

RATINGS_TABLE = "session_ratings"
_RATINGS_SCHEMA = (
    "user_id bigint, photo_id bigint, rated_at timestamp_ntz, verdict string"
)
_SESSIONS_SCHEMA = f"user_id bigint, {START} timestamp_ntz, {END} timestamp_ntz, ratings bigint, favorites bigint, photos_rated bigint"


def session_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store,
        "sessions",
        _SESSIONS_SCHEMA,
        ["user_id", START],
        alive="ratings > 0",
        located_by=["user_id"],
    )


def _get_affected_sessions(
    new_ratings_df: DataFrame, stored_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the updated bounds of sessions with new ratings, and the `stored_start` of each session merged in."""
    periods_df = compute_active_periods(
        new_ratings_df, ["user_id"], "rated_at", gap
    ).unionByName(
        stored_sessions_df.select(
            "user_id", START, END, col(START).alias("stored_start")
        ),
        allowMissingColumns=True,
    )
    session_window = Window.partitionBy("user_id", "session_no")
    aggregations = {
        START: F.min(START),
        END: F.max(END),
        "is_touched": some(isnull("stored_start")),
    }
    return (
        number_sessions(periods_df, ["user_id"], gap)
        .withColumns(
            {name: expr.over(session_window) for name, expr in aggregations.items()}
        )
        .where("is_touched")
        .select("user_id", START, END, "stored_start")
        .distinct()
    )


def track_sessions(
    store: Store, feedback_df: DataFrame, gap: timedelta, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts sessions into `session_table`. `gap` must not change between runs on a store."""
    table = session_table(store)
    ratings_index = KeyIndex(store, RATINGS_TABLE, _RATINGS_SCHEMA, "user_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = append_stateful(store, RATINGS_TABLE, batch_df, batch_id)
        users_df = batch_df.select("user_id").distinct()
        affected_df = materialize(
            _get_affected_sessions(
                batch_df, table.read(before=batch_id, only=users_df), gap
            )
        )
        updated_df = summarize_sessions(
            ratings_index.near(users_df),
            affected_df.where("stored_start IS NULL").drop("stored_start"),
            gap,
        )
        tombstones_df = affected_df.where(f"stored_start != {START}").selectExpr(
            "user_id", f"stored_start AS {START}", "0L AS ratings"
        )
        table.upsert(
            updated_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    return start(
        store,
        table.name,
        feedback_df.select(*RATING_COLUMNS).dropDuplicates(["feedback_id"]),
        process_batch,
        every=every,
    )
