"""Incrementally maintain verdicts and color preferences from a feedback stream.

No watermark is used: feedback may arrive weeks late and is still ordered by `rated_at`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, struct
from pyspark.sql.streaming import StreamingQuery

from lumenfold.operators.joins import join_lookup
from lumenfold.recommend.feedback import PAIR, RECENCY, is_favorite
from lumenfold.sources.store import Store
from lumenfold.streaming.keyed import KeyedTable
from lumenfold.streaming.runner import start

VERDICTS_SCHEMA = "user_id bigint, photo_id bigint, feedback_id bigint, rated_at timestamp_ntz, verdict string"
COLOR_KEY = ["user_id", "main_color"]


def verdict_table(store: Store, name: str = "verdicts") -> KeyedTable:
    return KeyedTable(store, name, VERDICTS_SCHEMA, PAIR)


def color_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store,
        "color_likes",
        "user_id bigint, main_color string, likes bigint",
        COLOR_KEY,
        alive="likes > 0",
    )


def _get_verdict_updates(feedback: DataFrame) -> DataFrame:
    """Return the latest verdict per user-photo pair. In update mode, only the pairs in each batch are emitted."""
    return (
        feedback.groupBy(*PAIR)
        .agg(F.max(struct(*RECENCY, "verdict")).alias("latest"))
        .select(*PAIR, "latest.*")
    )


def track_verdicts(
    store: Store, feedback: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest verdicts into `verdict_table`."""
    table = verdict_table(store)
    return start(
        store, table.name, _get_verdict_updates(feedback), table.upsert, "update", every
    )


def track_color_likes(
    store: Store, feedback: DataFrame, photos: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `color_table`. Each batch adds new likes and subtracts retracted ones."""
    counts = color_table(store)
    verdicts = verdict_table(store, "color_verdicts")
    colors = photos.select("photo_id", get("colors", 0).alias("main_color")).dropna()

    def to_like_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.where(is_favorite()).select(
            *PAIR, lit(sign).cast("bigint").alias("likes")
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        changes = verdicts.upsert(changes, batch_id)
        deltas = to_like_deltas(changes, 1).union(
            to_like_deltas(verdicts.read(before=batch_id, only=changes), -1)
        )
        deltas = (
            join_lookup(deltas, colors, "photo_id", keys_from=changes)
            .groupBy(*COLOR_KEY)
            .agg(F.sum("likes").alias("swing"))
        )
        deltas = deltas.where("swing != 0")
        updated = deltas.join(
            counts.read(before=batch_id, only=deltas), COLOR_KEY, "left"
        )
        counts.upsert(
            updated.withColumn("likes", expr("coalesce(likes, 0) + swing")), batch_id
        )

    return start(
        store,
        counts.name,
        _get_verdict_updates(feedback),
        process_batch,
        "update",
        every,
    )
