"""Deduplicate an at-least-once stream into an append-only log, keeping only recent IDs in state."""

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullifzero,
    nvl,
    timestamp_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lumenfold.functions.times import from_micros, duration_to_micros, to_micros
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.sources.folders import temporary_folder
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.streaming.runner import start

_PROGRESS_SCHEMA = (
    "batch_no bigint, horizon bigint, newest bigint, logged_rows bigint, late_rows bigint, remembered_ids bigint, "
    "oldest_remembered_batch bigint"
)


class _Progress(NamedTuple):
    """A row of `_PROGRESS_SCHEMA`. Times are `to_micros` values, where 0 precedes every valid timestamp."""

    batch_no: int = -1
    horizon: int = 0
    newest: int = 0
    logged_rows: int = 0
    late_rows: int = 0
    remembered_ids: int = 0
    oldest_remembered_batch: int = 0


@dataclass(frozen=True)
class DeduplicatedLog:
    """A log of `schema` rows deduplicated by `key`. Duplicates must have the same `time`, a `timestamp_ntz`.

    A batch's watermark (`horizon`) is the maximum event time of earlier batches minus `memory`. Rows after the
    watermark are logged unless they are duplicates. Spark evicts IDs behind the watermark, so state does not grow
    with the log. Older rows and rows with a null event time cannot be deduplicated and go to the late table.
    """

    store: Store
    name: str
    schema: str
    key: str
    time: str
    memory: timedelta

    def entries(self) -> DataFrame:
        return self.store.appended(self.name, self.schema)

    def late(self) -> DataFrame:
        """Return all late-arriving rows, including duplicates of rows already logged."""
        return self.store.appended(f"{self.name}_late", self.schema)

    def accounts(self) -> DataFrame:
        """Return each distinct delivered row with its `log_copies` count (0 if it is only in the late table)."""
        logged = self.entries()
        combined = logged.withColumn("log_copies", lit(1)).union(
            self.late().withColumn("log_copies", lit(0))
        )
        return combined.groupBy(*logged.columns).agg(
            F.sum("log_copies").alias("log_copies")
        )

    def progress(self) -> DataFrame:
        """Return each batch's watermark (`horizon`), row counts and resulting state size (`remembered_ids`)."""
        timestamp_cols = {
            name: from_micros(nullifzero(name)) for name in ("horizon", "newest")
        }
        return self.store.appended(
            f"{self.name}_progress", _PROGRESS_SCHEMA
        ).withColumns(timestamp_cols)

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start logging `stream`. Spark's deduplication silently drops late rows, so the raw stream is unioned in."""
        events = stream.withColumn(
            "_event_time", timestamp_micros(zeroifnull(to_micros(self.time)))
        )
        watermarked = events.withWatermark(
            "_event_time", f"{duration_to_micros(self.memory)} microseconds"
        )
        # With event time in the key, an ID is evicted as soon as the watermark passes it, not one delay later.
        deduplicated = watermarked.dropDuplicates([self.key, "_event_time"])
        combined = deduplicated.withColumn("_is_first", lit(True)).union(
            events.withColumn("_is_first", lit(False))
        )
        return start(
            self.store,
            self.name,
            combined.drop("_event_time"),
            self._handle,
            every=every,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        store = self.store
        progress_table = f"{self.name}_progress"
        event_micros = zeroifnull(to_micros(self.time))
        previous_ids = [
            committed_id
            for committed_id in store.batches(progress_table)
            if committed_id < batch_id
        ][-1:]
        previous = (
            _Progress(
                *store.appended(progress_table, _PROGRESS_SCHEMA, previous_ids).first()
            )
            if previous_ids
            else _Progress()
        )
        watermark = max(previous.newest - duration_to_micros(self.memory), 0)

        with temporary_folder(store.spark) as scratch:
            # A stateful batch must be evaluated exactly once, even on a replay whose output already exists.
            batch_df.where(
                col("_is_first") == (event_micros > watermark)
            ).write.parquet((scratch / "judged").path)
            staged = store.spark.read.schema(self.schema).parquet(
                (scratch / "judged").path
            )
            with_batch_id = staged.withColumn("_batch_no", lit(batch_id).cast("bigint"))
            _, late_count = run_concurrently(
                store.spark,
                lambda: store.append(
                    self.name, with_batch_id.where(event_micros > watermark), batch_id
                ),
                lambda: store.append(
                    f"{self.name}_late",
                    staged.where(event_micros <= watermark),
                    batch_id,
                ).count(),
            )

        recent = store.appended(
            self.name,
            with_batch_id.schema,
            range(previous.oldest_remembered_batch, batch_id + 1),
        )
        max_event_micros, logged_count, state_size, oldest_batch_id = (
            recent.where(event_micros > watermark)
            .agg(
                F.max(event_micros),
                count_if(col("_batch_no") == batch_id),
                count("*"),
                nvl(F.min("_batch_no"), lit(batch_id)),
            )
            .first()
        )
        progress = _Progress(
            batch_id,
            watermark,
            max_event_micros or previous.newest,
            logged_count,
            late_count,
            state_size,
            oldest_batch_id,
        )
        store.append(
            progress_table,
            from_rows(store.spark, [progress], _PROGRESS_SCHEMA),
            batch_id,
        )
