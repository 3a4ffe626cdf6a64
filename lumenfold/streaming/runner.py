"""Helpers for reading directories as file streams and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lumenfold.operators.joins import filter_new_rows
from lumenfold.sources.folders import Folder, materialize
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table, table_path

NUM_REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def read_folder_stream(
    folder: Folder, schema: StructType | str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files under a folder and its subfolders as a stream."""
    reader = folder.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder.path, recursiveFileLookup=True)


def read_table_stream(store: Store, name: str, schema: StructType | str) -> DataFrame:
    """Read the batches appended to a table in the store as a stream."""
    return read_folder_stream(store.folder(name).create(), schema)


def replay_table(
    store: Store,
    name: str,
    df: DataFrame,
    key: str,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a static table as a stream of `num_batches` batches, hash-partitioned by `key`.

    Only rows whose key is not yet in the store's table `name` are appended, so a restarted job resumes where
    it stopped and a later run picks up new keys. Batches are written sequentially because the file source
    processes files in modification-time order.
    """
    if existing_batches := store.batches(name):
        df = materialize(
            filter_new_rows(df, store.appended(name, df.schema), key).select(
                *df.columns
            )
        )
    if not existing_batches or not df.isEmpty():
        for bucket_id in range(num_batches):
            store.append(name, df.where(pmod(xxhash64(key), num_batches) == bucket_id))
    latest_batch_df = store.appended(name, df.schema, store.batches(name)[-1:])
    return read_folder_stream(
        store.folder(name), df.schema, len(latest_batch_df.inputFiles())
    )


def split_by_key_range(
    df: DataFrame, key: str, num_splits: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into similarly sized, ascending key ranges. The key must be numeric and non-null."""
    boundaries = (
        df.agg(
            percentile_approx(key, [i / num_splits for i in range(1, num_splits)])
        ).first()[0]
        or []
    )
    split_index = sum(
        ((col(key) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.where(split_index == i) for i in range(len(boundaries) + 1)]


def stream_input(store: Store, data_dir: str, name: str, key: str) -> DataFrame:
    """Read an input table as a stream of several micro-batches.

    A directory is streamed in place, and later runs pick up new files. A single file cannot be split
    across micro-batches, so it is replayed instead, and later runs pick up its new keys.
    """
    df = load_table(store.spark, data_dir, name)
    path = table_path(store.spark, data_dir, name)
    if not path.is_folder():
        return replay_table(store, f"incoming_{name}", df, key)
    files_per_batch = max(len(df.inputFiles()) // NUM_REPLAY_BATCHES, 1)
    return read_folder_stream(
        path, df.schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding session settings.

    RocksDB is used because state can grow with the data. In local mode, one state partition per core is enough.
    """
    defaults = dict(_ROCKSDB_STATE_CONF)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query, checkpointed in the store, that passes each micro-batch and its id to `handler`.

    The query stops after processing all available data, unless `every` sets a trigger interval such as `"1 minute"`.
    On restart Spark retries an unfinished batch with the same id, so handlers write by batch id to stay idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handler)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(store.spark):
        return writer.option(
            "checkpointLocation", (store.root / "_checkpoints" / name).path
        ).start()


def append_stateful(
    store: Store, name: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a micro-batch from a stateful stream using `Store.append`.

    Spark only commits state when the batch is evaluated, so an already stored batch is run through the noop sink.
    """
    if batch_id in store.batches(name):
        batch_df.write.format("noop").mode("append").save()
    return store.append(name, batch_df, batch_id)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
