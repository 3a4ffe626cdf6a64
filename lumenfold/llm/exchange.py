"""Utilities for shuffling many small records and materializing intermediate results between job phases.

Storing one hash per Spark row costs several times the size of the hash. Instead, each task packs the records
for a bucket into a single binary block, and Spark shuffles the blocks.
"""

import pickle
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lumenfold.llm.arrays import (
    hash_to_bucket,
    run_start_mask,
    from_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    stable_argsort,
    to_binary,
)
from lumenfold.llm.corpus import Columns
from lumenfold.llm.mounted_folders import get_write_options
from lumenfold.sources.folders import Folder, new_scratch_folder

BLOCKS_SCHEMA = "bucket int, records binary"
BUCKET_RECORDS = 2**20
_SMALLEST_TASK_SHARE = 16
_PHASE_SETTINGS = {
    # Delete shuffle files once the table is written, so a job only needs enough disk for its largest phase.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, so keep it no larger than a chunk.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
_PHASE_LOCK = threading.RLock()


@contextmanager
def phase_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_PHASE_SETTINGS`. A lock ensures that each thread restores the original session config."""
    with _PHASE_LOCK:
        original_conf = {key: spark.conf.get(key) for key in _PHASE_SETTINGS}
        try:
            for key, value in _PHASE_SETTINGS.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


def settle(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize `df` under the phase settings to a scratch Parquet table that survives executor loss."""
    spark = df.sparkSession
    folder = folder or new_scratch_folder(spark)
    with phase_settings(spark):
        df.write.options(**get_write_options(folder)).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def task_count(spark: SparkSession, total_work: int, max_work_per_task: int) -> int:
    """Return enough tasks to stay within `max_work_per_task`, with at least one per core unless they would be tiny."""
    min_parallelism = min(
        spark.sparkContext.defaultParallelism,
        ceil(_SMALLEST_TASK_SHARE * total_work / max_work_per_task),
    )
    return max(1, min_parallelism, ceil(total_work / max_work_per_task))


def by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition `df` using the `bucket` column, in the range [0, `num_buckets`), as the partition id."""
    return df.repartitionById(num_buckets, "bucket")


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `key` into tables of about `limit` bytes, without splitting a key."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        key_starts = np.flatnonzero(run_start_mask(keys))
        if buffered and buffered[-1][key][-1].as_py() == keys[0]:
            key_starts = key_starts[1:]
        row_bytes, start = batch.nbytes / len(batch), 0
        while (
            idx := np.searchsorted(
                key_starts, start + (limit - buffered_bytes) / row_bytes
            )
        ) < len(key_starts):
            yield pa.Table.from_batches([*buffered, batch[start : key_starts[idx]]])
            buffered = []
            buffered_bytes = 0
            start = key_starts[idx]
        buffered.append(batch[start:])
        buffered_bytes += buffered[-1].nbytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Pack records into one `BLOCKS_SCHEMA` row per non-empty bucket, preserving their order within each bucket."""
    order = stable_argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    return bucket_ids[order[offsets[:-1]]], to_binary(records.take(order), offsets)


def from_blocks(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> np.ndarray:
    buffers = [from_binary(batch["records"])[0] for batch in batches]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(record_dtype)


def partition_by_key(records: np.ndarray, num_buckets: int) -> Columns:
    """Partition `records` (key, id, weight) into blocks. This is the map side of duplicate key detection.

    Weights are pre-aggregated: one record per key goes to the key's bucket with the total weight. The
    rest are known duplicates, so they get weight 0 and are salted to spread evenly across buckets. This
    avoids skew, because even a hot key adds just one record per chunk to its bucket.

    A record's bucket depends on its chunk. For task retries to partition identically, the input order must be
    deterministic: either read from a table or sorted.
    """
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    total_weights = row_sums(records["weight"][order], offsets)
    records["weight"] = 0
    records["weight"][order[offsets[:-1]]] = total_weights
    salted_keys = keys + records["id"].astype(np.uint64) * (records["weight"] == 0)
    return to_blocks(records, hash_to_bucket(salted_keys, num_buckets))


def find_duplicate_keys(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's records whose key has total weight above 1, the duplicate keys it owns, and their weights."""
    is_duplicate = records["weight"] == 0
    weighted_indices = np.flatnonzero(~is_duplicate)
    weighted_indices = weighted_indices[np.argsort(records["key"][weighted_indices])]
    keys = records["key"][weighted_indices]
    offsets = run_offsets(keys)
    total_weights = row_sums(
        records["weight"][weighted_indices].astype(np.int64), offsets
    )
    duplicate_runs = np.flatnonzero(total_weights > 1)
    is_duplicate[
        weighted_indices[
            concat_ranges(offsets[duplicate_runs], np.diff(offsets)[duplicate_runs])
        ]
    ] = True
    return (
        records[is_duplicate],
        keys[offsets[duplicate_runs]],
        total_weights[duplicate_runs],
    )
