"""Aggregation and lookups on large tables of small records with a 64-bit `key`, stored as compressed blocks.

Each row holds `count` records. The values are mostly small, so most bytes are zero. A block is therefore split into
byte planes before compression: the first byte of every record, then the second, and so on. All-zero planes are
omitted, and the block starts with a presence flag for each plane. Small blocks are stored uncompressed.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lumenfold.llm.arrays import (
    hash_to_bucket,
    from_binary,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    slices,
    stable_argsort,
    to_binary,
)
from lumenfold.llm.corpus import Columns, map_columns
from lumenfold.llm.exchange import BUCKET_RECORDS, by_bucket, task_count
from lumenfold.operators.batches import arrow_schema

RECORDS = "count bigint, records binary"
DEALT = f"bucket int, {RECORDS}"
COUNT = np.dtype([("key", "<u8"), ("count", "<i8")])

_KEY = np.dtype("<u8")
_LEAST_COMPRESSED_RECORDS = 64
_FOLDED_ROWS = 64
_CACHED_ROWS = 8192

# The keys to look up for one row, and a callback that builds the output columns from their values.
LookupRequest = tuple[np.ndarray, Callable[[np.ndarray], Columns]]


def _find_nonzero_planes(rows: np.ndarray) -> np.ndarray:
    """Compute `rows.any(axis=0)`, reshaping first because the reduction is many times faster on wide rows."""
    remainder = len(rows) % _FOLDED_ROWS
    width = rows.shape[1]
    reduced = np.bitwise_or.reduce(rows[remainder:].reshape(-1, _FOLDED_ROWS * width))
    return np.vstack([rows[:remainder], reduced.reshape(-1, width)]).any(axis=0)


def _iter_cache_blocks(
    rows: np.ndarray, planes: np.ndarray, plane_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching views into the rows and their byte planes, in blocks small enough to stay in the CPU cache."""
    for start in range(0, len(rows), _CACHED_ROWS):
        block = slice(start, start + _CACHED_ROWS)
        yield from (
            (rows[block, i], plane)
            for i, plane in zip(plane_idx.tolist(), planes[:, block], strict=True)
        )


def _compress(records: np.ndarray) -> bytes:
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    plane_idx = np.flatnonzero(is_nonzero := _find_nonzero_planes(rows))
    planes = np.empty((len(plane_idx), len(rows)), np.uint8)
    for row_view, plane_view in _iter_cache_blocks(rows, planes, plane_idx):
        plane_view[:] = row_view
    compressed = is_nonzero.tobytes() + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )
    return compressed if len(compressed) < records.nbytes else records.tobytes()


def _decompress(block: np.ndarray, zeroed_output: np.ndarray) -> None:
    count, width = zeroed_output.shape
    plane_idx = np.flatnonzero(block[:width])
    planes = np.frombuffer(
        pa.decompress(block[width:], len(plane_idx) * count, "zstd"), np.uint8
    )
    for row_view, plane_view in _iter_cache_blocks(
        zeroed_output, planes.reshape(len(plane_idx), count), plane_idx
    ):
        row_view[:] = plane_view


def pack_records(records: np.ndarray, offsets: np.ndarray | None = None) -> Columns:
    """Pack records into rows with the `RECORDS` schema, split at `offsets`. Defaults to a single row."""
    offsets = lengths_to_offsets([len(records)]) if offsets is None else offsets
    if len(records) <= _LEAST_COMPRESSED_RECORDS * (len(offsets) - 1):
        return np.diff(offsets), to_binary(records, offsets)
    return np.diff(offsets), pa.array(
        map(_compress, np.split(records, offsets[1:-1])), pa.binary()
    )


def unpack_records(
    rows: pa.RecordBatch | pa.Table, record_dtype: np.dtype
) -> np.ndarray:
    (data, offsets), sizes = (
        from_binary(rows["records"]),
        rows["count"].to_numpy() * record_dtype.itemsize,
    )
    starts, next_row = lengths_to_offsets(sizes), 0
    output = np.zeros(starts[-1], np.uint8)
    for row in np.flatnonzero(np.diff(offsets) != sizes):
        output[starts[next_row] : starts[row]] = data[offsets[next_row] : offsets[row]]
        next_row = row + 1
        row_output = output[starts[row] : starts[next_row]].reshape(
            -1, record_dtype.itemsize
        )
        _decompress(data[offsets[row] : offsets[next_row]], row_output)
    output[starts[next_row] :] = data[offsets[next_row] :]
    return output.view(record_dtype)


def pack_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Pack records into one `DEALT` row per non-empty bucket, preserving their order within each bucket."""
    order = stable_argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[order])
    return bucket_ids[order[offsets[:-1]]], *pack_records(records.take(order), offsets)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in slices(
                lengths_to_offsets(batch["count"].to_numpy()), BUCKET_RECORDS
            )
        )


def read_all_records(
    batches: Iterable[pa.RecordBatch], record_dtype: np.dtype
) -> np.ndarray:
    parts = (unpack_records(batch, record_dtype).view(np.uint8) for batch in batches)
    return np.concatenate([np.empty(0, np.uint8), *parts]).view(record_dtype)


def map_each_row(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_columns`, but apply `function` to one row at a time, for tables with very large rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            columns
            for batch in batches
            for i in range(len(batch))
            for columns in function(batch[i : i + 1])
        )

    return map_columns(df, map_partition, schema)


def count_records(table: DataFrame) -> int:
    return table.selectExpr("sum(count)").first()[0] or 0


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    records = np.concatenate(parts)
    records = records.take(np.argsort(records["key"]))
    offsets = run_offsets(records["key"])
    merged = records.take(offsets[:-1])
    merged["count"] = row_sums(records["count"], offsets)
    return merged


def sum_by_key(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Sum the counts in `DEALT` blocks by key, returning one row of sorted `COUNT` records per bucket.

    Memory use scales with the number of distinct keys in a bucket.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = [np.empty(0, COUNT)]
        for batch in _split_batches(batches):
            buffered.append(unpack_records(batch, COUNT))
            if sum(map(len, buffered[1:])) > max(len(buffered[0]), BUCKET_RECORDS):
                buffered = [_merge_counts(buffered)]
        yield pack_records(_merge_counts(buffered))

    return map_columns(by_bucket(blocks, num_buckets), sum_partition, RECORDS)


class _LookupBucket:
    """Hash index over one bucket of a table. Missing keys map to all-zero values."""

    def __init__(self, records: np.ndarray, value_dtype: np.dtype):
        self.index = pd.Index(records["key"].copy())
        if not self.index.is_unique:
            # Among billions of hash keys a few collide. Sort so that deduplication does not depend on input order.
            records = np.sort(records)
            records = records[run_offsets(records["key"])[:-1]]
            self.index = pd.Index(records["key"].copy())
        self.values = np.zeros(len(records) + 1, value_dtype)
        self.values[:-1] = records[list(value_dtype.names)]

    def answer(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.index.get_indexer(keys))


def look_up(
    chunks: DataFrame,
    build_request: Callable[[pa.RecordBatch | pa.Table], LookupRequest],
    table: DataFrame,
    record_dtype: np.dtype,
    schema: str,
) -> DataFrame:
    """Look up a batch of keys for each row of `chunks` in a `table` of any size, and return rows with `schema`.

    Both inputs are materialized `RECORDS` tables, and each chunk has a unique `chunk` id. Keys are deduplicated per
    chunk, so frequent keys do not cause bucket skew. Responses omit the keys and preserve request order;
    `build_request` is called a second time to match them back to their keys.
    """
    num_buckets = task_count(
        chunks.sparkSession,
        count_records(table) + count_records(chunks) // 4,
        BUCKET_RECORDS,
    )
    value_dtype = np.dtype(
        [(name, record_dtype[name]) for name in record_dtype.names[1:]]
    )
    output_schema = arrow_schema(schema)

    def partition_table(row: pa.RecordBatch) -> Iterator[Columns]:
        records = unpack_records(row, record_dtype)
        yield pack_by_bucket(records, hash_to_bucket(records["key"], num_buckets))

    def emit_requests(row: pa.RecordBatch) -> Iterator[Columns]:
        keys = pd.unique(build_request(row)[0])
        blocks = pack_by_bucket(keys, hash_to_bucket(keys, num_buckets))
        yield *blocks, pa.repeat(row["chunk"][0], len(blocks[0]))

    def probe_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table_batches, lookup = [], None
        for batch in _split_batches(batches):
            num_table_rows = batch["chunk"].null_count
            table_batches += [batch[:num_table_rows]] if num_table_rows else []
            if len(requests := batch[num_table_rows:]):
                lookup = lookup or _LookupBucket(
                    read_all_records(table_batches, record_dtype), value_dtype
                )
                values = pack_records(
                    lookup.answer(unpack_records(requests, _KEY)),
                    lengths_to_offsets(requests["count"].to_numpy()),
                )
                yield requests["bucket"], *values, requests["chunk"]

    def merge_responses(row: pa.Table, responses: pa.Table) -> pa.Table:
        keys, build_output = build_request(row)
        codes, unique_keys = pd.factorize(keys)
        positions = np.empty(len(unique_keys), np.int64)
        positions[stable_argsort(hash_to_bucket(unique_keys, num_buckets))] = np.arange(
            len(unique_keys)
        )
        values = unpack_records(responses.sort_by("bucket"), value_dtype).take(
            positions[codes]
        )
        return pa.table(list(build_output(values)), names=output_schema.names).cast(
            output_schema
        )

    requests_df = map_each_row(chunks, emit_requests, f"{DEALT}, chunk bigint")
    bucketed_df = by_bucket(
        requests_df.unionByName(
            map_each_row(table, partition_table, DEALT), allowMissingColumns=True
        ),
        num_buckets,
    )
    responses_df = map_columns(
        bucketed_df.sortWithinPartitions("chunk"),
        probe_bucket,
        f"{DEALT}, chunk bigint",
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(merge_responses, schema)
    )
