"""Parallel reader for a single JSON array of any size.

A comma is a record separator only outside strings and nested brackets, which depends on all preceding bytes, so
the file is read in two passes. The first summarizes how each part changes the quote state and nesting depth, for
both initial states: outside and inside a string. A running sum over these summaries gives each part its actual
initial state and first record number. The second pass extracts the records starting in each part for Spark to parse.
"""

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    is_valid_utf8,
    isnotnull,
    octet_length,
    struct,
    zeroifnull,
)

from lumenfold.functions.json_text import json_leaves
from lumenfold.operators.batches import map_row_stream
from lumenfold.operators.rows import evaluate_once
from lumenfold.operators.validation import apply_validation_rules
from lumenfold.sources.files import PART_BYTES
from lumenfold.sources.folders import Folder, materialize

MAX_RECORD_BYTES = 256 * 2**20
SMALLEST_PART_BYTES = 2**16

_WHITE_SPACE = b" \t\r\n"
_LOOK_BYTES = 2**14
_IS_MARK = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_STEP = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)
_SUMMARY = (
    "start bigint, end bigint, flips int, "
    "courses array<struct<rise: bigint, lowest: bigint, highest: bigint, lowest_commas: bigint>>"
)
_PIECES = "record_no bigint, piece binary"


class InvalidJsonArray(ValueError):
    """Raised when a file is not a single well-formed JSON array. `record_no` is the first invalid record, if known."""

    def __init__(self, path: str, reason: str, record_no: int | None = None):
        super().__init__(
            f"{path}: {reason}"
            + ("" if record_no is None else f" (record {record_no})")
        )
        self.path = path
        self.reason = reason
        self.record_no = record_no


def _open(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _skip_forward(file: pa.NativeFile, position: int, skip_chars: bytes) -> int:
    """Return the first offset at or after `position` whose byte is not in `skip_chars`."""
    while (buffer := file.read_at(_LOOK_BYTES, position)) and not buffer.lstrip(
        skip_chars
    ):
        position += len(buffer)
    return position + len(buffer) - len(buffer.lstrip(skip_chars))


def _skip_backward(file: pa.NativeFile, position: int, skip_chars: bytes) -> int:
    """Return the start offset of the run of `skip_chars` ending at `position`."""
    while position:
        start = max(position - _LOOK_BYTES, 0)
        if stripped := file.read_at(position - start, start).rstrip(skip_chars):
            return start + len(stripped)
        position = start
    return 0


@dataclass(frozen=True)
class _Stretch:
    """A file chunk. `marks` holds its brackets, commas and unescaped quotes, and `places` holds their offsets."""

    data: bytes
    places: np.ndarray
    marks: np.ndarray

    @classmethod
    def read(cls, file: pa.NativeFile, start: int, end: int) -> "_Stretch":
        data = file.read_at(end - start, start)
        escape_prefix = b"\\" * ((start - _skip_backward(file, start, b"\\")) % 2)
        masked_data = (
            (escape_prefix + data).replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        )
        byte_values = np.frombuffer(masked_data, np.uint8)[len(escape_prefix) :]
        token_offsets = np.flatnonzero(_IS_MARK[byte_values])
        return cls(data, token_offsets, byte_values[token_offsets])

    @property
    def flips(self) -> int:
        """Quote parity: 1 if the chunk toggles the in-string state, otherwise 0."""
        return int(np.count_nonzero(self.marks == ord('"')) % 2)

    def course(self, in_string: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nesting depths (an initial 0, then one per token) and the unquoted commas' offsets and depths."""
        is_outside_string = (
            np.logical_xor.accumulate(self.marks == ord('"')) == in_string
        )
        depths = np.cumsum(_DEPTH_STEP[self.marks] * is_outside_string, dtype=np.int32)
        is_comma = is_outside_string & (self.marks == ord(","))
        return np.append(0, depths), self.places[is_comma], depths[is_comma]

    def summary(self, in_string: int) -> tuple[int, int, int, int]:
        depths, _, comma_depths = self.course(in_string)
        return (
            depths[-1],
            depths.min(),
            depths.max(),
            np.count_nonzero(comma_depths == depths.min()),
        )


def _find_array_bounds(path: str, uri: str) -> tuple[int, int]:
    """Return the start and end offsets of the records inside the outer brackets."""
    with _open(uri) as file:
        open_offset = _skip_forward(
            file, 3 if file.read_at(3, 0) == codecs.BOM_UTF8 else 0, _WHITE_SPACE
        )
        if file.read_at(1, open_offset) != b"[":
            raise InvalidJsonArray(path, "no_array")
        close_offset = _skip_backward(file, file.size(), _WHITE_SPACE) - 1
        if file.read_at(1, close_offset) != b"]":
            raise InvalidJsonArray(path, "unbalanced")
        return _skip_forward(file, open_offset + 1, _WHITE_SPACE), close_offset


def _scan_parts(spark: SparkSession, uri: str, starts: range) -> DataFrame:
    """Return one row per part with its initial parser state, preceding separator count and depth summary (`course`)."""

    def summarize_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
        with _open(uri) as file:
            for (start,) in parts:
                chunk = _Stretch.read(
                    file, start, end := min(start + starts.step, starts.stop)
                )
                yield start, end, chunk.flips, [chunk.summary(0), chunk.summary(1)]

    def sum_preceding(expr: str):
        window = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum(F.expr(expr)).over(window))

    parts_df = spark.range(starts.start, starts.stop, starts.step, max(len(starts), 1))
    return materialize(
        map_row_stream(parts_df, summarize_parts, _SUMMARY)
        .withColumn("in_string", (sum_preceding("flips") % 2).cast("int"))
        .withColumn("course", get("courses", "in_string"))
        .withColumn("depth", sum_preceding("course.rise"))
        .withColumn(
            "separators",
            sum_preceding("IF(depth + course.lowest = 0, course.lowest_commas, 0)"),
        )
    )


def _read_record_remainder(
    file: pa.NativeFile, start: int, stop: int, in_string: int, depth: int
) -> bytes:
    """Read from `start` up to the next record separator or `stop`, given the parser state at `start`."""
    buffers, read_size = [], _LOOK_BYTES
    while start < stop:
        chunk = _Stretch.read(file, start, min(start + read_size, stop))
        depths, comma_offsets, comma_depths = chunk.course(in_string)
        if len(separator_offsets := comma_offsets[comma_depths == -depth]):
            return b"".join([*buffers, chunk.data[: separator_offsets[0]]])
        buffers.append(chunk.data)
        start = start + read_size
        read_size = min(2 * read_size, PART_BYTES)
        in_string = in_string ^ chunk.flips
        depth = depth + depths[-1]
    return b"".join(buffers)


def _pieces(
    parts: DataFrame, uri: str, starts: range, max_record_bytes: int
) -> DataFrame:
    """Extract each record's bytes, prefixed with one separator byte.

    Oversized records are read only far enough to detect that they exceed `max_record_bytes`.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(uri) as file:
            for start, end, in_string, depth, preceding_separators in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                chunk, is_first_part = (
                    _Stretch.read(file, start, end),
                    start == starts.start,
                )
                depths, comma_offsets, comma_depths = chunk.course(in_string)
                record_offsets = np.concatenate(
                    [
                        np.zeros(int(is_first_part), int),
                        comma_offsets[comma_depths == -depth] + 1,
                    ]
                )
                if len(record_offsets):
                    stop = min(starts.stop, end + max_record_bytes + 1)
                    data = (
                        b","
                        + chunk.data
                        + _read_record_remainder(
                            file, end, stop, in_string ^ chunk.flips, depth + depths[-1]
                        )
                    )
                    buffers = [
                        None,
                        pa.py_buffer(
                            np.append(record_offsets, len(data)).astype(np.int32)
                        ),
                        pa.py_buffer(data),
                    ]
                    record_numbers = np.arange(len(record_offsets)) + (
                        0 if is_first_part else preceding_separators + 1
                    )
                    yield pa.record_batch(
                        {
                            "record_no": record_numbers,
                            "piece": pa.Array.from_buffers(
                                pa.binary(), len(record_offsets), buffers
                            ),
                        }
                    )

    partition_id = F.expr(f"int((start - {starts.start}) DIV {starts.step})")
    partitioned_df = parts.select(
        "start", "end", "in_string", "depth", "separators"
    ).repartitionById(max(len(starts), 1), partition_id)
    return partitioned_df.mapInArrow(extract_records, _PIECES)


def read_json_array(
    spark: SparkSession,
    path: str,
    part_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a UTF-8 JSON array file as one `record_no, leaves, raw_text, reason` row per element; see `json_leaves`.

    Non-object elements get the reason `no_object`, and `raw_text` is populated only for them. The whole file is
    validated eagerly. Malformed input raises `InvalidJsonArray`, as does a record larger than `max_record_bytes`,
    since each record must fit in one row. `part_bytes` does not affect the result.
    """
    uri = Folder(spark, path).uri()
    start, stop = _find_array_bounds(path, uri)
    bytes_per_core = max(
        (stop - start) // spark.sparkContext.defaultParallelism + 1, SMALLEST_PART_BYTES
    )
    starts = range(start, stop, part_bytes or min(bytes_per_core, PART_BYTES))
    parts_df = _scan_parts(spark, uri, starts)
    is_unbalanced, max_depth = parts_df.selectExpr(
        "sum(flips) % 2 = 1 OR sum(course.rise) != 0 OR min(depth + course.lowest) < 0",
        "max(depth + course.highest)",
    ).first()
    if is_unbalanced:
        raise InvalidJsonArray(path, "unbalanced")

    raw_df = _pieces(parts_df, uri, starts, max_record_bytes).selectExpr(
        "record_no", "string(substr(piece, 2)) AS text"
    )
    validated_df = apply_validation_rules(
        evaluate_once(raw_df, "parsed", json_leaves("text", max_depth or 0)),
        record_too_large=octet_length("text") <= max_record_bytes,
        malformed_record=is_valid_utf8("text") & isnotnull("parsed"),
        no_object=isnotnull("parsed.leaves"),
    )
    records_df = materialize(
        validated_df.selectExpr(
            "record_no",
            "parsed.leaves",
            "IF(reason = 'no_object', text, NULL) AS raw_text",
            "reason",
        )
    )
    if (
        first_error := records_df.where("reason != 'no_object'")
        .agg(F.min(struct("record_no", "reason")))
        .first()[0]
    ):
        raise InvalidJsonArray(path, first_error.reason, first_error.record_no)
    return records_df
