"""Distributed listing, reading and writing of binary and text files."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    forall,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substr,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from lumenfold.functions.columns import ColumnOrName, as_column
from lumenfold.functions.text import decode_utf8
from lumenfold.functions.urls import URL_PATH_PATTERN, percent_decode
from lumenfold.operators.batches import map_row_stream
from lumenfold.operators.sets import union_by_name
from lumenfold.sources.folders import Folder, materialize
from lumenfold.sources.local import from_rows

MAX_NAME_BYTES = 255
BYTES_PER_TASK = 64 * 2**20
PART_BYTES = 16 * 2**20
# Hadoop and Spark treat files with this suffix as still being written.
IN_PROGRESS_SUFFIX = "._COPYING_"
_NAME_CONTINUATION = "~/~"
_LINE_END_PATTERN = re.compile(rb"\r\n|\r|\n")
_LISTING_SCHEMA = (
    "file_name string, stored_at timestamp_ntz, file_size bigint, is_folder boolean"
)


def relative_path(folder: Folder) -> Column:
    """Return each row's source file path relative to the scanned `folder`."""
    root_path, file_path = (
        percent_decode(regexp_extract(uri, URL_PATH_PATTERN, 1))
        for uri in (lit(folder.uri()), col("_metadata.file_path"))
    )
    return substr(file_path, length(root_path) + 2)


def list_files(folder: Folder, pattern: str = "*") -> DataFrame:
    """Recursively list files whose base names match a glob, as `file_name, stored_at, file_size`.

    `file_name` is relative to `folder`. Listing runs on the executors, one directory level at a time. Unlike
    Spark's file sources, it includes empty files and names starting with `_` or `.`.
    """
    spark, uri = folder.spark, folder.uri()

    def list_entries(subfolders: Iterator[tuple]) -> Iterator[tuple]:
        fs, root_path = FileSystem.from_uri(uri)
        for (subfolder,) in subfolders:
            for entry in fs.get_file_info(
                FileSelector(posixpath.join(root_path, subfolder))
            ):
                is_folder = entry.type == FileType.Directory
                if is_folder or (
                    entry.is_file and fnmatchcase(entry.base_name, pattern)
                ):
                    yield posixpath.join(
                        subfolder, entry.base_name
                    ), entry.mtime, entry.size, is_folder

    level_dfs = []
    subfolders_df = from_rows(spark, [("",)], "file_name string")
    while not subfolders_df.isEmpty():
        entries_df = map_row_stream(subfolders_df, list_entries, _LISTING_SCHEMA)
        entries_df = materialize(
            entries_df.repartition(spark.sparkContext.defaultParallelism, "file_name")
        )
        level_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        subfolders_df = entries_df.where("is_folder").select("file_name")
    return union_by_name(*level_dfs)


def read_file_bytes(
    folder: Folder, name_col: ColumnOrName, *, missing_ok: bool = False
) -> Column:
    """Read the named file in `folder` as binary. A missing file raises an error, or yields null if `missing_ok`."""
    uri = folder.uri()

    @arrow_udf("binary")
    def read(file_names: pa.Array) -> pa.Array:
        fs, root_path = FileSystem.from_uri(uri)

        def read_file(file_name: str) -> bytes | None:
            if missing_ok and not fs.get_file_info(f"{root_path}/{file_name}").is_file:
                return None
            with fs.open_input_stream(
                f"{root_path}/{file_name}", compression=None
            ) as file:
                return file.read()

        return pa.array(map(read_file, file_names.to_pylist()), pa.binary())

    # The optimizer would duplicate a deterministic UDF into a downstream null filter, reading each file twice.
    return (read.asNondeterministic() if missing_ok else read)(name_col)


def read_named_blobs(folder: Folder, names_df: DataFrame) -> DataFrame:
    """Return `file_name, file_bytes` for the files in `names_df` that exist under `folder`, without listing it.

    Names are expected to be distinct. They are untrusted input, so any that would escape the folder are skipped.
    """
    segments = split("file_name", "/")
    is_valid_path = forall(
        segments,
        lambda segment: ~segment.isin("", ".", "..")
        & (octet_length(segment) <= MAX_NAME_BYTES),
    )
    paths_df = names_df.select("file_name").where(
        is_valid_path & ~col("file_name").contains("\0")
    )
    partitioned_df = paths_df.repartition(
        folder.spark.sparkContext.defaultParallelism, "file_name"
    )
    return partitioned_df.withColumn(
        "file_bytes", read_file_bytes(folder, "file_name", missing_ok=True)
    ).dropna()


def _num_read_tasks(listing_df: DataFrame) -> int:
    total_bytes = listing_df.agg(F.sum("file_size")).first()[0] or 0
    return max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )


def read_blobs(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files from `list_files` as `file_name, stored_at, file_bytes`.

    Files excluded by a downstream filter on `file_name` are not read.
    """
    root = Folder(spark, folder)
    listing_df = list_files(root, pattern)
    partitioned_df = listing_df.repartition(_num_read_tasks(listing_df), "file_name")
    return partitioned_df.select(
        "file_name", "stored_at", read_file_bytes(root, "file_name").alias("file_bytes")
    )


def safe_file_name(name_col: ColumnOrName) -> Column:
    """Replace a name with its hash if it could escape its folder, hide the file or be invalid on a file system."""
    name_col = as_column(name_col)
    is_safe = name_col.rlike(r"\A(?![._~])[^/\\:\p{Cntrl}]+\z") & (
        octet_length(name_col) <= MAX_NAME_BYTES
    )
    return when(is_safe, name_col).otherwise(concat(lit("~"), sha2(name_col, 256)))


def _write_files(files_df: DataFrame, folder: Folder) -> int:
    """Write each (path, bytes) row as a file and return the file count.

    Files are written under a temporary name and renamed once complete, so task retries are safe.
    """
    uri = folder.create().uri()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root_path = FileSystem.from_uri(uri)
        for path, content in rows:
            temp_path = f"{root_path}/{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
            with fs.open_output_stream(temp_path) as file:
                file.write(content)
            if "/" in path:
                fs.create_dir(f"{root_path}/{posixpath.dirname(path)}")
            fs.move(temp_path, f"{root_path}/{path}")
            yield (path,)

    return map_row_stream(
        files_df.toDF("path", "content"), write_partition, "path string"
    ).count()


def write_blobs(blobs_df: DataFrame, folder: str) -> None:
    """Write each `file_name, file_bytes` row to a new shared folder, sanitizing names with `safe_file_name`."""
    target = Folder(blobs_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    _write_files(blobs_df.select(safe_file_name("file_name"), "file_bytes"), target)


def _escape_name(col_name: str) -> Column:
    """Escape any string as a non-hidden path: URL-encoded, tilde-prefixed and split into subfolders if too long."""
    return concat(
        lit("~"),
        regexp_replace(
            replace(url_encode(col_name), lit("._"), lit(".%5F")),
            ".{200}(?=.)",
            f"$0{_NAME_CONTINUATION}",
        ),
    )


def deliver_files(blobs_df: DataFrame, landing_folder: Folder) -> int:
    """Write each `folder, file_name, file_bytes` row to a possibly watched folder and return the file count.

    Folder and file names may be arbitrary strings. They are escaped on disk, and `unescape_path` recovers them.
    """
    return _write_files(
        blobs_df.select(
            concat_ws("/", _escape_name("folder"), _escape_name("file_name")),
            "file_bytes",
        ),
        landing_folder,
    )


def unescape_path(path: ColumnOrName) -> tuple[Column, Column]:
    """Recover the folder and file name passed to `deliver_files`. Path segments it did not escape are unchanged."""
    segments = transform(
        split(replace(path, lit(_NAME_CONTINUATION)), "/"),
        lambda segment: coalesce(
            when(segment.startswith("~"), try_url_decode(substr(segment, lit(2)))),
            segment,
        ),
    )
    return array_join(F.slice(segments, 1, size(segments) - 1), "/"), element_at(
        segments, -1
    )


def read_whole_text(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each matching file as a single `file_path, file_text` row."""
    blobs_df = read_blobs(spark, folder, pattern)
    return blobs_df.select(
        col("file_name").alias("file_path"),
        decode_utf8("file_bytes").alias("file_text"),
    )


def _next_line_start(file: pa.NativeFile, offset: int, buffer_size: int = 2**14) -> int:
    """Return the offset just past the first line terminator at or after `offset`, or the file size if there is none."""
    while offset < file.size():
        # Read one extra byte so a CRLF spanning two buffers is not mistaken for a CR.
        if (
            match := _LINE_END_PATTERN.search(file.read_at(buffer_size + 1, offset))
        ) and match.start() < buffer_size:
            return offset + match.end()
        offset += buffer_size
    return file.size()


def read_text_parts(
    spark: SparkSession, folder: str, pattern: str = "*", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read matching files as `file_path, part_no, file_text`, in line-aligned parts numbered consecutively from 0.

    Parts are roughly `part_bytes` long and distributed across all tasks, so files can be any size. Files excluded
    by a downstream filter on `file_path` are not read.
    """
    root = Folder(spark, folder)
    listing_df = list_files(root, pattern)
    uri = root.uri()

    @arrow_udf("binary")
    def read(paths: pa.Array, part_numbers: pa.Array) -> pa.Array:
        fs, root_path = FileSystem.from_uri(uri)

        def read_part(path: str, part_no: int) -> bytes:
            with fs.open_input_file(f"{root_path}/{path}") as file:
                start, end = (
                    boundary and _next_line_start(file, boundary * part_bytes)
                    for boundary in (part_no, part_no + 1)
                )
                return file.read_at(end - start, start)

        return pa.array(
            map(read_part, paths.to_pylist(), part_numbers.to_pylist()), pa.binary()
        )

    parts_df = listing_df.selectExpr(
        "file_name AS file_path",
        f"explode(sequence(0, file_size DIV {part_bytes})) AS part_no",
    )
    partitioned_df = parts_df.repartition(
        _num_read_tasks(listing_df), "file_path", "part_no"
    )
    return partitioned_df.withColumn(
        "file_text", decode_utf8(read("file_path", "part_no"))
    )


def read_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files of any size in parallel splits, as `file_path, line`. Lines end with LF, CRLF or CR."""
    if hidden_paths := [
        path for path in paths if posixpath.basename(path).startswith(("_", "."))
    ]:
        raise ValueError(
            f"Spark would skip {hidden_paths}, because of their first character"
        )
    lines_df = spark.read.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )
    return lines_df.select(
        percent_decode(col("_metadata.file_path")).alias("file_path"),
        col("value").alias("line"),
    )
