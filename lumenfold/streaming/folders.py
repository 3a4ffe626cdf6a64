"""Stream raw files from a folder, opening only the new files in each micro-batch.

Spark's `binaryFile` source skips empty files and names starting with `_` or `.`, which cameras do produce, and it
cannot open names containing a colon. The executors list these few files into a table in the store, and that table
is a second source for the same stream, sharing its checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lumenfold.operators.joins import filter_new_rows
from lumenfold.sources.files import (
    IN_PROGRESS_SUFFIX,
    read_file_bytes,
    list_files,
    relative_path,
)
from lumenfold.sources.folders import Folder, materialize_counted
from lumenfold.sources.store import Store
from lumenfold.streaming.runner import MAX_FILES_PER_BATCH, read_table_stream

SKIPPED_FILES_TABLE = "overlooked_files"
_SKIPPED_FILES_PER_TASK = 64
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _is_unsupported_path(path_col: str) -> Column:
    return col(path_col).rlike(r"(\A|/)[._]|:[^/]*\z")


@dataclass(frozen=True)
class WatchedFolder:
    """A streaming file source. Files must be renamed into place, or end in `IN_PROGRESS_SUFFIX` until complete.

    Moved files keep their modification time, so by default file names are tracked indefinitely. If files always
    arrive with recent timestamps, a `max_file_age` such as `"7d"` bounds the number of names held in memory.
    """

    store: Store
    folder: Folder
    files_per_batch: int = MAX_FILES_PER_BATCH
    max_file_age: str = "100000d"

    def note_overlooked(self) -> None:
        """Add new files that Spark's file source would skip to the stream, excluding Hadoop checksum files."""
        name = col("file_name")
        listed = list_files(self.folder).where(
            ~name.endswith(IN_PROGRESS_SUFFIX) & ~name.rlike(r"(\A|/)\.[^/]*\.crc\z")
        )
        skipped_files = listed.where(
            _is_unsupported_path("file_name") | (col("file_size") == 0)
        ).select("file_name")
        new_files, count = materialize_counted(
            filter_new_rows(
                skipped_files,
                self.store.appended(SKIPPED_FILES_TABLE, "file_name string"),
                "file_name",
            )
        )
        if count:
            self.store.append(
                SKIPPED_FILES_TABLE,
                new_files.repartition(count // _SKIPPED_FILES_PER_TASK + 1),
            )

    def files(self) -> DataFrame:
        """Return a stream of `file_name, file_bytes`, where `file_name` is the path relative to the folder."""
        reader = self.store.spark.readStream.format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        )
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": self.max_file_age,
        }
        supported_files = (
            reader.load(self.folder.path, recursiveFileLookup=True, **options)
            .where(~col("_metadata.file_name").contains(":"))
            .select(
                relative_path(self.folder).alias("file_name"),
                col("content").alias("file_bytes"),
            )
            .where(~_is_unsupported_path("file_name"))
        )
        skipped_files = read_table_stream(
            self.store, SKIPPED_FILES_TABLE, "file_name string"
        )
        return supported_files.union(
            skipped_files.withColumn(
                "file_bytes", read_file_bytes(self.folder, "file_name", missing_ok=True)
            )
        )
