"""A job's output folder, organized as named tables with atomic writes."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.validation import filter_valid_rows, rejected
from lumenfold.sources.folders import Folder, cached, new_scratch_folder
from lumenfold.sources.formats import read_files, write_files
from lumenfold.sources.local import from_rows


class Store:
    """A collection of tables under one root folder.

    Each write goes to a staging folder and is committed by renaming it into the table, so an interrupted
    job never leaves a table partially written. Nothing is overwritten or deleted. A table is either

    * published: `name/version=N`, where the latest version supersedes the earlier ones, or
    * append-only: `name/batch=N`, where the table is the union of all batches.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or in a new scratch folder if omitted."""
        self.spark = spark
        self.root = Folder(spark, root) if root else new_scratch_folder(spark)

    def folder(self, name: str) -> Folder:
        return self.root / name

    def _numbers(self, name: str, partition_key: str) -> list[int]:
        entries = (entry.partition("=") for entry in self.folder(name).names())
        return sorted(
            int(number) for prefix, _, number in entries if prefix == partition_key
        )

    def _commit(
        self, name: str, partition_dir: str, write: Callable[[str], None]
    ) -> str:
        staging = self.root / "_pending" / uuid.uuid4().hex
        write(staging.path)
        target = self.folder(name).create() / partition_dir
        staging.rename(target)
        return target.path

    def versions(self, name: str) -> list[int]:
        return self._numbers(name, "version")

    def publish_with(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` on a staging folder, commit it as the next version and return the committed path."""
        return self._commit(
            name, f"version={max(self.versions(name), default=0) + 1}", write
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish `df` as a new table version and return it read back from storage."""
        path = self.publish_with(
            name, lambda staging_path: write_files(df, staging_path, file_format)
        )
        return read_files(self.spark, path, df.schema, file_format)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        writes = (partial(self.publish, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def sift(self, name: str, validated: DataFrame) -> DataFrame:
        """Publish valid rows as `name` and rejected rows as `name_rejected`, evaluating the input once."""
        with cached(validated):
            return self.publish_all(
                {
                    name: filter_valid_rows(validated),
                    f"{name}_rejected": rejected(validated),
                }
            )[name]

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"nothing is published in {self.folder(name).path}")
        return (self.folder(name) / f"version={versions[-1]}").path

    def current(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the latest version of a published table."""
        return read_files(self.spark, self.current_path(name), schema, file_format)

    def current_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read the latest version of a table, or return an empty DataFrame if none exists."""
        return (
            self.current(name, schema)
            if self.versions(name)
            else from_rows(self.spark, [], schema)
        )

    def batches(self, name: str) -> list[int]:
        return self._numbers(name, "batch")

    def batch_folder(self, name: str, batch_id: int) -> Folder:
        return self.folder(name) / f"batch={batch_id}"

    def append_with(
        self, name: str, write: Callable[[str], None], batch_id: int | None = None
    ) -> int:
        """Commit the output of `write` as a batch and return its ID. Idempotent for an explicit `batch_id`."""
        committed_ids = self.batches(name)
        if batch_id is None:
            batch_id = max(committed_ids, default=-1) + 1
        if batch_id not in committed_ids:
            self._commit(name, f"batch={batch_id}", write)
        return batch_id

    def append(
        self,
        name: str,
        df: DataFrame,
        batch_id: int | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append `df` as a batch and return that batch read back from storage; see `append_with`."""
        batch_id = self.append_with(
            name,
            lambda staging_path: write_files(df, staging_path, file_format),
            batch_id,
        )
        return self.appended(name, df.schema, [batch_id], file_format)

    def appended(
        self,
        name: str,
        schema: StructType | str,
        batch_ids: Iterable[int] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the given batches of a table (default: all). Return an empty DataFrame if there are none."""
        selected_ids = self.batches(name) if batch_ids is None else batch_ids
        paths = [self.batch_folder(name, batch_id).path for batch_id in selected_ids]
        return (
            read_files(self.spark, paths, schema, file_format)
            if paths
            else from_rows(self.spark, [], schema)
        )
