"""Folder operations on any Spark-accessible file system, and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_RUN_FOLDER = f"lumenfold-{uuid.uuid4().hex}"


class Folder:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def write_file(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as file:
            file.write(content)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Hadoop's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def names(self) -> list[str]:
        fs, path = self._resolve()
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def rename(self, target: "Folder") -> None:
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local sessions with no checkpoint directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="lumenfold-", ignore_cleanup_errors=True)


def _get_run_folder(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, checkpoint_dir or _get_local_temp_folder().name) / _RUN_FOLDER


def new_scratch_folder(spark: SparkSession) -> Folder:
    """An unused path under `spark.checkpoint.dir`."""
    return _get_run_folder(spark) / uuid.uuid4().hex


def get_jar_folder(spark: SparkSession) -> Folder:
    """Return this process's JAR folder. It survives `clear_scratch` so executors that start later can fetch JARs."""
    return Folder(spark, f"{_get_run_folder(spark).path}-code")


def _delete_folder(folder: Folder) -> None:
    fs, path = folder._resolve()
    fs.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark).create()
    try:
        yield folder
    finally:
        _delete_folder(folder)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this process. DataFrames backed by them become unusable."""
    _delete_folder(_get_run_folder(spark))


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    This survives executor loss, truncates the lineage and gives downstream joins accurate size statistics.
    """
    path = (folder or new_scratch_folder(df.sparkSession)).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the number of rows matching `condition`."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.where(condition).count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
