"""Helpers for creating small DataFrames and collecting them to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lumenfold.operators.batches import arrow_schema


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so Spark knows its size and can scan it without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(schema)), schema
    )


def integer_series(
    spark: SparkSession, start: int, stop: int, col_name: str, step: int = 1
) -> DataFrame:
    """Return a DataFrame of integers from `start` (inclusive) to `stop` (exclusive)."""
    return spark.range(start, stop, step).select(col("id").cast("int").alias(col_name))


def evenly_spaced(
    spark: SparkSession,
    start: float,
    stop: float,
    count: int,
    col_name: str,
    position: str | None = None,
) -> DataFrame:
    """Return `count` evenly spaced values, endpoints included. `position` names an optional zero-based index column."""
    value = (start + col("id") * float(stop - start) / max(count - 1, 1)).alias(
        col_name
    )
    return spark.range(count).select(
        *([col("id").cast("int").alias(position)] if position else []), value
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
