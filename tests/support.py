"""Helpers that build input tables and compare results."""

import importlib
import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lumenfold.operators.batches import arrow_schema
from lumenfold.sources.folders import Folder
from lumenfold.sources.tables import SCHEMAS


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each table to Parquet. Rows are dicts or tuples; tuples may omit trailing nulls."""
    for name, table in tables.items():
        schema = arrow_schema(SCHEMAS[name])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in table
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_folder(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def rows(df) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(record.values()) for record in records(df)), key=_sort_key)


def _close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_rows_equal(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_job_sql(job) -> str | None:
    """Return the job's DuckDB query, if any, from the sibling `<module>_sql` module under the uppercased job name."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    spark, job, data_dir: str, *job_args, sql: str | None = None
) -> int:
    """Assert that a job and its reference SQL produce the same schema and rows, and return the row count."""
    result_df = job(spark, data_dir, *job_args)
    expected = run_sql(sql or get_job_sql(job), data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(result_df, (record.values() for record in expected.to_pylist()))
    return len(expected)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_write(table: str, nth: int = 1) -> Iterator[None]:
    """Inject a crash just before the `nth` write to `table` commits, and assert that the block raises."""
    original_rename = Folder.rename
    write_counter = itertools.count(1)

    def failing_rename(staging_dir: Folder, target_dir: Folder) -> None:
        if Path(target_dir.path).parent.name == table and next(write_counter) == nth:
            raise SimulatedCrash("stopped on purpose")
        original_rename(staging_dir, target_dir)

    with mock.patch.object(Folder, "rename", failing_rename), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
