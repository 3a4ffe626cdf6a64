"""Jobs that load files of any size whose schemas are only known at runtime."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.validation import rejected
from lumenfold.plans.registry import job
from lumenfold.sources.declared import TableSpec
from lumenfold.sources.json_array import (
    MAX_RECORD_BYTES,
    InvalidJsonArray,
    read_json_array,
)
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_text_parts

MAX_CONCURRENT_TABLES = 4
TABLE_SPECS = {
    "releases": {
        "pattern": "languages/*.csv",
        "separator": ",",
        "columns": "name string, year int",
    },
    "tab_releases": {
        "pattern": "languages/*.tsv",
        "separator": "\t",
        "columns": "name string, year int",
    },
    "census": {
        "pattern": "population/*.csv",
        "separator": ",",
        "columns": "year int, population bigint",
    },
}


@job
def load_json_array(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    part_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a JSON array file of any size, and flatten its records into leaf values keyed by dotted path.

    `path` points to a single file. The result has one `leaf_value` per `record_no` and `column_name`. If the file
    is not a valid array, nothing is loaded: the error is logged to the `invalid_json_files` table and the job fails.
    """
    store = Store(spark, output_dir)
    try:
        records = read_json_array(spark, path, part_bytes, max_record_bytes)
    except InvalidJsonArray as exc:
        error_rows = [(exc.path, exc.reason, exc.record_no)]
        store.append(
            "invalid_json_files",
            from_rows(
                spark, error_rows, "file_path string, reason string, record_no bigint"
            ),
        )
        raise
    leaves = records.select(
        "record_no", inline("leaves").alias("column_name", "leaf_value")
    )
    return store.publish_all(
        {
            "json_leaves": leaves,
            "json_leaves_rejected": rejected(records).drop("leaves"),
        }
    )["json_leaves"]


@job
def load_declared_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Mapping[str, Mapping[str, str]] = TABLE_SPECS,
) -> DataFrame:
    """Load delimited files into tables with the given schemas, and return per-column load and rejection statistics.

    `tables` maps each table name to its `pattern`, `separator` and `columns`. Files are read from the `data_files`
    table if present, otherwise directly from `data_dir`. The first line of each file is skipped as a header. A line
    is loaded if it is well-formed and every field parses as its declared type; whitespace is not trimmed. `misfits`
    counts the type mismatches in each column.
    """
    specs = [TableSpec(name, **options) for name, options in tables.items()]
    store = Store(spark, output_dir)
    files = load_text_parts(spark, data_dir)
    load_tasks = (partial(spec.load, store, files) for spec in specs)
    return union_by_name(
        *run_concurrently(spark, *load_tasks, at_once=MAX_CONCURRENT_TABLES)
    )
