"""File format readers and writers, configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": _CSV_OPTIONS,
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "text": {"lineSep": "\n"},
}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    # Nulls are written as unquoted empty fields and empty strings as `""`. The reader only distinguishes
    # them if `nullValue` is a sentinel that never appears in the data.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
}


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write `df` to a new folder, raising an error if `path` already exists."""
    df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return (reader if schema is None else reader.schema(schema)).load(paths)
