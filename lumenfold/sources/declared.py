"""Load delimited text files into typed tables using caller-declared column names and types."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lumenfold.functions.columns import quoted
from lumenfold.functions.numbers import is_finite
from lumenfold.operators.validation import apply_validation_rules, rejected
from lumenfold.sources.folders import cached
from lumenfold.sources.records import parse_delimited_records, filter_by_glob
from lumenfold.sources.store import Store

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _pattern_for_type(data_type: DataType) -> str:
    """Return the regex for valid literals of a type. Spark's casts alone would trim, round and coerce input."""
    match data_type:
        case IntegralType():
            return "[+-]?[0-9]+"
        case DecimalType():
            return "[+-]?[0-9]+" + (
                rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
            )
        case FractionalType():
            return r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        case BooleanType():
            return "(?i)(true|false)"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    raise ValueError(f"a field cannot be declared as {data_type.simpleString()}")


def strict_cast(col_name: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return col(col_name)
    value = when(
        col(col_name).rlike(rf"\A{_pattern_for_type(data_type)}\z"),
        col(col_name).try_cast(data_type),
    )
    return (
        when(is_finite(value), value)
        if isinstance(data_type, FloatType | DoubleType)
        else value
    )


@dataclass(frozen=True)
class TableSpec:
    """Specification of the table `name`, loaded from the files matching `pattern`.

    `columns` is a DDL schema such as `"year int, label string"`. Supported types are string, integral, decimal,
    floating-point, boolean, date and `timestamp_ntz`.
    """

    name: str
    pattern: str
    separator: str
    columns: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w-]*", self.name) or self.name.endswith(
            "_rejected"
        ):
            raise ValueError(f"{self.name!r} cannot name a table")
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def parse(self, files_df: DataFrame) -> DataFrame:
        """Parse each non-header line into typed `values`. Invalid lines get a `reason`.

        `misfits` lists the columns that failed to cast. Fields use positional names until they are cast, so
        declared names cannot collide with internal columns.
        """
        fields = {f"field_{index}": field for index, field in enumerate(self.schema)}
        lines_df = parse_delimited_records(
            filter_by_glob(files_df, self.pattern), list(fields), self.separator
        )
        typed_df = lines_df.withColumns(
            {
                alias: strict_cast(alias, field.dataType)
                for alias, field in fields.items()
            }
        )
        failed_casts = (
            when(isnull("reason") & isnull(alias), field.name)
            for alias, field in fields.items()
        )
        validated_df = apply_validation_rules(
            typed_df.withColumn("misfits", array_compact(array(*failed_casts))),
            misfit=size("misfits") == 0,
        )
        values = struct(
            *(col(alias).alias(field.name) for alias, field in fields.items())
        )
        return validated_df.select(
            "file_path", "raw_text", "reason", "misfits", values.alias("values")
        )

    def load(self, store: Store, files_df: DataFrame) -> DataFrame:
        """Publish valid rows as `<name>` and invalid lines as `<name>_rejected`. Return one report row per column."""
        with cached(self.parse(files_df)) as parsed_df:
            valid_df = parsed_df.where("reason IS NULL").select("values.*")
            rejected_df = rejected(parsed_df).drop("values")
            return self._report(
                *store.publish_all(
                    {self.name: valid_df, f"{self.name}_rejected": rejected_df}
                ).values()
            )

    def _report(self, valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
        col_names = self.schema.names
        rejection_counts = struct(
            count_if(col("reason") == "malformed_line").alias("lines"),
            array(
                *(count_if(array_contains("misfits", name)) for name in col_names)
            ).alias("fields"),
        )
        column_stats = (
            struct(
                lit(name).alias("column_name"),
                count("*").alias("loaded_rows"),
                count_distinct(quoted(name)).alias("distinct_values"),
                F.min(quoted(name)).cast("string").alias("min_value"),
                F.max(quoted(name)).cast("string").alias("max_value"),
            )
            for name in col_names
        )
        return (
            valid_df.agg(array(*column_stats).alias("columns"))
            .select(
                rejected_df.agg(rejection_counts).scalar().alias("refusals"),
                posexplode("columns").alias("no", "column"),
            )
            .select(
                lit(self.name).alias("table_name"),
                "column.column_name",
                "column.loaded_rows",
                col("refusals.lines").alias("malformed_lines"),
                get("refusals.fields", "no").alias("misfits"),
                "column.distinct_values",
                "column.min_value",
                "column.max_value",
            )
        )
