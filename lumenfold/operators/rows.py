"""Row-wise operators that Spark's `select`, `where` and `withColumns` do not already provide."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    NumericType,
    StringType,
)

from lumenfold.functions.columns import all_of
from lumenfold.operators.sizes import repartition_for_compute
from lumenfold.sources.local import from_rows

RANGE_STEP = 4096


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once. With plain `withColumn`, Spark inlines it into every later filter."""
    return df.withColumn(output_col, explode(array(expr)))


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], *, strict: bool = True
) -> DataFrame:
    """Cast columns to the given types. Invalid values raise an error if `strict`, and become null otherwise."""

    def cast_column(name: str, data_type: str) -> Column:
        cast_value = col(name).try_cast(data_type)
        cast_error = raise_error(
            concat(lit(f"{name} is no {data_type}: "), col(name).cast("string"))
        )
        return (
            coalesce(cast_value, when(col(name).isNotNull(), cast_error))
            if strict
            else cast_value
        )

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in column_types.items()}
    )


def filter_truthy(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null, zero, false or empty."""

    def is_truthy(name: str) -> Column:
        match df.schema[name].dataType:
            case BooleanType():
                return col(name)
            case NumericType():
                return col(name) != 0
            case StringType():
                return col(name) != ""
            case BinaryType():
                return length(name) > 0
            case ArrayType() | MapType():
                return size(name) > 0
        return col(name).isNotNull()

    return df.where(all_of(map(is_truthy, columns)))


def schema_table(df: DataFrame) -> DataFrame:
    return from_rows(
        df.sparkSession, df.dtypes, "column_name string, column_type string"
    )


def with_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row using a single scalar subquery.

    `df` is read twice, so pass a scan or materialize it first if it is expensive to compute.
    """
    totals = df.agg(
        struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")


def explode_range(df: DataFrame, length_col: str, index_col: str) -> DataFrame:
    """Repeat each row with `index_col` running from 0 to `length_col - 1`. Long ranges are split across tasks."""
    last_index = col(length_col).cast("bigint") - 1
    chunks = df.where(last_index >= 0).withColumn(
        index_col, explode(sequence(lit(0), last_index, lit(RANGE_STEP)))
    )
    chunks = repartition_for_compute(chunks, *chunks.columns)
    return chunks.withColumn(
        index_col,
        explode(
            sequence(index_col, least(col(index_col) + (RANGE_STEP - 1), last_index))
        ),
    )
