"""Apply user-defined Python functions and SQL queries to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import StructType

from lumenfold.operators.batches import arrow_schema, map_row_stream
from lumenfold.operators.sizes import repartition_for_compute


def map_rows(
    df: DataFrame,
    function: Callable,
    input_cols: Sequence[str],
    output_col: str,
    data_type: str,
) -> DataFrame:
    """Add `output_col` by applying `function` to each row's `input_cols`. Nulls are passed as `None`."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([function(*row) for row in rows], result_type)

    result_type = arrow_schema(f"value {data_type}").field(0).type
    return df.withColumn(output_col, arrow_udf(process_batch, data_type)(*input_cols))


def map_series(
    df: DataFrame,
    function: Callable[[pd.Series], pd.Series],
    input_col: str,
    output_col: str,
    data_type: str,
) -> DataFrame:
    """Add `output_col` by applying a vectorized `function` to `input_col` as a pandas Series.

    The Series is Arrow-backed, so nullable integers are not coerced to floats.
    """

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            function(values.to_pandas(types_mapper=pd.ArrowDtype)), result_type
        )

    result_type = arrow_schema(f"value {data_type}").field(0).type
    return df.withColumn(output_col, arrow_udf(process_batch, data_type)(input_col))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to each partition as an iterator of pandas DataFrames. It may return any number of rows."""
    result_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pdf in function(
            batch.to_pandas(types_mapper=pd.ArrowDtype) for batch in batches
        ):
            yield from pa.Table.from_pandas(
                pdf, result_schema, preserve_index=False
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def reduce_with(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    function: Callable,
    data_type: str,
    count_col: str = "count",
) -> DataFrame:
    """Reduce each group's values with an associative, commutative binary `function`, and count them.

    Rows are combined map-side first, so each task shuffles only one row per group, regardless of group size.
    Both stages stream over sorted rows and hold one accumulator at a time. Partial and final results use `data_type`.
    """
    rows = df.select(*keys, col(value_col), lit(1).cast("bigint").alias(count_col))
    schema = rows.withColumn(value_col, lit(None).cast(data_type)).schema

    def combine(left: tuple, right: tuple) -> tuple:
        return *left[:-2], function(left[-2], right[-2]), left[-1] + right[-1]

    def reduce_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            reduce(combine, group)
            for _, group in groupby(sorted_rows, lambda row: row[:-2])
        )

    if not keys:
        return map_row_stream(
            map_row_stream(rows, reduce_groups, schema).repartition(1),
            reduce_groups,
            schema,
        )
    partial_results = map_row_stream(
        rows.sortWithinPartitions(*keys), reduce_groups, schema
    )
    return map_row_stream(
        repartition_for_compute(partial_results, *keys).sortWithinPartitions(*keys),
        reduce_groups,
        schema,
    )


def sql_query(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register the DataFrames as temporary views under the given names, and run the SQL `query`."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
