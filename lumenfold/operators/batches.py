"""Apply a Python generator to each partition, using Arrow for input and output with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 * 2**20
BATCH_ROWS = 10_000


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Integer arrays without nulls go through NumPy, which is much faster."""
    use_numpy = pa.types.is_integer(column.type) and not column.null_count
    return column.to_numpy().tolist() if use_numpy else column.to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, adapting the batch size to bound memory for wide rows such as images."""
    batch_size = 1
    while chunk := list(islice(rows, batch_size)):
        batch = pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )
        batch_size = max(
            1,
            min(
                4 * batch_size,
                batch_size * BATCH_BYTES // max(batch.nbytes, 1),
                BATCH_ROWS,
            ),
        )
        yield batch


def map_row_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition. It receives an iterator of row tuples and yields tuples matching `schema`."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns), strict=True)
        )
        return _to_record_batches(iter(func(rows)), output_schema)

    return df.mapInArrow(map_partition, schema)
