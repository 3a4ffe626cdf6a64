"""Global row numbering without moving the data into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from lumenfold.functions.columns import ColumnOrName, nested_literal
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.sources.folders import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedTable:
    """A table of `size` rows, numbered consecutively from `start` in the column named by `position`."""

    rows: DataFrame
    position: str
    start: int
    size: int

    def slice(self, start: int | None = None, stop: int | None = None) -> DataFrame:
        """Return the rows in `[start, stop)`. Negative bounds count from the end, as in list slicing."""
        start_index, stop_index, _ = slice(start, stop).indices(self.size)
        return self.rows.where(
            col(self.position).between(
                self.start + start_index, self.start + stop_index - 1
            )
        )

    def head(self, n: int) -> DataFrame:
        return self.slice(0, n)

    def tail(self, n: int) -> DataFrame:
        return self.slice(max(self.size - n, 0))


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    position_col: str = "row_no",
    start: int = 0,
) -> NumberedTable:
    """Assign consecutive row numbers in global sort order.

    Rows are range-partitioned, numbered within each partition and materialized so that the sampled range
    boundaries cannot change. Only the partition sizes are collected to the driver, to compute offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(position_col, monotonically_increasing_id())
    )
    partition_id = shiftright(position_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    row_number = (
        get(nested_literal(offsets, "array<bigint>"), partition_id)
        + col(position_col) % 2**_ROW_BITS
    )
    return NumberedTable(
        indexed_df.withColumn(position_col, row_number),
        position_col,
        start,
        sum(row_counts.values()),
    )


def zip_rows(
    left: DataFrame,
    left_order_by: Sequence[ColumnOrName],
    right: DataFrame,
    right_order_by: Sequence[ColumnOrName],
    position_col: str = "row_no",
    start: int = 0,
) -> DataFrame:
    """Join two ordered tables by row number, truncating to the shorter table."""
    left_numbered, right_numbered = run_concurrently(
        left.sparkSession,
        lambda: number_rows(left, left_order_by, position_col, start),
        lambda: number_rows(right, right_order_by, position_col, start),
    )
    return left_numbered.head(right_numbered.size).join(
        right_numbered.head(left_numbered.size), position_col
    )
