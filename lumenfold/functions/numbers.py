"""Numeric parsing for dirty data, and safe arithmetic that never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from lumenfold.functions.columns import ColumnOrName, as_column


def parse_unsigned_int(
    text: ColumnOrName, max_digits: int, data_type: str = "bigint"
) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits, or return null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def parse_year(text: ColumnOrName) -> Column:
    return parse_unsigned_int(text, 4, "int")


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is neither NaN nor infinite; null input yields null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers."""
    return call_function("div", as_column(value), lit(divisor))


def rescale(
    value: ColumnOrName,
    source_range: tuple[Column, Column],
    target_range: tuple[float, float],
) -> Column:
    """Linearly rescale `value` from `source_range` to `target_range`. An empty source range is given a width of 1."""
    (low, high), (start, end) = source_range, target_range
    width = when(high > low, high - low).otherwise(1)
    return start + (end - start) * (as_column(value) - low) / width
