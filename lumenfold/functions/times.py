"""Date and timestamp helpers. Results are timezone-naive and independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofyear,
    expr,
    floor,
    lit,
    regexp_extract,
    trunc,
    weekday,
)

from lumenfold.functions.columns import ColumnOrName, as_column

UTC_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"
)

_YEAR_ZERO_EPOCH = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to microseconds since year 0. Spark's built-in conversions depend on a time zone."""
    return (
        (as_column(timestamp) - expr(_YEAR_ZERO_EPOCH)).cast("decimal(19, 6)") * 10**6
    ).cast("bigint")


def from_micros(micros: ColumnOrName) -> Column:
    return expr(_YEAR_ZERO_EPOCH) + as_column(micros) * lit(timedelta(microseconds=1))


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict `YYYY-MM-DDThh:mm:ssZ` timestamp. Return null for other formats and invalid dates or times."""
    return regexp_extract(text, UTC_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def leading_year(text: ColumnOrName) -> Column:
    """Extract the year from a string starting with `YYYY-`, or return null."""
    return regexp_extract(text, r"\A([0-9]{4})-", 1).try_cast("int")


def calendar_week(date: ColumnOrName) -> Column:
    """Return a date's week index (its column in a calendar chart): 0 on January 1, incrementing each later Monday."""
    return floor((dayofyear(date) - 1 + weekday(trunc(date, "year"))) / 7).cast("int")
