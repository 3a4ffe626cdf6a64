"""Sessionization: group each key's events into sessions where consecutive events are at most `gap` apart.

Events in the same gap-sized time bucket always share a session, so each task first pre-aggregates by bucket.
This leaves at most one row per key and time bucket, however many events the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from lumenfold.functions.numbers import floor_div
from lumenfold.functions.times import duration_to_micros, to_micros

START, END = "session_start", "session_end"


def compute_active_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return `START` and `END` per key and time bucket. `time_col` must be `timestamp_ntz`; nulls are dropped."""
    buckets = df.where(isnotnull(time_col)).groupBy(
        *keys, floor_div(to_micros(time_col), duration_to_micros(gap) + 1)
    )
    return buckets.agg(F.min(time_col).alias(START), F.max(time_col).alias(END)).select(
        *keys, START, END
    )


def number_sessions(
    periods: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Assign the same `session_no` to consecutive periods at most `gap` apart. Periods may overlap."""
    window = Window.partitionBy(*keys).orderBy(START, END)
    prev_max_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = periods.withColumn(
        "session_no", when(col(START) <= prev_max_end + gap, 0).otherwise(1)
    )
    return flagged_df.withColumn("session_no", F.sum("session_no").over(window))


def session_bounds(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return the first and last timestamp of each session as `START` and `END`."""
    numbered_df = number_sessions(
        compute_active_periods(df, keys, time_col, gap), keys, gap
    )
    return (
        numbered_df.groupBy(*keys, "session_no")
        .agg(F.min(START).alias(START), F.max(END).alias(END))
        .drop("session_no")
    )
