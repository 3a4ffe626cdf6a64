"""Temporal joins: as-of joins, cumulative sums as of a timestamp, and point-in-interval range joins.

A plain inequality join produces a Cartesian product per key. These joins cost roughly one sort of their inputs, even
with skewed keys. As in any join, a null key or time never matches. All inputs are read several times, so pass
table scans or materialized DataFrames.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from lumenfold.functions.columns import quoted
from lumenfold.functions.numbers import floor_div
from lumenfold.functions.times import duration_to_micros, to_micros
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.timelines import with_running_values
from lumenfold.sources.folders import materialize

# In a range join, the bucket width grows by a factor of 2 ** _LEVEL_BITS per level.
_LEVEL_BITS = 3
_SORT_COLUMNS = ["_time", "_turn", "_tie", "_draw"]


def _build_timeline(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    strict: bool,
    value_cols: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    """Union both sides into one timeline per key, with left rows in `_left` and right values in `_right`.

    The row hash `_draw` lets rows with the same timestamp be split across partitions.
    """

    def to_timeline_rows(
        df: DataFrame, sorts_last: bool, **extra_cols: Column
    ) -> DataFrame:
        row_hash = xxhash64(
            *(quoted(name) for name, data_type in df.dtypes if "map<" not in data_type)
        )
        columns = {
            "_time": col(time_col),
            "_turn": lit(sorts_last),
            "_draw": row_hash,
            **extra_cols,
        }
        return df.select(*on, *(value.alias(name) for name, value in columns.items()))

    left_rows = to_timeline_rows(
        left, not strict, _left=struct(*map(quoted, left.columns))
    )
    right_rows = to_timeline_rows(
        right.dropna(subset=[*on, time_col]),
        strict,
        _tie=struct(lit(0), *ties),
        _right=struct(*value_cols),
    )
    return left_rows.unionByName(right_rows, allowMissingColumns=True)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    *,
    strict: bool = False,
    ties: Sequence[str] = ()
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its `time_col`.

    Adds the right side's value columns, which are null for unmatched rows. If `strict`, only earlier rows match.
    Among right rows with the same timestamp, the one with the greatest `ties` values is used.
    """
    value_cols = [name for name in right.columns if name not in (*on, time_col, *ties)]
    timeline = _build_timeline(left, right, on, time_col, strict, value_cols, ties)
    forward_filled = with_running_values(
        timeline, on, _SORT_COLUMNS, latest={"_found": col("_right")}
    )
    return forward_filled.where("_left IS NOT NULL").select("_left.*", "_found.*")


def totals_as_of(
    left: DataFrame,
    deltas: DataFrame,
    on: Sequence[str],
    time_col: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Add per-key cumulative sums of the value columns in `deltas`, as of each left row's `time_col`.

    The sums are 0 if no deltas match. If `strict`, only earlier deltas are included.
    """
    value_cols = [name for name in deltas.columns if name not in (*on, time_col)]
    timeline = _build_timeline(left, deltas, on, time_col, strict, value_cols, ())
    running_totals = with_running_values(
        timeline,
        on,
        _SORT_COLUMNS,
        sums={name: col("_right")[name] for name in value_cols},
    )
    return running_totals.where("_left IS NOT NULL").select(
        "_left.*", *(zeroifnull(name).alias(name) for name in value_cols)
    )


def trailing_sums(
    df: DataFrame,
    on: Sequence[str],
    time_col: str,
    window_length: timedelta | int,
    **values: Column
) -> DataFrame:
    """Add per-key rolling sums of integer `values` over the window `(time_col - window_length, time_col]`.

    Each row is added at its timestamp and subtracted `window_length` later, so no window frame is buffered in memory.
    """
    entry_delta = struct(
        col(time_col), *(value.alias(name) for name, value in values.items())
    )
    exit_delta = struct(
        (col(time_col) + window_length).alias(time_col),
        *((-value).alias(name) for name, value in values.items())
    )
    return totals_as_of(
        df, df.select(*on, inline(array(entry_delta, exit_delta))), on, time_col
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    resolution: timedelta | int,
) -> DataFrame:
    """Join each point to all intervals with the same key where `start_col <= time_col <= end_col`.

    Times are `timestamp_ntz`, or integers if `resolution` is an integer. Time is bucketed at levels of increasing
    width, starting at `resolution`, which should be close to the typical interval length. Each interval is assigned
    to the few buckets it overlaps at the level matching its length, and each point probes every level in use once.
    """
    is_timestamp = isinstance(resolution, timedelta)

    def base_bucket(name: str) -> Column:
        return (
            floor_div(to_micros(name), duration_to_micros(resolution))
            if is_timestamp
            else floor_div(col(name).cast("bigint"), resolution)
        )

    def level_bucket(name: str) -> Column:
        return call_function(
            "shiftright", base_bucket(name), col("_level") * _LEVEL_BITS
        )

    level = floor(
        log2(base_bucket(end_col) - base_bucket(start_col) + 1) / _LEVEL_BITS
    ).cast("int")
    intervals_with_level = intervals.where(col(start_col) <= col(end_col)).withColumn(
        "_level", level
    )
    levels = [
        value for (value,) in intervals_with_level.select("_level").distinct().collect()
    ]
    bucketed_intervals = intervals_with_level.withColumn(
        "_bucket", explode(sequence(level_bucket(start_col), level_bucket(end_col)))
    )
    probes = points.withColumn("_level", explode(lit(levels or [0]))).withColumn(
        "_bucket", level_bucket(time_col)
    )
    candidates = join_lookup(
        probes, materialize(bucketed_intervals), [*on, "_level", "_bucket"]
    )
    return candidates.where(col(time_col).between(col(start_col), col(end_col))).drop(
        "_level", "_bucket"
    )
