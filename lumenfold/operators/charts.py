"""Aggregations for charts. Spark reduces the data to small tables that any plotting tool can render."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    make_date,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from lumenfold.functions.columns import ColumnOrName, as_column, nested_literal
from lumenfold.functions.times import calendar_week
from lumenfold.operators.ordering import number_rows
from lumenfold.operators.rows import with_totals
from lumenfold.operators.sizes import shuffle_partitions
from lumenfold.sources.local import collect_bounded, evenly_spaced

MAX_COLUMNS = 10_000
BLOCK_COLUMNS = 1000
SECONDS_PER_DAY = 86_400


def crosstab_long(counts: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Return a long-format crosstab, filling missing key combinations with zero.

    Either key may have high cardinality: row keys are hashed into buckets, and column keys are replicated to each.
    """
    num_buckets = shuffle_partitions(counts)
    row_keys = (
        counts.select(row)
        .distinct()
        .withColumn("_stripe", pmod(F.hash(row), num_buckets))
    )
    column_keys = (
        counts.select(column)
        .distinct()
        .withColumn("_stripe", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    return (
        row_keys.join(column_keys, "_stripe")
        .drop("_stripe")
        .join(counts, [row, column], "left")
        .fillna(0, [value])
    )


def _make_unique_column_names(index_name: str, labels: list) -> list[str]:
    """Build column names that are unique ignoring case, as file formats require."""
    names, seen = [], set()
    for label in (index_name, *map(str, labels)):
        name = label or "_"
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def _pivot_counts(
    counts: DataFrame, row: str, column: str, value: str, pivot_values: list
) -> DataFrame:
    """Pivot on a sorted, contiguous range of `column` values, keeping every row key."""
    entry = when(
        col(column).between(
            min(pivot_values, default=None), max(pivot_values, default=None)
        ),
        struct(column, value),
    )
    count_maps = counts.groupBy(row).agg(
        map_from_entries(collect_list(entry)).alias("found")
    )
    pivot_keys = nested_literal(pivot_values, f"array<{dict(counts.dtypes)[column]}>")
    filled_df = count_maps.withColumn(
        "cells", transform(pivot_keys, lambda key: coalesce(col("found")[key], lit(0)))
    )
    return filled_df.selectExpr(
        row, *(f"cells[{i}]" for i in range(len(pivot_values)))
    ).toDF(*_make_unique_column_names(row, pivot_values))


def crosstab_wide(
    counts: DataFrame, row: str, column: str, value: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Return a wide-format crosstab with one column per value of `column`. Swap the keys to transpose it.

    The values become the schema, so exceeding `max_columns` raises an error; see `crosstab_blocks`.
    """
    keys = collect_bounded(
        counts.select(column).distinct(), max_columns, f"values of {column}"
    )
    return _pivot_counts(counts, row, column, value, sorted(key for (key,) in keys))


def crosstab_blocks(
    counts: DataFrame, row: str, column: str, value: str, width: int
) -> Iterator[DataFrame]:
    """Yield a wide crosstab of any size in column order, as blocks with all rows and up to `width` pivot columns."""
    keys = number_rows(counts.select(column).distinct(), [column])
    for offset in range(0, keys.size, width):
        yield _pivot_counts(
            counts,
            row,
            column,
            value,
            sorted(key for key, _ in keys.slice(offset, offset + width).collect()),
        )


def write_crosstab(
    counts: DataFrame, row: str, column: str, value: str, width: int, path: str
) -> None:
    """Write a wide crosstab to Parquet, split into `columns-0`, `columns-1`, ... above `width` pivot columns."""
    if counts.select(column).distinct().count() <= width:
        crosstab_wide(counts, row, column, value, width).write.parquet(path)
    else:
        for i, block in enumerate(crosstab_blocks(counts, row, column, value, width)):
            block.write.parquet(f"{path}/columns-{i}")


def calendar_grid(
    daily_df: DataFrame, date_col: str, value: str, year_col: str = "year"
) -> DataFrame:
    """Build a calendar heat map grid: every date of each year in the input, with its week, weekday and value."""
    year_starts = daily_df.select(trunc(date_col, "year").alias(date_col)).distinct()
    year_end = make_date(year(date_col), lit(12), lit(31))
    date_spine = year_starts.select(
        explode(sequence(date_col, year_end)).alias(date_col)
    )
    return date_spine.join(daily_df, date_col, "left").select(
        date_col,
        year(date_col).alias(year_col),
        calendar_week(date_col).alias("week_no"),
        weekday(date_col).alias("weekday_no"),
        coalesce(value, lit(0)).alias(value),
    )


def histogram(
    df: DataFrame,
    value: ColumnOrName,
    num_bins: int,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Compute `weight` and `density` in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge, and a constant value gets a range of width 1. `df` is read twice.
    """
    points = df.select(
        as_column(value).cast("double").alias("value"),
        (lit(1) if weight is None else as_column(weight)).alias("weight"),
    ).where("value IS NOT NULL")
    low, high, total_weight = points.agg(
        F.min("value"), F.max("value"), F.sum("weight")
    ).first()
    start = low or 0.0
    span = high - low if low != high else 1.0
    bin_index = least(
        floor(num_bins * (col("value") - start) / span), lit(num_bins - 1)
    ).cast("int")
    bin_weights = points.groupBy(bin_index.alias("bin_no")).agg(
        F.sum("weight").alias("weight")
    )
    edges = evenly_spaced(
        df.sparkSession, start, start + span, num_bins + 1, "bin_low", position="bin_no"
    )
    return (
        edges.where(col("bin_no") < (0 if low is None else num_bins))
        .join(bin_weights, "bin_no", "left")
        .fillna(0, ["weight"])
        .select(
            "bin_no",
            "bin_low",
            (start + (col("bin_no") + 1) * span / num_bins).alias("bin_high"),
            "weight",
            try_divide("weight", lit(total_weight) * span / num_bins).alias("density"),
        )
    )


def time_histogram(
    daily_df: DataFrame, date_col: str, weight_col: str, num_bins: int
) -> DataFrame:
    """Sum `weight_col` in equal-width time bins between the first and last date."""

    def days_to_timestamp(days_col: str) -> Column:
        seconds = f"CAST(round({days_col} * {SECONDS_PER_DAY}) AS bigint)"
        return expr(f"TIMESTAMP_NTZ '1970-01-01' + {seconds} * INTERVAL 1 SECOND")

    return histogram(daily_df, unix_date(date_col), num_bins, weight_col).select(
        "bin_no",
        days_to_timestamp("bin_low").alias("bin_start"),
        days_to_timestamp("bin_high").alias("bin_end"),
        col("weight").alias(weight_col),
    )


def scatter_grid(
    df: DataFrame,
    axes: Sequence[str],
    label_col: str,
    num_bins: int,
    count_col: str = "count",
) -> DataFrame:
    """Count points per label in a uniform grid, as a binned alternative to a scatter plot."""
    bounds = {
        f"{axis}_{suffix}": agg_func(axis)
        for axis in axes
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    }

    def get_bin_index(axis: str) -> Column:
        normalized = (
            f"coalesce(try_divide({axis} - {axis}_low, {axis}_high - {axis}_low), 0)"
        )
        return expr(
            f"CAST(least(floor({normalized} * {num_bins}), {num_bins - 1}) AS int)"
        ).alias(f"{axis}_cell")

    points = with_totals(df.select(label_col, *axes), **bounds)
    return points.groupBy(label_col, *map(get_bin_index, axes)).agg(
        count("*").alias(count_col)
    )
