"""Global and per-group top-N queries. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from lumenfold.functions.columns import ColumnOrName
from lumenfold.functions.draws import SEED, random_sort_key
from lumenfold.operators.rows import with_totals


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. With `ties`, tied rows share a rank and are all kept.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit before and after
    the shuffle, so even a very large group shuffles only `n` rows per task.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `order_by` columns."""
    return top_per_group(
        df, key_cols, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    n: int,
    rank_col: str = "pick_no",
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `n` rows per group without replacement. Groups are sampled independently."""
    return top_per_group(
        df,
        group_cols,
        [random_sort_key(*group_cols, key_col, seed=seed), key_col],
        n,
        rank_col,
    )


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. The unpartitioned window runs over only those rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_distinct(
    df: DataFrame, column: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the `n` largest distinct non-null values, with their counts in `occurrences`."""
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return top_n(counts, [desc(column)], n, rank_col).select(
        rank_col, column, "occurrences"
    )


def top_by_count(
    df: DataFrame, column: str, n: int, rank_col: str = "rank", count_col: str = "count"
) -> DataFrame:
    """Return the `n` most frequent values. Ties go to the smaller value."""
    counts = df.groupBy(column).agg(count("*").alias(count_col))
    return top_n(counts, [desc(count_col), column], n, rank_col).select(
        rank_col, column, count_col
    )


def mark_extremes(
    df: DataFrame, column: str, is_min_col: str, is_max_col: str
) -> DataFrame:
    """Flag all rows that hold the minimum or maximum value of `column`."""
    bounds_df = with_totals(
        df, **{is_min_col: F.min(column), is_max_col: F.max(column)}
    )
    return bounds_df.withColumns(
        {name: col(name) == col(column) for name in (is_min_col, is_max_col)}
    )
