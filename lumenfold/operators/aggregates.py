"""Count and mean aggregations. All use map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, log, try_divide, when
from pyspark.sql.types import IntegralType

from lumenfold.functions.numbers import share
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.rows import with_totals
from lumenfold.sources.folders import materialize


def group_count(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "*",
    name: str = "count",
    *,
    dropna: bool = True
) -> DataFrame:
    """Count the rows, or the non-null values of `column`, in each group. Rows with null keys are dropped by default."""
    filtered_df = df.dropna(subset=list(keys)) if dropna else df
    return filtered_df.groupBy(*keys).agg(F.count(column).alias(name))


def value_counts(
    df: DataFrame,
    column: str,
    domain: DataFrame | None = None,
    count_col: str = "count",
    share_col: str = "share",
) -> DataFrame:
    """Return each value's count and share. If `domain` is given, return exactly its values, including zero counts."""
    counts = group_count(df, [column], name=count_col)
    if domain is not None:
        counts = domain.join(counts, column, "left").fillna(0, [count_col])
    return with_totals(counts, **{share_col: F.sum(count_col)}).withColumn(
        share_col, share(count_col, share_col)
    )


def means(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's non-null count (`figures`), `total`, and arithmetic, geometric and harmonic means.

    Integers are summed exactly. The last two means are null if any value is negative, otherwise 0 if any value is 0.
    """
    value = col(column)
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    total = F.sum(value.cast("decimal(38,0)" if is_integer else "double"))
    count = F.count("*")
    min_value = F.min(value)
    positive = when(value > 0, value.cast("double"))

    def guard_non_positive(mean):
        return when(min_value > 0, mean).when(min_value == 0, 0.0)

    return (
        df.where(value.isNotNull())
        .groupBy(*by)
        .agg(
            count.alias("figures"),
            total.alias("total"),
            try_divide(total.cast("double"), count).alias("arithmetic_mean"),
            guard_non_positive(exp(avg(log(positive)))).alias("geometric_mean"),
            guard_non_positive(count / F.sum(1 / positive)).alias("harmonic_mean"),
        )
        # Enforce harmonic <= geometric <= arithmetic, which rounding can violate when all values are equal.
        .withColumn(
            "geometric_mean",
            expr("nvl2(geometric_mean, least(geometric_mean, arithmetic_mean), NULL)"),
        )
        .withColumn("harmonic_mean", expr("least(harmonic_mean, geometric_mean)"))
    )


def most_frequent_per_group(
    df: DataFrame, group_col: str, item_col: str, count_col: str, total_col: str
) -> DataFrame:
    """Return each group's most frequent items, including ties, with the item count and the group total."""
    counts = materialize(
        df.groupBy(group_col, item_col).agg(F.count("*").alias(count_col))
    )
    group_stats = counts.groupBy(group_col).agg(
        F.max(count_col).alias(count_col), F.sum(count_col).alias(total_col)
    )
    return join_lookup(counts, group_stats, [group_col, count_col]).select(
        group_col, item_col, count_col, total_col
    )
