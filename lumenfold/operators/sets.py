"""Set operations on DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, when

_OLD, _ADDED, _REMOVED = 1, 2, 4


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def update_set(
    existing_df: DataFrame, added_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Return the distinct union of `existing_df` and `added_df` minus `removed_df`, using a single shuffle.

    The `origin` column marks each row as `old`, `added` or `both`.
    """
    tagged_existing, tagged_added, tagged_removed = (
        df.withColumn("_sets", lit(bit))
        for df, bit in ((existing_df, _OLD), (added_df, _ADDED), (removed_df, _REMOVED))
    )
    source_mask = col("_sets")
    merged_df = (
        union_by_name(tagged_existing, tagged_added, tagged_removed)
        .groupBy(*existing_df.columns)
        .agg(bit_or(source_mask).alias("_sets"))
    )
    origin = (
        when(source_mask == _OLD, "old")
        .when(source_mask == _ADDED, "added")
        .otherwise("both")
    )
    return merged_df.where(source_mask < _REMOVED).select(
        *existing_df.columns, origin.alias("origin")
    )
