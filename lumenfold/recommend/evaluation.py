"""Offline evaluation of recommenders against users' subsequent likes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, inline, lit, struct

from lumenfold.recommend.feedback import PAIR


def evaluate(
    recommendations: Mapping[str, DataFrame],
    targets: DataFrame,
    users: DataFrame,
    n: int,
) -> DataFrame:
    """Compute hits, precision, recall and hit rate at `n` for each recommender.

    Only `users` with at least one row in `targets` are evaluated; both inputs must be deduplicated.
    A user without recommendations counts as zero hits.
    """
    targets_with_hits = targets
    for i, df in enumerate(recommendations.values()):
        targets_with_hits = targets_with_hits.join(
            df.select(*PAIR, lit(1).alias(f"hits_{i}")), PAIR, "left"
        )
    hit_cols = [f"hits_{i}" for i in range(len(recommendations))]
    user_counts = targets_with_hits.groupBy("user_id").agg(
        count("*").alias("targets"), *(count(name).alias(name) for name in hit_cols)
    )
    metrics = (
        struct(
            lit(recommender).alias("recommender"),
            count("*").alias("users"),
            coalesce(F.sum(name), lit(0)).alias("hits"),
            (avg(name) / n).alias(f"precision_at_{n}"),
            avg(col(name) / col("targets")).alias(f"recall_at_{n}"),
            avg((col(name) > 0).cast("int")).alias("hit_rate"),
        )
        for recommender, name in zip(recommendations, hit_cols, strict=True)
    )
    return (
        user_counts.join(users, "user_id", "left_semi")
        .agg(array(*metrics).alias("scores"))
        .select(inline("scores"))
    )
