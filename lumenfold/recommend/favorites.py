"""Classifiers that predict Favorite or NotFavorite from a photo's encoded attributes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, posexplode

from lumenfold.functions.columns import nested_literal
from lumenfold.functions.vectors import multiply
from lumenfold.learning.group_trees import fit_tree_per_group
from lumenfold.learning.models import FEATURES, ClassLabels, Examples
from lumenfold.operators.joins import join_lookup
from lumenfold.recommend.feedback import (
    FAVORITE,
    NOT_FAVORITE,
    PAIR,
    is_favorite,
    verdict_label,
)
from lumenfold.sources.folders import materialize_counted

VERDICT_CLASSES = ClassLabels((FAVORITE, NOT_FAVORITE), "string")


def build_weighted_examples(verdicts: DataFrame, photo_features: DataFrame) -> Examples:
    """Aggregate verdicts into one training example per photo and verdict, weighted by its `votes` count.

    Features depend only on the photo, so each photo yields at most two rows. Losses and impurities match those of
    the unaggregated verdicts. However, a random forest's bootstrap samples whole rows, each with its full weight.
    """
    vote_counts = verdicts.groupBy("photo_id", "verdict").agg(count("*").alias("votes"))
    examples_df, num_rows = materialize_counted(
        vote_counts.join(photo_features.select("photo_id", FEATURES), "photo_id")
    )
    return Examples(
        examples_df,
        ["photo_id", "verdict"],
        "verdict",
        VERDICT_CLASSES,
        num_rows,
        "votes",
    )


def compute_relevance_scales(examples: Examples, num_features: int) -> list[float]:
    """Compute a scale factor per encoded feature from its relevance to the verdict, for a total variance of 1.

    A kernel weights all dimensions equally, so irrelevant features would mask informative ones. Relevance is the
    verdict's between-group variance divided by the feature's cardinality, which penalizes high-cardinality features.
    """
    feature_values = examples.rows.select(
        "votes",
        is_favorite().alias("liked"),
        posexplode(FEATURES).alias("position", "code"),
    )
    value_counts = feature_values.groupBy("position", "code").agg(
        expr("double(sum(votes)) AS n"), expr("double(sum(IF(liked, votes, 0))) AS yes")
    )
    feature_stats = value_counts.groupBy("position").agg(
        expr("(sum(yes * yes / n) - pow(sum(yes), 2) / sum(n)) / count(*)"),
        expr(
            "IF(count(*) > 1, sum(n * code * code) / sum(n) - pow(sum(n * code) / sum(n), 2), 1)"
        ),
    )
    if not examples.size:
        return [1.0] * num_features
    _, relevance, variance = np.array(sorted(feature_stats.collect())).T
    relevance = np.sqrt(relevance.clip(1e-12))
    # Casting to float32 drops rounding noise from Spark's summation order, so reruns get the same features.
    return np.sqrt(relevance / relevance.sum() / variance).astype(np.float32).tolist()


def scaled(scales: list[float]) -> Column:
    return multiply(FEATURES, nested_literal(scales, "array<double>"))


def fit_per_user_trees(
    verdicts: DataFrame, photo_features: DataFrame, query_features: Sequence[float]
) -> DataFrame:
    """Fit a decision tree on each user's verdicts, and return its `prediction` for a photo with `query_features`."""
    examples = join_lookup(
        verdicts.select(*PAIR, "verdict"),
        photo_features.select("photo_id", FEATURES),
        "photo_id",
    )
    trees = fit_tree_per_group(
        examples, "user_id", FEATURES, is_favorite(), query_features
    )
    prediction = verdict_label(col("probe_positive")).alias("prediction")
    return trees.select(
        "user_id", "examples", "train_correct", prediction, "importances"
    )
