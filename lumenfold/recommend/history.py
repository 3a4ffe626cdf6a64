"""Feedback history: point-in-time state before each rating, and summaries of users' rating sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from lumenfold.operators.ranking import latest_per_key
from lumenfold.operators.sessions import END, START
from lumenfold.operators.temporal import as_of_join, range_join, totals_as_of
from lumenfold.recommend.feedback import FAVORITE, PAIR, is_favorite
from lumenfold.sources.folders import materialize

RATING_COLUMNS = ["feedback_id", *PAIR, "rated_at", "verdict"]


def _favorite_indicator(verdict_col: str) -> Column:
    return col(verdict_col).eqNullSafe(FAVORITE).cast("int")


def with_prior_state(ratings: DataFrame) -> DataFrame:
    """Add the state strictly before each rating. `ratings` must be deduplicated and materialized.

    The new columns are the user's `prior_verdict` on the photo, its `prior_rated_at`, and the photo's `fans_before`.
    """
    prior_ratings = ratings.selectExpr(
        *PAIR,
        "rated_at",
        "feedback_id",
        "verdict AS prior_verdict",
        "rated_at AS prior_rated_at"
    )
    ratings_with_prior = materialize(
        as_of_join(
            ratings, prior_ratings, PAIR, "rated_at", strict=True, ties=["feedback_id"]
        )
    )
    fan_deltas = (
        latest_per_key(ratings_with_prior, [*PAIR, "rated_at"], ["feedback_id"])
        .select(
            "photo_id",
            "rated_at",
            (
                _favorite_indicator("verdict") - _favorite_indicator("prior_verdict")
            ).alias("fans_before"),
        )
        .where("fans_before != 0")
    )
    return totals_as_of(
        ratings_with_prior,
        materialize(fan_deltas),
        ["photo_id"],
        "rated_at",
        strict=True,
    )


def summarize_sessions(
    ratings: DataFrame, session_bounds: DataFrame, gap: timedelta
) -> DataFrame:
    """Count the `ratings`, `favorites` and distinct `photos_rated` in each user session in `session_bounds`."""
    session_ratings = range_join(
        ratings, materialize(session_bounds), ["user_id"], "rated_at", START, END, gap
    )
    return session_ratings.groupBy("user_id", START, END).agg(
        count("*").alias("ratings"),
        count_if(is_favorite()).alias("favorites"),
        count_distinct("photo_id").alias("photos_rated"),
    )
