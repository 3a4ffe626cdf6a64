"""Latest user feedback on photos, and photo feature encoding for the models."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, broadcast, ceil, col, count, lit, when

from lumenfold.learning.encoding import CodeBook, slots
from lumenfold.operators.joins import join_lookup, filter_new_rows
from lumenfold.operators.ranking import latest_per_key
from lumenfold.operators.sizes import fits_broadcast, task_count
from lumenfold.sources.folders import materialize

FAVORITE, NOT_FAVORITE = "Favorite", "NotFavorite"
PAIR = ["user_id", "photo_id"]
RECENCY = ["rated_at", "feedback_id"]
# Target verdicts per task when sorting or expanding, and the skew threshold above which a user is split across tasks.
TASK_VERDICTS, PART_VERDICTS = 500_000, 50_000


def is_favorite() -> Column:
    return col("verdict") == FAVORITE


def rated_before(cutoff: str) -> Column:
    return col("rated_at") < lit(cutoff).cast("timestamp_ntz")


def verdict_label(favorite_condition: Column) -> Column:
    return when(favorite_condition, FAVORITE).otherwise(NOT_FAVORITE)


def latest_verdicts(feedback: DataFrame) -> DataFrame:
    """Return the latest row for each user and photo, even if its verdict is null."""
    return latest_per_key(feedback.select(*PAIR, *RECENCY, "verdict"), PAIR, RECENCY)


def _get_activity_stats(rows: DataFrame) -> Row:
    """Return the total row count (`total`) and the maximum row count per user (`most`)."""
    user_counts = rows.groupBy("user_id").count()
    return user_counts.selectExpr(
        "nvl(sum(count), 0) AS total", "nvl(max(count), 0) AS most"
    ).first()


def _get_latest_verdicts_by_user(feedback: DataFrame) -> DataFrame:
    """Compute `latest_verdicts` with a single sort over bounded partitions, keeping each user's rows contiguous.

    Rows of skewed users are instead deduplicated map-side and distributed across partitions by photo.
    """
    activity_stats = _get_activity_stats(feedback)
    num_partitions = task_count(feedback, activity_stats.total, TASK_VERDICTS)

    def repartition_by_user(rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(num_partitions, "user_id")
            if num_partitions > 1
            else rows.repartition("user_id")
        )

    if activity_stats.most <= PART_VERDICTS:
        return latest_verdicts(repartition_by_user(feedback))
    skewed_users = broadcast(
        materialize(
            feedback.groupBy("user_id").count().where(col("count") > PART_VERDICTS)
        )
    )
    non_skewed_rows, skewed_rows = (
        feedback.join(skewed_users, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    return latest_verdicts(repartition_by_user(non_skewed_rows)).union(
        latest_verdicts(skewed_rows)
    )


def get_catalog_verdicts(feedback: DataFrame, photos: DataFrame) -> DataFrame:
    """Return `latest_verdicts`, excluding feedback on photos missing from the catalog.

    If the catalog is too large to broadcast, find the missing photo IDs first. There are usually few,
    so anti-joining on them avoids a second shuffle of the verdicts.
    """
    verdicts = _get_latest_verdicts_by_user(feedback.where("photo_id IS NOT NULL"))
    catalog_ids = photos.select("photo_id")
    if fits_broadcast(catalog_ids):
        return join_lookup(verdicts, catalog_ids, "photo_id", "left_semi")
    missing_ids = materialize(
        filter_new_rows(feedback.select("photo_id").distinct(), catalog_ids, "photo_id")
    )
    return join_lookup(
        verdicts, missing_ids, "photo_id", "left_anti", keys_from=feedback
    )


@dataclass(frozen=True)
class Opinions:
    """The photo catalog and its verdicts from `get_catalog_verdicts`, materialized so repeated reads are cheap."""

    photos: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, feedback: DataFrame, photos: DataFrame) -> "Opinions":
        return cls(photos, materialize(get_catalog_verdicts(feedback, photos)))

    @property
    def seen(self) -> DataFrame:
        return self.verdicts.select(*PAIR)

    @property
    def likes(self) -> DataFrame:
        return self.verdicts.where(is_favorite()).select(*PAIR)

    @cached_property
    def _activity(self) -> Row:
        return _get_activity_stats(self.verdicts)

    @property
    def tasks(self) -> int:
        """The number of partitions for a stage that expands each verdict into many values."""
        return task_count(self.verdicts, self._activity.total, TASK_VERDICTS)

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """If any user exceeds the skew threshold, add a `parts` column with the number of splits for each user."""
        if self._activity.most <= PART_VERDICTS:
            return rows
        split_counts = self.verdicts.groupBy("user_id").agg(
            ceil(count("*") / PART_VERDICTS).alias("parts")
        )
        return rows.join(
            broadcast(split_counts.where("parts > 1")), "user_id", "left"
        ).fillna(1, ["parts"])

    @property
    def examples(self) -> DataFrame:
        """The verdicts with a valid label for training a classifier."""
        return self.verdicts.where(col("verdict").isin(FAVORITE, NOT_FAVORITE))

    @property
    def latest_likes(self) -> DataFrame:
        return latest_per_key(
            self.verdicts.where(is_favorite()), ["user_id"], RECENCY
        ).select(*PAIR)


def photo_feature_columns(colors: int = 1, tags: int = 1) -> dict[str, Column]:
    """Return a fixed set of categorical feature columns: a photo's first colors, first tags, size and orientation."""
    return {
        **slots("colors", colors),
        **slots("auto_tags", tags),
        **slots("size_class"),
        **slots("orientation"),
    }


def encode_photos(
    photos: DataFrame, feature_columns: Mapping[str, Column]
) -> tuple[DataFrame, CodeBook]:
    """Return the encoded photos (`photo_id, slots, codes`) and the fitted `CodeBook`, with one table per feature."""
    features = photos.select(
        "photo_id", *(column.alias(name) for name, column in feature_columns.items())
    )
    codebook = CodeBook.fit(features, list(feature_columns))
    encoded = codebook.encode_list(features, list(feature_columns))
    return (
        encoded.select("photo_id", array(*feature_columns).alias("slots"), "codes"),
        codebook,
    )
