"""User preference profiles built from the facets of liked photos."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, pmod, when, xxhash64

from lumenfold.images.catalog import facet_values
from lumenfold.operators.aggregates import group_count
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sizes import task_count
from lumenfold.recommend.feedback import Opinions

# Synthetic facet on every photo, so each user's total likes are counted in the same aggregation as the real facets.
_ALL_PHOTOS = "*"
# Target bytes of photo facet data per join task.
PHOTO_BYTES_PER_TASK = 64 * 2**20
# Memory overhead per photo row and per facet-value pair, excluding string contents.
_PHOTO_BYTES, _VALUE_BYTES = 96, 32


def _estimate_memory_bytes(photos: DataFrame) -> int:
    """Estimate the in-memory size of photo facets. Spark's own estimate uses the much smaller compressed file size."""
    string_bytes_sql = "octet_length(concat_ws('', facet, facet_value))"
    return photos.selectExpr(
        f"nvl(sum({_PHOTO_BYTES} + {_VALUE_BYTES} * size(facet) + {string_bytes_sql}), 0)"
    ).first()[0]


def count_liked_facets(
    feedback: Opinions, facets: Column, count_col: str = "likes"
) -> DataFrame:
    """Count each user's liked photos per `facet, facet_value` in a `facet_values` list.

    Likes are repartitioned by user before the facets are exploded, so each task aggregates a bounded number of likes
    and later per-user steps need no shuffle. Very active users are salted across partitions. The catalog is broadcast
    only if it is small in memory; otherwise each task holds a bounded partition of it.
    """
    photos = feedback.photos.withColumn("facets", facets).select(
        "photo_id", "facets.facet", "facets.facet_value"
    )
    size_bytes = _estimate_memory_bytes(photos)
    tasks = max(feedback.tasks, task_count(photos, size_bytes, PHOTO_BYTES_PER_TASK))
    enriched_likes = feedback.with_parts(
        join_lookup(
            feedback.likes, photos, "photo_id", lookup_bytes=size_bytes, tasks=tasks
        )
    )
    salt_cols = (
        [pmod(xxhash64("photo_id"), col("parts"))]
        if "parts" in enriched_likes.columns
        else []
    )
    exploded = enriched_likes.repartition(feedback.tasks, "user_id", *salt_cols).select(
        "user_id", inline(arrays_zip("facet", "facet_value"))
    )
    return group_count(exploded, ["user_id", "facet", "facet_value"], name=count_col)


def get_top_facet_values(feedback: Opinions, facets: Column, n: int) -> DataFrame:
    """Return each user's `n` most liked values per facet, breaking ties by the smaller value."""
    counts = count_liked_facets(feedback, facets)
    return top_per_group(
        counts, ["user_id", "facet"], [desc("likes"), "facet_value"], n, "value_rank"
    )


def build_preference_profiles(feedback: Opinions, n: int = 3) -> DataFrame:
    """Return each user's top colors, tags, sizes and orientations, weighted by their share of the user's likes."""
    scalar_facets = {
        "size": "size_class",
        "orientation": "orientation",
        _ALL_PHOTOS: "''",
    }
    facets = facet_values(scalar_facets, {"color": "colors", "tag": "auto_tags"})
    is_total = col("facet") == _ALL_PHOTOS
    total_likes = F.max(when(is_total, col("likes"))).over(
        Window.partitionBy("user_id")
    )
    return (
        get_top_facet_values(feedback, facets, n)
        .select(
            "user_id",
            "facet",
            "value_rank",
            "facet_value",
            "likes",
            (col("likes") / total_likes).alias("weight"),
        )
        .where(~is_total)
    )
