"""User segmentation by clustering preference vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr

from lumenfold.images.palettes import NAMED_COLORS
from lumenfold.learning.blocks import cached_blocks
from lumenfold.learning.kmeans import cluster_means, kmeans
from lumenfold.operators.joins import join_lookup
from lumenfold.recommend.feedback import Opinions
from lumenfold.sources.folders import materialize, materialize_counted
from lumenfold.sources.local import from_rows

# Preference vector dimensions, in order: each photo attribute and the categories counted for it.
PREFERENCE_CATEGORIES = {
    "get(colors, 0)": tuple(NAMED_COLORS),
    "size_class": ("thumbnail", "medium", "large"),
    "orientation": ("landscape", "portrait", "square"),
}


def build_preference_vectors(feedback: Opinions) -> DataFrame:
    """Return each user's `liked_photos` count and `taste` vector: the share of likes per `PREFERENCE_CATEGORIES` value."""
    indicators = [
        expr(attribute) == value
        for attribute, values in PREFERENCE_CATEGORIES.items()
        for value in values
    ]
    photo_indicators = feedback.photos.select(
        "photo_id", array(*indicators).alias("matches")
    )
    shares = (count_if(col("matches")[i]) / count("*") for i in range(len(indicators)))
    return (
        join_lookup(feedback.likes, photo_indicators, "photo_id")
        .groupBy("user_id")
        .agg(count("*").alias("liked_photos"), array(*shares).alias("taste"))
    )


def cluster_users_by_preference(
    preferences: DataFrame, k: int, n_init: int
) -> DataFrame:
    """Cluster users with k-means, adding `cluster_no` (1-based, largest first), `cluster_size` and mean `center`."""
    preferences = materialize(preferences)
    points, num_points = materialize_counted(preferences.groupBy("taste").count())
    with cached_blocks(
        points, ["taste"], "taste", weight="count", size=num_points
    ) as blocks:
        clustering = kmeans(blocks, k, n_init, tolerance=1e-3)
        centroids = cluster_means(blocks, clustering)
    clusters_by_size = sorted(clustering.rows(), key=lambda cluster: -cluster[2])
    segments = from_rows(
        preferences.sparkSession,
        [
            (cluster_id, rank, num_users, centroids[cluster_id])
            for rank, (cluster_id, _, num_users, _) in enumerate(clusters_by_size, 1)
        ],
        "nearest int, cluster_no int, cluster_size bigint, center array<double>",
    )
    assignments = preferences.withColumn("nearest", clustering.assign("taste"))
    return assignments.join(broadcast(segments), "nearest").drop("nearest")
