"""Cluster-based recommendations: random photos from the cluster of each user's latest favorite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
)

from lumenfold.functions.draws import SEED, random_sort_key
from lumenfold.learning.blocks import cached_blocks
from lumenfold.learning.kmeans import Clustering, kmeans
from lumenfold.learning.models import FEATURES
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import sample_per_group
from lumenfold.recommend.feedback import Opinions
from lumenfold.recommend.shelves import Shelves
from lumenfold.sources.folders import materialize, materialize_counted


def cluster_photos(
    photo_features: DataFrame, k: int, n_init: int, seed: int = SEED
) -> tuple[DataFrame, Clustering]:
    """Assign each photo a k-means `cluster_no`. Photos with identical features are clustered as one weighted point."""
    points, num_points = materialize_counted(photo_features.groupBy(FEATURES).count())
    with cached_blocks(
        points, [FEATURES], FEATURES, weight="count", size=num_points
    ) as blocks:
        clustering = kmeans(blocks, k, n_init, seed=seed)
    return (
        photo_features.withColumn("cluster_no", clustering.assign(FEATURES)),
        clustering,
    )


def sample_from_clusters(
    opinions: Opinions, clustered_photos: DataFrame, n: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `n` unseen photos from the cluster of each user's latest like.

    Returns `seed_photo_id`, its `cluster_no` and the sampled `picks` for each user with a like. Each pick is a row
    of `clustered_photos`, as a struct. Each cluster is randomly ordered once, and each user starts at a random offset.
    """
    members = clustered_photos.select(
        col("cluster_no").alias("shelf"), "photo_id", struct("*").alias("photo")
    )
    cluster_index = Shelves.arrange(
        members, random_sort_key("photo_id", seed=seed), opinions.seen
    )
    seed_photos = join_lookup(opinions.latest_likes, members.drop("photo"), "photo_id")
    seed_photos = seed_photos.withColumnRenamed("photo_id", "seed_photo_id")
    start_offset = pmod(random_sort_key("user_id", seed=seed), "shelf_size")
    requests = materialize(
        cluster_index.locate(seed_photos, n).withColumn("start", start_offset)
    )

    sampled = sample_per_group(
        cluster_index.unseen(requests), ["user_id"], "photo_id", n, seed=seed
    )
    recommendations = sampled.groupBy("user_id").agg(
        sort_array(collect_list(struct("pick_no", "photo")))["photo"].alias("picks")
    )
    return requests.join(recommendations, "user_id", "left").select(
        "user_id",
        "seed_photo_id",
        col("shelf").alias("cluster_no"),
        coalesce("picks", array()).alias("picks"),
    )
