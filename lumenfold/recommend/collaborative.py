"""Item-based collaborative filtering, and hybrid recommendations that blend it with content-based scores."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, rint, try_divide

from lumenfold.operators.joins import join_lookup
from lumenfold.operators.ranking import top_per_group
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.sizes import repartition_for_compute
from lumenfold.recommend.feedback import PAIR, Opinions
from lumenfold.recommend.neighbors import DECIMALS
from lumenfold.recommend.tallies import (
    ShortIds,
    CandidateAggregator,
    rank_top_candidates,
    pack_adjacent_rows,
)

BLEND_DECIMALS = 12
# Maximum size of one neighbor in a packed list: its id and its fixed-point similarity.
_BYTES_PER_NEIGHBOR = 12


def _score_unseen_photos(tally: CandidateAggregator) -> list[np.ndarray]:
    return [np.where(tally.total("is_seen"), -1, tally.total("units"))]


def collaborative_lists(opinions: Opinions, neighbors: DataFrame, n: int) -> DataFrame:
    """Return each user's top `n` unseen photos, ranked by their summed similarity as neighbors of the user's likes.

    Similarities are between 0 and 1 and are summed as fixed-point integers, so scores and ties are exact.
    Each like is joined to its photo's neighbors as one packed list. The result is materialized.
    """
    short_ids = ShortIds.of(
        opinions.seen.select("photo_id").union(neighbors.select("neighbor_id"))
    )
    num_tasks = opinions.tasks
    scaled_similarity = (
        rint(col("similarity") * 10**DECIMALS).cast("int").alias("units")
    )
    neighbor_lists = pack_adjacent_rows(
        neighbors.select(
            col("photo_id").alias("key"),
            short_ids.shorten(col("neighbor_id")).alias("photos"),
            scaled_similarity,
        )
    ).withColumnRenamed("key", "photo_id")
    user_neighbors = join_lookup(
        opinions.likes,
        neighbor_lists,
        "photo_id",
        lookup_bytes=neighbors.count() * _BYTES_PER_NEIGHBOR,
        tasks=num_tasks,
    ).selectExpr("user_id", "size", "photos", "units", "0 AS is_seen")
    seen_photos = pack_adjacent_rows(
        opinions.seen.where("user_id IS NOT NULL").select(
            col("user_id").alias("key"),
            short_ids.shorten(col("photo_id")).alias("photos"),
        )
    ).selectExpr("key", "size", "photos", "NULL AS units", "1 AS is_seen")
    candidates = opinions.with_parts(
        user_neighbors.union(seen_photos)
    ).withColumnRenamed("user_id", "key")
    return rank_top_candidates(
        candidates, short_ids, _score_unseen_photos, ["units"], n, num_tasks
    ).selectExpr(
        "key AS user_id",
        "rank AS rec_rank",
        "photo_id",
        f"units / {10**DECIMALS} AS score",
    )


def blend_recommendations(
    content: DataFrame, collaborative: DataFrame, n: int, content_weight: float = 0.5
) -> DataFrame:
    """Blend two short recommendation lists per user, normalizing each score by the maximum of its own list."""
    components = {"content_part": content, "collaborative_part": collaborative}
    score_dfs = (
        df.select(*PAIR, col("score").cast("double").alias(name))
        for name, df in components.items()
    )
    merged = (
        repartition_for_compute(union_by_name(*score_dfs), "user_id")
        .groupBy(*PAIR)
        .agg(*(F.max(name).alias(name) for name in components))
    )
    user_window = Window.partitionBy("user_id")
    normalized = merged.withColumns(
        {
            name: coalesce(try_divide(name, F.max(name).over(user_window)), lit(0.0))
            for name in components
        }
    )
    blended = normalized.withColumn(
        "score",
        content_weight * col("content_part")
        + (1 - content_weight) * col("collaborative_part"),
    )
    rounded_score = floor(col("score") * 10.0**BLEND_DECIMALS + 0.5)
    top_photos = top_per_group(
        blended, ["user_id"], [rounded_score.desc(), "photo_id"], n, "rec_rank"
    )
    return top_photos.select("user_id", "rec_rank", "photo_id", *components, "score")
