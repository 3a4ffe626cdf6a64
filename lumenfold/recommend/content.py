"""Content-based recommendations: unseen photos that match a user's favorite attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, when

from lumenfold.images.catalog import facet_values
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.ranking import top_per_group
from lumenfold.recommend.feedback import PAIR, Opinions
from lumenfold.recommend.profiles import get_top_facet_values
from lumenfold.recommend.shelves import Shelves
from lumenfold.sources.folders import materialize

ATTRIBUTES = {
    "color": "get(colors, 0)",
    "theme": "get(auto_tags, 0)",
    "size": "size_class",
    "orientation": "orientation",
}


def _explode_attribute_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty subset of its attribute values, setting the others to null.

    `shelf` encodes the subset as a string key. Values are length-prefixed, so different subsets never collide.
    """
    non_null_mask = " + ".join(
        f"nvl2({name}, {1 << bit}, 0)" for bit, name in enumerate(ATTRIBUTES)
    )
    masked_cols = {
        name: F.expr(f"IF(getbit(bits, {bit}) = 1, {name}, NULL)")
        for bit, name in enumerate(ATTRIBUTES)
    }
    subset_key = " || ".join(
        f"nvl(octet_length({name}) || ':' || {name}, '-')" for name in ATTRIBUTES
    )
    return (
        df.withColumn("bits", explode(sequence(lit(1), lit(2 ** len(ATTRIBUTES) - 1))))
        .where(f"bits & ({non_null_mask}) = bits")
        .withColumns(masked_cols)
        .withColumn("shelf", F.expr(subset_key))
    )


def _get_user_preferences(opinions: Opinions) -> DataFrame:
    """Return one row per user, with the most liked value of each attribute and its weight."""

    def pivot_facet(name: str, column: str) -> Column:
        return F.max(when(col("facet") == name, col(column)))

    return (
        get_top_facet_values(opinions, facet_values(ATTRIBUTES, {}), 1)
        .groupBy("user_id")
        .agg(
            *(pivot_facet(name, "facet_value").alias(name) for name in ATTRIBUTES),
            *(
                pivot_facet(name, "likes").alias(f"{name}_weight")
                for name in ATTRIBUTES
            ),
        )
    )


def get_content_recommendations(opinions: Opinions, n: int) -> DataFrame:
    """Return each user's top `n` unseen photos as `user_id, rec_rank, photo_id, score`; ties go to the smaller id.

    A photo's score is the total weight of the user preferences it matches. An inverted index maps each attribute
    subset (`shelf`) to a posting list of matching photos, sorted by id. In the list for a photo's exact set of matches,
    every earlier photo outranks it, so reading the first `n` unseen photos from each of a user's fifteen lists
    gives the exact result.
    """
    photo_attributes = opinions.photos.selectExpr(
        "photo_id", *(f"{expr} AS {name}" for name, expr in ATTRIBUTES.items())
    )
    inverted_index, preferences = run_concurrently(
        photo_attributes.sparkSession,
        lambda: Shelves.arrange(
            _explode_attribute_subsets(photo_attributes).select("shelf", "photo_id"),
            "photo_id",
            opinions.seen,
        ),
        lambda: materialize(_get_user_preferences(opinions)),
    )
    score_expr = " + ".join(f"nvl2({name}, {name}_weight, 0)" for name in ATTRIBUTES)
    requests = inverted_index.locate(
        _explode_attribute_subsets(preferences).selectExpr(
            "user_id", "shelf", f"{score_expr} AS score"
        ),
        n,
    )

    # If a posting list is guaranteed to hold `n` unseen photos, all lower-scoring lists can be pruned.
    score_threshold = F.max(F.expr("IF(shelf_size >= depth, score, 0)")).over(
        Window.partitionBy("user_id")
    )
    requests = materialize(
        requests.withColumn("sure_score", score_threshold).where("score >= sure_score")
    )

    candidates = (
        inverted_index.first_unseen(requests, n, "score")
        .groupBy(*PAIR)
        .agg(F.max("score").alias("score"))
    )
    top_photos = top_per_group(
        candidates, ["user_id"], [desc("score"), "photo_id"], n, "rec_rank"
    )
    return top_photos.select("user_id", "rec_rank", "photo_id", "score")
