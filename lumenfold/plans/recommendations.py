"""Jobs that recommend photos, predict user favorites and evaluate the recommenders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, expr, lit, when

from lumenfold.learning.encoding import CodeBook
from lumenfold.learning.models import FEATURES
from lumenfold.learning.splits import floor_percent, random_split
from lumenfold.learning.svm import SupportVectors
from lumenfold.learning.trees import TreeEstimator
from lumenfold.operators.concurrency import run_concurrently
from lumenfold.operators.joins import join_lookup
from lumenfold.plans.feedback import load_opinions
from lumenfold.plans.registry import job, run_stages
from lumenfold.recommend.clusters import cluster_photos, sample_from_clusters
from lumenfold.recommend.collaborative import blend_recommendations, collaborative_lists
from lumenfold.recommend.content import get_content_recommendations
from lumenfold.recommend.evaluation import evaluate
from lumenfold.recommend.favorites import (
    fit_per_user_trees,
    compute_relevance_scales,
    scaled,
    build_weighted_examples,
)
from lumenfold.recommend.feedback import (
    PAIR,
    Opinions,
    encode_photos,
    is_favorite,
    photo_feature_columns,
    rated_before,
    verdict_label,
)
from lumenfold.recommend.neighbors import nearest_neighbors
from lumenfold.recommend.scoring import PhotoScorer
from lumenfold.sources.folders import materialize
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table

NUM_RECOMMENDATIONS = 10
NUM_NEIGHBORS = 20
NUM_CLUSTER_PICKS = 3
CLUSTERS, CLUSTER_STARTS = 2, 10
BACKTEST_CUTOFF = "2024-07-01"
SCORED_PHOTOS_SCHEMA = (
    "photo_id bigint, codes array<int>, center array<double>, prediction string"
)


@job
def similar_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = NUM_NEIGHBORS,
) -> DataFrame:
    """Find each photo's `n` nearest neighbors by cosine similarity of likes, and publish the neighbor table.

    The similarity of two photos is the number of users who like both, divided by the square root of the
    product of their like counts.
    """
    return Store(spark, output_dir).publish(
        "neighbors", nearest_neighbors(load_opinions(spark, data_dir).likes, n)
    )


@job
def recommend_by_content(
    spark: SparkSession, data_dir: str, *, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Rank each user's unseen photos by how well they match the user's preferred attributes.

    A user's preferred main color, theme, size and orientation are the most frequent values among their liked
    photos. A photo's score is the sum of the frequencies of the preferred values it matches.
    """
    return get_content_recommendations(load_opinions(spark, data_dir), n)


def _recommend_from_neighbors(opinions: Opinions, n: int) -> DataFrame:
    return collaborative_lists(
        opinions, nearest_neighbors(opinions.likes, NUM_NEIGHBORS), n
    )


@job
def recommend_collaborative(
    spark: SparkSession, data_dir: str, *, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend unseen neighbors of each user's liked photos (item-based collaborative filtering)."""
    return _recommend_from_neighbors(load_opinions(spark, data_dir), n)


def run_all_recommenders(
    opinions: Opinions, n: int = NUM_RECOMMENDATIONS
) -> dict[str, DataFrame]:
    """Return the content-based, collaborative and hybrid recommendations, keyed by recommender name."""
    content, collaborative = run_concurrently(
        opinions.photos.sparkSession,
        lambda: materialize(get_content_recommendations(opinions, n)),
        lambda: _recommend_from_neighbors(opinions, n),
    )
    return {
        "content": content,
        "collaborative": collaborative,
        "hybrid": blend_recommendations(content, collaborative, n),
    }


@job
def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Blend each user's content-based and collaborative recommendations, and publish the result.

    Each list is normalized by its maximum score, and a photo's `score` is the mean of its two normalized scores.
    """
    return Store(spark, output_dir).publish(
        "recommendations",
        run_all_recommenders(load_opinions(spark, data_dir), n)["hybrid"],
    )


def backtest(
    feedback: DataFrame,
    current_opinions: Opinions,
    history_ends: str = BACKTEST_CUTOFF,
    n: int = NUM_RECOMMENDATIONS,
    then: Opinions | None = None,
) -> DataFrame:
    """Generate recommendations from feedback before `history_ends`, and evaluate them against later likes.

    Pass the opinions as of the cutoff in `then` to avoid recomputing them.
    """
    history = feedback.where(rated_before(history_ends))
    then = then or Opinions.of(history, current_opinions.photos)
    held_out_likes = current_opinions.likes.join(then.seen, PAIR, "left_anti")
    return evaluate(
        run_all_recommenders(then, n),
        held_out_likes,
        history.select("user_id").distinct(),
        n,
    )


@job
def evaluate_recommendations(
    spark: SparkSession, data_dir: str, *, history_ends: str = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest the three recommenders, reporting precision@10, recall@10 and hit rate@10.

    Recommendations use only feedback before `history_ends`. A hit is a recommended photo that the user had not
    seen before the cutoff and currently likes.
    """
    return backtest(
        load_table(spark, data_dir, "photo_feedback"),
        load_opinions(spark, data_dir),
        history_ends,
    )


def _load_opinions_and_features(
    spark: SparkSession, data_dir: str, feature_cols: Mapping[str, Column]
) -> tuple[Opinions, DataFrame, CodeBook]:
    """Return the opinions, each photo's label-encoded `FEATURES`, and the codebook used to encode them."""

    def encode_features() -> tuple[DataFrame, CodeBook]:
        encoded, codebook = encode_photos(
            load_table(spark, data_dir, "photos"), feature_cols
        )
        return (
            materialize(encoded.select("photo_id", col("codes").alias(FEATURES))),
            codebook,
        )

    opinions, features_and_codebook = run_concurrently(
        spark, lambda: load_opinions(spark, data_dir), encode_features
    )
    return opinions, *features_and_codebook


@job
def recommend_by_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster photos on their encoded attributes, and recommend from the cluster of each user's latest favorite."""
    opinions, encoded, codebook = _load_opinions_and_features(
        spark, data_dir, photo_feature_columns()
    )
    clustered, cluster_model = cluster_photos(encoded, CLUSTERS, CLUSTER_STARTS)
    published = Store(spark, output_dir).publish_all(
        {
            "attribute_codes": codebook.table,
            "centers": cluster_model.table(spark),
            "clustered_catalog": opinions.photos.join(clustered, "photo_id"),
        }
    )
    recommendations = sample_from_clusters(
        opinions,
        published["clustered_catalog"].select("photo_id", "cluster_no"),
        NUM_CLUSTER_PICKS,
    )
    return recommendations.join(
        broadcast(cluster_model.table(spark)), "cluster_no"
    ).select(
        "user_id",
        "seed_photo_id",
        "center",
        "cluster_size",
        col("picks.photo_id").alias("picks"),
    )


@job
def recommend_and_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample candidates from photo clusters, and predict each one's `verdict` label with an RBF-kernel SVM.

    A random 20% of the labeled examples is held out for `test_accuracy`. The classifier is shared by all users,
    so a prediction depends only on the photo.
    """
    store = Store(spark, output_dir)
    feature_cols = photo_feature_columns(colors=4, tags=3)
    opinions, encoded, codebook = _load_opinions_and_features(
        spark, data_dir, feature_cols
    )
    split = random_split(opinions.examples, "feedback_id", floor_percent(80))

    examples = build_weighted_examples(split.train, encoded)
    scales = compute_relevance_scales(examples, len(feature_cols))
    classifier = SupportVectors("rbf", gamma=1.0).fit(
        examples.with_features(scaled(scales))
    )
    clustered, cluster_model = cluster_photos(
        encoded.withColumn(FEATURES, scaled(scales)), CLUSTERS, CLUSTER_STARTS
    )
    photos = store.publish_all(
        {
            "slot_codes": codebook.table,
            "slot_scales": from_rows(
                spark, enumerate(scales), "position int, scale double"
            ),
            "centers": cluster_model.table(spark),
            "classifier": classifier.table(spark),
            "classified_photos": classifier.predict(clustered).drop(FEATURES),
        }
    )["classified_photos"]

    test_predictions = store.publish(
        "held_out_predictions",
        join_lookup(split.test, photos.drop("cluster_no"), "photo_id"),
    )
    accuracy = test_predictions.agg(avg(expr("int(verdict = predicted)"))).scalar()
    return sample_from_clusters(opinions, photos, NUM_CLUSTER_PICKS).select(
        "user_id",
        "seed_photo_id",
        col("picks.photo_id").alias("picks"),
        col("picks.predicted").alias("predictions"),
        lit(split.test_rows).cast("bigint").alias("test_rows"),
        accuracy.alias("test_accuracy"),
    )


@job
def favorite_tree_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    photo: Sequence[str] = ("red", "wildlife", "thumbnail", "portrait"),
) -> DataFrame:
    """Fit a decision tree on each user's feedback, and classify a `photo` given as (color, theme, size, orientation).

    `importances` holds each feature's share of the tree's impurity decrease, in the same order.
    """
    feature_cols = photo_feature_columns()
    opinions, encoded, codebook = _load_opinions_and_features(
        spark, data_dir, feature_cols
    )
    query_features = codebook.locate(dict(zip(feature_cols, photo, strict=True)))
    return fit_per_user_trees(opinions.examples, encoded, query_features)


@job
def favorite_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small random forest on all users' feedback, and predict each photo's probability of being a favorite."""
    store = Store(spark, output_dir)
    feature_cols = photo_feature_columns()
    opinions, encoded, codebook = _load_opinions_and_features(
        spark, data_dir, feature_cols
    )
    examples = build_weighted_examples(opinions.examples, encoded)
    forest = TreeEstimator(trees=10, max_depth=2).fit(examples)
    store.publish_all(
        {
            "attribute_codes": codebook.table,
            "forest_nodes": forest.save(store, "forest", list(feature_cols)),
            "importances": forest.importances(spark, list(feature_cols)),
        }
    )
    vote_counts = examples.rows.groupBy("photo_id").agg(
        F.sum("votes").alias("examples"),
        F.sum(when(is_favorite(), col("votes"))).alias("favorites"),
    )
    favorite_probability = coalesce(col("probabilities")[0], lit(0.0))
    return (
        forest.probabilities(encoded)
        .join(vote_counts, "photo_id", "left")
        .select(
            "photo_id",
            "examples",
            "favorites",
            favorite_probability.alias("probability"),
            verdict_label(favorite_probability >= 0.5).alias("prediction"),
        )
        .fillna(0, ["examples", "favorites"])
    )


@job
def score_new_photos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] | None = None,
    known_before: int = 2021,
) -> DataFrame:
    """Fit encoding, clustering and decision tree models on known photos, and score new ones with the saved models.

    A photo is known if it was taken before the year `known_before`. The `train` stage saves the models. The
    `score` stage only runs inference, and can run on its own in a later session on another input directory. Photos
    with a value unseen during training get no cluster center or prediction, and are listed in `unscored_photos`.
    """
    store = Store(spark, output_dir)
    photos = load_table(spark, data_dir, "photos")
    is_known = coalesce(col("taken_year") < known_before, lit(False))

    def train() -> None:
        opinions = Opinions.of(
            load_table(spark, data_dir, "photo_feedback"), photos.where(is_known)
        )
        PhotoScorer.fit(opinions, CLUSTERS, CLUSTER_STARTS).save(store, "photo_models")

    def score() -> None:
        scored = store.publish(
            "scored_photos",
            PhotoScorer.load(store, "photo_models").score(photos.where(~is_known)),
        )
        store.publish(
            "unscored_photos",
            scored.where("size(unseen_values) > 0").select("photo_id", "unseen_values"),
        )

    run_stages(store, "photo_scoring", {"train": train, "score": score}, stages)
    return store.current_or_empty("scored_photos", SCORED_PHOTOS_SCHEMA)
