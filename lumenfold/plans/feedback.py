"""Batch and streaming jobs on photo feedback: user profiles, favorite sets, train/test splits and rating history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from lumenfold.functions.maps import (
    sort_entries_by_count,
    sort_entries_by_key,
    with_entry,
    without_key,
)
from lumenfold.images.catalog import chart_facets
from lumenfold.learning.splits import floor_percent
from lumenfold.operators.describe import approx_distinct
from lumenfold.operators.joins import filter_new_rows
from lumenfold.operators.ordering import NumberedTable, number_rows
from lumenfold.operators.sessions import session_bounds
from lumenfold.operators.sets import update_set
from lumenfold.plans.registry import job
from lumenfold.recommend.feedback import (
    NOT_FAVORITE,
    PAIR,
    RECENCY,
    Opinions,
    is_favorite,
    rated_before,
)
from lumenfold.recommend.history import (
    RATING_COLUMNS,
    summarize_sessions,
    with_prior_state,
)
from lumenfold.recommend.profiles import count_liked_facets, build_preference_profiles
from lumenfold.recommend.segments import (
    cluster_users_by_preference,
    build_preference_vectors,
)
from lumenfold.sources.folders import materialize
from lumenfold.sources.store import Store
from lumenfold.sources.tables import SCHEMAS, load_table, table_path
from lumenfold.streaming.log import DeduplicatedLog
from lumenfold.streaming.preferences import (
    color_table,
    track_color_likes,
    track_verdicts,
    verdict_table,
)
from lumenfold.streaming.runner import (
    await_queries,
    read_folder_stream,
    read_table_stream,
    split_by_key_range,
    stream_input,
)
from lumenfold.streaming.sessions import session_table, track_sessions

SESSION_GAP_MINUTES = 30


def load_opinions(spark: SparkSession, data_dir: str) -> Opinions:
    return Opinions.of(
        load_table(spark, data_dir, "photo_feedback"),
        load_table(spark, data_dir, "photos"),
    )


def number_feedback_by_time(feedback: DataFrame) -> NumberedTable:
    """Deduplicate feedback and number it by event time. The result supports `head`, `tail` and `slice`."""
    return number_rows(feedback.select("feedback_id", "rated_at").distinct(), RECENCY)


@job
def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each user's profile: the top three colors, tags, sizes and orientations, with weights.

    As in other jobs, a user likes a photo if their latest verdict on it is Favorite. A value's `weight` is
    the share of the user's liked photos that have it.
    """
    return Store(spark, output_dir).publish(
        "profiles", build_preference_profiles(load_opinions(spark, data_dir))
    )


@job
def cluster_users_by_taste(
    spark: SparkSession, data_dir: str, *, k: int = 10, starts: int = 10
) -> DataFrame:
    """Segment users by the colors, sizes and orientations of their favorite photos.

    The `taste` vector holds the share of a user's liked photos for each main color name, size class and
    orientation. Segments are k-means clusters of these vectors, with all users weighted equally.
    """
    return cluster_users_by_preference(
        build_preference_vectors(load_opinions(spark, data_dir)), k, starts
    )


@job
def user_favorite_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's favorite photos by year, size, orientation, camera and color."""
    return count_liked_facets(
        load_opinions(spark, data_dir), chart_facets(), "photo_count"
    )


@job
def selected_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photos that any user has ever marked as a favorite."""
    favorite_ids = (
        load_table(spark, data_dir, "photo_feedback")
        .where(is_favorite())
        .select("photo_id")
        .distinct()
    )
    photos = load_table(spark, data_dir, "photos").select(
        "photo_id", "file_name", "size_class", "orientation"
    )
    return photos.join(favorite_ids, "photo_id")


@job
def number_and_slice_feedback(
    spark: SparkSession, data_dir: str, *, train_percent: int = 80
) -> DataFrame:
    """Number feedback by event time and split it chronologically into training and test sets.

    Duplicates are dropped, and late-arriving rows are ordered by event time. Use `number_feedback_by_time`
    for other slices.
    """
    numbered = number_feedback_by_time(load_table(spark, data_dir, "photo_feedback"))
    train_size = floor_percent(train_percent)(numbered.size)
    train = numbered.head(train_size)
    test = numbered.slice(train_size)
    return train.withColumn("split_name", lit("train")).union(
        test.withColumn("split_name", lit("test"))
    )


@job
def update_favorite_sets(
    spark: SparkSession, data_dir: str, *, since: str = "2024-01-01"
) -> DataFrame:
    """Update each user's set of favorites with the additions and removals of a later period.

    From `since` on, any Favorite adds a photo and any NotFavorite removes it. Removals take precedence
    regardless of event order.
    """
    feedback = load_table(spark, data_dir, "photo_feedback")
    before_cutoff = rated_before(since)
    is_existing = before_cutoff & is_favorite()
    is_added = ~before_cutoff & is_favorite()
    is_removed = ~before_cutoff & (col("verdict") == NOT_FAVORITE)
    return update_set(
        *(
            feedback.where(condition).select(*PAIR)
            for condition in (is_existing, is_added, is_removed)
        )
    )


@job
def user_tag_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map of tag counts per user, update it, and list its entries sorted by key and by count.

    Tags are not normalized. The job looks up `harbor`, deletes the empty tag and sets `skyline` to 0.
    """

    def format_entries(entries: Column) -> Column:
        return transform(
            entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
        )

    tags = load_table(spark, data_dir, "photo_feedback").select(
        "user_id", "feedback_id", posexplode_outer("user_tags").alias("position", "tag")
    )
    # Null-tag rows only keep their user in the result, so deduplicate them per user before the shuffle.
    tags = tags.withColumn(
        "feedback_id", when(isnotnull("tag"), col("feedback_id"))
    ).distinct()
    entry = when(isnotnull("tag"), struct("tag", "count"))
    tag_counts = (
        tags.groupBy("user_id", "tag")
        .count()
        .groupBy("user_id")
        .agg(map_from_entries(collect_list(entry)).alias("counts"))
    )
    return tag_counts.withColumn(
        "edited", with_entry(without_key("counts", ""), "skyline", 0)
    ).select(
        "user_id",
        col("counts")["harbor"].alias("harbor_count"),
        size("edited").alias("entries"),
        format_entries(sort_entries_by_key("edited")).alias("by_key"),
        format_entries(sort_entries_by_count("edited")).alias("by_count"),
    )


@job
def approx_feedback_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's distinct users, photos and tags in one scan, shuffling only sketches."""
    exploded = load_table(spark, data_dir, "photo_feedback").select(
        expr("trunc(date(rated_at), 'month') AS month_start"),
        *PAIR,
        posexplode_outer("user_tags").alias("position", "tag"),
    )
    return exploded.groupBy("month_start").agg(
        expr("count_if(position IS NULL OR position = 0) AS row_count"),
        approx_distinct("user_id").alias("distinct_users"),
        approx_distinct("photo_id").alias("distinct_photos"),
        approx_distinct("tag").alias("distinct_tags"),
    )


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_table(spark, data_dir, "photo_feedback").select(*RATING_COLUMNS).distinct()
    )


@job
def feedback_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time features to each rating: the user's prior verdict and the photo's prior fan count.

    To avoid data leakage in training, the features exclude ratings with the same or a later timestamp.
    A fan is a user whose latest prior verdict on the photo is Favorite, so any other verdict retracts a like.
    """
    return with_prior_state(_load_ratings(spark, data_dir))


@job
def rating_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's ratings, and count the ratings, favorites and distinct photos per session.

    A session ends when the gap between consecutive ratings exceeds `gap_minutes`.
    """
    ratings = _load_ratings(spark, data_dir)
    gap = timedelta(minutes=gap_minutes)
    return summarize_sessions(
        ratings, session_bounds(ratings, ["user_id"], "rated_at", gap), gap
    )


def _read_feedback_stream(store: Store, data_dir: str) -> DataFrame:
    return stream_input(store, data_dir, "photo_feedback", "feedback_id")


@job
def stream_latest_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest verdict per user and photo from a stream with late and duplicate rows."""
    store = Store(spark, output_dir)
    await_queries(track_verdicts(store, _read_feedback_stream(store, data_dir)))
    return verdict_table(store).read()


@job
def stream_color_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain like counts per user and main color from a stream, subtracting retracted likes."""
    store = Store(spark, output_dir)
    await_queries(
        track_color_likes(
            store,
            _read_feedback_stream(store, data_dir),
            load_table(spark, data_dir, "photos"),
        )
    )
    max_likes = F.max("likes").over(Window.partitionBy("user_id"))
    return (
        color_table(store).read().withColumn("is_favorite", col("likes") == max_likes)
    )


@job
def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Incrementally update the result of `rating_sessions` from a stream. A late rating may merge two sessions."""
    store = Store(spark, output_dir)
    await_queries(
        track_sessions(
            store,
            _read_feedback_stream(store, data_dir),
            timedelta(minutes=gap_minutes),
        )
    )
    return session_table(store).read()


def feedback_log(store: Store, days: float = 7) -> DeduplicatedLog:
    return DeduplicatedLog(
        store,
        "feedback_log",
        SCHEMAS["photo_feedback"],
        "feedback_id",
        "rated_at",
        timedelta(days),
    )


@job
def log_feedback_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: float = 7
) -> DataFrame:
    """Append incoming feedback to a deduplicated log, retaining ids for `days` days, and reconcile all rows.

    Rows older than the watermark (the latest event time in earlier batches minus `days`) go to a late-data table.
    The result has one row per feedback id, with its `log_copies` count. A directory source is streamed in place. For a
    single file, new rows are replayed in batches of ascending ids, which matches their original arrival order.
    """
    store = Store(spark, output_dir)
    feedback = load_table(spark, data_dir, "photo_feedback")
    log = feedback_log(store, days)
    path = table_path(spark, data_dir, "photo_feedback")
    if path.is_folder():
        await_queries(log.follow(read_folder_stream(path, feedback.schema)))
        return log.accounts()

    staging_table = "incoming_feedback"
    if store.batches(staging_table):
        feedback = materialize(
            filter_new_rows(
                feedback, store.appended(staging_table, feedback.schema), "feedback_id"
            )
        )
    for batch in split_by_key_range(feedback, "feedback_id"):
        store.append(staging_table, batch)
        await_queries(
            log.follow(read_table_stream(store, staging_table, feedback.schema))
        )
    return log.accounts()
