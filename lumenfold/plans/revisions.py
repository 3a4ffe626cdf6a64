"""Page revision history jobs: daily edit counts, edit frequency, and chart data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, count, count_distinct, lag, lit

from lumenfold.operators.aggregates import group_count
from lumenfold.operators.charts import calendar_grid, histogram, time_histogram
from lumenfold.operators.ranking import mark_extremes
from lumenfold.operators.temporal import trailing_sums
from lumenfold.operators.timelines import apply_trailing_window
from lumenfold.operators.validation import filter_valid_rows
from lumenfold.plans.registry import job
from lumenfold.plans.replies import load_topic_replies
from lumenfold.sources.folders import materialize
from lumenfold.sources.replies import (
    deduplicate_revisions,
    parse_revisions,
    parse_validated_revisions,
)
from lumenfold.sources.store import Store
from lumenfold.streaming.revisions import daily_edits_table, track_daily_edits
from lumenfold.streaming.runner import await_queries, stream_input

TOPIC = "revisions"
NUM_BINS = 20


def _load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_revisions(
        filter_valid_rows(
            parse_validated_revisions(load_topic_replies(spark, data_dir, TOPIC))
        )
    )


def _count_daily_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        group_count(_load_revisions(spark, data_dir), ["edit_date"], name="edits")
    )


@job
def flatten_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten revision history responses into one typed row per revision, keeping duplicates."""
    return filter_valid_rows(
        parse_revisions(load_topic_replies(spark, data_dir, TOPIC))
    ).selectExpr(
        "* EXCEPT (comment_text)",
        "date(edited_at) AS edit_date",
        "year(edited_at) AS edit_year",
        "comment_text",
    )


@job
def revision_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count edits and distinct edited pages per day, and flag the days with the most and fewest edits.

    Dates are in UTC. Revisions are deduplicated across responses.
    """
    valid_revisions = Store(spark, output_dir).sift(
        "revisions",
        parse_validated_revisions(load_topic_replies(spark, data_dir, TOPIC)),
    )
    daily_counts = (
        deduplicate_revisions(valid_revisions)
        .groupBy("edit_date")
        .agg(
            count("*").alias("edits"), count_distinct("page_key").alias("pages_edited")
        )
    )
    return mark_extremes(
        materialize(daily_counts), "edits", "is_quietest", "is_busiest"
    ).select(*daily_counts.columns, "is_busiest", "is_quietest")


@job
def revision_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily edit counts by year, week and weekday for a calendar heatmap."""
    return calendar_grid(
        _count_daily_edits(spark, data_dir), "edit_date", "edits", "edit_year"
    )


@job
def revision_time_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = NUM_BINS
) -> DataFrame:
    """Sum edit counts into equal-width time bins."""
    return time_histogram(
        _count_daily_edits(spark, data_dir), "edit_date", "edits", bins
    )


@job
def daily_edit_density(
    spark: SparkSession, data_dir: str, *, bins: int = NUM_BINS
) -> DataFrame:
    """Compute a density histogram of daily edit counts, normalized to unit area."""
    return histogram(
        _count_daily_edits(spark, data_dir), "edits", bins
    ).withColumnRenamed("weight", "day_count")


@job
def revision_moving_activity(
    spark: SparkSession, data_dir: str, *, revisions: int = 10, days: int = 7
) -> DataFrame:
    """Compute each page's edit frequency: the time since its previous revision and two moving averages.

    Each page's revisions are ordered by timestamp, then by ID with nulls first. `mean_gap_seconds` averages the gaps
    over the last `revisions` rows. `edits_per_day` is the average over a trailing window of `days` days, which includes
    all revisions with the same timestamp as the current row.
    """

    def add_gap_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        gaps = df.withColumn(
            "gap_seconds",
            (col("edited_at") - lag("edited_at").over(window)).cast("bigint"),
        )
        return gaps.withColumn(
            "mean_gap_seconds",
            avg("gap_seconds").over(window.rowsBetween(1 - revisions, 0)),
        )

    history = materialize(_load_revisions(spark, data_dir).drop("edit_date"))
    with_gaps = materialize(
        apply_trailing_window(
            history, ["page_key"], ["edited_at", "revid"], revisions, add_gap_columns
        )
    )
    with_counts = trailing_sums(
        with_gaps, ["page_key"], "edited_at", timedelta(days), edits_per_day=lit(1)
    )
    return with_counts.withColumn("edits_per_day", col("edits_per_day") / days)


@job
def stream_page_daily_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily edit counts per page from a stream of overlapping revision history responses."""
    store = Store(spark, output_dir)
    replies = stream_input(store, data_dir, "api_replies", "reply_id").where(
        col("topic") == TOPIC
    )
    await_queries(*track_daily_edits(store, replies))
    return daily_edits_table(store).read()
