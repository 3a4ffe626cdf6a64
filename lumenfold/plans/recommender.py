"""End-to-end image recommender pipeline, whose stages exchange data only through published tables.

Photos come from the catalog, exported annotations and downloads, so these tables use `file_name` as the common key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lead, lit, struct, transform

from lumenfold.functions.colors import from_hex, nearest_color
from lumenfold.images.acquisition import QUEUE_TABLE, QUEUE_SCHEMA, announce
from lumenfold.images.catalog import (
    annotations_to_changes,
    chart_facets,
    facet_counts,
    merge_tags,
)
from lumenfold.images.metadata import taken_year
from lumenfold.images.palettes import create_named_colors_df, collect_palette
from lumenfold.operators.joins import join_lookup, filter_new_rows
from lumenfold.operators.ordering import number_rows
from lumenfold.operators.ranking import latest_per_key
from lumenfold.operators.sets import union_by_name
from lumenfold.operators.sizes import task_count
from lumenfold.plans.acquisition import (
    LiveConfig,
    load_all_images,
    download_city_images,
    named_images,
)
from lumenfold.plans.catalog import (
    annotate_and_publish,
    exported_changes,
    build_merged_catalog,
)
from lumenfold.plans.recommendations import (
    BACKTEST_CUTOFF,
    run_all_recommenders,
    backtest,
)
from lumenfold.plans.registry import job, run_stages
from lumenfold.recommend.feedback import RECENCY, Opinions, is_favorite, rated_before
from lumenfold.recommend.profiles import count_liked_facets, build_preference_profiles
from lumenfold.sources.annotations import RECORD_SCHEMA, parse_annotations
from lumenfold.sources.folders import materialize
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table, table_path
from lumenfold.streaming.images import extract_metadata, read_metadata_outcomes
from lumenfold.streaming.runner import await_queries, read_table_stream

STAGES = ("collect", "annotate", "catalog", "profile", "chart", "recommend", "test")
FEEDBACK_ROWS_PER_TASK = 1_000_000
REPORT_SCHEMA = (
    "file_name string, origin string, size_class string, orientation string, main_color string, likes bigint, "
    "collaborative_offers bigint, hybrid_offers bigint, hybrid_score double"
)


@dataclass(frozen=True)
class RecommenderPipeline:
    """Pipeline with one method per stage. With `live`, images come from the network instead of recorded responses."""

    store: Store
    data_dir: str
    live: LiveConfig = False
    _known_opinions: dict[tuple[str, ...], Opinions] = field(
        default_factory=dict, init=False, compare=False
    )

    def _input(self, table_name: str) -> DataFrame:
        return load_table(self.store.spark, self.data_dir, table_name)

    def _feedback(self) -> list[DataFrame]:
        """Load the photo feedback and, if its input table exists, the feedback on downloaded images."""
        has_image_feedback = table_path(
            self.store.spark, self.data_dir, "image_feedback"
        ).exists()
        return [
            self._input("photo_feedback"),
            *([self._input("image_feedback")] if has_image_feedback else []),
        ]

    def _named(
        self, photo_feedback: DataFrame, *image_feedback: DataFrame
    ) -> DataFrame:
        """Union the given feedback sources into one DataFrame that identifies photos by `file_name`."""
        file_names = self._input("photos").select("photo_id", "file_name")
        num_tasks = task_count(
            photo_feedback, photo_feedback.count(), FEEDBACK_ROWS_PER_TASK
        )
        sources = [
            join_lookup(
                photo_feedback, file_names, "photo_id", "left", tasks=num_tasks
            ).drop("photo_id"),
            *image_feedback,
        ]
        return union_by_name(
            *(
                df.withColumn("precedence", lit(index))
                for index, df in enumerate(sources)
            )
        )

    def _photos(self) -> DataFrame:
        """Return the catalog with `name_rank` as `photo_id`, so the recommenders' ID tie-breaks follow file names."""
        return self.store.current("catalog").withColumn("photo_id", col("name_rank"))

    def _numbered(self, verdicts: DataFrame) -> Opinions:
        """Build `Opinions` without timestamps. Expects at most one verdict per user and file name."""
        photos = self._photos()
        verdicts = verdicts.select("user_id", "file_name", "verdict")
        num_tasks = task_count(verdicts, verdicts.count(), FEEDBACK_ROWS_PER_TASK)
        verdicts_with_ids = join_lookup(
            verdicts,
            photos.select("file_name", "photo_id"),
            "file_name",
            tasks=num_tasks,
        )
        return Opinions(photos, materialize(verdicts_with_ids.drop("file_name")))

    def _opinions(self) -> Opinions:
        """Return the current `Opinions`, cached across stages until either source table is republished."""
        cache_key = tuple(map(self.store.current_path, ("catalog", "latest_verdicts")))
        if cache_key not in self._known_opinions:
            self._known_opinions[cache_key] = self._numbered(
                self.store.current("latest_verdicts")
            )
        return self._known_opinions[cache_key]

    def collect(self) -> None:
        """Download new images, enqueue all stored images, and consume the queue to extract their metadata."""
        download_city_images(
            self.store.spark, self.data_dir, self.store.root.path, live=self.live
        )
        announce(self.store, load_all_images(self.store, self.data_dir))
        queue = read_table_stream(self.store, QUEUE_TABLE, QUEUE_SCHEMA)
        await_queries(
            extract_metadata(
                self.store, queue, partial(named_images, self.store, self.data_dir)
            )
        )

    def annotate(self) -> None:
        """Annotate each image with colors and tags, and load the exported annotations."""
        annotate_and_publish(
            self.store,
            load_all_images(self.store, self.data_dir),
            self._input("graph_triples"),
        )
        self.store.publish(
            "exported_changes", exported_changes(self.store, self.data_dir)
        )

    def catalog(self) -> None:
        """Merge the exported annotations into the catalog, and insert any annotated images that are still missing.

        A photo's `origin` is `kept`, `updated`, `inserted` or `annotated`. User tags are also merged in.
        """
        palette = collect_palette(create_named_colors_df(self.store.spark))
        colors = transform(
            "dominant_colors",
            lambda color: nearest_color(from_hex(color), palette)["color_name"],
        )
        annotations = parse_annotations(
            self.store.current("annotations", RECORD_SCHEMA, "json")
        )
        camera_metadata = read_metadata_outcomes(self.store).select(
            "file_name", "camera_model", taken_year("taken_text").alias("taken_year")
        )
        exported = self.store.current("exported_changes")
        existing_names = exported.select("file_name").union(
            self._input("photos").select("file_name")
        )
        inserts = annotations_to_changes(
            filter_new_rows(annotations, existing_names, "file_name"), colors=colors
        )
        inserts = materialize(inserts.join(camera_metadata, "file_name", "left"))

        photos = (
            build_merged_catalog(
                self.store, self.data_dir, union_by_name(exported, inserts)
            )
            .join(
                inserts.select("file_name", lit("annotated").alias("origin")),
                "file_name",
                "left",
            )
            .withColumn("origin", coalesce("origin", "merge_action"))
        )
        photos = number_rows(materialize(photos), ["file_name"], "name_rank").rows
        tagged_feedback = (
            df.where("size(user_tags) > 0").drop(*RECENCY, "verdict")
            for df in self._feedback()
        )
        user_tags = join_lookup(
            self._named(*tagged_feedback),
            photos.select("file_name", "photo_id"),
            "file_name",
        )
        self.store.publish("catalog", merge_tags(photos, user_tags))

    def profile(self) -> None:
        """Combine the feedback, select the latest verdict per user and photo, and build preference profiles.

        `replaced_by` points to the user's next feedback on the same photo, so one sort supports any as-of query.
        Range partitioning co-locates equal file names, which compress well, while still splitting a hot key.
        """
        keys = ["file_name", "user_id"]
        sources = self._feedback()
        num_tasks = task_count(
            sources[0], sum(df.count() for df in sources), FEEDBACK_ROWS_PER_TASK
        )
        partitioned = self._named(*sources).repartitionByRange(num_tasks, *keys)
        feedback = latest_per_key(partitioned, [*keys, *RECENCY], ["precedence"]).drop(
            "precedence"
        )
        next_feedback = lead(struct(*RECENCY)).over(
            Window.partitionBy(*keys).orderBy(*RECENCY)
        )
        feedback = self.store.publish(
            "pooled_feedback", feedback.withColumn("replaced_by", next_feedback)
        )
        self.store.publish(
            "latest_verdicts",
            feedback.where("replaced_by IS NULL").drop("user_tags", "replaced_by"),
        )
        self.store.publish("profiles", build_preference_profiles(self._opinions()))

    def chart(self) -> None:
        """Compute facet counts for the whole catalog and for each user's favorites."""
        opinions = self._opinions()
        self.store.publish_all(
            {
                "collection_facets": facet_counts(opinions.photos, chart_facets()),
                "user_facets": count_liked_facets(opinions, chart_facets()),
            }
        )

    def recommend(self) -> None:
        """Publish each user's content-based and collaborative lists, and the hybrid list as `recommendations`."""
        file_names = self._photos().select("photo_id", "file_name")
        tables = {
            f"{recommender}_lists": join_lookup(df, file_names, "photo_id").drop(
                "photo_id"
            )
            for recommender, df in run_all_recommenders(self._opinions()).items()
        }
        hybrid_lists = tables.pop("hybrid_lists")
        self.store.publish_all(tables)
        self.store.publish("recommendations", hybrid_lists)

    def test(self) -> None:
        """Backtest the recommenders, training on feedback before the cutoff and evaluating against later likes."""
        feedback = self.store.current("pooled_feedback")
        was_replaced = col("replaced_by.rated_at") < lit(BACKTEST_CUTOFF).cast(
            "timestamp_ntz"
        )
        train_opinions = self._numbered(
            feedback.where(
                rated_before(BACKTEST_CUTOFF) & ~was_replaced.eqNullSafe(True)
            )
        )
        self.store.publish(
            "evaluation", backtest(feedback, self._opinions(), then=train_opinions)
        )

    def report(self) -> DataFrame:
        """Return likes and recommendation metrics per catalog photo; empty until recommendations are published."""
        if not self.store.versions("recommendations"):
            return from_rows(self.store.spark, [], REPORT_SCHEMA)
        metrics = union_by_name(
            self.store.current("latest_verdicts")
            .where(is_favorite())
            .selectExpr("file_name", "1 AS likes"),
            self.store.current("collaborative_lists").selectExpr(
                "file_name", "1 AS collaborative_offers"
            ),
            self.store.current("recommendations").selectExpr(
                "file_name", "1 AS hybrid_offers", "score AS hybrid_score"
            ),
        )
        metric_cols = metrics.columns[1:]
        totals = metrics.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        photos = self.store.current("catalog").select(
            "file_name",
            "origin",
            "size_class",
            "orientation",
            get("colors", 0).alias("main_color"),
        )
        return photos.join(totals, "file_name", "left").fillna(0, metric_cols)


@job
def image_recommender_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stages: Sequence[str] | None = None,
    live: LiveConfig = False,
) -> DataFrame:
    """Collect and annotate images, update the catalog, build user profiles, and generate and backtest recommendations.

    `stages` selects a subset of `STAGES` to run. Returns one row per catalog photo with its origin, the number of users
    who like it, the number of collaborative and hybrid lists that include it, and its total `hybrid_score`.
    """
    store = Store(spark, output_dir)
    pipeline = RecommenderPipeline(store, data_dir, live)
    run_stages(
        store, "recommender", {name: getattr(pipeline, name) for name in STAGES}, stages
    )
    return pipeline.report()
