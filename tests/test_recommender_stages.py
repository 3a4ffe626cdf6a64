"""The recommender pipeline deduplicates feedback once and reuses it across stages."""

from datetime import datetime

from lumenfold.plans.recommender import RecommenderPipeline
from lumenfold.sources.store import Store
from lumenfold.sources.tables import load_table
from tests.costs import scratch_plans
from tests.support import assert_rows_equal


def test_feedback_is_sorted_once_and_indexed_once_per_snapshot(
    spark, make_input, output_dir
):
    early = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    cutoff = datetime(2024, 7, 1)
    data_dir = make_input(
        photos=[
            (i, f"{i}.jpg", [color])
            for i, color in enumerate(["red", "blue", "red", "blue"])
        ],
        photo_feedback=[
            *[(1, 7, 0, "Favorite", [], early)] * 2,
            (2, 7, 0, "NotFavorite", [], cutoff),
            (3, 7, 1, "Favorite", [], early),
            (4, 7, 1, None, [], later),
            (5, 7, 2, "NotFavorite", [], cutoff),
            (6, 7, 3, "Favorite", [], cutoff),
            (7, 7, 99, "Favorite", [], early),
        ],
        image_feedback=[(5, 7, "2.jpg", "Favorite", [], cutoff)],
    )
    store = Store(spark, output_dir)
    store.publish(
        "catalog",
        load_table(spark, data_dir, "photos").selectExpr("*", "photo_id AS name_rank"),
    )
    pipeline = RecommenderPipeline(store, data_dir)
    with scratch_plans() as plans:
        for stage in (pipeline.profile, pipeline.chart, pipeline.test):
            stage()
    indexing_plans = [plan for plan in plans if "file_name" in plan]
    assert len(indexing_plans) == 2 and not any(
        "Window" in plan for plan in indexing_plans
    )

    latest = store.current("latest_verdicts")
    assert_rows_equal(latest.select("feedback_id"), [(2,), (4,), (5,), (6,), (7,)])
    # Only the red photo was liked when the training period ended, so content-based recall is one of two later likes.
    assert_rows_equal(
        store.current("evaluation").where("recommender = 'content'"),
        [("content", 1, 1, 0.1, 0.5, 1.0)],
    )
    store.publish("latest_verdicts", latest.limit(0))
    pipeline.chart()
    assert store.current("user_facets").isEmpty()
