"""Feedback is shuffled once, and likes are shuffled before being exploded by photo attribute."""

import re

import pytest

from lumenfold.operators.sizes import fits_broadcast
from lumenfold.plans.feedback import user_favorite_facets, user_profiles
from lumenfold.recommend import feedback
from lumenfold.recommend.profiles import build_preference_profiles
from lumenfold.sources.folders import materialize
from lumenfold.sources.tables import load_table
from tests.support import assert_matches_sql, get_executed_plan, rows


def test_large_catalog_does_not_add_feedback_shuffle(spark):
    feedback_df = spark.range(600).selectExpr(
        "id AS feedback_id",
        "id % 7 AS user_id",
        "nullif(id % 20 - 3, 5) AS photo_id",
        "timestamp_seconds(id % 11) AS rated_at",
        "IF(id % 3 = 0, 'Favorite', NULL) AS verdict",
    )
    result = feedback.get_catalog_verdicts(
        feedback_df, spark.range(2_000_000).toDF("photo_id")
    )
    assert get_executed_plan(result).count("Exchange hashpartitioning") == 1
    assert rows(result) == rows(
        feedback.latest_verdicts(feedback_df)
        .where("photo_id >= 0")
        .select(result.columns)
    )


def test_facet_aggregation_bounds_partition_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(feedback, "TASK_VERDICTS", 1000, raising=False)
    after_explode, before_explode = get_executed_plan(
        user_favorite_facets(spark, data_dir)
    ).split("Generate inline")
    assert "Exchange" not in after_explode
    assert (
        int(re.search(r"hashpartitioning\(user_id#\w+, (\d+)\)", before_explode)[1])
        > 20
    )


def test_facets_match_sql_when_skewed_users_are_split(
    spark, odd_dir, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(feedback, "PART_VERDICTS", 2)
    assert assert_matches_sql(spark, user_favorite_facets, odd_dir)


def test_profiles_do_not_shuffle_after_explode(spark, odd_dir, monkeypatch):
    opinions = feedback.Opinions.of(
        *(load_table(spark, odd_dir, name) for name in ("photo_feedback", "photos"))
    )
    assert (
        "Exchange"
        not in get_executed_plan(build_preference_profiles(opinions)).split(
            "Generate inline"
        )[0]
    )
    monkeypatch.setattr(feedback, "PART_VERDICTS", 2)
    assert assert_matches_sql(spark, user_profiles, odd_dir)


@pytest.mark.parametrize(
    ("catalog_size", "join"), [(100, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_catalog_is_broadcast_only_if_small_in_memory(spark, catalog_size, join):
    catalog = spark.range(catalog_size).selectExpr(
        "id AS photo_id",
        "array('red') AS colors",
        "array('harbor', 'skyline') AS auto_tags",
        "'large' AS size_class",
        "string(NULL) AS orientation",
    )
    verdicts = spark.range(50).selectExpr(
        "1L AS user_id", "id AS photo_id", "'Favorite' AS verdict"
    )
    opinions = feedback.Opinions(materialize(catalog), verdicts)
    profiles = build_preference_profiles(opinions)
    assert fits_broadcast(opinions.photos) and join in get_executed_plan(profiles)
    values = [
        ("color", 1, "red"),
        ("size", 1, "large"),
        ("tag", 1, "harbor"),
        ("tag", 2, "skyline"),
    ]
    assert rows(profiles) == [(1, *value, 50, 1.0) for value in values]
