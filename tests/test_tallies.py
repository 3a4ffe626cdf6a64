"""Tests that neighbors and votes are aggregated from arrays, with results independent of partitioning."""

import random
from collections import Counter

import pytest

from lumenfold.recommend import feedback, neighbors
from lumenfold.recommend.collaborative import collaborative_lists
from lumenfold.sources.local import from_rows
from tests.costs import scratch_plans
from tests.support import assert_rows_equal, get_executed_plan
from tests.test_recommenders import brute_force_neighbors, generate_skewed_likes


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def shuffled_offers(spark, monkeypatch):
    """Capture the candidate DataFrames shuffled by key, by spying on `sortWithinPartitions`."""
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_sort = dataframe_cls.sortWithinPartitions
    monkeypatch.setattr(
        dataframe_cls,
        "sortWithinPartitions",
        lambda df, *keys: captured_dfs.append(df) or original_sort(df, *keys),
    )
    return captured_dfs


@pytest.mark.parametrize(("step", "basket_size"), [(1, 512), (2**56, 16)])
def test_neighbors_are_counted_without_exploding_pairs(
    spark, monkeypatch, small_batches, step, basket_size
):
    monkeypatch.setattr(
        neighbors, "PART_MEETINGS", 2000 if step == 1 else 400, raising=False
    )
    likes = {(user, (photo - 80) * step) for user, photo in generate_skewed_likes(0)}
    with scratch_plans() as plans:
        result_df = neighbors.nearest_neighbors(
            from_rows(spark, likes, "user_id bigint, photo_id bigint"), 4, basket_size
        )
    assert_rows_equal(result_df, brute_force_neighbors(likes, 4))
    assert not any("sum(fan" in plan for plan in [*plans, get_executed_plan(result_df)])


@pytest.mark.parametrize("part_verdicts", [1000, 20])
def test_scores_are_summed_without_exploding_votes(
    spark, monkeypatch, small_batches, without_broadcasts, part_verdicts
):
    monkeypatch.setattr(feedback, "PART_VERDICTS", part_verdicts, raising=False)
    seen = generate_skewed_likes(1)
    likes = set(random.Random(0).sample(sorted(seen), 400))
    neighbor_rows = brute_force_neighbors(likes, 5)
    scaled_scores = {user: Counter() for user, _ in likes}
    for user, liked_photo in likes:
        for photo, _, neighbor, _, similarity in neighbor_rows:
            if photo == liked_photo and (user, neighbor) not in seen:
                scaled_scores[user][neighbor] += round(similarity * 10**9)
    expected = [
        (user, rank, photo, user_scores[photo] / 10**9)
        for user, user_scores in scaled_scores.items()
        for rank, photo in enumerate(
            sorted(sorted(user_scores), key=user_scores.get, reverse=True)[:3], 1
        )
    ]

    verdicts = [(*pair, "Favorite" if pair in likes else None) for pair in seen]
    user_feedback = feedback.Opinions(
        spark.range(160).toDF("photo_id"),
        from_rows(spark, verdicts, "user_id bigint, photo_id bigint, verdict string"),
    )
    neighbors_df = from_rows(
        spark,
        neighbor_rows,
        "photo_id bigint, rank int, neighbor_id bigint, fans bigint, similarity double",
    )
    with scratch_plans() as plans:
        result_df = collaborative_lists(user_feedback, neighbors_df, 3)
    assert_rows_equal(result_df, expected)
    assert not any(
        "sum(units" in plan for plan in [*plans, get_executed_plan(result_df)]
    )


def test_popular_photo_is_partitioned_without_exploding_cooccurrences(
    spark, monkeypatch, shuffled_offers
):
    monkeypatch.setattr(neighbors, "PART_MEETINGS", 30_000)
    likes = {
        (user, photo)
        for user in range(200)
        for photo in (0, *random.Random(user).sample(range(1, 300), 10))
    }
    result_df = neighbors.nearest_neighbors(
        from_rows(spark, likes, "user_id bigint, photo_id bigint"), 4
    )
    assert_rows_equal(result_df, brute_force_neighbors(likes, 4))
    assert sorted(
        row.part for row in shuffled_offers[-1].where("key = 0").collect()
    ) == [1, 2, 3, 4]


def test_heavy_user_bitmasks_are_shuffled_only_for_photos_they_like(
    spark, shuffled_offers
):
    likes = {
        (user, photo)
        for user in range(1, 60)
        for photo in random.Random(user).sample(range(50), 5)
    }
    likes |= {(0, photo) for photo in range(20)}
    result_df = neighbors.nearest_neighbors(
        from_rows(spark, likes, "user_id bigint, photo_id int"), 4, basket_size=8
    )
    assert_rows_equal(result_df, brute_force_neighbors(likes, 4))
    assert {
        row.key for row in shuffled_offers[-1].where("w0 IS NOT NULL").collect()
    } == set(range(20))


def test_seen_photos_are_shuffled_as_one_array_per_user(
    spark, monkeypatch, shuffled_offers
):
    monkeypatch.setattr(feedback, "TASK_VERDICTS", 100)
    feedback_df = spark.range(600).selectExpr(
        "id AS feedback_id",
        "id % 6 AS user_id",
        "id DIV 6 AS photo_id",
        "timestamp_seconds(id) AS rated_at",
        "IF(id < 6, 'Favorite', NULL) AS verdict",
    )
    user_feedback = feedback.Opinions.of(feedback_df, spark.range(200).toDF("photo_id"))
    neighbors_df = from_rows(
        spark,
        [(0, 99, 0.5), (0, 100, 0.25)],
        "photo_id bigint, neighbor_id bigint, similarity double",
    )
    assert_rows_equal(
        collaborative_lists(user_feedback, neighbors_df, 3),
        [(user, 1, 100, 0.25) for user in range(6)],
    )
    assert shuffled_offers[-1].where("is_seen = 1").count() == 6
