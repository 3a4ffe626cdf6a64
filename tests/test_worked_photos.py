"""Test profile, recommendation and catalog jobs on a small photo dataset against hand-computed results."""

import json
from datetime import datetime

import pytest

from lumenfold.plans import catalog, feedback, recommendations
from tests.support import assert_rows_equal, write_tables

PHOTOS = [
    (1, "a", ["red", "blue", "red"], ["sea", "sun"], "large", "landscape", 2020, "X"),
    (2, "b", ["red"], ["city"], "large", "portrait", 2020, None),
    (3, "c", ["blue"], ["sea"], "medium", "portrait", None, "X"),
    (4, "d", ["red"], ["skyline", None, "#Sea", "art"], None, "square", 2021, "Y"),
    (5, "e", None, None, None, None, None, None),
]
DAYS = [datetime(2023, 12, 31), datetime(2024, 1, 1), datetime(2024, 7, 1)]
# Based on the latest feedback, user 10 likes photos 1 and 2, user 20 likes 1 and 3, and user 30 likes 1 and has seen 4.
FEEDBACK = [
    (1, 10, 1, "Favorite", [" #Harbor ", "harbor", ""], DAYS[0]),
    (1, 10, 1, "Favorite", [" #Harbor ", "harbor", ""], DAYS[0]),
    (2, 10, 2, "Favorite", ["harbor", "skyline"], DAYS[1]),
    (3, 20, 1, "Favorite", ["SEA", None], DAYS[1]),
    (4, 20, 3, "Favorite", None, DAYS[2]),
    (5, 30, 4, "NotFavorite", [], DAYS[1]),
    (6, 30, 4, "Favorite", [], DAYS[0]),
    (7, 30, 1, "Favorite", ["#"], DAYS[0]),
    (8, 30, 1, "Favorite", [], DAYS[1]),
    (9, 30, 99, "Favorite", [], DAYS[1]),
]
SQRT_ONE_THIRD = 0.577350269


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("photos"),
        {"photos": PHOTOS, "photo_feedback": FEEDBACK},
    )
    return lambda job: job(spark, data_dir)


def test_user_profiles(run):
    like_counts_by_facet = {
        "color": [("red", 2), ("blue", 1)],
        "tag": [("city", 1), ("sea", 1), ("sun", 1)],
        "size": [("large", 2)],
        "orientation": [("landscape", 1), ("portrait", 1)],
    }
    expected = [
        (10, facet, rank, value, like_count, like_count / 2)
        for facet, value_counts in like_counts_by_facet.items()
        for rank, (value, like_count) in enumerate(value_counts, 1)
    ]
    assert_rows_equal(run(feedback.user_profiles).where("user_id = 10"), expected)


def test_user_favorite_facets(run):
    expected = [
        ("year", "2020", 1),
        ("year", "unknown", 1),
        ("size", "large", 1),
        ("size", "medium", 1),
    ]
    expected += [
        ("orientation", "landscape", 1),
        ("orientation", "portrait", 1),
        ("camera", "X", 2),
    ]
    expected += [("color", "red", 1), ("color", "blue", 2)]
    assert_rows_equal(
        run(feedback.user_favorite_facets).where("user_id = 20").drop("user_id"),
        expected,
    )


def test_similar_photos(run):
    neighbors = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (3, 1, 1)]
    assert_rows_equal(
        run(recommendations.similar_photos),
        [(*row, 1, SQRT_ONE_THIRD) for row in neighbors],
    )


def test_recommend_by_content(run):
    # Like counts for user 10: red=2, city=1, large=2, landscape=1; for user 20: blue=2, sea=2, large=1, landscape=1.
    expected = [(10, 1, 4, 2), (20, 1, 2, 1), (30, 1, 2, 2), (30, 2, 3, 1)]
    assert_rows_equal(run(recommendations.recommend_by_content), expected)


def test_recommend_by_content_fills_top_k_when_top_candidates_are_seen(
    spark, make_input, without_broadcasts
):
    photos = [(photo_id, str(photo_id), ["red"]) for photo_id in range(100)]
    feedback_rows = [
        (photo_id, 7, photo_id, "Favorite", [], DAYS[0])
        for photo_id in range(60)
        if photo_id != 3
    ]
    actual_df = recommendations.recommend_by_content(
        spark, make_input(photos=photos, photo_feedback=feedback_rows)
    )
    assert_rows_equal(
        actual_df,
        [
            (7, rank, photo_id, 59)
            for rank, photo_id in enumerate([3, *range(60, 69)], 1)
        ],
    )


def test_recommend_collaborative(run):
    rankings = [(10, 1, 3), (20, 1, 2), (30, 1, 2), (30, 2, 3)]
    assert_rows_equal(
        run(recommendations.recommend_collaborative),
        [(*row, SQRT_ONE_THIRD) for row in rankings],
    )


def test_recommend_hybrid(run):
    expected = [(10, 1, 3, 0, 1, 0.5), (10, 2, 4, 1, 0, 0.5), (20, 1, 2, 1, 1, 1)]
    assert_rows_equal(
        run(recommendations.recommend_hybrid),
        [*expected, (30, 1, 2, 1, 1, 1), (30, 2, 3, 0.5, 1, 0.75)],
    )


def test_evaluate_recommendations(run):
    # The only held-out like is user 20's for photo 3, which shares a theme with photo 1 but has no training likes.
    expected = [
        ("content", 1, 1, 0.1, 1, 1),
        ("collaborative", 1, 0, 0, 0, 0),
        ("hybrid", 1, 1, 0.1, 1, 1),
    ]
    assert_rows_equal(run(recommendations.evaluate_recommendations), expected)


def test_selected_photos(run):
    expected = [
        (1, "a", "large", "landscape"),
        (2, "b", "large", "portrait"),
        (3, "c", "medium", "portrait"),
    ]
    assert_rows_equal(
        run(feedback.selected_photos), [*expected, (4, "d", None, "square")]
    )


def test_update_favorite_sets(run):
    expected = [
        (10, 1, "old"),
        (10, 2, "added"),
        (20, 1, "added"),
        (20, 3, "added"),
        (30, 1, "both"),
    ]
    assert_rows_equal(
        run(feedback.update_favorite_sets), [*expected, (30, 99, "added")]
    )


def test_number_and_slice_feedback(run):
    chronological_ids = [1, 6, 7, 2, 3, 5, 8, 9, 4]
    expected = [
        (feedback_id, idx, "train" if idx < 7 else "test")
        for idx, feedback_id in enumerate(chronological_ids)
    ]
    assert_rows_equal(
        run(feedback.number_and_slice_feedback).drop("rated_at"), expected
    )


def test_user_tag_dictionaries(run):
    expected = [
        (
            10,
            2,
            3,
            [" #Harbor =1", "harbor=2", "skyline=0"],
            ["harbor=2", " #Harbor =1", "skyline=0"],
        ),
        (20, None, 2, ["SEA=1", "skyline=0"], ["SEA=1", "skyline=0"]),
        (30, None, 2, ["#=1", "skyline=0"], ["#=1", "skyline=0"]),
    ]
    assert_rows_equal(run(feedback.user_tag_dictionaries), expected)


def test_merge_user_tags(run):
    expected = [
        (1, ["harbor", "sea"], ["harbor", "sea", "sun"], 2),
        (2, ["harbor", "skyline"], ["city", "harbor", "skyline"], 1),
        (3, [], ["sea"], 0),
        (4, [], ["art", "sea", "skyline"], 0),
        (5, [], [], 0),
    ]
    assert_rows_equal(run(catalog.merge_user_tags), expected)


def test_edit_tag_lists(run):
    edited_tags = ["featured", "#Sea", "new", "art", "reviewed"]
    expected = [
        (
            4,
            3,
            "#Sea",
            edited_tags,
            ["#Sea", "art"],
            ["art", "#Sea", "skyline"],
            "#Sea",
            "skyline",
        ),
        (5, 0, None, ["new", "reviewed"], [], [], None, None),
    ]
    assert_rows_equal(run(catalog.edit_tag_lists).where("photo_id >= 4"), expected)


def test_encode_photo_slots(run):
    expected = [
        (
            1,
            ["red", "blue", "red", "None", "sea", "sun", "None", "large", "landscape"],
            [2, 1, 1, 0, 2, 1, 1, 1, 1],
        ),
        (5, ["None"] * 9, [0, 0, 0, 0, 0, 0, 1, 0, 0]),
    ]
    assert_rows_equal(
        run(catalog.encode_photo_slots).where("photo_id IN (1, 5)"), expected
    )


def test_name_annotation_colors(spark, make_input):
    export_json = json.dumps(
        [{"Dominant Colors": ["#FE0102", "#fe0102", "#004000", "red", None]}]
    )
    actual_df = catalog.name_annotation_colors(
        spark, make_input(data_files=[("annotations/a.json", export_json)])
    )
    assert_rows_equal(
        actual_df, [("#fe0102", "red", 6, 2), ("#004000", "black", 4096, 1)]
    )
