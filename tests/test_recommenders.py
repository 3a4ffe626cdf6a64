"""Check recommenders and feedback classifiers against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.learning.group_trees import grow_trees
from lumenfold.plans import recommendations, recommendations_sql, shared_sql
from lumenfold.plans.catalog import upsert_photo_catalog
from lumenfold.plans.recommender import image_recommender_end_to_end
from lumenfold.recommend import heavy_users, neighbors
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from tests.brute_force import (
    fit_kmeans_centers,
    cost,
    latest_verdicts,
    photo_attributes,
    squared_distances,
)
from tests.support import (
    assert_rows_equal,
    read_table,
    records,
    rows,
    run_sql,
    stop_at_write,
)

FEEDBACK_LABELS = ("Favorite", "NotFavorite")


def brute_force_neighbors(
    likes: set[tuple[int, int]], n: int, decimals: int = 9
) -> list[tuple]:
    liked_by = defaultdict(set)
    for user, photo in likes:
        liked_by[photo].add(user)
    result = []
    for photo, users in liked_by.items():
        overlap = {
            other: len(users & other_users)
            for other, other_users in liked_by.items()
            if other != photo and users & other_users
        }
        cosine = {
            other: count / math.sqrt(len(users) * len(liked_by[other]))
            for other, count in overlap.items()
        }
        rounded = {
            other: math.floor(value * 10**decimals + 0.5) / 10**decimals
            for other, value in cosine.items()
        }
        top_n = sorted(overlap, key=lambda other: (-rounded[other], other))[:n]
        result += [
            (photo, rank, other, overlap[other], rounded[other])
            for rank, other in enumerate(top_n, 1)
        ]
    return result


def generate_skewed_likes(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    sizes = [150, 120, 90, 40, 30, 12, *(rng.randint(1, 6) for _ in range(70))]
    return {
        (user, photo)
        for user, size in enumerate(sizes)
        for photo in rng.sample(range(160), size)
    }


@pytest.mark.parametrize(
    ("basket_size", "max_hubs"), [(8, 63), (8, 2), (8, 0), (1, 63), (100, 63)]
)
def test_neighbors_are_exact_across_skew_settings(
    spark, without_broadcasts, basket_size, max_hubs
):
    likes = generate_skewed_likes(basket_size + max_hubs)
    likes_df = from_rows(spark, likes, "user_id bigint, photo_id bigint")
    assert_rows_equal(
        neighbors.nearest_neighbors(likes_df, 4, basket_size, max_hubs),
        brute_force_neighbors(likes, 4),
    )


def test_neighbors_are_exact_with_hundreds_of_heavy_users(spark, without_broadcasts):
    rng = random.Random(5)
    sizes = [
        *(rng.randint(9, 40) for _ in range(200)),
        *(rng.randint(1, 8) for _ in range(50)),
    ]
    likes = {
        (user, photo)
        for user, size in enumerate(sizes)
        for photo in rng.sample(range(1500), size)
    }
    likes_df = from_rows(spark, likes, "user_id bigint, photo_id bigint")
    assert_rows_equal(
        neighbors.nearest_neighbors(likes_df, 2, basket_size=8),
        brute_force_neighbors(likes, 2),
    )


@pytest.mark.parametrize("decimals", [9, 1])
def test_neighbors_are_exact_with_far_more_heavy_users_than_hubs(
    spark, monkeypatch, decimals
):
    monkeypatch.setattr(neighbors, "DECIMALS", decimals)
    rng = random.Random(decimals)
    sizes = [
        *(rng.randint(12, 60) for _ in range(90)),
        *(rng.randint(1, 8) for _ in range(600)),
    ]
    likes = {
        (user, int(900 * rng.random() ** 2))
        for user, size in enumerate(sizes)
        for _ in range(size)
    }
    likes_df = from_rows(spark, likes, "user_id bigint, photo_id bigint")
    assert_rows_equal(
        neighbors.nearest_neighbors(likes_df, 3, 8, max_hubs=3),
        brute_force_neighbors(likes, 3, decimals),
    )


def test_non_hub_heavy_users_avoid_quadratic_pair_counts(spark, monkeypatch):
    original_fn, pair_dfs = heavy_users._meetings, []
    monkeypatch.setattr(
        heavy_users,
        "_meetings",
        lambda *args: pair_dfs.append(df := original_fn(*args)) or df,
    )
    # Three users with identical likes, three whose likes overlap in a chain, and regular users across the same photos.
    likes = {(user, photo) for user in range(3) for photo in range(600)}
    likes |= {
        (user, 580 * (user - 1) + offset)
        for user in range(3, 6)
        for offset in range(600)
    }
    likes |= {
        (user, photo)
        for user in range(6, 200)
        for photo in random.Random(user).sample(range(2_900), 4)
    }
    likes_df = from_rows(spark, likes, "user_id bigint, photo_id bigint")
    assert_rows_equal(
        neighbors.nearest_neighbors(likes_df, 3, 64, max_hubs=0),
        brute_force_neighbors(likes, 3),
    )
    assert sum(df.count() for df in pair_dfs) < 0.1 * 6 * 600**2


def test_hub_candidates_include_photos_tied_after_rounding(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "DECIMALS", 1)
    likes = {(0, photo) for photo in range(12)} | {
        (100 * photo + i, photo) for photo in range(12) for i in range(1, 20 - photo)
    }
    likes_df = from_rows(spark, likes, "user_id bigint, photo_id bigint")
    assert_rows_equal(
        neighbors.nearest_neighbors(likes_df, 2, basket_size=4),
        brute_force_neighbors(likes, 2, decimals=1),
    )


def get_latest_favorites(users: dict) -> dict[int, int]:
    return {
        user: photo
        for user, verdicts in users.items()
        for photo, verdict in verdicts.items()
        if verdict == "Favorite"
    }


def assert_valid_recommendations(
    recs: list[dict], users: dict, cluster_by_photo: dict[int, int]
) -> None:
    assert {
        rec["user_id"]: rec["seed_photo_id"] for rec in recs
    } == get_latest_favorites(users)
    members = {
        cluster: {
            photo for photo, assigned in cluster_by_photo.items() if assigned == cluster
        }
        for cluster in set(cluster_by_photo.values())
    }
    for rec in recs:
        unseen = members[cluster_by_photo[rec["seed_photo_id"]]] - set(
            users[rec["user_id"]]
        )
        assert (
            len(rec["picks"])
            == len(unseen.intersection(rec["picks"]))
            == min(3, len(unseen))
        )
    assert len({frozenset(rec["picks"]) for rec in recs}) > 0.8 * len(recs)


def test_recommendations_come_from_cluster_of_latest_favorite(spark, tables):
    attributes = photo_attributes(tables)
    recs = records(recommendations.recommend_by_cluster(spark, tables))
    codes = np.array(
        [
            [sorted(set(values)).index(value) for value in values]
            for values in zip(*attributes.values(), strict=True)
        ]
    ).T
    centers = sorted({tuple(rec["center"]) for rec in recs})
    cluster_by_photo = dict(
        zip(attributes, squared_distances(codes, centers).argmin(axis=1), strict=True)
    )
    assert len(centers) == 2 and cost(codes, centers) <= 1.01 * cost(
        codes, fit_kmeans_centers(codes, 2)
    )
    assert_valid_recommendations(recs, latest_verdicts(tables), cluster_by_photo)
    sizes = Counter(cluster_by_photo.values())
    for rec in recs:
        cluster = cluster_by_photo[rec["seed_photo_id"]]
        assert (tuple(rec["center"]), rec["cluster_size"]) == (
            centers[cluster],
            sizes[cluster],
        )


def test_candidate_classifier_beats_majority_baseline(
    spark, tables, data_dir, output_dir
):
    recs = records(recommendations.recommend_and_classify(spark, tables, output_dir))
    users = latest_verdicts(tables)
    store = Store(spark, output_dir)
    photos, held_out = (
        records(store.current(name))
        for name in ("classified_photos", "held_out_predictions")
    )
    assert_valid_recommendations(
        recs, users, {photo["photo_id"]: photo["cluster_no"] for photo in photos}
    )

    predicted = {photo["photo_id"]: photo["predicted"] for photo in photos}
    labels = [users[row["user_id"]][row["photo_id"]] for row in held_out]
    accuracy = np.mean(
        [
            label == predicted[row["photo_id"]]
            for label, row in zip(labels, held_out, strict=True)
        ]
    )
    assert len(labels) == math.ceil(
        sum(
            verdict in FEEDBACK_LABELS
            for verdicts in users.values()
            for verdict in verdicts.values()
        )
        / 5
    )
    if tables == data_dir:
        assert (
            len(labels) >= 2000
            and accuracy >= max(Counter(labels).values()) / len(labels) + 0.05
        )
    for rec in recs:
        assert rec["predictions"] == [predicted[photo] for photo in rec["picks"]]
        assert (rec["test_rows"], rec["test_accuracy"]) == (
            len(labels),
            pytest.approx(accuracy),
        )


def test_per_user_trees_reach_maximum_training_accuracy(spark, tables):
    attributes = photo_attributes(tables)
    label_counts = defaultdict(lambda: defaultdict(Counter))
    for user, verdicts in latest_verdicts(tables).items():
        for photo, verdict in verdicts.items():
            if verdict in FEEDBACK_LABELS:
                label_counts[user][attributes[photo]][verdict] += 1
    result = rows(recommendations.favorite_tree_per_user(spark, tables))
    assert [user for user, *_ in result] == sorted(label_counts)
    for user, examples, correct, prediction, importances in result:
        user_counts = sum(label_counts[user].values(), Counter())
        assert (examples, correct) == (
            user_counts.total(),
            sum(max(counts.values()) for counts in label_counts[user].values()),
        )
        query_counts = label_counts[user]["red", "wildlife", "thumbnail", "portrait"]
        assert (
            user_counts[prediction]
            and 2 * query_counts[prediction] >= query_counts.total()
        )
        rates = {
            counts["Favorite"] / counts.total()
            for counts in label_counts[user].values()
            if counts
        }
        assert min(importances) >= 0 and sum(importances) == pytest.approx(
            float(len(rates) > 1)
        )


def test_tree_splits_when_first_split_has_zero_gain():
    features = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    counts = np.array([[3.0, 0], [0, 3], [0, 3], [3, 0]])
    correct, predictions, importances = grow_trees(
        np.zeros(4, int), features, counts, np.array([0.2, 7])
    )
    assert (correct.tolist(), predictions.tolist(), importances.tolist()) == (
        [12],
        [True],
        [[0, 1]],
    )


def predict_with_reference_tree(
    label_counts: dict, query: tuple, impurity_decreases: list
) -> bool:
    def weighted_gini(node: dict) -> float:
        negatives, positives = np.sum(list(node.values()), axis=0)
        return 2 * negatives * positives / (negatives + positives)

    def split_node(feature: int, threshold: float) -> list[dict]:
        return [
            {
                key: counts
                for key, counts in label_counts.items()
                if (key[feature] > threshold) == is_right
            }
            for is_right in (False, True)
        ]

    feature_values = [sorted(set(column)) for column in zip(*label_counts, strict=True)]
    splits = [
        (feature, (low + high) / 2)
        for feature, values in enumerate(feature_values)
        for low, high in zip(values, values[1:], strict=False)
    ]
    if not splits or not weighted_gini(label_counts):
        return (
            sum(positives - negatives for negatives, positives in label_counts.values())
            >= 0
        )
    gains = {
        split: round(
            weighted_gini(label_counts) - sum(map(weighted_gini, split_node(*split))),
            10,
        )
        for split in splits
    }
    feature, threshold = max(splits, key=gains.get)
    impurity_decreases[feature] += gains[feature, threshold]
    return [
        predict_with_reference_tree(child, query, impurity_decreases)
        for child in split_node(feature, threshold)
    ][query[feature] > threshold]


FEATURE_CODES = st.tuples(*[st.integers(0, 3)] * 3)
CLASS_COUNTS = st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(FEATURE_CODES, CLASS_COUNTS, min_size=1, max_size=12),
        min_size=1,
        max_size=4,
    ),
    FEATURE_CODES,
)
def test_batched_trees_match_individually_trained_trees(groups, query):
    tree_ids = np.repeat(np.arange(len(groups)), list(map(len, groups)))
    features, counts = (
        np.array(
            [item for label_counts in groups for item in view(label_counts)], float
        )
        for view in (dict.keys, dict.values)
    )
    _, predictions, importances = grow_trees(
        tree_ids, features, counts, np.array(query)
    )
    for tree_id, label_counts in enumerate(groups):
        impurity_decreases = np.zeros(3)
        assert predictions[tree_id] == predict_with_reference_tree(
            label_counts, query, impurity_decreases
        )
        assert np.allclose(
            importances[tree_id], impurity_decreases / (impurity_decreases.sum() or 1)
        )


def test_forest_scores_every_photo(spark, tables, data_dir, output_dir):
    attributes = photo_attributes(tables)
    result = rows(recommendations.favorite_forest_scores(spark, tables, output_dir))
    label_counts = Counter(
        entry
        for verdicts in latest_verdicts(tables).values()
        for entry in verdicts.items()
        if entry[1] in FEEDBACK_LABELS
    )
    assert [row[:3] for row in result] == [
        (
            photo,
            label_counts[photo, "Favorite"] + label_counts[photo, "NotFavorite"],
            label_counts[photo, "Favorite"],
        )
        for photo in sorted(attributes)
    ]
    assert len(
        {(attributes[photo], probability) for photo, _, _, probability, _ in result}
    ) == len(set(attributes.values()))
    assert all(
        0 <= probability <= 1 and prediction == FEEDBACK_LABELS[probability < 0.5]
        for *_, probability, prediction in result
    )
    majority_count = max(
        sum(count for (_, label), count in label_counts.items() if label == verdict)
        for verdict in FEEDBACK_LABELS
    )
    if tables == data_dir:
        assert label_counts.total() >= 10_000
        assert (
            sum(label_counts[row[0], row[-1]] for row in result)
            >= majority_count + 0.04 * label_counts.total()
        )
    assert sum(
        importance
        for _, importance in rows(Store(spark, output_dir).current("importances"))
    ) == pytest.approx(1)


def test_pipeline_resumes_from_failed_stage(spark, odd_dir, output_dir):
    store = Store(spark, output_dir)
    with stop_at_write("profiles"):
        image_recommender_end_to_end(spark, odd_dir, output_dir)
    assert image_recommender_end_to_end(spark, odd_dir, output_dir, stages=[]).isEmpty()
    result = rows(image_recommender_end_to_end(spark, odd_dir, output_dir))
    for table in (
        "annotations",
        "catalog",
        "profiles",
        "collection_facets",
        "user_facets",
        "evaluation",
    ):
        assert store.versions(table) == [1]

    photos = {photo["file_name"]: photo for photo in records(store.current("catalog"))}
    assert (
        len({photo["photo_id"] for photo in photos.values()})
        == store.current("catalog").count()
    )
    assert (photos["new.jpg"]["colors"], photos["new.jpg"]["size_class"]) == (
        ["red"],
        "thumbnail",
    )
    assert (
        photos['a "b" +%é/*~🌄.png']["taken_year"],
        photos["new"]["size_class"],
    ) == (2021, "large")
    users = latest_verdicts(odd_dir)
    recs = records(store.current("recommendations"))
    assert recs and all(
        photos[rec["file_name"]]["photo_id"] not in users[rec["user_id"]]
        for rec in recs
    )
    assert [row[0] for row in result] == sorted(photos) and sum(
        row[7] for row in result
    ) == len(recs)

    assert_rows_equal(
        image_recommender_end_to_end(spark, odd_dir, output_dir, stages=["chart"]),
        result,
    )
    assert store.versions("user_facets") == [1, 2] and store.versions(
        "recommendations"
    ) == [1]


def test_pipeline_combines_feedback_sources_and_breaks_ties_by_name(
    spark, data_dir, make_input, output_dir
):
    small_dir = data_dir.replace("sf0.01", "sf0.001")
    store = Store(spark, output_dir)
    report = image_recommender_end_to_end(spark, small_dir, output_dir)
    photos = sorted(
        records(store.current("catalog")), key=lambda photo: photo["file_name"]
    )
    ranks = {photo["file_name"]: rank for rank, photo in enumerate(photos)}
    names = {
        photo["photo_id"]: photo["file_name"]
        for photo in read_table(small_dir, "photos")
    }
    named_feedback = [
        row | {"file_name": names.get(row["photo_id"])}
        for row in read_table(small_dir, "photo_feedback")
    ]
    combined_dir = make_input(
        photos=[photo | {"photo_id": rank} for rank, photo in enumerate(photos)],
        photo_feedback=[
            row | {"photo_id": ranks.get(row["file_name"], -1)}
            for row in named_feedback + read_table(small_dir, "image_feedback")
        ],
    )

    def sum_by_photo(sql: str, value: str = "1") -> Counter:
        table = run_sql(
            f"SELECT photo_id, sum({value})::DOUBLE FROM ({sql}) GROUP BY ALL",
            combined_dir,
        )
        return Counter(dict(zip(*table.to_pydict().values(), strict=True)))

    merge_actions = dict(
        upsert_photo_catalog(spark, small_dir)
        .select("file_name", "merge_action")
        .collect()
    )
    hybrid_sql = recommendations_sql.RECOMMEND_HYBRID
    totals = (
        sum_by_photo(shared_sql.likes()),
        sum_by_photo(recommendations_sql.RECOMMEND_COLLABORATIVE),
        sum_by_photo(hybrid_sql),
        sum_by_photo(hybrid_sql, "score"),
    )
    expected = [
        (
            name,
            merge_actions.get(name, "annotated"),
            *(metric[rank] for metric in totals),
        )
        for name, rank in ranks.items()
    ]
    assert_rows_equal(report.drop("size_class", "orientation", "main_color"), expected)
    assert (
        merge_actions.keys() < ranks.keys()
        and not report.where("origin = 'annotated' AND likes > 0").isEmpty()
    )
    evaluation = run_sql(
        recommendations_sql.EVALUATE_RECOMMENDATIONS, combined_dir
    ).to_pylist()
    assert_rows_equal(store.current("evaluation"), (row.values() for row in evaluation))
