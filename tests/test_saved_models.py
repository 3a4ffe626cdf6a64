"""Tests for scoring with saved models and for user segmentation."""

from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from lumenfold.learning.blocks import Blocks
from lumenfold.learning.table_trees import DeepTree
from lumenfold.learning.trees import TreeEstimator
from lumenfold.plans.feedback import cluster_users_by_taste
from lumenfold.plans.recommendations import score_new_photos
from lumenfold.plans.wines import CLASSIFIERS, score_unlabelled_wines
from lumenfold.sources.store import Store
from lumenfold.sources.tables import MEASURES
from tests.brute_force import (
    fit_kmeans_centers,
    cost,
    latest_verdicts,
    photo_attributes,
    squared_distances,
)
from tests.odd_tables import SAMPLE_TIMESTAMP
from tests.support import assert_rows_equal, read_table, rows


def test_new_photos_use_training_encodings_centers_and_majority_labels(spark, data_dir):
    attributes = photo_attributes(data_dir)
    train_ids = {
        photo["photo_id"]
        for photo in read_table(data_dir, "photos")
        if (photo["taken_year"] or 9999) < 2021
    }
    vocabularies = [
        sorted(set(values))
        for values in zip(*(attributes[photo] for photo in train_ids), strict=True)
    ]
    codes = {
        photo: [
            vocab.index(value) if value in vocab else None
            for vocab, value in zip(vocabularies, values, strict=True)
        ]
        for photo, values in attributes.items()
    }
    label_counts = defaultdict(Counter)
    for photo, verdict in (
        entry
        for verdicts in latest_verdicts(data_dir).values()
        for entry in verdicts.items()
    ):
        label_counts[attributes[photo]][verdict] += photo in train_ids

    result = rows(score_new_photos(spark, data_dir))
    assert [row[:2] for row in result] == [
        (photo, codes[photo]) for photo in sorted(set(attributes) - train_ids)
    ]
    centers = sorted({tuple(row[2]) for row in result if row[2]})
    points = [codes[photo] for photo in train_ids]
    assert cost(points, centers) <= 1.01 * cost(points, fit_kmeans_centers(points, 2))
    for photo, features, center, prediction in result:
        margin = (
            label_counts[attributes[photo]]["Favorite"]
            - label_counts[attributes[photo]]["NotFavorite"]
        )
        if None in features:
            assert center is prediction is None
        else:
            assert (
                tuple(center)
                == centers[squared_distances([features], centers).argmin()]
            )
            assert (
                prediction == ("Favorite" if margin > 0 else "NotFavorite")
                or not margin
            )


def test_scores_photos_in_new_session_using_only_saved_models(
    spark, make_input, output_dir
):
    def make_photo(photo_id: int, color: str, year: int | None) -> tuple:
        return photo_id, str(photo_id), [color], [], "large", None, year

    feedback = [
        (1, 7, 1, "Favorite", None, SAMPLE_TIMESTAMP),
        (2, 7, 2, "NotFavorite", None, SAMPLE_TIMESTAMP),
    ]
    train_dir = make_input(
        photos=[make_photo(1, "red", 2020), make_photo(2, "blue", 2019)],
        photo_feedback=feedback,
    )
    assert score_new_photos(spark, train_dir, output_dir, stages=["train"]).isEmpty()
    scoring_dir = make_input(
        photos=[
            make_photo(3, "red", 2021),
            make_photo(4, "blue", None),
            make_photo(5, "mauve", 2024),
        ]
    )
    expected = [
        (3, [1, 0, 0, 0], [1.0, 0.0, 0.0, 0.0], "Favorite"),
        (4, [0, 0, 0, 0], [0.0, 0.0, 0.0, 0.0], "NotFavorite"),
        (5, [None, 0, 0, 0], None, None),
    ]
    assert_rows_equal(
        score_new_photos(spark.newSession(), scoring_dir, output_dir, stages=["score"]),
        expected,
    )
    assert_rows_equal(
        Store(spark, output_dir).current("unscored_photos"), [(5, ["mauve"])]
    )
    untrained = score_new_photos(
        spark, make_input(photos=[make_photo(3, "red", 2021)], photo_feedback=[])
    )
    assert_rows_equal(untrained, [(3, [None] * 4, None, None)])


def test_saved_wine_models_agree_with_nearest_centroid_without_retraining(
    spark, data_dir, make_input, output_dir
):
    samples = pd.DataFrame(read_table(data_dir, "wine_samples")).set_index("sample_id")
    measures = list(MEASURES)
    initial_scores = rows(score_unlabelled_wines(spark, data_dir, output_dir))
    unlabelled = samples.index[samples["cultivar"].isna()]
    assert [row[:2] for row in initial_scores] == sorted(
        (sample_id, name) for sample_id in unlabelled for name in CLASSIFIERS
    )

    scoring_dir = make_input(
        wine_samples=[
            row | {"cultivar": None} for row in read_table(data_dir, "wine_samples")
        ]
    )
    with (
        mock.patch.object(Blocks, "train") as mock_train,
        mock.patch.object(TreeEstimator, "fit") as mock_tree_fit,
        mock.patch.object(DeepTree, "fit") as mock_deep_tree_fit,
    ):
        scored = score_unlabelled_wines(
            spark, scoring_dir, output_dir, stages=["score"]
        )
    assert (
        not mock_train.called
        and not mock_tree_fit.called
        and not mock_deep_tree_fit.called
    )
    assert [
        row for row in rows(scored) if pd.isna(samples["cultivar"][row[0]])
    ] == initial_scores

    train = samples.dropna()
    scaled = (
        ((samples[measures] - train[measures].mean()) / train[measures].std(ddof=0))
        .dropna()
        .sort_index()
    )
    centroids = scaled.groupby(samples["cultivar"]).mean()
    for _, result in (
        scored.toPandas().set_index("sample_id").sort_index().groupby("model_name")
    ):
        assert result["predicted"].isna().equals(result["standardized"].isna())
        assert np.allclose(np.stack(result["standardized"].dropna()), scaled, atol=1e-9)
        nearest = centroids.index[squared_distances(scaled, centroids).argmin(axis=1)]
        assert (result["predicted"].dropna() == nearest).mean() > 0.7


def test_predictions_are_null_without_labelled_wines(spark, make_input):
    result = score_unlabelled_wines(spark, make_input(wine_samples=[(4, *[0.5] * 8)]))
    assert_rows_equal(result, [(4, name, None, None) for name in CLASSIFIERS])


def test_users_are_segmented_by_liked_attribute_proportions(spark, tables):
    colors = "black blue brown gray green orange red white yellow".split()
    features = [
        *((0, color) for color in colors),
        *((2, size) for size in ("thumbnail", "medium", "large")),
    ]
    features += [
        (3, orientation) for orientation in ("landscape", "portrait", "square")
    ]
    attributes = photo_attributes(tables)
    expected = []
    for user, verdicts in latest_verdicts(tables).items():
        if liked := [
            attributes[photo]
            for photo, verdict in verdicts.items()
            if verdict == "Favorite"
        ]:
            expected.append(
                (
                    user,
                    len(liked),
                    [
                        np.mean([attrs[i] == value for attrs in liked])
                        for i, value in features
                    ],
                )
            )
    segments = cluster_users_by_taste(spark, tables)
    assert_rows_equal(segments.select("user_id", "liked_photos", "taste"), expected)

    result = segments.toPandas()
    preferences = np.stack(result["taste"])
    clusters = result.groupby("cluster_no")
    k = min(10, len(np.unique(preferences, axis=0)))
    assert (
        list(clusters.groups) == list(range(1, k + 1))
        and clusters.size().is_monotonic_decreasing
    )
    for _, members in clusters:
        assert set(members["cluster_size"]) == {len(members)}
        assert members["center"].iloc[0] == pytest.approx(
            np.stack(members["taste"]).mean(axis=0)
        )
    assert ((preferences - np.stack(result["center"])) ** 2).sum() <= 1.08 * cost(
        preferences, fit_kmeans_centers(preferences, k)
    ) + 1e-12
