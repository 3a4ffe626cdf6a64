"""Tests that table-backed decision trees match a recursive reference, for both distributed and single-task fits."""

from fractions import Fraction
from itertools import pairwise, product
from math import inf

import numpy as np
import pytest

from lumenfold.learning.models import Examples
from lumenfold.learning.table_trees import DeepTree, TableTree
from lumenfold.operators import timelines
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from tests.support import assert_rows_equal, rows

FEATURE_NAMES = ["a", "b", "c"]
SCHEMA = "id bigint, features array<double>, label int, votes bigint"


def brute_force_tree(
    points: np.ndarray, labels: np.ndarray, max_depth: float, path: str = "root"
) -> dict[str, tuple]:
    """Return each node's feature, threshold, gain and class counts by evaluating every split in exact arithmetic."""

    def weighted_gini(node_labels: np.ndarray) -> Fraction:
        return len(node_labels) - Fraction(
            int((np.bincount(node_labels) ** 2).sum()), len(node_labels)
        )

    counts = np.bincount(labels, minlength=3).tolist()
    splits = [
        (
            weighted_gini(labels[values <= low]) + weighted_gini(labels[values > low]),
            feature,
            (low + high) / 2,
        )
        for feature, values in enumerate(points.T)
        for low, high in pairwise(np.unique(values).tolist())
    ]
    if not (splits and max_depth and weighted_gini(labels)):
        return {path: (None, None, 0, counts)}
    split_impurity, feature, threshold = min(splits)
    nodes = {path: (feature, threshold, weighted_gini(labels) - split_impurity, counts)}
    left_mask = points[:, feature] <= threshold
    for side, mask in (("L", left_mask), ("R", ~left_mask)):
        nodes |= brute_force_tree(
            points[mask], labels[mask], max_depth - 1, path + side
        )
    return nodes


def get_leaf_class_counts(
    nodes: dict[str, tuple], point: np.ndarray, path: str = "root"
) -> list[int]:
    feature, threshold, _, counts = nodes[path]
    return (
        counts
        if feature is None
        else get_leaf_class_counts(
            nodes, point, path + "LR"[int(point[feature] > threshold)]
        )
    )


@pytest.mark.parametrize(
    ("settings", "fixture"),
    [
        (DeepTree(), "spark"),
        (DeepTree(inf, 150), "spark"),
        (DeepTree(1, 20), "without_broadcasts"),
    ],
)
def test_nodes_importances_and_predictions_match_brute_force(
    request, spark, output_dir, monkeypatch, settings, fixture
):
    request.getfixturevalue(fixture)
    monkeypatch.setattr(timelines, "MIN_SPAN_ROWS", 20)
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(400, 3)).round(2), np.zeros((200, 3))])
    labels = np.where(
        rng.random(600) < 0.2,
        rng.integers(3, size=600),
        (points[:, :2] > 0).sum(axis=1),
    )
    train_df = from_rows(
        spark, [(i, point, labels[i], 1) for i, point in enumerate(points)], SCHEMA
    )
    store = Store(spark, output_dir)
    expected = brute_force_tree(points, labels, settings.max_depth)

    nodes_df = settings.fit(Examples.of(train_df, ["id"], "label")).save(
        store, "tree", FEATURE_NAMES
    )
    expected_rows = [
        (path, dict(enumerate(FEATURE_NAMES)).get(i), threshold, counts)
        for path, (i, threshold, _, counts) in expected.items()
    ]
    assert_rows_equal(
        nodes_df.select("node_path", "feature", "threshold", "class_counts"),
        expected_rows,
    )

    tree = TableTree.load(store, "tree")
    test_points = np.vstack([rng.normal(size=(500, 3)), points])
    assert tree.nodes.where("subtree IS NULL").isEmpty() == (settings.task_cells > 400)
    gains = [
        sum(gain for feature, _, gain, _ in expected.values() if feature == i)
        for i in range(3)
    ]
    assert_rows_equal(
        tree.importances(spark, FEATURE_NAMES),
        [(name, float(gains[i] / sum(gains))) for i, name in enumerate(FEATURE_NAMES)],
    )
    result_df = tree.leaf_counts(
        from_rows(spark, enumerate(test_points), "id int, features array<double>"),
        task_rows=100,
    )
    assert_rows_equal(
        result_df.drop("features"),
        [
            (i, get_leaf_class_counts(expected, point))
            for i, point in enumerate(test_points)
        ],
    )


def test_distributed_fit_matches_single_task_fit(spark):
    points = list(product(range(4), repeat=3))
    weights = np.random.default_rng(0).integers(1, 4, (len(points), 2))
    weights[:16, 1] = 0
    train_rows = [
        (i, list(point), label, int(weights[i, label]))
        for i, point in enumerate(points)
        for label in (0, 1)
    ]
    examples = Examples.of(
        from_rows(spark, train_rows, SCHEMA), ["id", "label"], "label", "votes"
    )
    distributed_tree = DeepTree(task_cells=12).fit(examples)
    single_task_tree = DeepTree().fit(examples)
    test_points = np.vstack(
        [points, np.random.default_rng(1).uniform(-1, 4, (2_000, 3))]
    )
    test_points = from_rows(
        spark, enumerate(test_points), "id int, features array<double>"
    )
    actual = rows(distributed_tree.leaf_counts(test_points))
    assert [counts for *_, counts in actual[16:64]] == weights[
        16:
    ].tolist() and actual == rows(single_task_tree.leaf_counts(test_points))
    assert rows(distributed_tree.nodes.select("_path", "counts")) == rows(
        single_task_tree.nodes.select("_path", "counts")
    )


def test_splits_adjacent_doubles_and_breaks_ties_by_lowest_class(spark):
    just_below_one = np.nextafter(1.0, 0)
    train_df = from_rows(
        spark, [(0, [just_below_one], 5, 1), (1, [1.0], 7, 1), (2, [1.0], 6, 1)], SCHEMA
    )
    tree = DeepTree().fit(Examples.of(train_df, ["id"], "label"))
    assert_rows_equal(
        tree.predict(train_df).select("id", "predicted"), [(0, 5), (1, 6), (2, 6)]
    )
