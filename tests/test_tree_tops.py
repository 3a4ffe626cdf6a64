"""Tests that each upper level of a deep tree takes one pass to fit and no extra pass to predict."""

import numpy as np
import pytest

from lumenfold.learning.models import Examples
from lumenfold.learning.table_trees import DeepTree
from lumenfold.sources.local import from_rows
from tests.costs import scratch_plans, started_jobs
from tests.support import assert_rows_equal, rows


@pytest.fixture
def examples(spark) -> Examples:
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.normal(size=600), rng.integers(3, size=600), np.zeros(600)]
    )
    labels = np.where(
        rng.random(600) < 0.1,
        rng.integers(3, size=600),
        (points[:, :2] > 0).sum(axis=1),
    )
    train_rows = [(i, point, labels[i]) for i, point in enumerate(points)]
    return Examples.of(
        from_rows(spark, train_rows, "id bigint, features array<double>, label int"),
        ["id"],
        "label",
    )


def test_fit_shuffles_once_per_level_and_predict_uses_no_joins(spark, examples):
    with started_jobs(spark) as jobs:
        tree = DeepTree(6, task_cells=80).fit(examples)
    assert len(jobs) <= 12 + 2 * 6
    with scratch_plans() as plans:
        predictions_df = tree.predict(examples.rows)
    assert not any("Join" in plan for plan in plans)
    assert rows(predictions_df) == rows(
        DeepTree(6).fit(examples).predict(examples.rows)
    )


def test_fit_materializes_cells_once_and_builds_subtrees_in_one_pass(spark, examples):
    with scratch_plans() as plans:
        tree = DeepTree(6, task_cells=80).fit(examples)
    assert len(plans) == 2
    assert tree.nodes.selectExpr("count(DISTINCT length(subtree))").first()[0] > 1
    single_task_tree = DeepTree(6).fit(examples)
    node_cols = ["_path", "feature", "threshold", "gain", "counts"]
    assert rows(tree.nodes.select(node_cols)) == rows(
        single_task_tree.nodes.select(node_cols)
    )
    assert_rows_equal(
        tree.importances(spark, "abc"), rows(single_task_tree.importances(spark, "abc"))
    )
