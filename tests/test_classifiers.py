"""Test classifiers against a nearest-centroid baseline on held-out rows, and on problems with known solutions."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from lumenfold.learning import blocks
from lumenfold.learning.blocks import Block
from lumenfold.learning.models import Examples, TrainingContext
from lumenfold.learning.neural import NeuralNetwork, loss_and_gradient
from lumenfold.learning.perceptron import Perceptron
from lumenfold.learning.svm import SupportVectors
from lumenfold.learning.trees import TreeEstimator
from lumenfold.plans import wines
from lumenfold.sources.local import from_rows
from lumenfold.sources.store import Store
from lumenfold.sources.tables import MEASURES
from tests.brute_force import centroid_accuracy
from tests.support import read_table, records, rows

MEASURE_COLUMNS = list(MEASURES)


@pytest.fixture(scope="module")
def scans(data_dir) -> list[dict]:
    full_size_scans = [
        scan
        for scan in read_table(data_dir, "digit_scans")
        if len(scan["pixels"] or []) == 64
    ]
    return sorted(
        (
            scan
            for scan in full_size_scans
            if None not in (scan["digit"], *scan["pixels"])
        ),
        key=lambda scan: scan["scan_id"],
    )


@pytest.fixture(scope="module")
def samples(data_dir) -> pd.DataFrame:
    return (
        pd.DataFrame(read_table(data_dir, "wine_samples"))
        .dropna()
        .set_index("sample_id")
        .sort_index()
    )


def compute_digit_baseline_accuracy(scans: list[dict], train_size: int) -> float:
    splits = scans[:train_size], scans[len(scans) // 2 :]
    return centroid_accuracy(
        *(
            [scan[name] for scan in split]
            for split in splits
            for name in ("pixels", "digit")
        )
    )


@pytest.mark.parametrize(
    ("job", "name", "allowance"),
    [
        (wines.wine_decision_tree, "wine_tree", 0.08),
        (wines.wine_random_forest, "wine_forest", 0.18),
        (wines.wine_perceptron, "wine_perceptron", 0.12),
        (wines.wine_mlp, "wine_mlp", 0.04),
        (wines.wine_kernel_svm, "wine_svm", 0.03),
    ],
)
def test_wine_classifiers(spark, data_dir, output_dir, samples, job, name, allowance):
    predictions = (
        job(spark, data_dir, output_dir).toPandas().set_index("sample_id").sort_index()
    )
    is_train = predictions["split_name"] == "train"
    assert predictions["cultivar"].equals(samples["cultivar"])
    assert all(
        abs(group.sum() - 0.7 * len(group)) < 1
        for _, group in is_train.groupby(predictions["cultivar"])
    )

    train = samples[is_train][MEASURE_COLUMNS]
    scaled = (samples[MEASURE_COLUMNS] - train.mean()) / train.std(ddof=0)
    baseline = centroid_accuracy(
        scaled[is_train],
        samples["cultivar"][is_train],
        scaled[~is_train],
        samples["cultivar"][~is_train],
    )
    assert (predictions["predicted"] == predictions["cultivar"])[
        ~is_train
    ].mean() >= baseline - allowance

    store = Store(spark, output_dir)
    scaling = store.current(f"{name}_scaling").toPandas().sort_values("position")
    assert np.allclose(scaling["mean"], train.mean()) and np.allclose(
        scaling["variance"], train.var(ddof=0)
    )
    assert store.current(f"{name}_rejected").count() + len(predictions) == len(
        read_table(data_dir, "wine_samples")
    )


@pytest.mark.parametrize(
    "job",
    [
        wines.wine_decision_tree,
        wines.wine_random_forest,
        wines.wine_perceptron,
        wines.wine_mlp,
        wines.wine_kernel_svm,
    ],
)
def test_single_class_with_constant_features(spark, make_input, job):
    data_dir = make_input(
        wine_samples=[(sample_id, *[0.1] * 8, "only") for sample_id in range(4)]
    )
    assert Counter(row[2:] for row in rows(job(spark, data_dir))) == {
        ("train", "only"): 3,
        ("test", "only"): 1,
    }


def test_compare_svm_kernels(spark, data_dir, output_dir, samples):
    results = records(wines.compare_svm_kernels(spark, data_dir, output_dir))
    predictions = Store(spark, output_dir).current("kernels_predictions").toPandas()
    assert sorted(result["kernel"] for result in results) == ["linear", "poly", "rbf"]
    for result in results:
        kernel_preds = predictions[predictions["kernel"] == result["kernel"]]
        assert (
            result["test_rows"]
            == len(kernel_preds)
            == -(-33 * len(samples) // 100)
            == len(samples) - result["train_rows"]
        )
        assert (
            result["correct"]
            == (kernel_preds["cultivar"] == kernel_preds["predicted"]).sum()
        )
        assert (
            result["accuracy"]
            >= samples["cultivar"].value_counts(normalize=True).max() + 0.3
        )


def gini(counts: np.ndarray) -> np.ndarray:
    return 1 - ((counts / counts.sum(axis=-1, keepdims=True)) ** 2).sum(axis=-1)


def best_split_impurity(node_rows: pd.DataFrame, feature: str) -> float:
    left = pd.crosstab(node_rows[feature], node_rows["cultivar"]).cumsum().to_numpy()
    return min(
        sum(gini(side) * side.sum(axis=1) for side in (left[:-1], left[-1] - left[:-1]))
    ) / len(node_rows)


def test_tree_node_statistics_match_training_rows(spark, data_dir, samples):
    nodes = {
        node["node_path"]: node
        for node in records(wines.decision_tree_nodes(spark, data_dir))
    }
    classes = sorted(set(samples["cultivar"]))

    def check_subtree(path: str, node_rows: pd.DataFrame) -> float:
        node = nodes.pop(path)
        counts = np.array([(node_rows["cultivar"] == name).sum() for name in classes])
        assert len(path) <= len("root") + 3 and node["class_counts"] == list(counts)
        assert (node["impurity"], node["class_name"]) == (
            pytest.approx(gini(counts)),
            classes[counts.argmax()],
        )
        if node["feature"]:
            is_left = node_rows[node["feature"]] <= node["threshold"]
            split_impurity = (
                check_subtree(path + "L", node_rows[is_left])
                + check_subtree(path + "R", node_rows[~is_left])
            ) / len(node_rows)
            assert (
                len(node_rows) < 200
                or split_impurity
                <= min(best_split_impurity(node_rows, name) for name in MEASURES) + 0.01
            )
        return gini(counts) * len(node_rows)

    check_subtree("root", samples)
    assert not nodes


def test_feature_importances_match_saved_nodes(spark, data_dir, output_dir, samples):
    actual = (
        wines.feature_importance(spark, data_dir, output_dir)
        .toPandas()
        .set_index(["model_name", "feature"])
    )
    assert len(actual) == 16 and set(actual["rows_used"]) == {len(samples)}
    best_feature, *_, worst_feature = sorted(
        MEASURES, key=lambda name: best_split_impurity(samples, name)
    )
    for model in ("tree", "forest"):
        nodes = {
            (node["tree_no"], node["node_path"]): node
            for node in records(Store(spark, output_dir).current(f"{model}_nodes"))
        }
        weighted_impurity = {
            key: node["impurity"] * sum(node["class_counts"])
            for key, node in nodes.items()
        }
        gains = np.zeros((10, len(MEASURES)))
        for (tree, path), node in nodes.items():
            if node["feature"]:
                gains[tree, MEASURES.index(node["feature"])] += (
                    weighted_impurity[tree, path]
                    - weighted_impurity[tree, path + "L"]
                    - weighted_impurity[tree, path + "R"]
                )
        importances = actual["importance"][model]
        assert np.allclose(
            importances[MEASURE_COLUMNS],
            np.mean([tree / tree.sum() for tree in gains if tree.any()], axis=0),
        )
        assert importances[best_feature] > importances[worst_feature]


def make_examples(spark, features, labels) -> Examples:
    data = [
        (row_id, list(map(float, point)), int(label))
        for row_id, (point, label) in enumerate(zip(features, labels, strict=True))
    ]
    return Examples.of(
        from_rows(spark, data, "id bigint, features array<double>, label int"),
        ["id"],
        "label",
    )


def training_accuracy(model, examples: Examples) -> float:
    return (
        model.predict(examples.rows).where("label = predicted").count() / examples.size
    )


@pytest.mark.parametrize(
    "estimator",
    [
        Perceptron(),
        NeuralNetwork((8,)),
        SupportVectors("linear", cost=10),
        TreeEstimator(),
    ],
    ids=repr,
)
def test_fits_linearly_separable_bits_perfectly(spark, estimator):
    bits = np.array(list(product([0, 1], repeat=4)))
    examples = make_examples(spark, bits, bits[:, 0])
    assert training_accuracy(estimator.fit(examples), examples) == 1


@pytest.mark.parametrize(
    "estimator",
    [
        NeuralNetwork((20, 20)),
        SupportVectors("rbf", cost=10),
        SupportVectors("poly", degree=2),
    ],
    ids=repr,
)
def test_fits_circular_boundary_across_blocks_and_reloads_model(
    spark, output_dir, monkeypatch, estimator
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 100)
    points = np.random.default_rng(0).normal(size=(1200, 2))
    examples = make_examples(spark, points, np.linalg.norm(points, axis=1) > 1.2)
    model = estimator.fit(examples)
    loaded_model = type(model).from_table(
        Store(spark, output_dir).publish("model", model.table(spark))
    )
    assert (
        training_accuracy(loaded_model, examples)
        == training_accuracy(model, examples)
        > 0.97
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    flat_params = rng.normal(size=4 * 5 + 6 * 3)
    batch = Block(
        0,
        rng.normal(size=(9, 3)),
        rng.integers(0, 3, 9),
        rng.uniform(1, 2, 9),
        np.zeros(9),
    )

    def evaluate(params: np.ndarray) -> tuple:
        return loss_and_gradient(
            [params[:20].reshape(4, 5), params[20:].reshape(6, 3)], batch, 0.3
        )

    numerical_grad = [
        (evaluate(flat_params + step)[0] - evaluate(flat_params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(flat_params))
    ]
    assert np.allclose(evaluate(flat_params)[1], numerical_grad, atol=1e-6)


def test_epochs_per_pass_is_independent_of_block_size():
    for size in (16, 4_000):
        learner, batch_sizes = (
            Perceptron(epochs_per_pass=3).learner(TrainingContext(2, None)),
            [],
        )
        learner.descend = (
            lambda state, width, batches: batch_sizes.extend(
                len(batch.labels) for batch in batches
            )
            or 1.0
        )
        learner.summarize(
            Block(
                0,
                np.ones((size, 1)),
                np.zeros(size, int),
                np.ones(size),
                np.zeros(size),
            )
        )
        assert sum(batch_sizes) == 3 * size


def test_max_rows_limits_tree_size_on_random_labels(spark):
    rng = np.random.default_rng(0)
    examples = make_examples(
        spark, rng.normal(size=(2_000, 2)), rng.integers(2, size=2_000)
    )
    assert 10 < TreeEstimator(max_rows=100).fit(examples).fitted.numNodes < 200
