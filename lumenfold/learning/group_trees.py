"""Fit one unpruned binary classification tree per group on encoded features, for millions of groups.

Spark first aggregates each group's examples by distinct feature vector, so group size is bounded by
feature cardinality rather than row count. All trees in an Arrow batch are then grown together,
level by level.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count_if, expr, struct

from lumenfold.learning.blocks import to_matrix
from lumenfold.learning.growing import grow_levels
from lumenfold.operators.sizes import repartition_for_compute


def grow_trees(
    tree_ids: np.ndarray, features: np.ndarray, counts: np.ndarray, probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow each tree to full depth and return summary results without storing the tree structure.

    Row `i` of `features` is a distinct feature vector in tree `tree_ids[i]`, with `counts` of negative
    and positive examples. Returns, per tree, the number of correctly classified examples, whether the
    `probe` vector is predicted positive, and the feature importances (normalized impurity decrease).
    """
    n_trees = tree_ids.max() + 1
    correct = np.zeros(n_trees)
    preds = np.zeros(n_trees, bool)
    gains = np.zeros((n_trees, features.shape[1]))
    node_tree = np.arange(n_trees)
    has_probe = np.ones(n_trees, bool)
    for totals, is_internal, feature, threshold, gain, parent, side in grow_levels(
        tree_ids, features, counts
    ):
        np.add.at(correct, node_tree[~is_internal], totals[~is_internal].max(axis=1))
        np.add.at(
            gains, (node_tree[is_internal], feature[is_internal]), gain[is_internal]
        )
        is_probe_leaf = has_probe & ~is_internal
        preds[node_tree[is_probe_leaf]] = (
            totals[is_probe_leaf, 1] >= totals[is_probe_leaf, 0]
        )
        node_tree = node_tree[parent]
        has_probe = has_probe[parent] & ((probe[feature] > threshold)[parent] == side)
    total_gain = gains.sum(axis=1, keepdims=True)
    return (
        correct.astype(np.int64),
        preds,
        gains / np.where(total_gain > 0, total_gain, 1),
    )


def fit_tree_per_group(
    df: DataFrame,
    group_col: str,
    features_col: str,
    is_positive: Column,
    probe: Sequence[float],
) -> DataFrame:
    """Fit a tree per group and return its `examples`, `train_correct`, `probe_positive` and feature `importances`."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cells"].flatten()
            counts = np.column_stack(
                [cells.field("negatives"), cells.field("positives")]
            ).astype(float)
            tree_ids = batch["cells"].value_parent_indices().to_numpy()
            correct, preds, importances = grow_trees(
                tree_ids, to_matrix(cells.field(features_col)), counts, np.array(probe)
            )
            yield pa.record_batch(
                {
                    group_col: batch[group_col],
                    "examples": batch["examples"],
                    "train_correct": correct,
                    "probe_positive": preds,
                    "importances": pa.array(list(importances)),
                }
            )

    counts_df = df.groupBy(group_col, features_col).agg(
        count_if(~is_positive).alias("negatives"),
        count_if(is_positive).alias("positives"),
    )
    groups_df = (
        repartition_for_compute(counts_df, group_col)
        .groupBy(group_col)
        .agg(
            expr("sum(negatives + positives) AS examples"),
            collect_list(struct(features_col, "negatives", "positives")).alias("cells"),
        )
    )
    result_schema = "examples bigint, train_correct bigint, probe_positive boolean, importances array<double>"
    return groups_df.mapInArrow(
        fit_batches, f"{group_col} {dict(df.dtypes)[group_col]}, {result_schema}"
    )
