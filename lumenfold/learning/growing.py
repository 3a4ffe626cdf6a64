"""Grow many Gini decision trees level by level within one task, from class counts per distinct feature vector."""

from collections.abc import Iterator
from math import inf
from typing import NamedTuple

import numpy as np


class TreeLevel(NamedTuple):
    """All nodes at one depth. Node `i` of the next level is child `side[i]` of node `parent[i]` in this level."""

    totals: np.ndarray
    inner: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    parent: np.ndarray
    side: np.ndarray


def gini_gains(
    left: np.ndarray, right: np.ndarray, is_valid_split: np.ndarray
) -> np.ndarray:
    """Compute each split's Gini gain from its class counts, or -1 if it is invalid or its right child is empty."""
    left_size = left.sum(axis=1)
    right_size = right.sum(axis=1)
    return np.divide(
        ((left * right_size[:, None] - right * left_size[:, None]) ** 2).sum(axis=1),
        left_size * right_size * (left_size + right_size),
        out=np.full(len(left), -1.0),
        where=(right_size > 0) & is_valid_split,
    )


def threshold_between(value: np.ndarray, next_value: np.ndarray) -> np.ndarray:
    midpoint = (value + next_value) / 2
    # The midpoint of two adjacent doubles may round up to the larger one.
    return np.where(midpoint < next_value, midpoint, value)


def _find_best_splits(
    node_ids: np.ndarray, offsets: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best Gini gain on one feature (-1 if constant) and the lowest threshold that achieves it.

    Rows must be sorted by node and value. `offsets` holds the index of each node's first row.
    """
    cumulative = counts.cumsum(axis=0)
    left = cumulative - (cumulative - counts)[offsets][node_ids]
    right = np.add.reduceat(counts, offsets)[node_ids] - left
    next_values = np.roll(values, -1)
    gains = gini_gains(left, right, next_values > values)
    max_indices = np.flatnonzero(gains == np.maximum.reduceat(gains, offsets)[node_ids])
    best = max_indices[np.searchsorted(max_indices, offsets)]
    return gains[best], threshold_between(values[best], next_values[best])


def grow_levels(
    node_ids: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    max_depth: float = inf,
) -> Iterator[TreeLevel]:
    """Yield tree levels top-down until every leaf is pure, has a single feature vector, or reaches `max_depth`.

    Row `i` starts at root `node_ids[i]` and has per-class counts `counts[i]`. Ties between splits are broken by
    the lowest feature index.
    """
    sort_orders = [np.lexsort((values, node_ids)) for values in features.T]
    while len(rows := sort_orders[0]):
        nodes = node_ids[rows]
        offsets = np.flatnonzero(np.diff(nodes, prepend=-1))
        totals = np.add.reduceat(counts[rows], offsets)
        splits = [
            _find_best_splits(nodes, offsets, values[order], counts[order])
            for values, order in zip(features.T, sort_orders, strict=True)
        ]
        gains, thresholds = np.stack(splits, axis=2)
        feature = gains.argmax(axis=1)
        gain, threshold = (
            array[np.arange(len(feature)), feature] for array in (gains, thresholds)
        )
        is_internal = (
            (gain >= 0) & (np.count_nonzero(totals, axis=1) > 1) & (max_depth > 0)
        )
        yield TreeLevel(
            totals,
            is_internal,
            feature,
            threshold,
            gain,
            np.flatnonzero(is_internal).repeat(2),
            np.tile([0, 1], is_internal.sum()),
        )

        children = 2 * (is_internal.cumsum() - 1)[nodes] + (
            features[rows, feature[nodes]] > threshold[nodes]
        )
        node_ids, max_depth = np.full(len(features), -1), max_depth - 1
        node_ids[rows] = np.where(is_internal[nodes], children, -1)
        sort_orders = [order[node_ids[order] >= 0] for order in sort_orders]
        sort_orders = [
            order[np.argsort(node_ids[order], kind="stable")] for order in sort_orders
        ]
