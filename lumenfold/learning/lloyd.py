"""Weighted k-means routines for data that fits in a single task, such as an image's colors or a block of rows."""

import numpy as np

CHUNK_ROWS = 4096
MAX_STEPS = 300


def _partial_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the `[point, center]` matrix of squared distances, minus each point's squared norm."""
    return points @ (-2 * centers.T) + (centers * centers).sum(axis=1)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    chunks = np.split(points, range(CHUNK_ROWS, len(points), CHUNK_ROWS))
    return np.concatenate(
        [_partial_squared_distances(chunk, centers).argmin(axis=1) for chunk in chunks]
    )


def rowwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def cluster_sums(
    labels: np.ndarray, k: int, weights: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight followed by its weighted sum of each column."""
    return np.stack(
        [np.bincount(labels, weights * column, k) for column in (1, *columns)], axis=1
    )


def seed_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `k` distinct initial centers using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""

    def sample_indices(sampling_weights: np.ndarray, count: int) -> np.ndarray:
        cumulative = sampling_weights.cumsum()
        return cumulative.searchsorted((1 - rng.random(count)) * cumulative[-1])

    center_indices = list(sample_indices(weights, 1))
    sq_dists = rowwise_squared_distances(points, points[center_indices[0]])
    while len(center_indices) < k and sq_dists.any():
        candidates = sample_indices(weights * sq_dists, 3 + int(np.log(k)))
        candidate_sq_dists = np.minimum(
            sq_dists, [rowwise_squared_distances(points, points[i]) for i in candidates]
        )
        best = (candidate_sq_dists @ weights).argmin()
        center_indices.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
    return points[center_indices]


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, tolerance: float
) -> tuple:
    """Run Lloyd's algorithm until the relative cost improvement is at most `tolerance`.

    Returns the cost, centers and cluster weights. Empty clusters are reseeded with the point farthest from its
    assigned center, so no returned cluster is empty.
    """
    cost = np.inf
    for _ in range(MAX_STEPS):
        labels = nearest(points, centers)
        sq_dists = rowwise_squared_distances(points, centers[labels])
        previous_cost, cost = cost, sq_dists @ weights
        while (sizes := np.bincount(labels, minlength=len(centers))).min() == 0:
            labels[np.where(sizes[labels] > 1, sq_dists, -1).argmax()] = sizes.argmin()
        sums = cluster_sums(labels, len(centers), weights, *points.T)
        centers = sums[:, 1:] / sums[:, :1]
        if previous_cost - cost <= tolerance * cost:
            break
    return cost, centers, sums[:, 0]


def fit_with_restarts(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_init: int,
    rng: np.random.Generator,
    tolerance: float,
) -> tuple:
    """Run k-means `n_init` times and return the centers and cluster weights of the lowest-cost run."""
    runs = (
        run_lloyd(points, weights, seed_centers(points, weights, k, rng), tolerance)
        for _ in range(n_init)
    )
    return min(runs, key=lambda run: run[0])[1:]
