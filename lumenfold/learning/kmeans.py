"""Distributed weighted k-means that fits multiple values of k and multiple restarts at once."""

import time
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, get, transform

from lumenfold.functions.columns import ColumnOrName, as_column, let, nested_literal
from lumenfold.functions.draws import SEED
from lumenfold.functions.vectors import squared_distance
from lumenfold.learning.blocks import Block, Blocks
from lumenfold.learning.lloyd import (
    MAX_STEPS,
    cluster_sums,
    nearest,
    seed_centers,
    rowwise_squared_distances,
)
from lumenfold.sources.local import from_rows

SEEDING_ROUNDS = 3
OVERSAMPLING = 4
MIN_DRAWS = 32
TOLERANCE = 1e-4
CLUSTERS_SCHEMA = (
    "cluster_no int, center array<double>, cluster_size bigint, squared_error double"
)


@dataclass(frozen=True)
class Clustering:
    """Cluster centers in ascending order, with each cluster's total weight and squared error.

    `seconds` is the compute time of all restarts, summed across tasks.
    """

    centers: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    seconds: float

    @property
    def size(self) -> int:
        return round(self.sizes.sum())

    @property
    def cost(self) -> float:
        return float(self.errors.sum())

    def assign(self, features: ColumnOrName) -> Column:
        """Return the zero-based index of the nearest center."""
        centers = nested_literal(self.centers.tolist(), "array<array<double>>")
        sq_dists = let(
            as_column(features),
            lambda point: transform(
                centers, lambda center: squared_distance(point, center)
            ),
        )
        return let(
            sq_dists, lambda dists: array_position(dists, array_min(dists)) - 1
        ).cast("int")

    def rows(self) -> list[tuple]:
        columns = (
            self.centers.tolist(),
            self.sizes.round().astype(int).tolist(),
            self.errors.tolist(),
        )
        return [
            (cluster_no, *row)
            for cluster_no, row in enumerate(zip(*columns, strict=True))
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        return from_rows(spark, self.rows(), CLUSTERS_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Clustering":
        rows = sorted(table.collect())
        return cls(
            *(np.array([row[i] for row in rows]) for i in (1, 2, 3)), seconds=0.0
        )

    def center(self, cluster_no: Column) -> Column:
        return get(
            nested_literal(self.centers.tolist(), "array<array<double>>"), cluster_no
        )


NO_CLUSTERS = Clustering(np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)


class _LloydRun:
    """A single run of Lloyd's algorithm. `result` always describes the centers evaluated in the latest pass."""

    def __init__(self, centers: np.ndarray, candidates: np.ndarray, tolerance: float):
        self.centers = centers
        self.candidates = candidates
        self.tolerance = tolerance
        self.seconds = 0.0
        self.steps = 0
        self.result = None
        self.done = False

    def summarize(self, block: Block) -> np.ndarray:
        start_time = time.perf_counter()
        labels = nearest(block.features, self.centers)
        sq_dists = rowwise_squared_distances(block.features, self.centers[labels])
        sums = cluster_sums(
            labels, len(self.centers), block.weights, sq_dists, *block.features.T
        )
        return np.append(sums, time.perf_counter() - start_time)

    def _step(
        self, total: np.ndarray, prior_weights: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, bool]:
        """Update each center to the mean of its points and its current position, weighted by `prior_weights`.

        Returns the weight assigned to each center, and whether the run has converged or reached `MAX_STEPS`.
        """
        sums = total[:-1].reshape(len(self.centers), -1)
        sizes = sums[:, 0]
        errors = sums[:, 1]
        order = np.lexsort(self.centers.T[::-1])
        self.seconds, self.steps = self.seconds + total[-1], self.steps + 1
        self.result = Clustering(
            self.centers[order], sizes[order], errors[order], self.seconds
        )
        total_weights = np.where(sizes > 0, sizes + prior_weights, 1)
        shifts = (sums[:, 2:] - sizes[:, None] * self.centers) / total_weights[:, None]
        self.centers = self.centers + shifts
        return (
            sizes,
            sizes @ rowwise_squared_distances(shifts, 0)
            <= self.tolerance * errors.sum()
            or self.steps >= MAX_STEPS,
        )

    def absorb(self, total: np.ndarray) -> None:
        previous_cost = self.result.cost if self.result else np.inf
        sizes, should_stop = self._step(total)
        self.done = should_stop or self.result.cost >= previous_cost
        if not sizes.all() and self.steps < MAX_STEPS:
            # Reseed an empty cluster with the candidate farthest from its nearest center. Candidates are data points.
            sq_dists = rowwise_squared_distances(
                self.candidates, self.centers[nearest(self.candidates, self.centers)]
            )
            self.centers[sizes.argmin()], self.done = (
                self.candidates[sq_dists.argmax()],
                False,
            )


class _MiniBatchRun(_LloydRun):
    """A mini-batch k-means run. Each center's learning rate decays as its cumulative weight (`seen`) grows."""

    seen: np.ndarray | float = 0.0

    def absorb(self, total: np.ndarray) -> None:
        batch_weights, self.done = self._step(total, self.seen)
        self.seen = self.seen + batch_weights


def _sample_candidate_centers(
    blocks: Blocks, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct candidates for up to `k` initial centers, with the total weight of the points nearest to each.

    This is the k-means|| oversampling step (Bahmani et al., 2012): each round samples from all rows in proportion
    to their weight times their squared distance to the nearest existing candidate.
    """

    def sampling_keys(block: Block) -> np.ndarray:
        sq_dists = (
            1
            if points is None
            else rowwise_squared_distances(
                block.features, points[nearest(block.features, points)]
            )
        )
        variates = np.random.default_rng([seed, rounds, block.no]).exponential(
            size=len(block.weights)
        )
        with np.errstate(divide="ignore"):
            return variates / (block.weights * sq_dists)

    points, rounds = None, 0
    while rounds < SEEDING_ROUNDS or (len(points) < k and rounds < SEEDING_ROUNDS + k):
        sampled = blocks.smallest(sampling_keys, max(OVERSAMPLING * k, MIN_DRAWS))
        if not len(sampled):
            break
        points, rounds = (
            np.unique(
                sampled if points is None else np.vstack([points, sampled]), axis=0
            ),
            rounds + 1,
        )
    (weights,) = blocks.sum(
        [
            lambda block: np.bincount(
                nearest(block.features, points), block.weights, len(points)
            )
        ]
    )
    return points[weights > 0], weights[weights > 0]


def kmeans_sweep(
    blocks: Blocks,
    k_values: Iterable[int],
    starts: int,
    *,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    batch_size: int | None = None,
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering out of `starts` runs for each k.

    Each run is initialized with k data points chosen by k-means||, or fewer if there are not enough distinct points.
    Lloyd iterations run on the executors, with all k values and restarts sharing the same passes, until the
    relative cost improvement from updating the centers falls below `tolerance`.
    If `batch_size` is set, each iteration uses a random mini-batch of roughly that total weight (Sculley, 2010),
    and a final pass evaluates the centers on all rows.
    """
    k_values = list(k_values)
    if not blocks.size:
        return dict.fromkeys(k_values, NO_CLUSTERS)
    rng = np.random.default_rng([seed, batch_size or 0])
    points, weights = _sample_candidate_centers(
        blocks, max(k_values, default=1), rng.integers(2**32)
    )

    def select_best(restarts: list[_LloydRun]) -> Clustering:
        best_result = min(
            (run.result for run in restarts), key=lambda result: result.cost
        )
        return replace(best_result, seconds=sum(run.seconds for run in restarts))

    run_cls = _LloydRun if batch_size is None else _MiniBatchRun
    runs = {
        k: [
            run_cls(seed_centers(points, weights, k, rng), points, tolerance)
            for _ in range(starts)
        ]
        for k in k_values
    }
    all_runs = [run for restarts in runs.values() for run in restarts]
    if batch_size is None:
        blocks.train(all_runs)
    else:
        blocks.train_on_batches(
            all_runs, batch_size / weights.sum(), rng.integers(2**32)
        )
        blocks.advance(all_runs)
    return {k: select_best(restarts) for k, restarts in runs.items()}


def kmeans(blocks: Blocks, k: int, starts: int, **options) -> Clustering:
    """Run `kmeans_sweep` for a single k."""
    return kmeans_sweep(blocks, [k], starts, **options)[k]


def cluster_means(blocks: Blocks, clustering: Clustering) -> np.ndarray:
    """Compute each cluster's exact mean, which may differ from its center within the convergence tolerance."""
    centers = clustering.centers
    if not len(centers):
        return centers

    def aggregate_block(block: Block) -> np.ndarray:
        return cluster_sums(
            nearest(block.features, centers),
            len(centers),
            block.weights,
            *block.features.T,
        )

    sums = blocks.sum([aggregate_block])[0].reshape(len(centers), -1)
    return sums[:, 1:] / sums[:, :1]


def match_centers(spark: SparkSession, **clusterings: Clustering) -> DataFrame:
    """Match each center of two named clusterings to the other's nearest, returning one-based indices and distances."""
    first, second = clusterings.items()
    rows = []
    for (name, source), (_, target) in ((first, second), (second, first)):
        for cluster_no, center in enumerate(source.centers, 1):
            sq_dists = rowwise_squared_distances(target.centers, center)
            rows.append(
                (
                    name,
                    cluster_no,
                    center.tolist(),
                    int(sq_dists.argmin()) + 1,
                    float(np.sqrt(sq_dists.min())),
                )
            )
    schema = "algorithm string, cluster_no int, center array<double>, nearest_other int, distance double"
    return from_rows(spark, rows, schema)
