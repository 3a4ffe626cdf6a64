"""Inverted lists with product-quantized residuals (IVF-PQ; Jegou, Douze and Schmid, 2011), for unit vectors."""

from dataclasses import dataclass
from math import ceil

import numpy as np

CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE_SIZE = 24 * CODEBOOK_SIZE
_KMEANS_ITERATIONS = 6
_MATRIX_CELLS = 2**20


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in double precision. Scaling by the largest component first keeps the squares from overflowing."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors for the index. Neither operation increases any distance."""
    return np.pad(
        vectors[:, :dimensions], ((0, 0), (0, max(dimensions - vectors.shape[1], 0)))
    ).astype(np.float32)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of the `k` nearest centroids of each point, nearest first."""
    nearest = []
    half_norms = (centroids**2).sum(axis=1) / 2
    for batch in np.array_split(
        points, len(points) * len(centroids) // _MATRIX_CELLS + 1
    ):
        scores = half_norms - batch @ centroids.T
        nearest.append(
            scores.argmin(axis=1)[:, None]
            if k == 1
            else scores.argsort(axis=1)[:, :k].copy()
        )
    return np.concatenate(nearest)


def _fit_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Run k-means initialized with the first `k` points. `points` must be in random order."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class ProductQuantizer:
    """`centroids[list]` is the center of an inverted list; `codebooks[subspace, code]` is a residual subvector."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        subspace_dimensions: int,
        spacing: float = 0,
    ) -> "ProductQuantizer":
        """Fit to `sample`. Drop centroids within `spacing` of an earlier one, as they would split near-duplicates."""
        num_subspaces = ceil(sample.shape[1] / subspace_dimensions)
        sample = resize_vectors(sample, num_subspaces * subspace_dimensions)
        centroids = _fit_centroids(sample, lists)
        codebook_sample = sample[-_CODEBOOK_SAMPLE_SIZE:]
        norms = (centroids**2).sum(axis=1)
        too_close = np.tril(
            norms[:, None] + norms - 2 * centroids @ centroids.T < spacing**2, -1
        ).any(axis=1)
        centroids = centroids[~too_close]
        residuals = (
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)[:, 0]]
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_centroids(subvectors, CODEBOOK_SIZE)
                    for subvectors in np.hsplit(residuals, num_subspaces)
                ]
            ),
        )

    def _residual_pieces(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> list[np.ndarray]:
        return np.hsplit(
            resize_vectors(vectors, self.centroids.shape[1]) - self.centroids[list_ids],
            len(self.codebooks),
        )

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return _find_nearest_centroids(
            resize_vectors(vectors, self.centroids.shape[1]), self.centroids, k
        )

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists each vector must probe to reach `recall` on pairs with similarity exactly `cosine`.

        Each sample vector is rotated by that angle towards another one. A pair is found if either vector probes the
        other's list. Recall is higher for closer pairs.
        """
        targets = np.roll(sample, 1, axis=0)
        orthogonal = targets - sample * (sample * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        original = self.nearest_lists(sample, len(self.centroids))
        rotated = self.nearest_lists(
            cosine * sample + np.sqrt(1 - cosine**2) * orthogonal, len(self.centroids)
        )
        ranks = np.minimum(
            (original == rotated[:, :1]).argmax(axis=1),
            (rotated == original[:, :1]).argmax(axis=1),
        )
        return int(np.quantile(ranks, recall, method="higher")) + 1

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode vectors in their assigned lists, returning the codes and each vector's reconstruction error."""
        codes = []
        squared_errors = np.zeros(len(vectors), np.float32)
        for subvectors, codebook in zip(
            self._residual_pieces(vectors, list_ids), self.codebooks, strict=True
        ):
            codes.append(_find_nearest_centroids(subvectors, codebook)[:, 0])
            squared_errors += ((subvectors - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, vectors: np.ndarray, list_ids: np.ndarray | int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from encoded (rows) to exact vectors (columns), by lookup per list and subspace."""
        points = resize_vectors(vectors, self.centroids.shape[1])
        num_subspaces = len(self.codebooks)
        unique_lists, inverse = np.unique(
            np.broadcast_to(list_ids, len(codes)), return_inverse=True
        )
        distances = (
            -2 * self.centroids[unique_lists] @ points.T + (points**2).sum(axis=1)
        ).take(inverse, axis=0)
        for subvectors, codebook, code in zip(
            np.hsplit(points, num_subspaces), self.codebooks, codes.T, strict=True
        ):
            distances += (-2 * codebook @ subvectors.T).take(code, axis=0)
        residuals = self.codebooks[np.arange(num_subspaces), codes].reshape(
            len(codes), points.shape[1]
        )
        distances += ((self.centroids[list_ids] + residuals) ** 2).sum(
            axis=1, keepdims=True
        )
        return distances
