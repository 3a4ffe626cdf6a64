"""Exact nearest-neighbor search over a codebook of integer vectors, using Orchard's algorithm (1991).

By the triangle inequality, an entry more than twice as far from the current entry as the query point is cannot be
closer to that point. Each entry therefore stores its neighbors sorted by distance. A search scans the current entry's
list, switches to the list of any closer entry, skips entries it has already visited, and stops at the first entry
beyond twice the current distance.
"""

import numpy as np

# Number of searches per vectorized batch, small enough for their state to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 4096


def smallest_exact_dtype(max_value: int) -> type:
    """Return the narrowest of int32, int64 and object that can hold integers up to `max_value`."""
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_value <= np.iinfo(dtype).max),
        object,
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


class OrchardIndex:
    """Nearest-neighbor index over a codebook.

    `neighbors[i]` lists the entries sorted by squared distance from entry `i`, and `gaps[i]` holds those distances.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        vectors = entries.astype(self._distance_type(entries))
        distances = np.stack([_squared_distances(vectors, entry) for entry in vectors])
        self.neighbors = np.argsort(distances, axis=1, kind="stable")
        self.gaps = np.take_along_axis(distances, self.neighbors, axis=1)

    def _distance_type(self, points: np.ndarray) -> type:
        """Return a dtype that holds four times the squared distance from any point to any entry without overflow."""
        max_difference = sum(
            int(np.abs(values).max(initial=0)) for values in (points, self.entries)
        )
        return smallest_exact_dtype(4 * points.shape[1] * max_difference**2)

    def first_guesses(self, points: np.ndarray) -> np.ndarray:
        """Choose an initial entry for each point, with approximately the same sum of components."""
        sums = self.entries.sum(axis=1, dtype=float)
        order = np.argsort(sums, kind="stable")
        return order[
            np.searchsorted(sums[order], points.sum(axis=1, dtype=float)).clip(
                max=len(order) - 1
            )
        ]

    def search(
        self, points: np.ndarray, initial_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest entry (lowest index on ties), squared distance, and mask of visited entries."""
        dtype = self._distance_type(points)
        num_entries = len(self.entries)
        points = points.astype(dtype)
        entries = self.entries.astype(dtype)
        best_indices = initial_indices.copy()
        best_distances = _squared_distances(points, entries[best_indices])
        active = np.arange(len(points))
        visited = np.zeros((len(points), num_entries), bool)
        cursors = np.zeros(len(points), int)
        visited[active, best_indices] = True
        while len(active):
            flat_indices = best_indices[active] * num_entries + cursors[active]
            # The bound is inclusive because an entry at exactly twice the distance may tie and have a lower index.
            within_bound = self.gaps.take(flat_indices) <= 4 * best_distances[active]
            active = active[within_bound]
            candidates = self.neighbors.take(flat_indices[within_bound])
            cursors[active] += 1

            is_unvisited = ~visited[active, candidates]
            rows = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[rows, candidates] = True
            distances = _squared_distances(
                points.take(rows, 0), entries.take(candidates, 0)
            )
            best = best_distances[rows]
            is_better = (distances < best) | (distances == best) & (
                candidates < best_indices[rows]
            )
            rows = rows[is_better]
            best_indices[rows], best_distances[rows], cursors[rows] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
            active = active[cursors[active] < num_entries]
        return best_indices, best_distances, visited

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Expects at least one point."""
        batches = np.split(
            points, range(_SEARCH_BATCH_SIZE, len(points), _SEARCH_BATCH_SIZE)
        )
        indices, distances = zip(
            *(self.search(batch, self.first_guesses(batch))[:2] for batch in batches),
            strict=True
        )
        return np.concatenate(indices), np.concatenate(distances)
