"""Exact nearest-centroid assignment for a block of integer vectors, using the Shallot algorithm.

Each vector tracks its two nearest centroids, an upper bound on the distance to the nearest and a lower
bound on the distance to any other. The vector is skipped while the upper bound is below the lower bound.
Otherwise, the search starts at the closer of the two centroids and scans its neighbours in order of
distance. A better centroid must lie within a radius of the starting one, and that radius shrinks with
each improvement. Bounds are doubles, rounded conservatively and used only for pruning. The remaining
candidates are compared by exact integer distance, with ties broken by the lowest centroid index.

See Borgelt, "Even Faster Exact k-Means Clustering" (2020).
"""

from dataclasses import dataclass

import numpy as np

_UP, _DOWN = 1 + 1e-12, 1 - 1e-12


@dataclass(frozen=True)
class Centroids:
    """Integer centroid coordinates (``points``) and upper bounds on their displacement (``moved``).

    For each centroid, ``neighbours`` lists all others, nearest first, and ``gaps`` holds lower bounds
    on the distances to them.
    """

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(
        cls, points: list[list[int]], previous_points: list[list[int]] | None = None
    ) -> "Centroids":
        """Build centroids from ``points``, measuring displacement since the previous iteration."""
        current, previous = (
            to_exact_integers(np.array(rows, object))
            for rows in (points, previous_points or points)
        )
        distances = np.stack(
            [_lengths(squared_distances(current, point)) for point in current]
        )
        np.fill_diagonal(distances, -1)
        neighbours = np.argsort(distances, axis=1, kind="stable")[:, 1:]
        displacement = _lengths(squared_distances(current, previous)) * _UP
        return cls(
            current,
            displacement,
            neighbours,
            np.take_along_axis(distances, neighbours, axis=1) * _DOWN,
        )


@dataclass(frozen=True)
class Bounds:
    """Per-vector centroid indices and distance bounds, carried between iterations."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, vectors: int, num_clusters: int) -> "Bounds":
        """Return trivial initial bounds that force every vector to be evaluated."""
        nearest, second = (
            np.full(vectors, initial_id, np.int32)
            for initial_id in (0, num_clusters - 1)
        )
        return cls(nearest, second, np.full(vectors, np.inf), np.zeros(vectors))


def to_exact_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast integral values to int64, or to Python ints if a squared distance could overflow int64."""
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    if matrix.shape[1] * (2 * max_abs) ** 2 < 2**63:
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute row-wise squared Euclidean distances, which are exact for ``to_exact_integers`` output."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def reassign_clusters(
    vectors: np.ndarray, bounds: Bounds, centroids: Centroids
) -> tuple[Bounds, int]:
    """Reassign vectors after a centroid update, returning new bounds and the number of distances computed."""
    if len(centroids.points) == 1:
        return bounds, 0
    nearest = bounds.nearest.copy()
    second = bounds.second.copy()
    second_most_moved, most_moved = np.argsort(centroids.moved)[-2:]
    upper = (bounds.upper + centroids.moved[nearest]) * _UP
    lower = (
        bounds.lower
        - centroids.moved[
            np.where(nearest == most_moved, second_most_moved, most_moved)
        ]
    ) * _DOWN
    # A vector can also be skipped if it is closer than half the distance to its centroid's nearest neighbour.
    # The inequality must be strict, since equal bounds could hide a tie.
    prune_threshold = np.maximum(lower, centroids.gaps[nearest, 0] / 2)

    candidates = np.flatnonzero(upper >= prune_threshold)
    nearest_sq = squared_distances(
        vectors[candidates], centroids.points[nearest[candidates]]
    )
    upper[candidates] = _lengths(nearest_sq) * _UP
    needs_search = upper[candidates] >= prune_threshold[candidates]
    rows = candidates[needs_search]

    search = _NearestCentroidSearch(
        vectors[rows], centroids, nearest[rows], nearest_sq[needs_search], second[rows]
    )
    nearest[rows], second[rows] = search.numbers
    upper[rows], lower[rows] = (
        _lengths(search.squared[0]) * _UP,
        _lengths(search.squared[1]) * _DOWN,
    )
    return Bounds(nearest, second, upper, lower), len(candidates) + search.distances


class _NearestCentroidSearch:
    """Find the indices (``numbers``) and ``squared`` distances of each vector's two nearest centroids."""

    def __init__(
        self,
        vectors: np.ndarray,
        centroids: Centroids,
        nearest: np.ndarray,
        nearest_sq: np.ndarray,
        second: np.ndarray,
    ):
        rows = np.arange(len(vectors))
        self.numbers = np.stack([nearest, second])
        self.squared = np.stack(
            [nearest_sq, squared_distances(vectors, centroids.points[second])]
        )
        self.distances = len(rows)
        self._put_in_order(rows)

        (centre, initial_second), centre_dist = self.numbers.copy(), _lengths(
            self.squared[0]
        )
        for rank in range(centroids.neighbours.shape[1]):
            radius = (centre_dist[rows] + _lengths(self.squared[1, rows])) * _UP
            rows = rows[centroids.gaps[centre[rows], rank] <= radius]
            if not len(rows):
                break
            pending = rows[
                centroids.neighbours[centre[rows], rank] != initial_second[rows]
            ]
            ids = centroids.neighbours[centre[pending], rank]
            self._offer(
                pending, ids, squared_distances(vectors[pending], centroids.points[ids])
            )

    def _offer(self, rows: np.ndarray, ids: np.ndarray, sq_dists: np.ndarray) -> None:
        self.distances += len(rows)
        improved = _is_closer(
            sq_dists, ids, self.squared[1, rows], self.numbers[1, rows]
        )
        self.squared[1, rows[improved]], self.numbers[1, rows[improved]] = (
            sq_dists[improved],
            ids[improved],
        )
        self._put_in_order(rows[improved])

    def _put_in_order(self, rows: np.ndarray) -> None:
        sq_dists = self.squared[:, rows]
        ids = self.numbers[:, rows]
        to_swap = _is_closer(sq_dists[1], ids[1], sq_dists[0], ids[0])
        self.squared[:, rows[to_swap]], self.numbers[:, rows[to_swap]] = (
            sq_dists[::-1, to_swap],
            ids[::-1, to_swap],
        )


def _is_closer(
    sq_dists: np.ndarray,
    ids: np.ndarray,
    other_sq_dists: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (sq_dists < other_sq_dists) | (
        (sq_dists == other_sq_dists) & (ids < other_ids)
    )


def _lengths(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists.astype(np.float64))
