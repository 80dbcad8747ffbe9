"""Dense NumPy kernels that clustering tasks run on each Arrow batch. Matrices hold one point per column."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a square block of distances fits in the CPU cache.
_BLOCK_SIZE = 256


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given Arrow columns to the rows of a NumPy matrix."""
    return np.array([batch.column(name).to_numpy() for name in columns])


def squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each of a few centroids (row) to every point (column)."""
    return sum(
        (centroid_coords[:, None] - point_coords) ** 2
        for centroid_coords, point_coords in zip(centroids, points)
    )


def _exponential_variates(point_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return an exponential variate per salt (row) and point (column), determined only by the salt and point hash."""
    state = point_hashes.view(np.uint64) ^ salts[:, None]
    # The multipliers of the SplitMix64 generator.
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        state ^= state >> np.uint64(30)
        state *= np.uint64(multiplier)
    return -np.log(((state >> np.uint64(12)).view(np.int64) + 0.5) / 2**52)


def sample_candidates(
    centroids: list,
    candidates: list,
    salts: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    point_hashes: np.ndarray,
) -> Iterator[tuple[int, int, float, float, list[float]]]:
    """Sample one point for each candidate centroid and salt.

    Yields (candidate index, salt index, total cost with the candidate added, highest priority, sampled point).
    A point's priority is its cost divided by an exponential variate, so taking the global maximum samples in
    proportion to cost, regardless of partitioning. When there are no candidates yet, a point's cost is its weight.
    """
    costs = weights[None, :]
    if candidates:
        distances = squared_distances(np.array(centroids + candidates).T, points)
        costs = (
            np.minimum(
                distances[len(centroids) :],
                distances[: len(centroids)].min(axis=0, initial=np.inf),
            )
            * weights
        )
    variates = _exponential_variates(point_hashes, salts)
    for candidate_index, point_costs in enumerate(costs):
        priorities = point_costs / variates
        total_cost = point_costs.sum()
        for salt_index, point_index in enumerate(priorities.argmax(axis=1)):
            yield candidate_index, salt_index, total_cost, priorities[
                salt_index, point_index
            ], points[:, point_index].tolist()


def compute_cluster_sums(
    centroids_by_run: Sequence[np.ndarray], points: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Compute the weighted sums of 1, |point|^2 and each feature per cluster, for each run's centroids.

    Each point is assigned to its nearest centroid, with ties going to the first.
    """
    weighted_terms = (
        np.vstack([np.ones_like(weights), (points**2).sum(axis=0), points]) * weights
    )
    augmented_points = np.vstack([points, np.ones_like(weights)])
    cluster_sums = []
    for centroids in centroids_by_run:
        # Squared distance without the |point|^2 term, which is the same for every centroid.
        scores = (
            np.vstack([-2 * centroids, (centroids**2).sum(axis=0)]).T @ augmented_points
        )
        is_nearest = scores == scores.min(axis=0)
        if np.count_nonzero(is_nearest) > len(weights):
            is_nearest &= is_nearest.cumsum(axis=0) == 1
        cluster_sums.append(weighted_terms @ is_nearest.astype(float).T)
    return cluster_sums


def build_membership_matrix(
    cluster_indices: np.ndarray, weights: np.ndarray, cluster_count: int
) -> np.ndarray:
    """Build a matrix with one row per point, holding its weight in its ``cluster_indices`` columns and 0 elsewhere."""
    matrix = np.zeros((len(weights), cluster_count))
    matrix[np.arange(len(weights)), cluster_indices] = weights
    return matrix


def distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the pairwise Euclidean distances between two sets of points as (left slice, right slice, block).

    One matrix product computes |a|^2 - 2ab + |b|^2. The norms are reduced by its rounding error so that
    identical points have a distance of exactly 0.
    """
    left_norms, right_norms = (
        (points**2).sum(axis=0) * (1 - 1e-15 * len(points)) for points in (left, right)
    )
    left = np.vstack([-2 * left, left_norms, np.ones_like(left_norms)]).T.copy()
    right = np.vstack([right, np.ones_like(right_norms), right_norms])
    for column_start in range(0, right.shape[1], _BLOCK_SIZE):
        columns = slice(column_start, column_start + _BLOCK_SIZE)
        for row_start in range(0, len(left), _BLOCK_SIZE):
            rows = slice(row_start, row_start + _BLOCK_SIZE)
            block = left[rows] @ right[:, columns]
            yield rows, columns, np.sqrt(block.clip(0, np.inf, out=block), out=block)
