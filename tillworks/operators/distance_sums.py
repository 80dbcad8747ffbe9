"""Per-task computation of each point's weighted sum of Euclidean distances to the points in a block.

Near-field distances are computed pairwise. In the far field, distance is smooth enough across a bounding box for
polynomial interpolation to match it to double precision. The box's weights are then projected onto the interpolation
nodes, so every pair still contributes but the cost scales with the number of points (the dual tree traversal of
Wilson, Vaughn and Krasny).
"""

import math
import sys
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark import cloudpickle

from tillworks.operators.kernels import distance_blocks

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At one box width away, each extra node per axis cuts the error by at least 4x; 20 nodes leave only rounding error.
_CHEBYSHEV_NODES = chebpts1(20)
_CHEBYSHEV_TO_LAGRANGE = np.linalg.inv(
    chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1)
).T

_LEAF_POINTS = 512
_MAX_BASIS_VALUES_PER_BATCH = 2**17


class _WeightedPoints(NamedTuple):
    """Point coordinates (one column per point) with their weights and distance sums (one row per point)."""

    places: np.ndarray
    weights: np.ndarray
    sums: np.ndarray


class _Box:
    """A tree node holding the bounding box of ``points``. Call ``settle`` to finalize their distance sums."""

    def __init__(self, places: np.ndarray, weights: np.ndarray):
        self.points = _WeightedPoints(places, weights, np.zeros_like(weights))
        self.low = places.min(axis=1)
        self.high = places.max(axis=1)
        self.width = (self.high - self.low).max()
        self.divisible = len(weights) > _LEAF_POINTS and 0 < self.width < np.inf
        self._halves: list[tuple[np.ndarray, _Box]] = []
        self._grid: _WeightedPoints | None = None

    def halves(self) -> list["_Box"]:
        """Return the two child boxes, split at the midpoint of the longest axis."""
        if not self._halves:
            coordinates, weights, _ = self.points
            axis = (self.high - self.low).argmax()
            is_lower = (
                coordinates[axis] - self.low[axis] < self.high[axis] - coordinates[axis]
            )
            self._halves = [
                (mask, _Box(coordinates.compress(mask, axis=1), weights[mask]))
                for mask in (is_lower, ~is_lower)
            ]
        return [child for _, child in self._halves]

    def seen_from(self, gap: float) -> _WeightedPoints | None:
        """Return the points or interpolation grid to use at distance ``gap``, or None if the box must be split."""
        if not self.divisible:
            return self.points
        if not gap >= self.width:
            return None
        if math.prod(map(len, self._axes)) >= len(self.points.weights):
            return self.points
        if self._grid is None:
            grid_coordinates = np.array(
                [axis.ravel() for axis in np.meshgrid(*self._axes, indexing="ij")]
            )
            projected_weights = sum(
                first_basis
                @ _tensor_product(*other_bases, self.points.weights[rows].T).T
                for rows, first_basis, other_bases in self._shares()
            )
            grid_weights = projected_weights.reshape(grid_coordinates.shape[1], -1)
            self._grid = _WeightedPoints(
                grid_coordinates, grid_weights, np.zeros_like(grid_weights)
            )
        return self._grid

    def settle(self) -> np.ndarray:
        """Add the contributions from the interpolation grid and child boxes, and return the final distance sums."""
        sums = self.points.sums
        if self._grid is not None:
            for rows, first_basis, other_bases in self._shares():
                values = self._grid.sums.reshape(len(first_basis), -1).T @ first_basis
                for basis in other_bases:
                    values = np.einsum(
                        "nkp,np->kp",
                        values.reshape(len(basis), -1, basis.shape[1]),
                        basis,
                    )
                sums[rows] += values.T
        for mask, child in self._halves:
            sums[mask] += child.settle()
        self._halves, self._grid = [], None
        return sums

    @cached_property
    def _axes(self) -> list[np.ndarray]:
        """Interpolation nodes per axis: Chebyshev nodes, or the distinct coordinates if there are fewer of those."""
        axis_stats = zip(map(np.unique, self.points.places), self.low, self.high)
        return [
            (
                unique_values
                if len(unique_values) < len(_CHEBYSHEV_NODES)
                else low + (high - low) * (_CHEBYSHEV_NODES + 1) / 2
            )
            for unique_values, low, high in axis_stats
        ]

    def _shares(self) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Yield each batch's row slice and its ``_lagrange_basis`` values for the first and remaining axes."""
        batch_size = max(
            1,
            _MAX_BASIS_VALUES_PER_BATCH
            // (math.prod(map(len, self._axes[1:])) * self.points.weights.shape[1]),
        )
        for start in range(0, len(self.points.weights), batch_size):
            rows = slice(start, start + batch_size)
            first_basis, *other_bases = map(
                _lagrange_basis,
                self.points.places[:, rows],
                self._axes,
                self.low,
                self.high,
            )
            yield rows, first_basis, other_bases


def _lagrange_basis(
    values: np.ndarray, nodes: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Evaluate the Lagrange basis polynomial of each node (row) at each of ``values`` (column)."""
    if len(nodes) < len(_CHEBYSHEV_NODES):
        return (nodes[:, None] == values).astype(float)
    return (
        _CHEBYSHEV_TO_LAGRANGE
        @ chebvander(2 * (values - low) / (high - low) - 1, len(_CHEBYSHEV_NODES) - 1).T
    )


def _tensor_product(*factors: np.ndarray) -> np.ndarray:
    """Return the elementwise product of every combination of one row from each of ``factors``."""
    return reduce(
        lambda left, right: (left[:, None] * right.copy()).reshape(-1, left.shape[1]),
        factors,
    )


def _accumulate_distance_sums(left: _WeightedPoints, right: _WeightedPoints) -> None:
    for rows, columns, distances in distance_blocks(left.places, right.places):
        left.sums[rows] += distances @ right.weights[columns]
        if right is not left:
            right.sums[columns] += distances.T @ left.weights[rows]


def compute_distance_sums(
    places: np.ndarray, weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute each point's weighted sum of distances to the other ``block``, for each column of ``weights``.

    Expects at most two blocks. With a single block, distances are computed within it.
    """
    block_masks = [block == block_id for block_id in np.unique(block)]
    boxes = [
        _Box(places.compress(mask, axis=1).astype(float), weights[mask])
        for mask in block_masks
    ]
    pending_pairs = [(boxes[0], boxes[-1])]
    while pending_pairs:
        left, right = pending_pairs.pop()
        gap = math.hypot(
            *np.maximum(left.low - right.high, right.low - left.high).clip(0)
        )
        left_points = left.seen_from(gap)
        right_points = right.seen_from(gap)
        if left_points and right_points:
            _accumulate_distance_sums(left_points, right_points)
        elif left is right:
            lower, upper = left.halves()
            pending_pairs += [(lower, lower), (lower, upper), (upper, upper)]
        elif right_points or (not left_points and left.width >= right.width):
            pending_pairs += [(child, right) for child in left.halves()]
        else:
            pending_pairs += [(left, child) for child in right.halves()]
    sums = np.empty_like(weights)
    for mask, box in zip(block_masks, boxes):
        sums[mask] = box.settle()
    return sums
