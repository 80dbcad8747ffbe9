"""Shared training utilities: labelled example sampling, distributed vector aggregation, and optimisers."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import pack_binary, unpack_binary
from tillworks.llm.documents import sanitized_text
from tillworks.operators.sampling import take_deterministic_sample
from tillworks.sources.scratch import materialize

SEGMENT_SCHEMA = "segment long, part long, numbers binary"
_SEGMENT_LENGTH = 2**15
_TREE_SUM_FAN_IN = 256


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids labelled 0 or 1 and materialize their ``doc_id``, ``text`` and ``label``.

    Ids are sampled by hash, and the bounded sample is broadcast. Null labels and ids are ignored, duplicate rows
    are removed, and ids with conflicting labels are excluded.
    """
    valid = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled = take_deterministic_sample(
        label_ranges.filter("label = highest").drop("highest"), "doc_id", max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return materialize(
        examples.distinct().select("doc_id", sanitized_text().alias("text"), "label")
    )


def to_segments(vector: np.ndarray, part_id: int) -> pa.Table:
    """Split one task's ``vector`` into ``SEGMENT_SCHEMA`` rows. ``part_id`` is the task's zero-based index."""
    offsets = np.append(np.arange(0, len(vector), _SEGMENT_LENGTH), len(vector))
    segment_ids = np.arange(len(offsets) - 1)
    packed = pack_binary(offsets, vector.astype(np.float32))
    return pa.table(
        {
            "segment": segment_ids,
            "part": np.full(len(segment_ids), part_id),
            "numbers": packed,
        }
    )


def _sum_parts(rows: pa.Table) -> pa.Table:
    total = (
        unpack_binary(rows.sort_by("part")["numbers"], np.float32)[1]
        .reshape(len(rows), -1)
        .sum(axis=0)
    )
    packed = pack_binary(np.array([0, len(total)]), total)
    return pa.table(
        {"segment": rows["segment"][:1], "part": rows["bundle"][:1], "numbers": packed}
    )


def sum_segments(segments: DataFrame, num_parts: int) -> np.ndarray:
    """Sum the vectors of about ``num_parts`` tasks by tree aggregation, collecting only the final level."""
    while num_parts > 1:
        bucketed = segments.withColumn(
            "bundle", F.floor(F.col("part") / _TREE_SUM_FAN_IN)
        )
        segments = bucketed.groupBy("segment", "bundle").applyInArrow(
            _sum_parts, SEGMENT_SCHEMA
        )
        num_parts = math.ceil(num_parts / _TREE_SUM_FAN_IN)
    rows = segments.toArrow().sort_by([("part", "ascending"), ("segment", "ascending")])
    return (
        unpack_binary(rows["numbers"], np.float32)[1]
        .reshape(len(rows["part"].unique()) or 1, -1)
        .sum(axis=0)
    )


class Weights:
    """Named arrays that are views of one ``flat`` vector, so that they can be updated and averaged together."""

    def __init__(
        self, shapes: Mapping[str, tuple[int, ...]], flat: np.ndarray | None = None
    ):
        self.shapes = shapes
        ends = np.cumsum([math.prod(shape) for shape in shapes.values()]).tolist()
        self._places = {
            name: slice(start, end)
            for name, start, end in zip(shapes, [0, *ends], ends)
        }
        self.flat = (
            np.zeros(ends[-1], np.float32) if flat is None else flat.astype(np.float32)
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._places[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self[name][...] = values


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights.flat)
        self._square = np.zeros_like(weights.flat)

    def step(self, gradient: Weights, learning_rate: float) -> None:
        """Apply one descent step using ``gradient``."""
        self._steps += 1
        # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal numbers.
        self._mean += 0.1 * (gradient.flat + 1e-15 - self._mean)
        self._square += 0.01 * (gradient.flat**2 + 1e-16 - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._weights.flat -= learning_rate * self._mean / np.sqrt(self._square)


def scatter_add_rows(rows: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Add each ``values[i]`` to row ``rows[i]`` of a zero matrix with ``num_rows`` rows and return the matrix."""
    width = values.shape[-1]
    flat_indices = rows.reshape(-1, 1).astype(np.int64) * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), num_rows * width).reshape(
        num_rows, width
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS starting at zero."""
    x, history = np.zeros(size), []
    loss, gradient = objective(x)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        if -gradient @ direction <= 1e-7 * max(1.0, loss):
            break
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x
