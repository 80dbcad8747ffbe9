"""K-means with multiple initializations, fitted for several cluster counts and seeds at once.

Comparing seven cluster counts and five seeds with ten initializations each takes 110 runs. MLlib would make one
pass over the data per run and iteration, and cannot warm-start from given centres. Here each pass updates all
active runs together (Lloyd, 1982), and tasks return only per-cluster sums.

Initialization also uses all points, with greedy k-means++ (Arthur and Vassilvitskii, 2007), one pass per centre.
Only centres, candidate centres and aggregates are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.functions.distances import Centres
from tillworks.operators.kernels import (
    sample_candidates,
    compute_cluster_sums,
    to_matrix,
)
from tillworks.session import count_scan_tasks
from tillworks.sources.scratch import materialize

WEIGHT = "weight"
_DIGEST = "digest"

# Up to this many tasks, partial sums are collected and merged on the driver, which saves a shuffle in every pass.
_MAX_COLLECTED_TASKS = 64


@dataclass(frozen=True)
class KMeansResult:
    """The result of a single k-means run."""

    centres: tuple[tuple[float, ...], ...]
    inertia: float
    iterations: int
    empty_clusters: int


class KMeans:
    """Fits k-means on all rows of ``df``. The ``features`` must be non-null double columns.

    A run converges once the sum of its squared centre shifts is at most ``tolerance``.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        max_iterations: int = 300,
        tolerance: float = 1e-4,
    ):
        self._features = list(features)
        self._max_iterations = max_iterations
        self._tolerance = tolerance
        weighted_points = df.groupBy(*features).agg(
            F.count("*").cast("double").alias(WEIGHT)
        )
        self._points = materialize(
            weighted_points.withColumn(_DIGEST, F.xxhash64(*features))
        )
        self._tasks = count_scan_tasks(self._points)

    def fit(
        self, configs: Iterable[tuple[int, int]], n_init: int = 10, min_points: int = 1
    ) -> dict[tuple[int, int], KMeansResult]:
        """Return the best of ``n_init`` full runs per (cluster count, seed): fewest empty clusters, then lowest inertia.

        Raises ``DataError`` below ``min_points`` distinct points. With fewer points than clusters, each is a centre.
        """
        if (num_points := self._points.count()) < min_points:
            raise DataError(
                f"clustering needs {min_points} distinct points and there are {num_points}"
            )
        configs = list(dict.fromkeys(configs))
        fits = self._iterate(
            self._seed(
                [(k, seed, init_id) for k, seed in configs for init_id in range(n_init)]
            )
        )
        best_fits = (
            min(
                fits[offset : offset + n_init],
                key=lambda fit: (fit.empty_clusters, fit.inertia),
            )
            for offset in range(0, len(fits), n_init)
        )
        # Sort the centres so that identical clusterings get the same labels regardless of initialization.
        return {
            config: replace(fit, centres=tuple(sorted(fit.centres)))
            for config, fit in zip(configs, best_fits)
        }

    def refit(self, centres: Centres) -> KMeansResult:
        """Warm-start a single run on all points from ``centres``, preserving their cluster labels."""
        return self._iterate([centres])[0]

    def _seed(self, runs: Sequence[tuple[int, int, int]]) -> list[Centres]:
        """Choose initial centres for each (cluster count, seed, initialization index).

        Each pass selects a run's lowest-cost candidate and samples the candidates for its next centre.
        """
        rngs = [
            np.random.default_rng([k, seed % 2**64, init_id])
            for k, seed, init_id in runs
        ]
        centres: list[list] = [[] for _ in runs]
        candidates: dict[int, list] = {run: [] for run in range(len(runs))}
        while candidates:
            num_samples = {
                run: 2 + int(math.log(runs[run][0])) if points else 1
                for run, points in candidates.items()
            }
            salts = {
                run: rngs[run].integers(2**64, size=count, dtype=np.uint64)
                for run, count in num_samples.items()
            }
            states = {
                run: (centres[run], points, salts[run])
                for run, points in candidates.items()
            }
            for run, (best_index, cost, next_candidates) in self._try_candidates(
                states
            ).items():
                centres[run] += candidates.pop(run)[best_index : best_index + 1]
                if cost > 0 and len(centres[run]) < runs[run][0]:
                    candidates[run] = next_candidates
        return centres

    def _try_candidates(
        self, states: dict[int, tuple]
    ) -> dict[int, tuple[int, float, list]]:
        """Return each run's best candidate, its cost and the next candidates, in one ``sample_candidates`` pass."""
        features = self._features

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights, hashes = (
                    batch.column(WEIGHT).to_numpy(),
                    batch.column(_DIGEST).to_numpy(),
                )
                points, rows = to_matrix(batch, features), []
                for run, state in states.items():
                    rows += [
                        (run, *sample)
                        for sample in sample_candidates(*state, points, weights, hashes)
                    ]
                yield pa.record_batch(
                    list(zip(*rows)),
                    ["run", "candidate", "draw", "cost", "luck", "point"],
                )

        schema = "run long, candidate long, draw long, cost double, luck double, point array<double>"
        grouped = self._points.mapInArrow(sample_partition, schema).groupBy(
            "run", "candidate", "draw"
        )
        rows = sorted(
            grouped.agg(
                F.sum("cost").alias("cost"), F.max_by("point", "luck").alias("point")
            ).collect()
        )
        best_by_run = {}
        for (run, candidate), samples in groupby(rows, lambda row: row[:2]):
            costs, points = zip(*(row[3:] for row in samples))
            if run not in best_by_run or costs[0] < best_by_run[run][1]:
                best_by_run[run] = candidate, costs[0], list(points)
        return best_by_run

    def _iterate(self, initial_centres: Sequence[Centres]) -> list[KMeansResult]:
        """Run Lloyd's algorithm until convergence or the iteration limit. An empty cluster keeps its centre."""
        active_runs = {
            run: np.array(centres, dtype=float).T
            for run, centres in enumerate(initial_centres)
        }
        fits: dict[int, KMeansResult] = {}
        iteration = 0
        while active_runs:
            iteration += 1
            for run, totals in zip(
                list(active_runs), self._on_all_points(list(active_runs.values()))
            ):
                cluster_sizes = totals[0]
                norms = totals[1]
                sums = totals[2:]
                new_centres = np.divide(
                    sums,
                    cluster_sizes,
                    out=active_runs[run].copy(),
                    where=cluster_sizes > 0,
                )
                squared_shift = ((new_centres - active_runs[run]) ** 2).sum()
                active_runs[run] = new_centres
                if (
                    squared_shift <= self._tolerance
                    or iteration >= self._max_iterations
                ):
                    centres = tuple(map(tuple, active_runs.pop(run).T.tolist()))
                    inertia = float(norms.sum() - (new_centres * sums).sum())
                    fits[run] = KMeansResult(
                        centres, inertia, iteration, int((cluster_sizes == 0).sum())
                    )
        return [fits[run] for run in range(len(initial_centres))]

    def _on_all_points(self, run_centres: list[np.ndarray]) -> list[np.ndarray]:
        """Aggregate ``compute_cluster_sums`` over all points for every run in a single Spark pass."""
        features = self._features
        sum_columns = [
            "members",
            "norms",
            *(f"sum_{index}" for index in range(len(features))),
        ]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(
                (len(sum_columns), sum(centres.shape[1] for centres in run_centres))
            )
            for batch in batches:
                points = to_matrix(batch, features)
                weights = batch.column(WEIGHT).to_numpy()
                totals += np.hstack(compute_cluster_sums(run_centres, points, weights))
            yield pa.record_batch(
                [np.arange(totals.shape[1]), *totals], ["centre", *sum_columns]
            )

        schema = ", ".join(
            ["centre bigint", *(f"{name} double" for name in sum_columns)]
        )
        partial_sums = self._points.mapInArrow(aggregate_partition, schema)
        if self._tasks > _MAX_COLLECTED_TASKS:
            partial_sums = partial_sums.groupBy("centre").sum(*sum_columns)
        centre_ids, *sums = to_matrix(partial_sums.toArrow(), partial_sums.columns)
        totals = np.array(
            [np.bincount(centre_ids.astype(int), values) for values in sums]
        )
        return np.split(
            totals,
            np.cumsum([centres.shape[1] for centres in run_centres])[:-1],
            axis=1,
        )
