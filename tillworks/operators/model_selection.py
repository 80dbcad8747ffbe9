"""Segmentation diagnostics: cluster count comparison and stability across seeds.

The diagnostics are advisory. The business uses four segments regardless of the scores.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.distances import Centres, nearest_centre
from tillworks.operators.cluster_scores import (
    adjusted_rand_index,
    compute_quality_scores,
)
from tillworks.operators.silhouette import estimate_silhouettes
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.scratch import materialize

SWEEP_SCORES = (
    "inertia",
    "silhouette_score",
    "calinski_harabasz_score",
    "davies_bouldin_score",
)

# Minimum mean adjusted Rand index for each stability level; anything lower is "Poor".
STABILITY_LEVELS = {"Excellent": 0.90, "Good": 0.75, "Moderate": 0.50}

Fits = Mapping[tuple[int, int], Centres]


def stability_level(mean_rand_index: Column) -> Column:
    """Map a mean adjusted Rand index to its level in ``STABILITY_LEVELS``."""
    cases = (
        F.when(mean_rand_index >= threshold, level)
        for level, threshold in STABILITY_LEVELS.items()
    )
    return F.coalesce(*cases, F.lit("Poor"))


class ModelComparison:
    """Compares fits of the same rows, keyed by (cluster count, seed), with one assignment and one silhouette pass.

    ``silhouettes`` reports how many rows were scored to estimate every mean within ``tolerance``.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        fits: Fits,
        tolerance: float,
    ):
        self._features, self._fits = features, fits
        self._labels = {config: f"cluster_{index}" for index, config in enumerate(fits)}
        labels = {
            self._labels[config]: nearest_centre(features, centres)
            for config, centres in fits.items()
        }
        self._assigned = materialize(df.select(key, *features).withColumns(labels))
        self.silhouettes = estimate_silhouettes(
            self._assigned, features, list(labels), key, tolerance
        )

    def cluster_counts(
        self, k_values: Sequence[int], seed: int, selected_k: int
    ) -> DataFrame:
        """Return centres and ``SWEEP_SCORES`` per ``k``, flagging the best-scoring values and ``selected_k``."""
        models, clusters = self._models({k: (k, seed) for k in k_values}, "k")
        scores = compute_quality_scores(
            self._assigned.select(*self._features, clusters), self._features, by=["k"]
        )

        def is_best(sort_order: Column) -> Column:
            return F.row_number().over(Window.orderBy(sort_order, "k")) == 1

        return models.join(scores, "k").select(
            "k",
            "centres",
            *SWEEP_SCORES,
            is_best(F.desc("silhouette_score")).alias("best_silhouette"),
            is_best(F.desc("calinski_harabasz_score")).alias("best_calinski_harabasz"),
            is_best(F.asc_nulls_last("davies_bouldin_score")).alias(
                "best_davies_bouldin"
            ),
            (F.col("k") == selected_k).alias("selected"),
        )

    def seeds(self, seeds: Sequence[int], k: int) -> DataFrame:
        """Return centres, silhouette and adjusted Rand index per ``seed``, with the overall stability level.

        The first seed is the baseline. Its perfect agreement with itself is included in the mean.
        """
        models, clusters = self._models({seed: (k, seed) for seed in seeds}, "seed")
        label_pairs = self._assigned.select(
            F.col(self._labels[k, seeds[0]]).alias("baseline"), clusters
        )
        ari_scores = adjusted_rand_index(
            label_pairs, "baseline", "cluster", by=["seed"]
        )
        global_window = Window.partitionBy()
        comparison = models.join(ari_scores, "seed").select(
            *models.columns,
            "adjusted_rand_index",
            F.avg("adjusted_rand_index").over(global_window).alias("mean_rand_index"),
            F.avg("silhouette_score").over(global_window).alias("mean_silhouette"),
        )
        return comparison.withColumn(
            "stability_level", stability_level(F.col("mean_rand_index"))
        )

    def _models(
        self, configs: Mapping[int, tuple[int, int]], id_column: str
    ) -> tuple[DataFrame, Column]:
        """Return each fit's centres and silhouette, and an expression that unpivots labels to (fit ID, ``cluster``)."""
        scores = self.silhouettes.scores
        rows = (
            (fit_id, self._fits[config], scores[self._labels[config]])
            for fit_id, config in configs.items()
        )
        schema = (
            f"{id_column} int, centres array<array<double>>, silhouette_score double"
        )
        stack_args = (
            arg
            for fit_id, config in configs.items()
            for arg in (F.lit(fit_id), F.col(self._labels[config]))
        )
        clusters = F.stack(F.lit(len(configs)), *stack_args).alias(id_column, "cluster")
        return (
            create_local_dataframe(self._assigned.sparkSession, rows, schema),
            clusters,
        )
