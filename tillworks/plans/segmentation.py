"""Fit and evaluate the customer segmentation model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.cluster_scores import with_centroid_distance
from tillworks.operators.features import FEATURES, fit_scaling
from tillworks.operators.kmeans import KMeans
from tillworks.operators.model_selection import SWEEP_SCORES, ModelComparison
from tillworks.operators.rfm import RFM_COLUMNS, require_valid_rfm
from tillworks.operators.segments import SEGMENTS, SegmentModel, build_model_report
from tillworks.plans.customers import read_paying_customers, read_rfm
from tillworks.plans.segment_reporting import CUSTOMER_SEGMENTS, write_segmentation
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources.files import require_path_absent
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.reports import Reports
from tillworks.sources.scratch import releasing_copies

NUM_CLUSTERS = len(SEGMENTS)


@dataclass(frozen=True)
class FitSettings:
    """Training parameters, including the alternative cluster counts and seeds to evaluate.

    Silhouette scores use a sample scored against all customers. ``silhouette_tolerance`` determines the sample size.
    """

    seed: int = 42
    starts: int = 10
    cap_quantile: float = 0.99
    cluster_counts: Sequence[int] = range(2, 9)
    other_seeds: Sequence[int] = (7, 21, 100, 123)
    silhouette_tolerance: float = 0.02


DEFAULT_SETTINGS = FitSettings()


class Segmentation:
    """K-means models fitted on paying customers' RFM values.

    The ``sweep`` and ``stability`` fits are requested up front so they can share passes over
    the data with each other and with the final fit.
    """

    def __init__(
        self,
        rfm: DataFrame,
        settings: FitSettings,
        sweep: bool = False,
        stability: bool = False,
    ):
        self._rfm = rfm
        self._seed = settings.seed
        self._tolerance = settings.silhouette_tolerance
        self._counts = settings.cluster_counts if sweep else ()
        self._seeds = (settings.seed, *(settings.other_seeds if stability else ()))
        scaling = fit_scaling(rfm, settings.cap_quantile)
        self._features = scaling.apply(rfm)
        fit_configs = [(NUM_CLUSTERS, seed) for seed in self._seeds] + [
            (k, settings.seed) for k in self._counts
        ]
        # The silhouette score is only meaningful if at least one cluster has two distinct points.
        min_points = max(k for k, _ in fit_configs) + 1 if sweep or stability else 1
        with releasing_copies(rfm.sparkSession):
            self._fits = KMeans(self._features, FEATURES).fit(
                fit_configs, settings.starts, min_points
            )
        self.model = SegmentModel(
            scaling, self._fits[NUM_CLUSTERS, settings.seed].centres
        )

    def compare(self, reports: Reports) -> ModelComparison:
        """Evaluate all fits together. Writes ``silhouette_sample``: customer count, sample size and tolerance."""
        centres = {config: fit.centres for config, fit in self._fits.items()}
        comparison = ModelComparison(
            self._features, FEATURES, CUSTOMER_UNIQUE_ID, centres, self._tolerance
        )
        sample_stats = [
            (
                comparison.silhouettes.rows,
                comparison.silhouettes.rows_scored,
                self._tolerance,
            )
        ]
        ddl = "customers bigint, customers_scored bigint, tolerance double"
        reports.write_summary(
            "silhouette_sample",
            create_local_dataframe(reports.spark, sample_stats, ddl),
        )
        return comparison

    def write_sweep(self, reports: Reports, comparison: ModelComparison) -> DataFrame:
        """Score each cluster count. Writes ``cluster_count_scores`` and ``selected_cluster_count``."""
        scores = comparison.cluster_counts(self._counts, self._seed, NUM_CLUSTERS)
        columns = ["k", *SWEEP_SCORES]
        scores = reports.write_summary(
            "cluster_count_scores", scores.orderBy("k"), columns
        )
        reports.write_summary(
            "selected_cluster_count", scores.filter("selected"), columns
        )
        return scores

    def write_stability(
        self, reports: Reports, comparison: ModelComparison
    ) -> DataFrame:
        """Evaluate cluster stability across seeds. Writes ``seed_stability``."""
        scores = comparison.seeds(self._seeds, NUM_CLUSTERS)
        columns = ["seed", "silhouette_score", "adjusted_rand_index", "stability_level"]
        return reports.write_summary("seed_stability", scores.orderBy("seed"), columns)

    def write_segments(self, reports: Reports) -> DataFrame:
        """Label clusters with segment names. Writes ``customer_segments``, ``cluster_profile`` and the model."""
        model = self.model.named_after(self._rfm)
        intermediate_columns = ("frequency_capped", "frequency_log", "monetary_log")
        customers = model.assign(self._rfm).select(
            *RFM_COLUMNS, *intermediate_columns, "cluster", "segment"
        )
        with releasing_copies(reports.spark):
            write_segmentation(reports, customers)
        model.save(reports.spark, reports.folder)
        return customers


def prepare_segmentation_input(rfm: DataFrame) -> DataFrame:
    """Drop non-paying customers from ``rfm``. Any other invalid value, including a null, fails the job."""
    return require_valid_rfm(rfm.filter(F.isnull("monetary") | (F.col("monetary") > 0)))


def fit_and_report(
    rfm: DataFrame, reports: Reports, settings: FitSettings
) -> tuple[SegmentModel, DataFrame]:
    """Validate ``rfm``, fit the model and write all its reports. Returns the model and segment assignments."""
    spark = reports.spark
    require_path_absent(spark, reports.path(CUSTOMER_SEGMENTS))
    segmentation = Segmentation(
        prepare_segmentation_input(rfm), settings, sweep=True, stability=True
    )

    @releasing_copies(spark)
    def write_evaluation() -> None:
        comparison = segmentation.compare(reports)
        map_concurrently(
            spark,
            lambda write: write(reports, comparison),
            (segmentation.write_sweep, segmentation.write_stability),
        )

    return (
        segmentation.model,
        run_concurrently(
            spark, lambda: segmentation.write_segments(reports), write_evaluation
        )[0],
    )


def segment_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the RFM values, then fit, evaluate, label and save the model. Returns each customer's segment."""
    return fit_and_report(read_rfm(spark, source), Reports(spark, output), settings)[1]


def kmeans_clusters(
    spark: SparkSession, source: str, settings: FitSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit k-means and return each customer's features, cluster and squared distance to the cluster centroid."""
    customers = read_paying_customers(spark, source)
    clustered = (
        Segmentation(customers, settings)
        .model.assign(customers)
        .select(CUSTOMER_UNIQUE_ID, *FEATURES, "cluster")
    )
    return with_centroid_distance(clustered, FEATURES).drop("centroid")


def k_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and evaluate each cluster count (two to eight by default) and report the best k for each metric."""
    segmentation = Segmentation(
        read_paying_customers(spark, source), settings, sweep=True
    )
    reports = Reports(spark, output)
    return segmentation.write_sweep(reports, segmentation.compare(reports))


def seed_stability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit four clusters with each seed (five seeds by default) and rate the stability of the assignments."""
    segmentation = Segmentation(
        read_paying_customers(spark, source), settings, stability=True
    )
    reports = Reports(spark, output)
    return segmentation.write_stability(reports, segmentation.compare(reports))


def segment_model_save_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit, save and reload a model, then report its parameters and whether any assignments changed."""
    customers = prepare_segmentation_input(read_rfm(spark, source))
    model = Segmentation(customers, settings).model.named_after(customers)
    model_dir = Reports(spark, output).folder
    model.save(spark, model_dir)
    return build_model_report(
        model.assign(customers), SegmentModel.load(spark, model_dir)
    )


JOBS = (
    segment_customers,
    kmeans_clusters,
    k_sweep,
    seed_stability,
    segment_model_save_load,
)
