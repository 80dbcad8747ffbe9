"""Score customers with a saved segmentation model without refitting it, and evaluate its fit on current data.

``model`` is a ``SegmentModel``, such as the one saved by ``segment_customers``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.distances import Centres, nearest_centre
from tillworks.operators import cluster_scores, segments, silhouette
from tillworks.operators.features import FEATURES, ScalingParams
from tillworks.operators.segment_reports import CUSTOMER_COLUMNS, ALL_SEGMENTS_LABEL
from tillworks.operators.segments import SegmentModel
from tillworks.plans.customers import read_paying_customers, read_purchases
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources.local import create_local_dataframe

# Used by jobs when no model is specified.
DEFAULT_MODEL = SegmentModel(
    ScalingParams(frequency_cap=4, means=(350, 0.75, 5), deviations=(240, 0.2, 1)),
    centres=((-0.8, -0.3, -0.5), (0.9, -0.3, -0.6), (0, 3, 1), (0.2, 0, 1.1)),
)

# Default centres to compare against the default model, using the same feature scaling.
CANDIDATE_CENTRES = ((-1, 0, 0), (0.3, -0.3, -1), (1.2, 0, 0.5), (0, 2, 2))


def score(rfm_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Add feature, cluster and segment columns to ``rfm_df``, deriving segment names from each cluster's members."""
    return model.named_after(rfm_df).assign(rfm_df)


def _assign_clusters(
    spark: SparkSession, source: str, model: SegmentModel
) -> DataFrame:
    return replace(model, names=()).assign(read_paying_customers(spark, source))


def score_customers(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the RFM values, nearest cluster and segment for each paying customer."""
    return score(read_paying_customers(spark, source), model).select(*CUSTOMER_COLUMNS)


def cluster_quality_scores(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz and Davies-Bouldin scores for the model's clusters."""
    return cluster_scores.compute_quality_scores(
        _assign_clusters(spark, source, model), FEATURES
    )


def silhouette_exact(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Compute the exact silhouette score overall and per segment. Intended for audits; uses all customer pairs."""
    scored_df = score(read_paying_customers(spark, source), model)
    return silhouette.mean_silhouettes(scored_df, FEATURES, "segment").fillna(
        ALL_SEGMENTS_LABEL, "segment"
    )


def silhouette_estimate(
    spark: SparkSession,
    source: str,
    model: SegmentModel = DEFAULT_MODEL,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the mean silhouette score to within ``tolerance``, for a customer base of any size."""
    estimate = silhouette.estimate_silhouettes(
        _assign_clusters(spark, source, model),
        FEATURES,
        ["cluster"],
        CUSTOMER_UNIQUE_ID,
        tolerance,
    )
    row = (estimate.rows, estimate.rows_scored, estimate.scores["cluster"])
    return create_local_dataframe(
        spark,
        [row],
        "customers bigint, customers_scored bigint, silhouette_score double",
    )


def adjusted_rand_index(
    spark: SparkSession,
    source: str,
    model: SegmentModel = DEFAULT_MODEL,
    candidate: Centres = CANDIDATE_CENTRES,
) -> DataFrame:
    """Compute the adjusted Rand index between the model's clusters and those of the ``candidate`` centres."""
    assignments_df = _assign_clusters(spark, source, model).select(
        F.col("cluster"), nearest_centre(FEATURES, candidate).alias("other")
    )
    return cluster_scores.adjusted_rand_index(assignments_df, "cluster", "other")


def kmeans_refit(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the model's centres refitted on current data, preserving cluster ids."""
    return segments.build_refit_report(read_paying_customers(spark, source), model)


def segment_migration(
    spark: SparkSession,
    source: str,
    model: SegmentModel = DEFAULT_MODEL,
    days: int = 180,
) -> DataFrame:
    """Report customer migration between segments over the last ``days`` days."""
    return segments.compute_segment_migration(
        read_purchases(spark, source), model, days
    )


JOBS = (
    score_customers,
    cluster_quality_scores,
    silhouette_exact,
    silhouette_estimate,
    adjusted_rand_index,
    kmeans_refit,
    segment_migration,
)
