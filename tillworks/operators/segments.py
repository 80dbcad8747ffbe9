"""Segmentation model that assigns customers to clusters and maps clusters to business segment names."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.functions.columns import collection_literal
from tillworks.functions.distances import Centres, nearest_centre
from tillworks.functions.money import percent
from tillworks.operators.features import FEATURES, UNSCALED_FEATURES, ScalingParams
from tillworks.operators.kmeans import KMeans
from tillworks.operators.rfm import (
    RFM_COLUMNS,
    RFM_VALUES,
    get_latest_date,
    filter_paying_customers,
    rfm_as_of,
)
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources import files
from tillworks.sources.local import collect_bounded, create_local_dataframe
from tillworks.sources.scratch import materialize

# The four segments, in report display order.
LOYAL = "Loyal High Value"
HIGH_VALUE = "High Value"
RECENT = "Recent Low Value"
AT_RISK = "At Risk"
SEGMENTS = (LOYAL, HIGH_VALUE, RECENT, AT_RISK)

UNSCORED = "Unscored"

# Applied in order: each name is assigned to the unnamed cluster with the highest mean of the paired metric.
# The remaining cluster is RECENT.
_NAMING_RULES = ((LOYAL, "frequency"), (HIGH_VALUE, "monetary"), (AT_RISK, "recency"))

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class SegmentModel:
    """Parameters for segmenting raw RFM values. ``names`` holds each cluster's segment name once assigned."""

    scaling: ScalingParams
    centres: Centres
    names: Sequence[str] = ()

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add the features, the nearest ``cluster`` and, if the model has names, the ``segment``."""
        clustered = self.scaling.apply(rfm).withColumn(
            "cluster", nearest_centre(FEATURES, self.centres)
        )
        if not self.names:
            return clustered
        return clustered.withColumn(
            "segment", collection_literal(self.names, "array<string>")[F.col("cluster")]
        )

    def named_after(self, rfm: DataFrame) -> "SegmentModel":
        """Return a copy of the model with segment names derived from each cluster's members in ``rfm``."""
        return replace(self, names=name_clusters(self.assign(rfm)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model as JSON, which preserves full precision and can be read without this package."""
        files.create_text(
            spark, f"{model_dir}/{_MODEL_FILE}", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load a model written to ``model_dir`` by ``save``."""
        return cls.from_dict(
            json.loads(files.read_text(spark, f"{model_dir}/{_MODEL_FILE}"))
        )

    @classmethod
    def from_dict(cls, data: dict) -> "SegmentModel":
        """Build a model from its deserialized JSON fields."""
        scaling = data["scaling"]
        return cls(
            ScalingParams(
                scaling["frequency_cap"],
                tuple(scaling["means"]),
                tuple(scaling["deviations"]),
            ),
            tuple(map(tuple, data["centres"])),
            tuple(data["names"]),
        )


def name_clusters(clustered: DataFrame) -> tuple[str, ...]:
    """Return the segment names for clusters 0 to 3, based on their exact mean RFM values.

    Ties go to the lowest cluster ID. Raises ``DataError`` unless the data contains exactly those four clusters.
    """
    totals = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"), *(F.sum(c).alias(c) for c in RFM_VALUES)
    )
    clusters = {row.cluster: row for row in collect_bounded(totals, "clusters")}
    if set(clusters) != set(range(len(SEGMENTS))):
        raise DataError(
            f"the segments need members in exactly the clusters 0 to 3, not in {list(clusters)}"
        )

    names = [RECENT] * len(SEGMENTS)
    for name, metric in _NAMING_RULES:
        means = {
            cluster_id: Fraction(row[metric]) / row.size
            for cluster_id, row in sorted(clusters.items())
        }
        top_cluster = max(means, key=means.get)
        names[top_cluster] = name
        del clusters[top_cluster]
    return tuple(names)


def display_rank() -> Column:
    """Return the 1-based display order of ``segment``, or null if it is not in ``SEGMENTS``."""
    position = F.array_position(
        collection_literal(SEGMENTS, "array<string>"), F.col("segment")
    )
    return F.nullifzero(position).cast("int").alias("display_rank")


def build_refit_report(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """Refit k-means on ``rfm``, initialized with the model's centres.

    Reports each cluster's new centre, size, inertia and the number of customers reassigned to it.
    """
    assigned = model.assign(rfm)
    fit = KMeans(assigned, FEATURES).refit(model.centres)
    centre_columns = [f"{metric}_centre" for metric in RFM_VALUES]
    centres = create_local_dataframe(
        rfm.sparkSession,
        ((cluster_id, *centre) for cluster_id, centre in enumerate(fit.centres)),
        ", ".join(["cluster int", *(f"{name} double" for name in centre_columns)]),
    )
    reassigned = assigned.withColumns(
        {"before": F.col("cluster"), "cluster": nearest_centre(FEATURES, fit.centres)}
    )
    squared_distance = sum(
        (F.col(feature) - F.col(centre)) ** 2
        for feature, centre in zip(FEATURES, centre_columns)
    )
    cluster_stats = (
        reassigned.join(F.broadcast(centres), "cluster", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("before") != F.col("cluster")).alias("moved_in"),
            F.sum(squared_distance).alias("inertia"),
        )
    )
    return (
        centres.join(cluster_stats, "cluster", "left")
        .fillna(0)
        .withColumn("rounds", F.lit(fit.iterations))
    )


def build_model_report(segmented: DataFrame, model: SegmentModel) -> DataFrame:
    """Report model parameters per segment and feature, with customer counts after rescoring.

    The model must have segment names. ``changed_customers`` counts customers whose predicted segment differs
    from their segment in ``segmented``.
    """
    scaling = model.scaling
    parameters = create_local_dataframe(
        segmented.sparkSession,
        (
            (segment, feature, scaling.frequency_cap, *feature_params)
            for segment, centre in zip(model.names, model.centres)
            for feature, *feature_params in zip(
                UNSCALED_FEATURES, scaling.means, scaling.deviations, centre
            )
        ),
        "segment string, feature string, frequency_cap double,"
        " feature_mean double, feature_deviation double, centre double",
    )
    rescored = model.assign(
        segmented.select(*RFM_COLUMNS, F.col("segment").alias("before"))
    )
    segment_counts = rescored.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("before") != F.col("segment")).alias("changed_customers"),
    )
    return parameters.join(segment_counts, "segment", "left").fillna(0)


def compute_segment_migration(
    purchases: DataFrame, model: SegmentModel, lookback_days: int = 180
) -> DataFrame:
    """Count customer transitions between segments over the ``lookback_days`` ending on the latest purchase date.

    Both snapshots use the cluster names from the end date, so transitions reflect changes in customer
    behaviour rather than cluster relabelling.
    """
    purchases = materialize(
        purchases.select(CUSTOMER_UNIQUE_ID, "purchase_date", "revenue")
    )
    max_date = F.lit(get_latest_date(purchases, "purchase_date")).cast("date")
    cutoffs = {
        "from_segment": F.date_sub(max_date, lookback_days),
        "to_segment": max_date,
    }
    snapshots = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *(rfm_as_of(day).alias(col) for col, day in cutoffs.items())
    )
    snapshots = materialize(snapshots.drop(CUSTOMER_UNIQUE_ID))

    model = model.named_after(filter_paying_customers(snapshots.select("to_segment.*")))
    for col in cutoffs:
        scored = model.assign(snapshots.select(*cutoffs, f"{col}.*"))
        snapshots = scored.withColumn(
            col, F.when(F.col("monetary") > 0, F.col("segment"))
        ).select(*cutoffs)

    counts = (
        snapshots.groupBy(*cutoffs)
        .agg(F.count("*").alias("customers"))
        .dropna(thresh=2)
        .fillna(UNSCORED)
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn(
        "share_pct", percent(F.col("customers"), from_segment_total)
    )
