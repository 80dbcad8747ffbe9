"""Feature engineering for clustering on RFM values.

Frequency is capped so that a few wholesale buyers do not form their own cluster. Frequency and monetary value
are heavily skewed, so they are log-transformed. All three features are then standardised for equal weight.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.profiling import MEASURES, describe_numeric
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.rfm import RFM_VALUES

UNSCALED_FEATURES = ("recency", "frequency_log", "monetary_log")
FEATURES = ("recency_scaled", "frequency_scaled", "monetary_scaled")

# Tolerance for floating-point error in the mean of a standardised feature, which should be 0.
_EPSILON = 1e-9


def _cap_and_log_transform(rfm: DataFrame, frequency_cap: float) -> DataFrame:
    cap = F.lit(float(frequency_cap))
    was_capped = F.col("frequency") > cap
    capped_frequency = F.when(was_capped, cap).otherwise(F.col("frequency"))
    return rfm.withColumns(
        {
            "frequency_cap": cap,
            "frequency_capped": capped_frequency,
            "was_capped": was_capped,
            "frequency_log": F.log1p(capped_frequency),
            "monetary_log": F.log1p("monetary"),
        }
    )


@dataclass(frozen=True)
class ScalingParams:
    """The frequency cap, and the mean and population standard deviation of each of ``UNSCALED_FEATURES``."""

    frequency_cap: float
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add ``FEATURES`` and their intermediate columns. A zero-variance feature is scaled to 0."""
        feature_params = zip(
            FEATURES, UNSCALED_FEATURES, self.means, self.deviations, strict=True
        )
        scaled_columns = {
            name: (
                (F.col(source) - float(mean)) / float(stddev) if stddev else F.lit(0.0)
            )
            for name, source, mean, stddev in feature_params
        }
        return _cap_and_log_transform(rfm, self.frequency_cap).withColumns(
            scaled_columns
        )


def fit_scaling(rfm: DataFrame, cap_quantile: float = 0.99) -> ScalingParams:
    """Fit parameters that cap frequency at ``cap_quantile`` and scale the features to zero mean and unit variance."""
    quantile_row = exact_quantiles(rfm, "frequency", {"cap": cap_quantile}).first()
    if quantile_row is None:
        return ScalingParams(0.0, (0.0,) * len(FEATURES), (0.0,) * len(FEATURES))
    # Rounding can leave a constant feature with a tiny standard deviation, and dividing by it would amplify noise.
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in UNSCALED_FEATURES
    )
    moments_df = _cap_and_log_transform(rfm, quantile_row.cap).agg(
        F.array(*map(F.avg, UNSCALED_FEATURES)), F.array(*stddevs)
    )
    return ScalingParams(quantile_row.cap, *map(tuple, moments_df.first()))


def describe_features(features: DataFrame) -> DataFrame:
    """Return summary statistics for the raw, log-transformed and scaled RFM values."""
    stats_df = describe_numeric(
        features, [*RFM_VALUES, "frequency_log", "monetary_log", *FEATURES]
    )
    denoised_measures = (
        F.when(F.abs(name) < _EPSILON, 0.0).otherwise(F.col(name)).alias(name)
        for name in MEASURES
    )
    return stats_df.select(
        "feature", F.col("count").alias("customers"), *denoised_measures
    )
