"""Fulfilment jobs: order timestamp validation and delivery performance reports."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import delivery, estimates, order_quality, reviews
from tillworks.operators.conform import coerce_timestamps
from tillworks.schema import ORDER_TIMESTAMP_COLUMNS
from tillworks.sources.reports import Reports
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import ShopTables


def _orders(spark: SparkSession, source: str) -> DataFrame:
    """Read the orders and coerce their timestamp columns, which may have been exported as strings."""
    return coerce_timestamps(
        ShopTables(spark, source)["shop_orders"], ORDER_TIMESTAMP_COLUMNS
    )


def _read_carrier_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return order_quality.find_carrier_anomalies(_orders(spark, source))


def validate_orders(spark: SparkSession, source: str) -> DataFrame:
    """Report order status counts, timestamp ranges, chronology violations and overall delivery performance."""
    return order_quality.build_order_report(_orders(spark, source))


def inspect_order_anomalies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write orders whose carrier handover precedes their purchase to the ``order_date_anomalies`` report."""
    return Reports(spark, output).write(
        "order_date_anomalies", _read_carrier_anomalies(spark, source)
    )


def anomaly_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the carrier-before-purchase anomalies by status, magnitude and delivery outcome."""
    return order_quality.summarize_anomalies(
        materialize(_read_carrier_anomalies(spark, source))
    )


def earliest_anomalies(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` carrier-before-purchase anomalies by purchase timestamp."""
    return order_quality.get_earliest_anomalies(
        _read_carrier_anomalies(spark, source), n
    )


def delivery_durations(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delivery time and the delay relative to the estimate for each delivered order."""
    return delivery.compute_delivery_durations(_orders(spark, source))


def delivery_performance_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate delivery times and late deliveries by customer state and purchase month."""
    return delivery.summarize_delivery_performance_by_state(
        *ShopTables(spark, source).tables("shop_orders", "customers")
    )


def approx_delivery_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail delivery times for each purchase month."""
    return estimates.estimate_delivery_quantiles(_orders(spark, source))


def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each seller's delivery performance and revenue from delivered orders."""
    return delivery.build_seller_scorecard(
        *ShopTables(spark, source).tables("sellers", "shop_orders", "order_items")
    )


def review_scores_by_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Count review scores for late, on-time and undelivered orders to show the impact of late delivery."""
    return reviews.count_scores_by_lateness(
        *ShopTables(spark, source).tables("shop_orders", "reviews")
    )


JOBS = (
    validate_orders,
    inspect_order_anomalies,
    anomaly_summary,
    earliest_anomalies,
    delivery_durations,
    delivery_performance_by_state,
    approx_delivery_quantiles,
    seller_scorecard,
    review_scores_by_lateness,
)
