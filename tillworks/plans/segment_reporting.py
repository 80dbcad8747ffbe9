"""Customer segment reports for marketing and management."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY
from tillworks.operators import segment_reports, strategy
from tillworks.operators.order_changes import upsert_orders
from tillworks.operators.orders import build_purchases
from tillworks.operators.rfm import RFM_VALUES, customer_rfm, filter_paying_customers
from tillworks.operators.segments import SegmentModel
from tillworks.plans.scoring import DEFAULT_MODEL, score, score_customers
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.session import run_concurrently
from tillworks.sources.csv_files import read_report
from tillworks.sources.local import materialize_small_table
from tillworks.sources.reports import Reports
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

CUSTOMER_SEGMENTS = "customer_segments"
CLUSTER_PROFILE = "cluster_profile"
SEGMENT_STRATEGY = "segment_strategy"

_CUSTOMER_TYPES = {
    CUSTOMER_UNIQUE_ID: "string",
    "recency": "int",
    "frequency": "bigint",
    "monetary": MONEY,
    "cluster": "int",
    "segment": "string",
}
_PROFILE_TYPES = {
    "cluster": "int",
    "customers": "bigint",
    "customer_percentage": "double",
    **{
        f"{statistic}_{metric}": "double"
        for metric in RFM_VALUES
        for statistic in ("avg", "median")
    },
    "segment": "string",
}


def _write_profile(reports: Reports, customers: DataFrame) -> DataFrame:
    return reports.write_summary(
        CLUSTER_PROFILE, segment_reports.cluster_profile(customers).orderBy("cluster")
    )


def write_segmentation(reports: Reports, customers: DataFrame) -> None:
    """Write the ``customer_segments`` and ``cluster_profile`` reports that downstream jobs read."""
    run_concurrently(
        reports.spark,
        lambda: reports.write(CUSTOMER_SEGMENTS, customers),
        lambda: _write_profile(reports, customers),
    )


def _read_segmentation(
    spark: SparkSession, source: str, profile_columns: tuple[str, ...]
) -> list[DataFrame]:
    """Read the ``write_segmentation`` reports. If ``source`` has shop tables, score with the default model first."""
    reports = Reports(spark, source)
    if not reports.has(CUSTOMER_SEGMENTS):
        reports = Reports(spark)
        write_segmentation(reports, score_customers(spark, source))
    profile_types = {name: _PROFILE_TYPES[name] for name in profile_columns}
    return run_concurrently(
        spark,
        lambda: read_report(spark, reports.path(CUSTOMER_SEGMENTS), _CUSTOMER_TYPES),
        lambda: read_report(spark, reports.path(CLUSTER_PROFILE), profile_types),
    )


def business_recommendations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a prioritised strategy from stored segments. Writes ``segment_strategy`` and ``recommendations``."""
    customers, profile = _read_segmentation(
        spark, source, ("segment", *segment_reports.PROFILE_MEASURES)
    )
    reports = Reports(spark, output)
    segment_strategy = strategy.build_segment_strategy(customers, profile).orderBy(
        "priority_rank"
    )
    segment_strategy = reports.write_summary(SEGMENT_STRATEGY, segment_strategy)
    return reports.write_summary(
        "recommendations",
        segment_strategy,
        ["segment", *strategy.Recommendation._fields],
    )


def segment_business_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the stored profile to each segment's revenue. Writes ``segment_revenue`` and ``business_summary``."""
    customers, profile = _read_segmentation(spark, source, tuple(_PROFILE_TYPES))
    reports = Reports(spark, output)
    revenue = reports.write_summary(
        "segment_revenue",
        segment_reports.compute_segment_revenue(customers).orderBy("segment"),
    )
    summary = segment_reports.build_business_summary(profile, revenue)
    return reports.write_summary(
        "business_summary", summary.orderBy(F.asc_nulls_last("display_rank"))
    )


def cluster_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: SegmentModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each cluster's size, customer share, and mean and median RFM values. Writes ``cluster_profile``."""
    return _write_profile(Reports(spark, output), score_customers(spark, source, model))


def segment_profile(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each segment's size, customer share, and mean and median RFM values."""
    return segment_reports.build_segment_profile(score_customers(spark, source, model))


def segment_revenue(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each segment's revenue, revenue per customer and share of total revenue."""
    return segment_reports.compute_segment_revenue(
        score_customers(spark, source, model)
    )


def segment_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: SegmentModel = DEFAULT_MODEL,
) -> DataFrame:
    """Publish the ``segment_scorecard`` dashboard table: size, revenue and RFM metrics, overall and per segment."""
    scorecard = segment_reports.build_segment_scorecard(
        score_customers(spark, source, model)
    )
    return (
        Store(spark, target)
        .draft()
        .replace("segment_scorecard", scorecard)
        .commit()
        .publish("segment_scorecard")
    )


def executive_summary(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the top segment for each of size, revenue, revenue per customer and days since last purchase."""
    return segment_reports.build_executive_summary(
        segment_reports.compute_segment_measures(score_customers(spark, source, model))
    )


def segment_chart_series(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the data series for the six segment bar charts."""
    return segment_reports.build_chart_series(
        segment_reports.compute_segment_measures(score_customers(spark, source, model))
    )


def segment_scatter_sample(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return a deterministic sample of 15,000 segmented customers for scatter plots."""
    return segment_reports.sample_for_scatter_plot(
        score_customers(spark, source, model)
    )


def campaign_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: SegmentModel = DEFAULT_MODEL,
) -> DataFrame:
    """Rank customers by spend within each segment. Writes ``campaign_targets``, partitioned by segment."""
    targets = strategy.rank_campaign_targets(score_customers(spark, source, model))
    sorted_targets = targets.orderBy("segment", "target_rank")
    Reports(spark, output).write(
        "campaign_targets", sorted_targets, partition_by=["segment"]
    )
    return targets


def segment_category_revenue(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Return revenue by segment and product category."""
    tables = ShopTables(spark, source).tables(
        "shop_orders", "customers", "order_items", "products", "categories"
    )
    return segment_reports.compute_segment_category_revenue(
        score_customers(spark, source, model), *tables
    )


def reconcile_segment_profiles(
    spark: SparkSession, source: str, model: SegmentModel = DEFAULT_MODEL
) -> DataFrame:
    """Compare segment profiles before and after applying the order updates to the exported orders."""
    orders, customers, items, updates = ShopTables(spark, source).tables(
        "shop_orders", "customers", "order_items", "order_updates"
    )

    def assign_segments(order_snapshot: DataFrame) -> DataFrame:
        return score(
            filter_paying_customers(
                customer_rfm(build_purchases(order_snapshot, customers, items))
            ),
            model,
        )

    stored_profile, rescored_customers = run_concurrently(
        spark,
        lambda: materialize_small_table(
            segment_reports.compute_segment_measures(assign_segments(orders)),
            "segments",
        ),
        lambda: assign_segments(upsert_orders(orders, updates)),
    )
    return segment_reports.reconcile_profiles(stored_profile, rescored_customers)


JOBS = (
    business_recommendations,
    segment_business_summary,
    cluster_profile,
    segment_profile,
    segment_revenue,
    segment_dashboard,
    executive_summary,
    segment_chart_series,
    segment_scatter_sample,
    campaign_targets,
    segment_category_revenue,
    reconcile_segment_profiles,
)
