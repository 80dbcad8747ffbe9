"""Customer segment reports.

The segmented ``customers`` input has one row per customer, with raw RFM values, ``cluster`` and ``segment``.
Means, medians and percentages are computed exactly, then rounded half to even to two decimal places.
Windows run over aggregated rows only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.errors import DataError, require_columns
from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import percent, rounded_mean, rounded_percent, sum_money
from tillworks.operators.orders import (
    get_customer_orders,
    categorize_items,
    item_aggregates,
    rollup_aggregates,
)
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.rfm import RFM_COLUMNS, RFM_VALUES
from tillworks.operators.sampling import take_deterministic_sample
from tillworks.operators.segments import AT_RISK, display_rank
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources.local import collect_bounded
from tillworks.sources.scratch import materialize

ALL_SEGMENTS_LABEL = "All"
MEAN_COLUMNS = tuple(f"avg_{metric}" for metric in RFM_VALUES)
CUSTOMER_COLUMNS = (*RFM_COLUMNS, "cluster", "segment")
PROFILE_MEASURES = ("customers", "customer_percentage", *MEAN_COLUMNS)


def _segment_aggregates() -> list[Column]:
    means = (
        rounded_mean(F.sum(metric), F.count(metric)).alias(name)
        for name, metric in zip(MEAN_COLUMNS, RFM_VALUES)
    )
    return [
        F.count("*").alias("customers"),
        *means,
        sum_money("monetary").alias("total_revenue"),
    ]


def _percent_of_total(measure: str) -> Column:
    return rounded_percent(F.col(measure), F.sum(measure).over(Window.partitionBy()))


def compute_segment_measures(
    customers: DataFrame, by: Sequence[str] = ("segment",)
) -> DataFrame:
    """Compute ``PROFILE_MEASURES``, ``total_revenue`` and ``revenue_percentage`` for each group."""
    shares = {
        "customer_percentage": _percent_of_total("customers"),
        "revenue_percentage": _percent_of_total("total_revenue"),
    }
    measures = customers.groupBy(*by).agg(*_segment_aggregates()).withColumns(shares)
    return measures.select(
        *by, *PROFILE_MEASURES, "total_revenue", "revenue_percentage"
    )


def _build_profile(customers: DataFrame, by: list[str]) -> DataFrame:
    customers = materialize(customers.select(*by, *RFM_VALUES))
    unpivoted = customers.unpivot(
        by,
        [F.col(name).cast("double").alias(name) for name in RFM_VALUES],
        "name",
        "number",
    )
    # Medians are multiples of half a cent, so the decimal cast recovers the exact value before rounding.
    median = F.bround(F.col("median").cast("decimal(24,3)"), 2).cast("double")
    medians = (
        exact_quantiles(unpivoted, "number", {"median": 0.5}, [*by, "name"])
        .groupBy(*by)
        .agg(
            *(
                F.max(F.when(F.col("name") == name, median)).alias(f"median_{name}")
                for name in RFM_VALUES
            )
        )
    )
    stat_columns = (
        f"{statistic}_{metric}"
        for metric in RFM_VALUES
        for statistic in ("avg", "median")
    )
    profile = compute_segment_measures(customers, by).join(medians, by, "left")
    return profile.select(
        by[0], "customers", "customer_percentage", *stat_columns, *by[1:]
    )


def cluster_profile(customers: DataFrame) -> DataFrame:
    """Return each cluster's customer count and share, mean and median RFM values, and segment."""
    return _build_profile(customers, ["cluster", "segment"])


def build_segment_profile(customers: DataFrame) -> DataFrame:
    """Return the ``cluster_profile`` statistics per segment, combining clusters that share a segment name."""
    return _build_profile(customers, ["segment"])


def compute_segment_revenue(customers: DataFrame) -> DataFrame:
    """Compute each segment's customer count, revenue, revenue per customer and share of total revenue."""
    avg_value = F.col("avg_monetary").alias("average_customer_value")
    return compute_segment_measures(customers).select(
        "segment", "customers", "total_revenue", avg_value, "revenue_percentage"
    )


def build_business_summary(profile: DataFrame, revenue: DataFrame) -> DataFrame:
    """Left join a stored profile to the output of ``compute_segment_revenue``.

    Revenue columns are null for segments with no customers.
    """
    revenue_columns = ("total_revenue", "revenue_percentage", "average_customer_value")
    profile = profile.drop(*revenue_columns)
    summary = profile.join(
        revenue.select("segment", *revenue_columns), "segment", "left"
    )
    return summary.select(*profile.columns, *revenue_columns, display_rank())


def build_segment_scorecard(customers: DataFrame) -> DataFrame:
    """Compute dashboard metrics for each segment, plus a grand total row labelled ``All``."""
    flagged = customers.withColumn("at_risk", F.col("segment") == AT_RISK)
    totals = flagged.rollup("segment").agg(
        *_segment_aggregates(), F.count_if("at_risk").alias("at_risk_customers")
    )
    total_customers = F.max("customers").over(Window.partitionBy())
    return totals.select(
        F.coalesce("segment", F.lit(ALL_SEGMENTS_LABEL)).alias("segment"),
        "customers",
        "at_risk_customers",
        rounded_percent(F.col("customers"), total_customers).alias(
            "customer_percentage"
        ),
        "total_revenue",
        F.col("avg_monetary").alias("revenue_per_customer"),
        "avg_recency",
        "avg_frequency",
    )


def build_executive_summary(measures: DataFrame) -> DataFrame:
    """Return the top segment for each of four measures from ``compute_segment_measures``, breaking ties by name."""

    def get_top_segment(measure: str, rank_column: str, value_column: str) -> Column:
        top_row = F.min(F.struct(-F.col(rank_column), "segment", value_column))
        return make_struct(
            measure=measure, segment=top_row["segment"], value=top_row[value_column]
        )

    return measures.select(
        explode_structs(
            [
                get_top_segment("largest_segment", "customers", "customer_percentage"),
                get_top_segment(
                    "largest_revenue", "total_revenue", "revenue_percentage"
                ),
                get_top_segment("highest_value", "avg_monetary", "avg_monetary"),
                get_top_segment("highest_recency", "avg_recency", "avg_recency"),
            ]
        )
    )


def build_chart_series(measures: DataFrame) -> DataFrame:
    """Unpivot ``compute_segment_measures`` output to one row per segment and metric for the six bar charts."""
    metrics = [
        F.col(name).cast("double").alias(name)
        for name in (*PROFILE_MEASURES, "total_revenue")
    ]
    return measures.unpivot("segment", metrics, "metric", "value").select(
        "metric", "segment", display_rank(), "value"
    )


def sample_for_scatter_plot(
    customers: DataFrame, size: int = 15_000, seed: int = 42
) -> DataFrame:
    """Return the plot columns for a deterministic sample of exactly ``size`` customers, or all if there are fewer."""
    sample = take_deterministic_sample(customers, CUSTOMER_UNIQUE_ID, size, seed)
    return sample.select(
        CUSTOMER_UNIQUE_ID,
        "segment",
        "recency",
        "frequency",
        F.log1p("monetary").alias("monetary_log"),
    )


def require_consistent_segments(
    customers: DataFrame, profile: DataFrame
) -> tuple[set[str], set[str]]:
    """Validate both tables and return the segment names in each.

    Raises if a required column is missing, a segment is null or a cluster maps to more than one segment.
    """
    require_columns(customers, CUSTOMER_COLUMNS, "the customer segments")
    require_columns(profile, ("segment", *PROFILE_MEASURES), "the cluster profile")
    pairs = collect_bounded(
        customers.select("cluster", "segment").distinct(), "clusters"
    )
    customer_segments = {pair.segment for pair in pairs}
    profile_segments = {
        row.segment
        for row in collect_bounded(profile.select("segment"), "profile rows")
    }
    if None in customer_segments | profile_segments:
        raise DataError("a customer or profile row has no segment")
    if len({pair.cluster for pair in pairs}) < len(pairs):
        raise DataError("a cluster has more than one segment")
    return customer_segments, profile_segments


def reconcile_profiles(stored_profile: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare stored and recomputed customer counts and means for every segment in either table."""
    require_consistent_segments(customers, stored_profile)
    measures = ("customers", *MEAN_COLUMNS)
    stored = stored_profile.select("segment", F.struct(*measures).alias("stored"))
    recomputed = compute_segment_measures(customers).select(
        "segment", F.struct(*measures).alias("fresh")
    )
    pairs = (
        (
            F.col("stored")[name].alias(f"stored_{name}"),
            F.col("fresh")[name].alias(name),
        )
        for name in measures
    )
    return stored.join(recomputed, "segment", "full").select(
        "segment",
        *(column for pair in pairs for column in pair),
        F.col("stored").eqNullSafe(F.col("fresh")).alias("agrees"),
    )


def compute_segment_category_revenue(
    segmented: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compute customer and item counts, revenue and share of segment revenue by segment and category.

    Items with no matching product are categorized as ``Unknown``, so each segment's revenue equals the total
    monetary value of its customers.
    """
    categorized = categorize_items(items, products, categories, how="left")
    customer_totals = (
        categorized.groupBy("order_id", "category")
        .agg(*item_aggregates())
        .join(get_customer_orders(orders, customers), "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID, "category")
        .agg(*rollup_aggregates())
    )
    report = (
        customer_totals.join(
            segmented.select(CUSTOMER_UNIQUE_ID, "segment"), CUSTOMER_UNIQUE_ID
        )
        .groupBy("segment", "category")
        .agg(F.count("*").alias("customers"), *rollup_aggregates())
    )
    segment_total = F.sum("revenue").over(Window.partitionBy("segment"))
    return report.withColumn(
        "segment_share_pct", percent(F.col("revenue"), segment_total)
    )
