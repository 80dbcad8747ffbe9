"""Data quality checks for order statuses and timestamps. Rows are profiled as is, so duplicates are counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.times import hours_between
from tillworks.operators.delivery import summarize_delivery_performance
from tillworks.operators.joins import union_with_labels
from tillworks.operators.profiling import describe_numeric
from tillworks.schema import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PURCHASED_AT,
)

_STEPS_AFTER_PURCHASE = {
    "approved": APPROVED_AT,
    "carrier": SHIPPED_AT,
    "delivered": DELIVERED_AT,
    "estimated": ESTIMATED_DELIVERY_AT,
}


def _union_sections(**sections: DataFrame) -> DataFrame:
    return union_with_labels("section", sections)


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``order_status``, including null."""
    return orders.groupBy("order_status").agg(F.count("*").alias("row_count"))


def compute_timestamp_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``name``, ``earliest`` and ``latest`` timestamps, and null count (``missing``)."""
    return df.select(
        explode_structs(
            make_struct(
                name=name,
                earliest=F.min(name),
                latest=F.max(name),
                missing=F.count_if(F.isnull(name)),
            )
            for name in columns
        )
    )


def chronology_violation_counts() -> list[Column]:
    """Count, for each post-purchase step, the rows whose timestamp is strictly before the purchase."""
    return [
        F.count_if(F.col(timestamp_column) < F.col(PURCHASED_AT)).alias(
            f"{step}_before_purchase"
        )
        for step, timestamp_column in _STEPS_AFTER_PURCHASE.items()
    ]


def build_order_report(orders: DataFrame) -> DataFrame:
    """Build one table with sections for statuses, timestamp ranges, chronology violations and delivery performance."""
    count_labels = {
        "delivered_orders": "delivered",
        "late_orders": "late",
        "on_time_orders": "on_time",
    }
    delivery_metrics = [
        make_struct(name=name, row_count=F.col(column), days=None)
        for column, name in count_labels.items()
    ]
    delivery_metrics += [
        make_struct(name=name, row_count=None, days=F.col(name))
        for name in ("mean_days", "median_days")
    ]
    return _union_sections(
        status=count_orders_by_status(orders).withColumnRenamed("order_status", "name"),
        range=compute_timestamp_ranges(
            orders, ORDER_TIMESTAMP_COLUMNS
        ).withColumnRenamed("missing", "row_count"),
        chronology=orders.agg(*chronology_violation_counts()).unpivot(
            [], None, "name", "row_count"
        ),
        delivery=summarize_delivery_performance(orders).select(
            explode_structs(delivery_metrics)
        ),
    )


def find_carrier_anomalies(orders: DataFrame) -> DataFrame:
    """Return order rows whose carrier timestamp precedes the purchase, with the difference in hours."""
    lead_hours = hours_between(SHIPPED_AT, PURCHASED_AT).alias("carrier_lead_hours")
    return orders.filter(F.col(SHIPPED_AT) < F.col(PURCHASED_AT)).select(
        *ORDERS.columns, lead_hours
    )


def get_earliest_anomalies(anomalies: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` anomalies ranked by purchase time, breaking ties by ``order_id``."""
    rank = (
        F.row_number()
        .over(Window.orderBy(PURCHASED_AT, "order_id"))
        .alias("anomaly_rank")
    )
    return (
        anomalies.orderBy(PURCHASED_AT, "order_id")
        .limit(n)
        .select(rank, *ORDERS.columns)
    )


def summarize_anomalies(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by non-null status and by delivery outcome, and summarize ``carrier_lead_hours``."""
    row_count = F.count("*").cast("double").alias("value")
    outcome = F.when(
        F.isnull(DELIVERED_AT), "Missing customer delivery date"
    ).otherwise("Has customer delivery date")
    lead_stats = describe_numeric(anomalies, ["carrier_lead_hours"]).drop(
        "feature", "skewness"
    )
    return _union_sections(
        status=anomalies.groupBy(F.col("order_status").alias("name"))
        .agg(row_count)
        .dropna(subset="name"),
        delivery=anomalies.groupBy(outcome.alias("name")).agg(row_count),
        magnitude=lead_stats.withColumnsRenamed(
            {"minimum": "min", "maximum": "max"}
        ).unpivot([], None, "name", "value"),
    )
