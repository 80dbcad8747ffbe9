"""Delivery duration and late-delivery metrics.

Unless stated otherwise, an order counts as delivered if it has a delivery timestamp, regardless of its status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import days_between, month_of
from tillworks.operators.joins import join_dimension, cross_join_summaries
from tillworks.operators.orders import (
    deduplicate_orders,
    is_delivered,
    item_aggregates,
    select_item_revenue,
    rollup_aggregates,
    state_or_unknown,
    join_customers,
)
from tillworks.operators.quantiles import exact_quantiles
from tillworks.schema import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from tillworks.sources.scratch import materialize


def delivery_days() -> Column:
    """Return fractional days from purchase to delivery. Negative values are kept to expose bad data."""
    return days_between(PURCHASED_AT, DELIVERED_AT).alias("delivery_days")


def is_late() -> Column:
    """Return whether delivery was strictly after the estimated timestamp, or null if either is null."""
    return (F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)).alias("is_late")


def _delivery_aggregates() -> list[Column]:
    return [
        F.count("*").alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
        F.count_if(~F.col("is_late")).alias("on_time_orders"),
        F.avg("delivery_days").alias("mean_days"),
    ]


def compute_delivery_durations(orders: DataFrame) -> DataFrame:
    """Return delivery days, days past the estimate, and a late flag for each delivered order."""
    delay = days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias(
        "estimated_delay_days"
    )
    return deduplicate_orders(
        orders.filter(F.isnotnull(DELIVERED_AT)), delivery_days(), delay, is_late()
    )


def summarize_delivery_performance(orders: DataFrame) -> DataFrame:
    """Return one row of counts and mean and median days over all delivered orders, including duplicates."""
    delivered = orders.filter(F.isnotnull(DELIVERED_AT)).select(
        delivery_days(), is_late()
    )
    median = exact_quantiles(delivered, "delivery_days", {"median_days": 0.5})
    return cross_join_summaries(delivered.agg(*_delivery_aggregates()), median)


def summarize_delivery_performance_by_state(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return delivery counts and mean and median days per customer state and purchase month."""
    group_keys = ["customer_state", "month"]
    durations = orders.dropna(subset=[PURCHASED_AT, DELIVERED_AT]).select(
        "order_id",
        "customer_id",
        month_of(PURCHASED_AT).alias("month"),
        delivery_days(),
        is_late(),
    )
    delivered = materialize(
        join_customers(durations, customers, state_or_unknown())
        .distinct()
        .drop("order_id")
    )
    medians = exact_quantiles(
        delivered, "delivery_days", {"median_days": 0.5}, group_keys
    )
    return (
        delivered.groupBy(*group_keys)
        .agg(*_delivery_aggregates())
        .join(medians, group_keys)
    )


def build_seller_scorecard(
    sellers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return sales, late orders and median delivery days per seller, for orders with status delivered.

    Sellers with no sales are included. An order counts once for each of its sellers.
    """
    delivery_columns = ("delivery_days", "is_late")
    deliveries = deduplicate_orders(
        orders.filter(is_delivered()), delivery_days(), is_late()
    )
    delivered_items = join_dimension(
        select_item_revenue(items, "seller_id"), deliveries, "order_id"
    ).distinct()
    shipments = materialize(
        delivered_items.groupBy("seller_id", "order_id", *delivery_columns)
        .agg(*item_aggregates())
        .drop("order_id")
    )
    totals = shipments.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        *rollup_aggregates(),
        F.count_if("is_late").alias("late_orders")
    )
    medians = exact_quantiles(
        shipments, "delivery_days", {"median_delivery_days": 0.5}, ["seller_id"]
    )
    return (
        sellers.select("seller_id")
        .join(totals, "seller_id", "left")
        .fillna(0)
        .join(medians, "seller_id", "left")
    )
