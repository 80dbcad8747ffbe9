"""Order-level views across tables. Items, payments and reviews are pre-aggregated to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY, sum_money
from tillworks.operators.delivery import delivery_days, is_late
from tillworks.operators.orders import (
    deduplicate_orders,
    compute_order_totals,
    join_customers,
)
from tillworks.operators.reviews import deduplicate_reviews, valid_score
from tillworks.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return ``payment_count`` and ``paid_value`` for each order with payments, ignoring duplicate rows."""
    distinct_payments = payments.select(
        "order_id", "payment_sequential", "payment_value"
    ).distinct()
    return distinct_payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        sum_money("payment_value").alias("paid_value"),
    )


def build_order_fact_table(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one denormalized row per order with its customer, item and payment totals, reviews and delivery metrics."""
    order_columns = ("order_status", PURCHASED_AT, CUSTOMER_UNIQUE_ID, "customer_state")
    delivery_columns = ("delivery_days", "is_late")
    measure_columns = [
        "items_sold",
        "revenue",
        "payment_count",
        "paid_value",
        "review_count",
    ]

    facts = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        delivery_days(),
        is_late(),
    )
    facts = join_customers(
        facts, customers, CUSTOMER_UNIQUE_ID, "customer_state", how="left"
    )
    review_stats = (
        deduplicate_reviews(reviews)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(valid_score()).alias("avg_review_score"),
        )
    )
    return (
        deduplicate_orders(facts, *order_columns, *delivery_columns)
        .join(compute_order_totals(items), "order_id", "left")
        .join(aggregate_payments(payments), "order_id", "left")
        .join(review_stats, "order_id", "left")
        .fillna(0, measure_columns)
        .select(
            "order_id",
            *order_columns,
            *measure_columns,
            "avg_review_score",
            *delivery_columns
        )
    )


def reconcile_payments(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose payments do not match their items, with the difference and mismatch type (``finding``)."""
    order_totals = (
        deduplicate_orders(orders, "order_status")
        .join(compute_order_totals(items), "order_id", "left")
        .join(aggregate_payments(payments), "order_id", "left")
        .fillna(0, ["items_sold", "revenue", "payment_count", "paid_value"])
    )
    has_items = F.col("items_sold") > 0
    has_payments = F.col("payment_count") > 0
    difference = (F.col("paid_value") - F.col("revenue")).cast(MONEY)
    mismatch_type = (
        F.when(has_items & ~has_payments, "no_payment")
        .when(has_payments & ~has_items, "no_items")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
    )
    return order_totals.select(
        "order_id",
        "order_status",
        F.col("revenue").alias("item_total"),
        F.col("paid_value").alias("paid_total"),
        difference.alias("difference"),
        mismatch_type.alias("finding"),
    ).filter(F.col("finding").isNotNull())
