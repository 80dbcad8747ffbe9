"""Deduplication and score analysis for order reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import percent
from tillworks.operators.delivery import is_late
from tillworks.operators.orders import deduplicate_orders
from tillworks.schema import DELIVERED_AT, REVIEWS


def valid_score() -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    return F.when(F.col("review_score").between(1, 5), F.col("review_score"))


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Remove exact duplicates. Rows that only share a ``review_id`` are different reviews."""
    return reviews.select(*REVIEWS.columns).distinct()


def count_scores_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each score's count and percentage by delivery outcome: late, on time, undelivered or no estimate."""
    valid_reviews = deduplicate_reviews(reviews.filter(valid_score().isNotNull()))
    order_score_counts = valid_reviews.groupBy("order_id", "review_score").count()
    deliveries = deduplicate_orders(
        orders, F.isnull(DELIVERED_AT).alias("undelivered"), is_late()
    )
    outcome = (
        F.when(F.col("undelivered"), "undelivered")
        .when(F.isnull("is_late"), "no_estimate")
        .when(F.col("is_late"), "late")
        .otherwise("on_time")
    )
    counts = (
        order_score_counts.join(deliveries, "order_id")
        .groupBy(outcome.alias("outcome"), "review_score")
        .agg(F.sum("count").alias("reviews"))
    )
    outcome_total = F.sum("reviews").over(Window.partitionBy("outcome"))
    return counts.withColumn("share_pct", percent(F.col("reviews"), outcome_total))
