"""Approximate aggregations that use fixed-size, mergeable sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import sum_counts
from tillworks.functions.times import month_of
from tillworks.operators.delivery import delivery_days
from tillworks.operators.orders import deduplicate_orders
from tillworks.schema import DELIVERED_AT, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillworks.session import get_shuffle_partitions

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def _group_for_tree_merge(df: DataFrame) -> GroupedData:
    """Group ``df`` for a two-level tree aggregation, so that no single task has to merge every sketch."""
    return df.withColumn(
        "_lane", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    ).groupBy("_lane")


def estimate_key_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    sketches = (
        make_struct(rows=F.count(name), sketch=_distinct_sketch(name)).alias(name)
        for name in columns
    )
    partial_sketches_df = _group_for_tree_merge(df).agg(*sketches)
    return partial_sketches_df.select(
        explode_structs(
            make_struct(
                column_name=name,
                filled_rows=sum_counts(F.col(name)["rows"]),
                distinct_estimate=F.hll_sketch_estimate(
                    F.hll_union_agg(F.col(name)["sketch"])
                ),
            )
            for name in columns
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_percent: float = 1) -> DataFrame:
    """Return the values that account for at least ``min_percent`` of a column's non-null rows.

    Frequent-items sketches select at most 400 / ``min_percent`` candidates, including every heavy hitter. A second
    scan counts the candidates exactly and all other values as one group, so the full key set is never shuffled.
    """
    values_df = df.select(F.col(column).alias("value")).dropna()
    max_candidates = math.ceil(400 / min_percent)
    top_k_df = _group_for_tree_merge(values_df).agg(
        F.expr(f"approx_top_k(value, {max_candidates}, {4 * max_candidates})").alias(
            "items"
        )
    )
    estimates_df = (
        top_k_df.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("rows"))
    )
    candidates_df = (
        estimates_df.orderBy(F.desc("rows"))
        .limit(max_candidates)
        .select(F.col("item").alias("key_value"))
    )
    counts_df = (
        values_df.join(
            F.broadcast(candidates_df), F.col("value") == F.col("key_value"), "left"
        )
        .groupBy("key_value")
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("filled_rows", F.sum("rows_estimate").over(Window.partitionBy()))
    )
    is_heavy_hitter = F.col("rows_estimate") * 100 >= F.col("filled_rows") * min_percent
    return counts_df.filter(F.isnotnull("key_value") & is_heavy_hitter).select(
        F.lit(column).alias("column_name"), "*"
    )


def estimate_monthly_customers(purchases: DataFrame) -> DataFrame:
    """Return monthly order counts with approximate distinct customers for the month, trailing year and to date.

    Each month is sketched once, and the longer windows merge the monthly sketches.
    """
    monthly_df = purchases.groupBy(month_of("purchase_date").alias("month")).agg(
        F.count("*").alias("orders"),
        _distinct_sketch(CUSTOMER_UNIQUE_ID).alias("buyers"),
    )
    month_window = Window.orderBy(F.year("month") * 12 + F.month("month"))

    def estimate_customers_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(month_window.rangeBetween(start_offset, 0))
        )

    return monthly_df.select(
        "month",
        "orders",
        F.hll_sketch_estimate("buyers").alias("month_customers"),
        estimate_customers_since(-11).alias("trailing_year_customers"),
        estimate_customers_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def estimate_column_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact non-null ``count`` and the percentile ``estimate`` for each ``feature`` and ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = df.select(
        explode_structs(
            make_struct(
                feature=name,
                count=F.count(name),
                estimates=F.percentile_approx(
                    F.col(name).cast("double"), probabilities, _RANK_ACCURACY
                ),
            )
            for name in columns
        )
    )
    percentile_structs = (
        make_struct(
            percentile=percentile,
            count=F.col("count"),
            estimate=F.get("estimates", index),
        )
        for index, percentile in enumerate(percentiles)
    )
    return estimates_df.select("feature", explode_structs(percentile_structs))


def estimate_delivery_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the delivered order count and approximate percentiles of delivery days for each purchase month."""
    timestamped_df = orders.dropna(subset=[PURCHASED_AT, DELIVERED_AT])
    delivered_df = deduplicate_orders(
        timestamped_df, month_of(PURCHASED_AT).alias("month"), delivery_days()
    )
    delivery_percentiles = F.percentile_approx(
        "delivery_days",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    return delivered_df.groupBy("month").agg(
        F.count("*").alias("delivered_orders"),
        *(
            delivery_percentiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(percentiles)
        ),
    )
