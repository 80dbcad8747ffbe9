"""Check that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from tests.comparing import assert_rows_equal, run_sql
from tillworks.operators import estimates
from tillworks.plans import customers, fulfilment, inspection
from tillworks.plans.customers_sql import CUSTOMER_RFM
from tillworks.plans.shared_sql import WITH_ORDERS
from tillworks.sources.local import create_local_dataframe


def assert_near_quantile(estimate, values, quantile, rank_error=0.001):
    sorted_values = sorted(map(float, values))
    n = len(values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n + 1), n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_key_cardinalities(spark, sample_data):
    results = inspection.approx_key_cardinalities(spark, sample_data).collect()
    assert len(results) == 12
    for table, column, non_null_count, estimate in results:
        [(expected_count, distinct_count)] = run_sql(
            sample_data,
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}",
        )[1]
        assert (non_null_count, estimate) == (
            expected_count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_cardinalities_of_large_null_and_empty_string_columns(spark):
    keys_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS many", "string(NULL) AS none", "'' AS blank"
    )
    assert estimates.estimate_key_cardinalities(keys_df, keys_df.columns).collect() == [
        ("many", 300_000, pytest.approx(200_000, rel=0.03)),
        ("none", 0, 0),
        ("blank", 300_000, 1),
    ]


def test_heavy_hitters(spark, sample_data):
    columns = (
        "order_items.seller_id",
        "order_items.product_id",
        "shop_orders.customer_id",
    )
    reference_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', {column}, count(*), (sum(count(*)) OVER ())::BIGINT AS filled
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY count(*) * 100 >= filled"""
        for table, column in (
            name.split(".")
            for name in (*columns, "geolocation.geolocation_zip_code_prefix")
        )
    )
    assert_rows_equal(
        inspection.approx_heavy_keys(spark, sample_data),
        run_sql(sample_data, reference_sql)[1],
    )


def test_detects_heavy_hitters_at_exactly_one_percent_regardless_of_distribution(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 1011 THEN 'bunched' WHEN id < 2000 THEN 'short'
             ELSE string(id) END"""
    keys_df = (
        spark.range(100_000)
        .selectExpr(f"{key_expr} AS key")
        .union(spark.range(900_000).selectExpr("string(NULL)"))
    )
    assert_rows_equal(
        estimates.find_heavy_hitters(keys_df, "key"),
        [("key", name, 1000, 100_000) for name in ("spread", "bunched")],
    )
    assert estimates.find_heavy_hitters(keys_df.filter("key IS NULL"), "key").isEmpty()


def test_monthly_customers(spark, sample_data):
    purchases_sql = f"{WITH_ORDERS} SELECT year(day) * 12 + month(day), customer_unique_id FROM purchases"
    _, purchases = run_sql(sample_data, purchases_sql)
    results = customers.approx_monthly_customers(spark, sample_data).collect()
    assert len(results) == len({month for month, _ in purchases})
    for row in results:
        current_month = row.month.year * 12 + row.month.month
        exact_counts = [
            len(
                {
                    customer
                    for month, customer in purchases
                    if current_month - window < month <= current_month
                }
            )
            for window in (1, 12, current_month)
        ]
        assert row.orders == sum(month == current_month for month, _ in purchases)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.01)


def test_rfm_quantiles(spark, sample_data):
    columns, rfm_rows = run_sql(
        sample_data, f"FROM ({CUSTOMER_RFM}) WHERE monetary > 0"
    )
    values_by_column = dict(zip(columns, zip(*rfm_rows)))
    results = customers.approx_rfm_quantiles(spark, sample_data).collect()
    assert len(results) == 12
    for row in results:
        assert row.customers == len(rfm_rows)
        assert_near_quantile(
            row.estimate, values_by_column[row.feature], row.percentile / 100
        )


def test_percentiles_of_empty_input_are_null(spark):
    assert estimates.estimate_column_percentiles(
        create_local_dataframe(spark, [], "x int"), ["x"], [50]
    ).collect() == [("x", 50, 0, None)]


def test_delivery_quantiles(spark, sample_data):
    durations_by_month = defaultdict(list)
    durations_sql = f"{WITH_ORDERS} SELECT month, delivery_days FROM each_order WHERE delivery_days IS NOT NULL"
    for month, days in run_sql(sample_data, durations_sql)[1]:
        durations_by_month[month].append(days)
    results = fulfilment.approx_delivery_quantiles(spark, sample_data).collect()
    assert {row.month: row.delivered_orders for row in results} == {
        month: len(days) for month, days in durations_by_month.items()
    }
    for row in results:
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, durations_by_month[row.month], quantile)
