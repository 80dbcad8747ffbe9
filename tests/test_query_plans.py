"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tillworks.operators import joins
from tillworks.operators.orders import compute_order_totals
from tillworks.plans import customers, inspection, review_files, sales, upkeep
from tillworks.schema import ORDERS
from tillworks.streaming.feeds import (
    AVAILABLE_NOW,
    deduplicate_stream,
    read_table_stream,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        sales.sales_cube,
        sales.revenue_reconciliation,
        inspection.validate_keys,
        inspection.inspect_reviews,
        customers.repeat_purchase_cohorts,
        review_files.review_file_type_errors,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_python_udfs_broadcasts_and_cartesian_products(
    spark, sample_data, as_if_large, plan_of, job
):
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian", plan_of(job(spark, sample_data))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data, plan_of):
    plan = plan_of(sales.category_revenue(spark, sample_data))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
    assert "seller_id" not in plan


def test_relationship_checks_avoid_joins(spark, sample_data, plan_of):
    assert "Join" not in plan_of(inspection.validate_relationships(spark, sample_data))


@pytest.mark.parametrize(
    ("order", "expected"), [("id div 3", 1), ("if(id % 3 = 0, 0, id)", 2)]
)
def test_items_are_shuffled_once_unless_order_id_is_skewed(
    spark, as_if_large, plan_of, order, expected
):
    items = spark.range(30_000).selectExpr(
        f"string({order}) AS order_id",
        "id + 1 AS order_item_id",
        "id % 50 AS price",
        "1 AS freight_value",
    )
    assert count_shuffles(plan_of(compute_order_totals(items))) == expected


def test_month_filter_uses_partition_pruning(spark, sample_data, plan_of):
    plan = plan_of(
        upkeep.orders_by_month(spark, sample_data).filter(
            "purchase_month = '2023-05-01'"
        )
    )
    assert re.search(r"PartitionFilters: .*purchase_month.*2023-05-01", plan)


def test_category_revenue_skips_hot_key_sampling_when_products_can_be_broadcast(
    spark, sample_data, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, key: pytest.fail(f"{key} was sampled")
    )
    sales.category_revenue(spark, sample_data)


def test_stream_deduplication_avoids_python_udfs(spark, sample_data, plan_of):
    plan = plan_of(
        deduplicate_stream(
            read_table_stream(spark, sample_data, ORDERS, AVAILABLE_NOW), ORDERS.key
        )
    )
    assert "StreamingDeduplicate" in plan and not re.search("Python|Arrow", plan)
