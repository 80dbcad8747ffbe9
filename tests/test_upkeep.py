"""Tests that incremental updates produce the same tables regardless of batching, replays or interruptions."""

import random
from datetime import date

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.shops import FIVE_ORDERS, generate_messy_shop, write_parquet
from tillworks.plans import customers, loading, sales, scoring, upkeep
from tillworks.plans.customers_sql import PURCHASE_HISTORIES
from tillworks.plans.sales_sql import MONTHLY_REVENUE
from tillworks.plans.upkeep_sql import UPDATED_ORDERS, with_updated_orders
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

# Synthetic updates: o2 is canceled, o5 is reassigned to another customer and month, and o9 is new but has no items.
UPDATES = [
    (1, "2018-06-01", "2018-06-01", "o2", "c2", "canceled", "2018-02-01"),
    (2, "2018-06-01", "2018-06-01", "o5", "c4", "shipped", "2018-04-07"),
    (3, "2018-06-01", "2018-06-01", "o9", "c1", "created", "2018-05-01"),
]


@pytest.fixture
def updated_shop(tmp_path):
    return write_parquet(tmp_path / "shop", FIVE_ORDERS | {"order_updates": UPDATES})


def test_overlapping_out_of_order_batches_match_full_refresh(spark, tmp_path):
    tables = generate_messy_shop(seed=2)
    updates = random.Random(0).sample(
        tables["order_updates"], len(tables["order_updates"])
    )
    first_source, second_source, third_source = (
        write_parquet(tmp_path / f"batch{batch_id}", tables | {"order_updates": batch})
        for batch_id, batch in enumerate(
            [updates[:90], updates[70:160], updates[150:] + updates[:20]]
        )
    )
    store = Store(spark, f"{tmp_path}/store")
    upkeep.refresh_monthly_revenue(spark, first_source, store.path)
    upkeep.merge_customer_rfm(spark, first_source, store.path)
    # Simulate refreshes interrupted right after the order upsert, leaving the derived tables stale.
    upkeep.upsert_orders(spark, second_source, store.path)
    upkeep.merge_customer_rfm(spark, third_source, store.path)
    upkeep.refresh_monthly_revenue(spark, third_source, store.path)

    full_source = write_parquet(tmp_path / "whole", tables)
    assert_matches_sql(
        store.read(upkeep.MONTHLY_REVENUE),
        full_source,
        with_updated_orders(MONTHLY_REVENUE),
    )
    assert_matches_sql(
        store.read(upkeep.PURCHASE_HISTORIES),
        full_source,
        with_updated_orders(PURCHASE_HISTORIES),
    )
    assert_matches_sql(
        upkeep.upsert_orders(spark, first_source, store.path),
        full_source,
        UPDATED_ORDERS,
    )


def test_revenue_refresh_deletes_empty_months_and_is_idempotent(
    spark, updated_shop, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    first_run_rows = (
        upkeep.refresh_monthly_revenue(spark, updated_shop, store.path)
        .orderBy("month")
        .collect()
    )
    assert [(row.revenue, row.previous_revenue) for row in first_run_rows] == [
        (165, 165),
        (0, 35),
        (0, 40),
        (40, 0),
    ]
    rerun_rows = (
        upkeep.refresh_monthly_revenue(spark, updated_shop, store.path)
        .orderBy("month")
        .collect()
    )
    assert [
        (row.month.month, row.revenue, row.previous_revenue) for row in rerun_rows
    ] == [(1, 165, 165), (4, 40, 40)]


def test_reassigned_order_updates_both_customers_exactly_once(
    spark, updated_shop, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    assert sorted(
        upkeep.merge_customer_rfm(spark, updated_shop, store.path).collect()
    ) == [
        ("u1", "updated", date(2018, 1, 10), 1, 165),
        ("u2", "deleted", None, None, None),
        ("u3", "inserted", date(2018, 4, 7), 1, 40),
    ]
    stored_df = store.read(upkeep.PURCHASE_HISTORIES)
    assert upkeep.merge_customer_rfm(spark, updated_shop, store.path).isEmpty()
    assert_rows_equal(store.read(upkeep.PURCHASE_HISTORIES), stored_df)
    assert stored_df.count() == 2


def test_reloading_month_overwrites_only_its_partition(spark, updated_shop, tmp_path):
    initial_df = upkeep.orders_by_month(spark, updated_shop, f"{tmp_path}/store")
    february_source = write_parquet(
        tmp_path / "again",
        {"shop_orders": [("o2", "c2", "returned", "2018-02-01")] * 2},
    )
    reloaded_df = upkeep.orders_by_month(spark, february_source, f"{tmp_path}/store")
    expected_statuses = [
        ("o1", "delivered"),
        ("o2", "returned"),
        ("o4", "unavailable"),
        ("o5", "shipped"),
    ]
    assert_rows_equal(reloaded_df.select("order_id", "order_status"), expected_statuses)
    assert all(
        "purchase_month=2018-02-01" in path
        for path in set(initial_df.inputFiles()) ^ set(reloaded_df.inputFiles())
    )


def test_reports_on_loaded_store_reflect_upserted_orders(spark, tmp_path):
    tables = generate_messy_shop(seed=4)
    source = write_parquet(tmp_path / "in", tables)
    store = Store(spark, f"{tmp_path}/store")
    loading.load_with_quarantine(spark, source, store.path)
    rfm_before = customers.customer_rfm(spark, store.path, store.path).collect()
    store.draft().replace(
        "order_updates", ShopTables(spark, source)["order_updates"]
    ).commit()

    loaded_tables = {
        name: store.read(name).collect()
        for name in ("customers", "shop_orders", "order_items")
    }
    _, updated_orders = run_sql(
        write_parquet(tmp_path / "loaded", tables | loaded_tables), UPDATED_ORDERS
    )
    expected_source = write_parquet(
        tmp_path / "fresh",
        loaded_tables | {"shop_orders": [row[:-2] for row in updated_orders]},
    )
    assert set(customers.read_rfm(spark, expected_source).collect()) != set(rfm_before)

    upkeep.upsert_orders(spark, store.path, store.path)
    assert_rows_equal(
        sales.monthly_revenue(spark, store.path),
        sales.monthly_revenue(spark, expected_source),
    )
    assert_rows_equal(
        customers.read_rfm(spark, store.path),
        customers.read_rfm(spark, expected_source),
    )
    upkeep.merge_customer_rfm(spark, store.path, store.path)
    assert all(
        upkeep.PURCHASE_HISTORIES in path
        for path in customers.read_rfm(spark, store.path).inputFiles()
    )
    assert_rows_equal(
        scoring.score_customers(spark, store.path),
        scoring.score_customers(spark, expected_source),
    )
