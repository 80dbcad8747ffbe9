"""Tests that reports match hand-calculated results on synthetic data with nulls, duplicates, orphans and ties."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.shops import write_parquet
from tillworks.operators.segments import AT_RISK, HIGH_VALUE, LOYAL, RECENT, UNSCORED
from tillworks.plans import (
    customers,
    fulfilment,
    inspection,
    sales,
    scoring,
    segment_reporting,
)

JANUARY = date(2018, 1, 1)
CATALOGUE = {
    "products": [("p1", "livros"), ("p2", "jogos"), ("p3",), ("p4", "revistas")],
    "categories": [("livros", "books"), ("revistas", "books")],
}
ORDER_DELIVERED_AT_DEADLINE = (
    "o1",
    "c1",
    "delivered",
    "2018-01-10",
    None,
    "2018-01-09 22:00:00",
    "2018-01-12",
    "2018-01-12",
)
EDGE_CASE_TABLES = CATALOGUE | {
    "customers": [
        ("c1", "u1", "01037", None, "XA"),
        ("c2", "u1", "1037", None, "XB"),
        ("c3", "u2", "01037"),
        ("c4", "u3", None, None, "XA"),
    ],
    "sellers": [("s1", "01037"), ("s2", "999999"), ("idle",)],
    "shop_orders": [
        ORDER_DELIVERED_AT_DEADLINE,
        ORDER_DELIVERED_AT_DEADLINE,
        (
            "o2",
            "c2",
            "delivered",
            "2019-03-01",
            None,
            "2019-03-01",
            "2019-03-05 12:00:00",
            "2019-03-05",
        ),
        (
            "o3",
            "c3",
            "canceled",
            "2018-01-20",
            None,
            "2018-01-19 16:00:00",
            "2018-01-19",
        ),
        (
            "o4",
            "c4",
            "CANCELED",
            "2018-01-31 12:00:00",
            None,
            None,
            "2018-02-05 12:00:00",
            "2018-02-01",
        ),
        ("o5", "ghost", "delivered", "2018-01-15"),
        ("o6", "c1", None, "2018-02-02", None, "2018-02-01 12:00:00"),
        ("o7", "c1", "delivered"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 2, "p4", "s1", None, 20, 0),
        ("o1", 3, "p2", "s2", None, 50, None),
        ("o2", 1, "p1", "s1", None, 30, 5),
        ("o3", 1, "p3", "s1", None, 7, 1),
        ("o4", 1, "ghost", "s2", None, 40, 0),
        ("o5", 1, "p2", "s2", None, 3, 0),
        ("o6", 1, "p2", "ghost", None, 9, 0),
        ("o7", 1, "ghost", "s1", None, 1, 0),
        ("ghost", 1, "p1", "s1", None, 500, 0),
    ],
    "reviews": [("r1", "o1", 5, "NA", "good")] * 2
    + [("r1", "o2", None, None, "Good"), ("r2", "o1", 1), (None, "o1"), ("null", "o2")],
    "geolocation": [("01037", -10, -40)] * 3
    + [("01037", -11, -43), ("01037", None, -1), ("1037",), (None, 1, 1)],
}

# One item per order. 180 days before the last purchase is 2020-07-04.
PURCHASES = [
    ("new", "2020-12-31", "p1", 50),
    ("gone", "2019-01-01", "p1", 50),
    ("fading", "2019-10-01", "p4", 50),
    ("big", "2020-01-01", "ghost", 600),
    ("regular", "2020-07-04", "p1", 50),
    ("regular", "2020-07-05", "p4", 50),
    ("regular", "2020-09-01", "p2", 100),
    ("free", "2020-02-02", "p1", None),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_parquet(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def segmented_shop(tmp_path_factory):
    tables = {
        "customers": [
            (customer_id, customer_id)
            for customer_id in {purchase[0] for purchase in PURCHASES}
        ],
        "shop_orders": [
            (day, customer_id, "delivered", day) for customer_id, day, _, _ in PURCHASES
        ]
        * 2,
        "order_items": [
            (day, 1, product_id, "s1", None, price, 0)
            for _, day, product_id, price in PURCHASES
        ]
        * 2,
    }
    return write_parquet(tmp_path_factory.mktemp("segmented"), CATALOGUE | tables)


def test_sales_cube(spark, shop):
    cells_by_metrics = {
        (1, 1, 2, 130): [
            (2018, "XA", "books"),
            (2018, None, "books"),
            (None, "XA", "books"),
        ],
        (2, 1, 2, 9): [
            (year, state, "jogos") for year in (2018, None) for state in ("XA", None)
        ],
        (1, 1, 1, 35): [
            (*dims, category)
            for dims in [(2019, "XB"), (2019, None), (None, "XB")]
            for category in ("books", None)
        ],
        (1, 1, 1, 8): [
            (year, *dims)
            for year in (2018, None)
            for dims in [("Unknown",) * 2, ("Unknown", None), (None, "Unknown")]
        ],
        (2, 1, 4, 139): [(2018, "XA", None), (None, "XA", None)],
        (2, 1, 3, 165): [(None, None, "books")],
        (3, 2, 5, 147): [(2018, None, None)],
        (4, 2, 6, 182): [(None, None, None)],
    }
    expected = [
        (*cell, *counts, Decimal(revenue))
        for (*counts, revenue), cells in cells_by_metrics.items()
        for cell in cells
    ]
    assert_rows_equal(sales.sales_cube(spark, shop), expected)


def test_seller_scorecard(spark, shop):
    expected = [
        ("s1", 3, 4, Decimal(166), 1, 3.25),
        ("s2", 2, 2, Decimal(3), 0, 2.0),
        ("idle", 0, 0, Decimal(0), 0, None),
    ]
    assert_rows_equal(fulfilment.seller_scorecard(spark, shop), expected)


def test_revenue_reconciliation(spark, shop):
    expected = {
        JANUARY: (181, 178, 173, 133),
        date(2018, 2, 1): (9, 9, 0, 0),
        date(2019, 3, 1): (35, 35, 35, 35),
        None: (501, 1, 0, 0),
    }
    assert {
        row.month: row[1:]
        for row in sales.revenue_reconciliation(spark, shop).collect()
    } == expected


def test_repeat_purchase_cohorts(spark, shop):
    expected = [
        (JANUARY, 0, 2, 2, 2, Decimal(170)),
        (JANUARY, 14, 2, 1, 1, Decimal(35)),
    ]
    assert_rows_equal(customers.repeat_purchase_cohorts(spark, shop), expected)


def test_delivery_performance_by_state(spark, shop):
    expected = [
        ("XA", JANUARY, 2, 1, 1, 3.5, 3.5),
        ("XB", date(2019, 3, 1), 1, 1, 0, 4.5, 4.5),
        ("Unknown", JANUARY, 1, 0, 0, -1.0, -1.0),
    ]
    assert_rows_equal(fulfilment.delivery_performance_by_state(spark, shop), expected)


def test_anomaly_summary(spark, shop):
    sections = {
        "status": {"delivered": 2, "canceled": 1},
        "delivery": {
            "Has customer delivery date": 3,
            "Missing customer delivery date": 1,
        },
        "magnitude": {
            "count": 4,
            "mean": 6,
            "std": 24**0.5,
            "min": 2,
            "p25": 2,
            "p50": 5,
            "p75": 9,
            "max": 12,
        },
    }
    expected = [
        (section, name, float(value))
        for section, metrics in sections.items()
        for name, value in metrics.items()
    ]
    assert_rows_equal(fulfilment.anomaly_summary(spark, shop), expected)


def test_zip_prefix_coverage(spark, shop):
    expected = [
        ("01037", 2, 1, 5, 2, -10.5, -41.5),
        ("1037", 1, 0, 1, 0, None, None),
        ("999999", 0, 1, 0, 0, None, None),
    ]
    assert_rows_equal(inspection.zip_prefix_coverage(spark, shop), expected)


def test_inspect_reviews(spark, shop):
    assert_rows_equal(
        inspection.inspect_reviews(spark, shop), [("r1", 3, 2, 1, 0, 2, 6, 2, 5)]
    )


def test_segment_migration(spark, segmented_shop):
    single_target = [
        (UNSCORED, RECENT, 1, 100.0),
        (AT_RISK, AT_RISK, 1, 100.0),
        (HIGH_VALUE, HIGH_VALUE, 1, 100.0),
    ]
    multi_target = [(RECENT, AT_RISK, 1, 50.0), (RECENT, LOYAL, 1, 50.0)]
    assert_rows_equal(
        scoring.segment_migration(spark, segmented_shop), single_target + multi_target
    )


def test_segment_category_revenue(spark, segmented_shop):
    expected = [
        (RECENT, "books", 1, 1, Decimal(50), 100.0),
        (AT_RISK, "books", 2, 2, Decimal(100), 100.0),
        (HIGH_VALUE, "Unknown", 1, 1, Decimal(600), 100.0),
        (LOYAL, "books", 1, 2, Decimal(100), 50.0),
        (LOYAL, "jogos", 1, 1, Decimal(100), 50.0),
    ]
    assert_rows_equal(
        segment_reporting.segment_category_revenue(spark, segmented_shop), expected
    )


def test_direct_parquet_read_returns_latest_dashboard_filtered_by_status(
    spark, shop, tmp_path
):
    sales.sales_dashboard(spark, shop, str(tmp_path))
    sales.sales_dashboard(spark, shop, str(tmp_path), statuses=["canceled", "CANCELED"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sales_total"),
        [("All", 2, 2, Decimal(48), Decimal(24))],
    )
    assert_rows_equal(
        sales.top_categories(spark, shop, statuses=["canceled"]),
        [(1, "Unknown", Decimal(8))],
    )


def test_rfm_snapshots_match_full_rebuild_after_orders_change(spark, shop, tmp_path):
    updated_orders = [
        EDGE_CASE_TABLES["shop_orders"][2],
        ("o4", "c4", "shipped", "2019-07-01"),
    ]
    updated_shop = write_parquet(
        tmp_path / "changed", EDGE_CASE_TABLES | {"shop_orders": updated_orders}
    )
    assert (
        customers.rfm_snapshots(spark, shop, f"{tmp_path}/store")
        .filter("as_of < '2019-01-01'")
        .count()
        == 8
    )
    assert_rows_equal(
        customers.rfm_snapshots(spark, updated_shop, f"{tmp_path}/store"),
        customers.rfm_snapshots(spark, updated_shop),
    )
