"""Check results against hand-computed values for a five-order dataset and a few small numeric samples."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.shops import FIVE_ORDERS, write_exports, write_parquet
from tillworks.errors import DataError
from tillworks.operators.features import fit_scaling
from tillworks.operators.keys import check_relationships, check_unique
from tillworks.operators.profiling import describe_numeric
from tillworks.operators.rfm import require_valid_rfm, run_rfm_checks
from tillworks.plans import customers, fulfilment, sales
from tillworks.schema import CUSTOMER_RFM, ORDERS
from tillworks.sources.csv_files import read_report
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.store import Store


@pytest.fixture(
    scope="module", params=[write_parquet, write_exports], ids=["parquet", "csv"]
)
def shop(request, tmp_path_factory):
    return request.param(tmp_path_factory.mktemp("shop"), FIVE_ORDERS)


def make_rfm_df(spark, *rows):
    return create_local_dataframe(spark, rows, CUSTOMER_RFM.ddl)


def test_core_sales_reports_apply_different_order_filters(spark, shop):
    assert_rows_equal(
        sales.sales_kpis(spark, shop),
        [(5, 4, 3, Decimal("350.00"), Decimal("87.50"), 5)],
    )
    assert [
        (row.month.month, row.revenue)
        for row in sales.monthly_revenue(spark, shop).collect()
    ] == [
        (1, 165),
        (2, 35),
        (3, 40),
    ]
    assert sales.category_revenue(spark, shop).collect() == [
        ("books", 1, 1, 110, 55.0, 1),
        ("jogos", 1, 1, 55, 27.5, 2),
        ("Unknown", 1, 1, 35, 17.5, 3),
    ]


def test_payment_reconciliation_reports_mismatches(spark, shop):
    findings = dict(
        sales.payment_reconciliation(spark, shop)
        .select("order_id", "finding")
        .collect()
    )
    assert findings == {
        "o2": "underpaid",
        "o3": "no_payment",
        "o4": "no_items",
        "o5": "no_payment",
    }


def test_delivery_at_noon_on_estimated_date_is_late(spark, shop):
    assert_rows_equal(
        fulfilment.delivery_durations(spark, shop),
        [("o1", 5.0, -110 / 24, False), ("o2", 9.0, 0.5, True)],
    )


def test_anomaly_report_matches_returned_rows(spark, shop, tmp_path):
    anomalies_df = fulfilment.inspect_order_anomalies(spark, shop, str(tmp_path))
    assert dict(anomalies_df.select("order_id", "carrier_lead_hours").collect()) == {
        "o2": 6,
        "o5": 24,
    }
    assert_rows_equal(
        read_report(
            spark, f"{tmp_path}/order_date_anomalies.csv", dict(anomalies_df.dtypes)
        ),
        anomalies_df,
    )


def test_order_checks_handle_malformed_timestamp_strings(spark, tmp_path):
    rows = [
        (
            "o1",
            "c1",
            "shipped",
            "2018-01-02",
            "soon",
            "2018-01-01 12:00:00",
            "NA",
            "2018-02-30",
        )
    ]
    raw_df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in ORDERS.columns)
    )
    raw_df.write.parquet(f"{tmp_path}/shop_orders.parquet")
    counts = dict(
        fulfilment.validate_orders(spark, str(tmp_path))
        .select("name", "row_count")
        .collect()
    )
    assert [counts[name] for name in ORDERS.columns[3:]] == [0, 1, 0, 1, 1]
    assert (
        fulfilment.inspect_order_anomalies(spark, str(tmp_path))
        .first()
        .carrier_lead_hours
        == 12
    )


def test_rfm_aggregates_by_unique_customer_and_supports_as_of_date(
    spark, shop, tmp_path
):
    assert sorted(customers.customer_rfm(spark, shop).collect()) == [
        ("u1", 30, 2, 200),
        ("u2", 0, 1, 40),
    ]
    customers.customer_rfm(spark, shop, str(tmp_path), as_of=date(2018, 1, 31))
    assert customers.read_rfm(spark, str(tmp_path)).collect() == [("u1", 21, 1, 165)]


@pytest.mark.parametrize(
    "job", [sales.sales_dashboard, sales.order_fact_table, customers.rfm_snapshots]
)
def test_rerun_overwrites_previous_output(spark, sample_data, tmp_path, job):
    first_run_df = job(spark, sample_data, str(tmp_path))
    assert_rows_equal(job(spark, sample_data, str(tmp_path)), first_run_df)
    assert Store(spark, str(tmp_path)).version() == 2


def test_null_keys_count_as_duplicates_but_not_orphans(spark):
    keys_df = create_local_dataframe(
        spark, [(1, None), (1, None), (1, 2)], "a int, b int"
    )
    assert check_unique(keys_df, "a", "b").first() == (1, 1)
    child_df, parent_df = (
        create_local_dataframe(spark, zip(values), "id string")
        for values in (["a", "b", "b", None], "ac")
    )
    findings_df = check_relationships(
        "id", {"child": child_df, "parent": parent_df}, "parent", cardinalities=False
    )
    assert findings_df.filter("table_name = 'child'").first()[3:] == (
        2,
        2,
        1,
        None,
        False,
    )


@pytest.mark.parametrize(
    ("values", "std", "median", "skewness"),
    [
        ([1, 1, 1, 2, 3, 10], 3.521363, 1.5, 2.184821),
        ([1, 1, 1], 0, 1, 0),
        ([1, 2], 0.707107, 1.5, None),
    ],
)
def test_describe_numeric_uses_sample_statistics(spark, values, std, median, skewness):
    row = describe_numeric(
        create_local_dataframe(spark, zip(values), "x int"), ["x"]
    ).first()
    assert (row.std, row.p50, row.skewness) == pytest.approx((std, median, skewness))


def test_frequency_cap_can_be_fractional_and_constant_feature_scales_to_zero(spark):
    rfm_df = make_rfm_df(
        spark,
        *zip(
            "abcdef", [0, 2, 4, 10, 12, 20], [1, 1, 1, 2, 3, 10], [Decimal("0.10")] * 6
        ),
    )
    scaling = fit_scaling(rfm_df)
    assert (
        scaling.frequency_cap,
        scaling.means[0],
        scaling.deviations[0],
    ) == pytest.approx((9.65, 8, 6.831301))
    features = scaling.apply(rfm_df).collect()
    assert [row.was_capped for row in features] == [False] * 5 + [True]
    assert {row.monetary_scaled for row in features} == {0}


@pytest.mark.parametrize(
    ("row", "check"),
    [
        (("a", -1, 1, 1), "duplicate_customers"),
        (("b", None, 0, 1), "missing_values"),
        (("b", -1, 1, 1), "negative_recency"),
        (("b", 0, 0, 0), "invalid_frequency"),
        (("b", 0, 1, 0), "invalid_monetary"),
    ],
)
def test_reports_first_failed_rfm_check(spark, row, check):
    rfm_df = make_rfm_df(spark, ("a", 0, 1, 1), row)
    assert [
        result.check_name
        for result in run_rfm_checks(rfm_df).collect()
        if result.first_failure
    ] == [check]
    with pytest.raises(DataError, match=check):
        require_valid_rfm(rfm_df)


def test_nan_counts_as_missing(spark):
    rfm_df = create_local_dataframe(
        spark,
        [("a", 0, 1, float("nan"))],
        CUSTOMER_RFM.ddl.replace("decimal(20,2)", "double"),
    )
    with pytest.raises(DataError, match="missing_values"):
        require_valid_rfm(rfm_df)
