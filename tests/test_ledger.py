"""Tests that reports built from the shared order ledger match those built directly from the source tables."""

from tests.comparing import assert_rows_equal
from tests.shops import generate_messy_shop, write_parquet
from tillworks.operators import sales
from tillworks.operators.orders import (
    get_ledger_purchases,
    build_order_ledger,
    build_purchases,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import ShopTables


def test_ledger_reports_match_standalone_reports_without_extra_joins(
    spark, tmp_path, capsys
):
    shop = ShopTables(spark, write_parquet(tmp_path / "in", generate_messy_shop()))
    tables = shop.tables(
        "shop_orders", "customers", "order_items", "products", "categories"
    )
    orders, customers, items, *catalogue = tables
    ledger = materialize(build_order_ledger(*tables))
    reports = sales.LedgerReports(ledger)
    for ledger_report, standalone_report in [
        (reports.sales_kpis(), sales.sales_kpis(orders, customers, items)),
        (reports.monthly_revenue(), sales.monthly_revenue(orders, items)),
        (reports.category_revenue(), sales.category_revenue(orders, items, *catalogue)),
        (reports.category_sales(), sales.category_sales(*tables)),
        *zip(
            reports.dashboard_panels().values(),
            sales.dashboard_panels(orders, customers, items).values(),
        ),
        (
            get_ledger_purchases(ledger),
            build_purchases(orders, customers, items).drop("order_id"),
        ),
    ]:
        ledger_report.explain()
        assert "Join" not in capsys.readouterr().out
        assert_rows_equal(ledger_report, standalone_report)
