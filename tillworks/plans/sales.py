"""Sales reports and the tables behind the sales dashboard. Revenue is always price plus freight."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import order_facts, sales
from tillworks.operators.joins import union_with_labels
from tillworks.session import map_concurrently
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

_ORDER_TABLES = ("shop_orders", "customers", "order_items")
_CATALOGUE_TABLES = ("products", "categories")

Statuses = Collection[str] | None


def filter_by_status(orders_df: DataFrame, statuses: Statuses) -> DataFrame:
    """Return the orders whose status exactly matches one of ``statuses``, or all orders if it is None."""
    return (
        orders_df
        if statuses is None
        else orders_df.filter(F.col("order_status").isin(list(statuses)))
    )


def _read_order_tables(
    spark: SparkSession, source: str, statuses: Statuses, *more: str
) -> list[DataFrame]:
    orders_df, *other_dfs = ShopTables(spark, source).tables(*_ORDER_TABLES, *more)
    return [filter_by_status(orders_df, statuses), *other_dfs]


def sales_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales KPIs across all order statuses."""
    return sales.sales_kpis(*ShopTables(spark, source).tables(*_ORDER_TABLES))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders, items and revenue by month, excluding canceled and unavailable orders."""
    return sales.monthly_revenue(
        *ShopTables(spark, source).tables("shop_orders", "order_items")
    ).orderBy("month")


def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute the revenue, revenue share and rank of each product category for delivered orders."""
    return sales.category_revenue(
        *ShopTables(spark, source).tables(
            "shop_orders", "order_items", *_CATALOGUE_TABLES
        )
    )


def category_sales(
    spark: SparkSession, source: str, statuses: Statuses = None
) -> DataFrame:
    """Aggregate sales by product category, with and without freight, optionally filtered by order ``statuses``."""
    return sales.category_sales(
        *_read_order_tables(spark, source, statuses, *_CATALOGUE_TABLES)
    )


def top_categories(
    spark: SparkSession, source: str, n: int = 10, statuses: Statuses = None
) -> DataFrame:
    """Return the top ``n`` product categories by sales, optionally filtered by order ``statuses``."""
    return sales.top_categories(category_sales(spark, source, statuses), n)


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a sales cube over year, customer state and category, including subtotals."""
    return sales.build_sales_cube(
        *ShopTables(spark, source).tables(*_ORDER_TABLES, *_CATALOGUE_TABLES)
    )


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the revenue differences between the three core sales reports by month."""
    return sales.reconcile_revenue(
        *ShopTables(spark, source).tables(*_ORDER_TABLES, "products")
    )


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders whose payments do not match their item totals."""
    return order_facts.reconcile_payments(
        *ShopTables(spark, source).tables("shop_orders", "order_items", "payments")
    )


def sales_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statuses: Statuses = None,
) -> DataFrame:
    """Publish ``sales_total``, ``sales_year`` and ``sales_status``, optionally filtered by order ``statuses``."""
    panels = sales.dashboard_panels(*_read_order_tables(spark, source, statuses))
    draft = Store(spark, target).draft()
    map_concurrently(
        spark, lambda name: draft.replace(f"sales_{name}", panels[name]), panels
    )
    store = draft.commit()
    published_dfs = map_concurrently(
        spark, lambda name: store.publish(f"sales_{name}"), panels
    )
    return union_with_labels("panel", dict(zip(panels, published_dfs)))


def order_fact_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ``order_facts`` table, which has one denormalized row per order for dashboards."""
    facts_df = order_facts.build_order_fact_table(
        *ShopTables(spark, source).tables(*_ORDER_TABLES, "payments", "reviews")
    )
    return (
        Store(spark, target)
        .draft()
        .replace("order_facts", facts_df)
        .commit()
        .read("order_facts")
    )


JOBS = (
    sales_kpis,
    monthly_revenue,
    category_revenue,
    category_sales,
    top_categories,
    sales_cube,
    revenue_reconciliation,
    payment_reconciliation,
    sales_dashboard,
    order_fact_table,
)
