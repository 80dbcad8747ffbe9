"""Sales reports.

The three core reports intentionally filter orders differently: the KPIs include every status, the
monthly trend excludes orders that fail ``is_sale``, and category revenue includes delivered orders only.
``reconcile_revenue`` compares the three.

Unpartitioned windows here run over aggregated report rows, one per category, rather than item-level data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY, exact_ratio, sum_counts, sum_money
from tillworks.functions.times import month_of
from tillworks.operators.orders import (
    categorize_items,
    deduplicate_orders,
    is_delivered,
    is_sale,
    item_aggregates,
    compute_order_totals,
    rollup_aggregates,
    state_or_unknown,
    join_customers,
    join_products,
)
from tillworks.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillworks.sources.scratch import materialize


def _average_order_value(revenue: Column, orders_with_items: Column) -> Column:
    return (
        F.round(exact_ratio(revenue, orders_with_items), 2)
        .cast(MONEY)
        .alias("average_order_value")
    )


def sales_kpis(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Compute one row of sales KPIs over orders with a matching customer, regardless of status."""
    customer_orders = deduplicate_orders(
        join_customers(
            orders.select("order_id", "customer_id"), customers, CUSTOMER_UNIQUE_ID
        ),
        CUSTOMER_UNIQUE_ID,
    )
    return _aggregate_kpis(
        customer_orders.join(compute_order_totals(items), "order_id", "left")
    )


def _aggregate_kpis(customer_orders: DataFrame) -> DataFrame:
    return customer_orders.agg(
        F.count("*").alias("total_orders"),
        F.count("items_sold").alias("revenue_orders"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        sum_money("revenue").alias("total_revenue"),
        _average_order_value(sum_money("revenue"), F.count("items_sold")),
        sum_counts("items_sold").alias("total_items_sold"),
    )


def get_sale_months(orders: DataFrame) -> DataFrame:
    """Return the ``order_id`` and purchase ``month`` of each order included in the monthly trend."""
    return deduplicate_orders(
        orders.filter(is_sale()), month_of(PURCHASED_AT).alias("month")
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, items and revenue by purchase month.

    Orders without items are excluded, so ``total_orders`` equals ``revenue_orders``.
    """
    return _aggregate_monthly_revenue(
        get_sale_months(orders).join(compute_order_totals(items), "order_id")
    )


def _aggregate_monthly_revenue(sales: DataFrame) -> DataFrame:
    counts = (F.count("*").alias(name) for name in ("total_orders", "revenue_orders"))
    return sales.groupBy("month").agg(*counts, *rollup_aggregates())


def category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute order and item counts, revenue, revenue share and rank per category for delivered orders.

    An order is counted once in each of its categories.
    """
    baskets = (
        categorize_items(items, products, categories)
        .groupBy("order_id", "category")
        .agg(*item_aggregates())
    )
    return _aggregate_category_revenue(
        baskets.join(deduplicate_orders(orders.filter(is_delivered())), "order_id")
    )


def _aggregate_category_revenue(delivered_baskets: DataFrame) -> DataFrame:
    report = delivered_baskets.groupBy("category").agg(
        F.count("*").alias("orders"), *rollup_aggregates()
    )
    share = exact_ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return report.withColumns(
        {
            "revenue_share_pct": (F.round(share, 4) * 100).cast("double"),
            "revenue_rank": F.row_number().over(
                Window.orderBy(F.desc("revenue"), "category")
            ),
        }
    )


def category_sales(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Aggregate items and sales by category across all order statuses.

    ``product_sales`` excludes freight and ``total_sales`` includes it.
    """
    categorized = categorize_items(items, products, categories, "price")
    baskets = categorized.groupBy("order_id", "category").agg(
        *item_aggregates(), sum_money("price").alias("price")
    )
    customer_orders = deduplicate_orders(
        join_customers(orders.select("order_id", "customer_id"), customers)
    )
    return _aggregate_category_sales(baskets.join(customer_orders, "order_id"))


def _aggregate_category_sales(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("category").agg(
        F.sum("items_sold").alias("items_sold"),
        sum_money("price").alias("product_sales"),
        sum_money("revenue").alias("total_sales"),
    )


def top_categories(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of ``category_sales``, ranked by total sales with ties broken by name."""
    sort_order = (F.desc("total_sales"), F.col("category"))
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("sales_rank")
    return sales.orderBy(*sort_order).limit(n).select(rank, "category", "total_sales")


def dashboard_panels(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``total``, ``year`` and ``status`` panels: orders, items, sales and average order value per ``label``.

    All three cover the same orders as ``sales_kpis`` and are derived from one aggregation by year and status.
    """
    facts = orders.select(
        "order_id", "customer_id", "order_status", F.year(PURCHASED_AT).alias("year")
    )
    customer_orders = deduplicate_orders(
        join_customers(facts, customers), "year", "order_status"
    )
    return _build_dashboard_panels(
        customer_orders.join(compute_order_totals(items), "order_id", "left")
    )


def _build_dashboard_panels(customer_orders: DataFrame) -> dict[str, DataFrame]:
    counts = (
        F.count("*").alias("orders"),
        F.count("items_sold").alias("orders_with_items"),
    )
    subtotals = materialize(
        customer_orders.groupBy("year", "order_status").agg(
            *counts, *rollup_aggregates()
        )
    )
    measures = (
        sum_counts("orders").alias("orders"),
        sum_counts("items_sold").alias("items_sold"),
        sum_money("revenue").alias("total_sales"),
        _average_order_value(sum_money("revenue"), F.sum("orders_with_items")),
    )
    year = F.col("year").cast("string")
    return {
        "total": subtotals.agg(F.lit("All").alias("label"), *measures),
        "year": subtotals.filter(year.isNotNull())
        .groupBy(year.alias("label"))
        .agg(*measures),
        "status": subtotals.groupBy(F.col("order_status").alias("label")).agg(
            *measures
        ),
    }


class LedgerReports:
    """Builds the same-named reports above from the stored output of ``build_order_ledger``, with no further joins."""

    def __init__(self, ledger: DataFrame):
        self._ledger = ledger
        self._placed = ledger.filter("has_customer")

    def sales_kpis(self) -> DataFrame:
        return _aggregate_kpis(self._placed)

    def monthly_revenue(self) -> DataFrame:
        sales = self._ledger.filter(is_sale() & F.isnotnull("items_sold"))
        return _aggregate_monthly_revenue(
            sales.withColumn("month", month_of(PURCHASED_AT))
        )

    def category_revenue(self) -> DataFrame:
        return _aggregate_category_revenue(
            self._ledger.filter(is_delivered()).select(F.inline("baskets"))
        )

    def category_sales(self) -> DataFrame:
        return _aggregate_category_sales(self._placed.select(F.inline("baskets")))

    def dashboard_panels(self) -> dict[str, DataFrame]:
        return _build_dashboard_panels(
            self._placed.withColumn("year", F.year(PURCHASED_AT))
        )


def build_sales_cube(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build a sales cube over purchase year, customer state and category. A null dimension means "all".

    A plain cube with two distinct counts would expand each item row 24 times. Each order has a single year
    and state, so pre-aggregating it per category and overall makes order counts additive, like revenue.
    Distinct customer counts are made additive by counting only each customer's first row per year, per
    state and overall.
    """
    year, state = "purchase_year", "customer_state"
    dated_orders = orders.select(
        "order_id", "customer_id", F.year(PURCHASED_AT).alias(year)
    ).dropna()
    customer_orders = deduplicate_orders(
        join_customers(dated_orders, customers, CUSTOMER_UNIQUE_ID, state_or_unknown()),
        CUSTOMER_UNIQUE_ID,
        year,
        state,
    )
    category_with_total = F.explode(F.array("category", F.lit(None)))
    categorized = categorize_items(items, products, categories).withColumn(
        "category", category_with_total
    )
    customer_totals = (
        categorized.groupBy("order_id", "category")
        .agg(*item_aggregates())
        .join(customer_orders, "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID, "category", year, state)
        .agg(F.count("*").alias("orders"), *rollup_aggregates())
    )

    def lag_dimension(dimension: str) -> Column:
        return F.lag(dimension).over(
            Window.partitionBy(CUSTOMER_UNIQUE_ID, "category").orderBy(dimension)
        )

    subtotals = (
        customer_totals.withColumns(
            {
                "previous_year": lag_dimension(year),
                "previous_state": lag_dimension(state),
            }
        )
        .groupBy(year, state, "category")
        .agg(
            F.count("*").alias("persons"),
            F.count_if(~F.col("previous_year").eqNullSafe(F.col(year))).alias(
                "first_in_year"
            ),
            F.count_if(~F.col("previous_state").eqNullSafe(F.col(state))).alias(
                "first_in_state"
            ),
            F.count_if(F.isnull("previous_year")).alias("first_of_all"),
            F.sum("orders").alias("orders"),
            *rollup_aggregates(),
        )
    )
    count_columns = {
        (year, state): "persons",
        (year,): "first_in_year",
        (state,): "first_in_state",
        (): "first_of_all",
    }
    grouping_id = 2 * F.grouping(year) + F.grouping(state)
    return subtotals.groupingSets(
        [["category", *dims] for dims in count_columns], year, state, "category"
    ).agg(
        F.sum("orders").alias("orders"),
        F.array(*map(F.sum, count_columns.values()))[grouping_id].alias("customers"),
        *rollup_aggregates(),
    )


def reconcile_revenue(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare total item revenue with the revenue included in each core report, by purchase month.

    Items with no matching order or no purchase date are grouped under a null month.
    """
    match_flag = F.lit(True)
    totals = (
        join_products(
            items, products.select("product_id", match_flag.alias("listed")), how="left"
        )
        .groupBy("order_id")
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_money(F.when(F.col("listed"), F.col("revenue"))).alias(
                "listed_revenue"
            ),
        )
    )
    facts = orders.select(
        "order_id",
        "customer_id",
        month_of(PURCHASED_AT).alias("month"),
        is_sale().alias("sale"),
        is_delivered().alias("delivered"),
    )
    facts = join_customers(
        facts, customers, match_flag.alias("has_customer"), how="left"
    )
    return (
        totals.join(
            deduplicate_orders(facts, "month", "sale", "delivered", "has_customer"),
            "order_id",
            "left",
        )
        .groupBy("month")
        .agg(
            sum_money("revenue").alias("all_revenue"),
            sum_money(F.when(F.col("has_customer"), F.col("revenue"))).alias(
                "kpi_revenue"
            ),
            sum_money(F.when(F.col("sale"), F.col("revenue"))).alias("trend_revenue"),
            sum_money(F.when(F.col("delivered"), F.col("listed_revenue"))).alias(
                "delivered_revenue"
            ),
        )
    )
