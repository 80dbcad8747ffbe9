"""Order-level transformations shared by the sales, delivery and customer reports.

The exports contain duplicates, and rows with the same key are identical. Each builder here counts them once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import item_revenue, sum_counts, sum_money
from tillworks.functions.times import date_of
from tillworks.operators.joins import (
    repartition_unless_skewed,
    join_dimension,
    filter_by_keys,
)
from tillworks.schema import CATEGORIES, CUSTOMER_UNIQUE_ID, PURCHASED_AT

# Statuses of orders that generated no revenue. Status is free text and is matched exactly.
UNFULFILLED_STATUSES = ("canceled", "unavailable")
UNKNOWN = "Unknown"


def is_sale() -> Column:
    """Return whether an order has a purchase timestamp and a non-null status outside ``UNFULFILLED_STATUSES``."""
    return F.col(PURCHASED_AT).isNotNull() & ~F.col("order_status").isin(
        *UNFULFILLED_STATUSES
    )


def is_delivered() -> Column:
    """Return whether an order's status is ``delivered``."""
    return F.col("order_status") == "delivered"


def state_or_unknown() -> Column:
    """Return the customer's state, or ``Unknown`` if it is null."""
    return F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state")


def deduplicate_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``order_id``, with ``columns``. A subsequent join on ``order_id`` reuses this shuffle."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def select_item_revenue(items: DataFrame, *columns: str) -> DataFrame:
    """Select each item's key, ``revenue`` and ``columns``."""
    return items.select(
        "order_id", "order_item_id", item_revenue().alias("revenue"), *columns
    )


def join_products(
    items: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the ``select_item_revenue`` rows to ``products``, drop ``product_id`` and deduplicate."""
    joined = join_dimension(
        select_item_revenue(items, "product_id", *columns), products, "product_id", how
    )
    return repartition_unless_skewed(
        joined.drop("product_id"), "order_id", keys_from=items
    ).distinct()


def get_items_for_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return item keys and amounts for a small set of ``orders`` without shuffling the whole items table."""
    return filter_by_keys(
        items.select("order_id", "order_item_id", "price", "freight_value"),
        orders,
        "order_id",
    )


def item_aggregates() -> list[Column]:
    """Return the ``items_sold`` and ``revenue`` aggregate expressions for deduplicated items."""
    return [F.count("*").alias("items_sold"), sum_money("revenue").alias("revenue")]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up ``item_aggregates`` results to a coarser grain."""
    return [
        sum_counts("items_sold").alias("items_sold"),
        sum_money("revenue").alias("revenue"),
    ]


def compute_order_totals(items: DataFrame) -> DataFrame:
    """Compute ``items_sold`` and ``revenue`` for each order that has items."""
    return (
        repartition_unless_skewed(select_item_revenue(items), "order_id")
        .distinct()
        .groupBy("order_id")
        .agg(*item_aggregates())
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join the given customer ``columns`` to ``orders`` and drop ``customer_id``."""
    return join_dimension(
        orders, customers.select("customer_id", *columns), "customer_id", how
    ).drop("customer_id")


def categorize_items(
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    *amount_columns: str,
    how: str = "inner"
) -> DataFrame:
    """Return distinct items with ``amount_columns`` and ``category`` (English name, else Portuguese, else ``Unknown``).

    Items with no matching product are dropped, or categorized as ``Unknown`` with ``how="left"``.
    """
    # Join translations last so products stays a plain table, whose size Spark knows when planning a broadcast.
    product_items = join_products(
        items,
        products.select("product_id", "product_category_name"),
        *amount_columns,
        how=how
    )
    return _with_category(product_items, products, categories)


def _with_category(
    product_items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    translations = categories.withColumnsRenamed(CATEGORIES.renames).select(
        F.col("category_name_portuguese").alias("product_category_name"),
        "category_name_english",
    )
    translated = join_dimension(
        product_items,
        translations.distinct(),
        "product_category_name",
        "left",
        keys_from=products,
    )
    name_columns = ("category_name_english", "product_category_name")
    return translated.withColumn(
        "category", F.coalesce(*name_columns, F.lit(UNKNOWN))
    ).drop(*name_columns)


def get_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``order_id``, unique customer ID and ``purchase_date`` for each sale to a known customer."""
    sales = orders.filter(is_sale()).select(
        "order_id", "customer_id", date_of(PURCHASED_AT).alias("purchase_date")
    )
    return deduplicate_orders(
        join_customers(sales, customers, CUSTOMER_UNIQUE_ID),
        CUSTOMER_UNIQUE_ID,
        "purchase_date",
    )


def build_purchases(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the orders used for purchase histories: sales that have a known customer and at least one item.

    Columns: ``order_id``, unique customer ID, ``purchase_date``, ``items_sold`` and ``revenue``.
    """
    return get_customer_orders(orders, customers).join(
        compute_order_totals(items), "order_id"
    )


def build_order_ledger(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build one row per order with everything the sales reports and purchases need, so they can share the joins.

    Columns: status, purchase time, ``has_customer`` and unique customer ID. Orders with items also get ``items_sold``,
    ``revenue`` and ``baskets``, which holds those two totals and ``price`` per ``category`` for known products.
    """
    known_products = products.select(
        "product_id", "product_category_name", F.lit(True).alias("listed")
    )
    categorized_items = _with_category(
        join_products(items, known_products, "price", how="left"), products, categories
    )
    basket = F.when(
        F.col("listed"), F.struct("category", "items_sold", "revenue", "price")
    )
    order_totals = (
        categorized_items.groupBy("order_id", "listed", "category")
        .agg(*item_aggregates(), sum_money("price").alias("price"))
        .groupBy("order_id")
        .agg(F.collect_list(basket).alias("baskets"), *rollup_aggregates())
    )
    facts = orders.select("order_id", "customer_id", "order_status", PURCHASED_AT)
    facts = join_customers(
        facts,
        customers,
        CUSTOMER_UNIQUE_ID,
        F.lit(True).alias("has_customer"),
        how="left",
    )
    distinct_orders = deduplicate_orders(
        facts, "order_status", PURCHASED_AT, "has_customer", CUSTOMER_UNIQUE_ID
    )
    return distinct_orders.join(order_totals, "order_id", "left").drop("order_id")


def get_ledger_purchases(ledger: DataFrame) -> DataFrame:
    """Derive the ``build_purchases`` rows, without ``order_id``, from the output of ``build_order_ledger``."""
    purchases = ledger.filter(
        is_sale() & F.col("has_customer") & F.isnotnull("items_sold")
    )
    return purchases.select(
        CUSTOMER_UNIQUE_ID,
        date_of(PURCHASED_AT).alias("purchase_date"),
        "items_sold",
        "revenue",
    )
