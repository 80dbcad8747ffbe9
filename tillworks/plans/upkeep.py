"""Incrementally maintain stored orders and their derived tables from the order update feed.

Each stored order records the store version that last wrote it, and each derived table pins the version it
reflects. A refresh therefore finds exactly the orders that changed since that version, even after multiple
merges or an interrupted refresh. Only order changes are tracked: if customers or items change, create a
new store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import month_of
from tillworks.operators import order_changes
from tillworks.operators.conform import coerce_timestamps
from tillworks.operators.joins import filter_by_keys
from tillworks.operators.orders import get_items_for_orders, build_purchases
from tillworks.operators.rfm import build_purchase_histories
from tillworks.operators.sales import monthly_revenue
from tillworks.schema import (
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import CURRENT_ORDERS, PURCHASE_HISTORIES, ShopTables
from tillworks.sources.store import RowFilter, Store

ORDERS_BY_MONTH = "orders_by_month"
MONTHLY_REVENUE = "monthly_revenue"


def _semi_join_filter(lookup_keys: DataFrame, key: str) -> RowFilter:
    return lambda df: filter_by_keys(df, lookup_keys, key)


def _with_store_version(store: Store, orders: DataFrame) -> DataFrame:
    return orders.withColumn("store_version", F.lit(store.version() + 1))


def _open_order_store(shop: ShopTables, target: str | None) -> Store:
    """Open the store at ``target``, initialising it from the exported orders on first use."""
    store = Store(shop.spark, target)
    if CURRENT_ORDERS not in store.tables():
        store.draft().replace(
            CURRENT_ORDERS,
            _with_store_version(
                store, order_changes.init_version_columns(shop["shop_orders"])
            ),
        ).commit()
    return store


def _read_or_build_derived_table(
    store: Store, table: str, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read a derived table, building it in full from the stored orders if it does not exist."""
    if table not in store.tables():
        df = build(store.read(CURRENT_ORDERS))
        store.draft().replace(table, df).pin(f"reflects/{table}").commit()
    return store.read(table)


def _get_pending_order_changes(store: Store, table: str) -> tuple[DataFrame, DataFrame]:
    """Return the old and new rows of the orders that changed since ``table`` was last refreshed."""
    pinned_version = store.notes()[f"reflects/{table}"]
    changed_orders = materialize(
        store.read(CURRENT_ORDERS).filter(F.col("store_version") > pinned_version)
    )
    return (
        materialize(
            store.read(
                CURRENT_ORDERS,
                pinned_version,
                only=_semi_join_filter(changed_orders, "order_id"),
            )
        ),
        changed_orders,
    )


def _compute_history_changes(
    store: Store, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the inserts, updates and deletes to apply to the stored purchase histories.

    The last purchase date cannot be reverted by subtracting a delta, so affected customers are recomputed
    from their current orders. Each table is filtered to those customers before aggregation.
    """
    affected_ids = materialize(
        order_changes.find_affected_customers(
            *_get_pending_order_changes(store, PURCHASE_HISTORIES), customers
        )
    )
    id_mapping = materialize(
        filter_by_keys(
            customers.select("customer_id", CUSTOMER_UNIQUE_ID),
            affected_ids,
            CUSTOMER_UNIQUE_ID,
        )
    )
    orders = store.read(
        CURRENT_ORDERS, only=_semi_join_filter(id_mapping, "customer_id")
    )
    orders = materialize(
        orders.select("order_id", "customer_id", "order_status", PURCHASED_AT)
    )
    rebuilt_histories = build_purchase_histories(
        build_purchases(orders, id_mapping, get_items_for_orders(items, orders))
    )
    return order_changes.diff_purchase_histories(
        store.read(
            PURCHASE_HISTORIES, only=_semi_join_filter(affected_ids, CUSTOMER_UNIQUE_ID)
        ),
        rebuilt_histories,
    )


def merge_order_updates(store: Store, updates: DataFrame) -> None:
    """Upsert updates newer than the stored versions. The result is independent of batching and arrival order."""
    latest_updates = materialize(order_changes.get_latest_updates(updates))
    newer_updates = order_changes.filter_newer_versions(
        store.read(CURRENT_ORDERS, only=_semi_join_filter(latest_updates, "order_id")),
        latest_updates,
    )
    store.draft().upsert(
        CURRENT_ORDERS, _with_store_version(store, newer_updates), ORDERS.key
    ).commit()


def overwrite_order_partitions(store: Store, orders: DataFrame) -> None:
    """Write ``orders`` partitioned by purchase month, overwriting only the partitions present in the input."""
    orders_with_month = (
        orders.select(*ORDERS.columns)
        .distinct()
        .withColumn("purchase_month", month_of(PURCHASED_AT))
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    rebalanced = orders_with_month.hint("rebalance", "purchase_month")
    store.draft().replace_partitions(
        ORDERS_BY_MONTH, rebalanced, "purchase_month"
    ).commit()


def coerce_order_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse each update's five timestamp columns and count its invalid values."""
    updates = ShopTables(spark, source)["order_updates"].select(
        "update_id", "order_id", *ORDER_TIMESTAMP_COLUMNS
    )
    return coerce_timestamps(
        updates, ORDER_TIMESTAMP_COLUMNS, junk_count="junk_values"
    ).distinct()


def orders_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ``orders_by_month`` partitions for the months in ``source`` and return the full table."""
    store = Store(spark, target)
    overwrite_order_partitions(store, ShopTables(spark, source)["shop_orders"])
    return store.read(ORDERS_BY_MONTH)


def upsert_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the order updates into the stored orders, keeping the latest version of each, and return all orders."""
    shop = ShopTables(spark, source)
    store = _open_order_store(shop, target)
    merge_order_updates(store, shop["order_updates"])
    return store.read(CURRENT_ORDERS).select(
        *ORDERS.columns, "last_update_id", "outcome"
    )


def refresh_monthly_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the order updates, incrementally refresh ``monthly_revenue`` and return it with the previous revenue."""
    shop = ShopTables(spark, source)
    items, updates = shop.tables("order_items", "order_updates")
    store = _open_order_store(shop, target)
    previous_totals = _read_or_build_derived_table(
        store, MONTHLY_REVENUE, lambda orders: monthly_revenue(orders, items)
    )

    merge_order_updates(store, updates)
    changed_months = order_changes.compute_monthly_revenue_changes(
        previous_totals, *_get_pending_order_changes(store, MONTHLY_REVENUE), items
    )
    draft = store.draft().upsert(
        MONTHLY_REVENUE, changed_months, ["month"], deleted=F.col("total_orders") == 0
    )
    draft.pin(f"reflects/{MONTHLY_REVENUE}").commit()

    previous_revenue = previous_totals.select(
        "month", F.col("revenue").alias("previous_revenue")
    )
    return (
        store.read(MONTHLY_REVENUE)
        .drop("revenue_orders")
        .join(previous_revenue, "month", "full")
        .fillna(0)
    )


def merge_customer_rfm(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the order updates, incrementally refresh the stored purchase histories and return the changed rows."""
    shop = ShopTables(spark, source)
    customers, items, updates = shop.tables("customers", "order_items", "order_updates")
    store = _open_order_store(shop, target)
    _read_or_build_derived_table(
        store,
        PURCHASE_HISTORIES,
        lambda orders: build_purchase_histories(
            build_purchases(orders, customers, items)
        ),
    )

    merge_order_updates(store, updates)
    changes = materialize(_compute_history_changes(store, customers, items))
    draft = store.draft().upsert(
        PURCHASE_HISTORIES,
        changes.drop("outcome"),
        [CUSTOMER_UNIQUE_ID],
        deleted=F.isnull("frequency"),
    )
    draft.pin(f"reflects/{PURCHASE_HISTORIES}").commit()
    return changes


JOBS = (
    coerce_order_timestamps,
    orders_by_month,
    upsert_orders,
    refresh_monthly_revenue,
    merge_customer_rfm,
)
