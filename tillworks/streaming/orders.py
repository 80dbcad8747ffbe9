"""Streaming jobs that maintain the order status, order quality, revenue and RFM tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import item_revenue, sum_money
from tillworks.functions.text import parse_time
from tillworks.functions.times import date_of
from tillworks.operators.delivery import is_late
from tillworks.operators.joins import filter_by_keys
from tillworks.operators.order_changes import latest_version
from tillworks.operators.order_quality import chronology_violation_counts
from tillworks.operators.orders import (
    is_sale,
    get_items_for_orders,
    build_purchases,
    rollup_aggregates,
)
from tillworks.operators.rfm import RFM_COLUMNS, build_purchase_histories, with_recency
from tillworks.operators.sales import get_sale_months
from tillworks.schema import (
    DELIVERED_AT,
    ITEMS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDER_UPDATES,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from tillworks.sources.scratch import temporary_copy
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Draft, Store
from tillworks.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    write_stream_to_store,
    upsert_stream_to_store,
    read_table_stream,
)

ORDER_STATUS = "live_order_status"
ORDER_QUALITY = "live_order_quality"
MONTHLY_REVENUE = "live_monthly_revenue"
PURCHASE_HISTORIES = "live_purchase_histories"


def _merge_increments(
    store: Store,
    draft: Draft,
    table: str,
    increments: DataFrame,
    key: str,
    totals: list[Column],
) -> None:
    """Merge ``increments`` with any stored rows by ``key`` using the ``totals`` aggregates, and upsert the result."""
    if table not in store.tables():
        draft.upsert(table, increments, [key])
        return
    with temporary_copy(increments) as staged_df:
        combined_df = store.read(
            table, only=lambda df: filter_by_keys(df, staged_df, key)
        ).unionByName(staged_df)
        draft.upsert(table, combined_df.groupBy(key).agg(*totals), [key])


def stream_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's latest version and version count, handling late, duplicate and out-of-order updates."""
    delivered_at = parse_time(F.col(DELIVERED_AT)).alias(DELIVERED_AT)
    updates = read_table_stream(spark, source, ORDER_UPDATES, pace)
    latest_status = (
        deduplicate_stream(
            updates.select(
                "update_id", "order_id", "changed_at", "order_status", delivered_at
            ),
            ["update_id"],
        )
        .groupBy("order_id")
        .agg(
            latest_version("order_status", DELIVERED_AT).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("order_id", "newest.*", "versions")
        .select(
            "order_id",
            "update_id",
            "changed_at",
            "order_status",
            DELIVERED_AT,
            "versions",
        )
    )
    return upsert_stream_to_store(
        latest_status, Store(spark, target), ORDER_STATUS, "order_id", pace
    )


def stream_order_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of orders, chronology violations, deliveries and late deliveries per purchase date."""
    orders = (
        read_table_stream(spark, source, ORDERS, pace)
        .filter(F.isnotnull(PURCHASED_AT))
        .select("order_id", *ORDER_TIMESTAMP_COLUMNS)
    )
    daily_metrics = (
        deduplicate_stream(orders, ORDERS.key)
        .groupBy(date_of(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.count("*").alias("orders"),
            *chronology_violation_counts(),
            F.count(DELIVERED_AT).alias("delivered_orders"),
            F.count_if(is_late()).alias("late_orders"),
        )
    )
    return upsert_stream_to_store(
        daily_metrics, Store(spark, target), ORDER_QUALITY, "purchase_date", pace
    )


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly revenue by joining streaming order items to the static orders table."""
    store = Store(spark, target)
    orders = ShopTables(spark, source)["shop_orders"].select(
        "order_id", "order_status", PURCHASED_AT
    )

    # Emit an order marker row with a null item id alongside each item. Deduplication keeps exactly one
    # marker per order, so an order is counted once even if its items span multiple micro-batches.
    item = make_struct(order_item_id=F.col("order_item_id"), revenue=item_revenue())
    order_marker = make_struct(order_item_id=None, revenue=None)
    deduplicated_df = deduplicate_stream(
        read_table_stream(spark, source, ITEMS, pace).select(
            "order_id", explode_structs([item, order_marker])
        ),
        ITEMS.key,
    )
    totals = [F.sum("total_orders").alias("total_orders"), *rollup_aggregates()]

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            F.count_if(F.isnull("order_item_id")).alias("total_orders"),
            F.count("order_item_id").alias("items_sold"),
            sum_money("revenue").alias("revenue"),
        )
        with temporary_copy(order_totals) as staged_totals:
            sales = get_sale_months(
                filter_by_keys(orders, staged_totals, "order_id")
            ).join(staged_totals, "order_id")
            _merge_increments(
                store,
                draft,
                MONTHLY_REVENUE,
                sales.groupBy("month").agg(*totals),
                "month",
                totals,
            )

    return write_stream_to_store(
        deduplicated_df, store, MONTHLY_REVENUE, merge_batch, pace
    )


def stream_customer_rfm(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain RFM values per unique customer by joining streaming orders to the static customers and items tables.

    The store holds last purchase dates rather than recency, which would change for every customer every day.
    """
    store = Store(spark, target)
    customers, items = ShopTables(spark, source).tables("customers", "order_items")
    sales = read_table_stream(spark, source, ORDERS, pace).filter(is_sale())
    deduplicated_df = deduplicate_stream(
        sales.select("order_id", "customer_id", "order_status", PURCHASED_AT),
        ORDERS.key,
    )
    totals = [
        F.max("last_purchase_date").alias("last_purchase_date"),
        F.sum("frequency").alias("frequency"),
        sum_money("monetary").alias("monetary"),
    ]

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        with temporary_copy(batch_df) as staged_orders:
            batch_customers = filter_by_keys(
                customers.select("customer_id", CUSTOMER_UNIQUE_ID),
                staged_orders,
                "customer_id",
            )
            increments = build_purchase_histories(
                build_purchases(
                    staged_orders,
                    batch_customers,
                    get_items_for_orders(items, staged_orders),
                )
            )
            _merge_increments(
                store, draft, PURCHASE_HISTORIES, increments, CUSTOMER_UNIQUE_ID, totals
            )

    histories = write_stream_to_store(
        deduplicated_df, store, PURCHASE_HISTORIES, merge_batch, pace
    )
    return with_recency(histories).select(*RFM_COLUMNS, "last_purchase_date")


JOBS = (
    stream_order_status,
    stream_order_quality,
    stream_monthly_revenue,
    stream_customer_rfm,
)
