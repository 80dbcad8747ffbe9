"""Apply the order change feed and compute incremental changes to the tables derived from orders.

``before`` and ``after`` hold the old and new rows of the changed orders only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.errors import require_columns
from tillworks.functions.money import sum_money
from tillworks.operators.conform import replace_null_markers, coerce_timestamps
from tillworks.operators.constraints import validate_foreign_keys, validate_typed_rows
from tillworks.operators.joins import join_dimension, filter_by_keys, union_by_name
from tillworks.operators.orders import deduplicate_orders, get_items_for_orders
from tillworks.operators.rfm import HISTORY_VALUES
from tillworks.operators.sales import monthly_revenue
from tillworks.schema import (
    CUSTOMERS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDER_UPDATES,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    TIMESTAMP_TYPE,
)
from tillworks.sources.scratch import materialize

_ORDER_VALUE_COLUMNS = ORDERS.columns[1:]


def latest_version(*columns: Column | str) -> Column:
    """Aggregate an order's updates to a struct of the latest by ``changed_at``, then by highest ``update_id``."""
    return F.max(F.struct("changed_at", "update_id", *columns))


def init_version_columns(orders: DataFrame) -> DataFrame:
    """Deduplicate exported orders and initialize their version columns to mark them as never updated."""
    return deduplicate_orders(orders, *_ORDER_VALUE_COLUMNS).withColumns(
        {
            "last_update_id": F.lit(None).cast("bigint"),
            "outcome": F.lit("untouched"),
            "changed_at": F.lit(None).cast(TIMESTAMP_TYPE),
        }
    )


def validate_updates(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Cast each distinct update and validate it independently against the order rules; ``sent`` holds the raw record.

    Null markers and unparseable timestamps become null, which is a violation only in a required column.
    The result is cheap to read repeatedly.
    """
    require_columns(updates, ORDER_UPDATES.columns, ORDER_UPDATES.name)
    raw_updates = (
        updates.select(*ORDER_UPDATES.columns)
        .distinct()
        .withColumn("sent", F.struct(*ORDER_UPDATES.columns))
    )
    typed_updates = coerce_timestamps(
        replace_null_markers(raw_updates), ORDER_TIMESTAMP_COLUMNS
    )
    return validate_foreign_keys(
        validate_typed_rows(typed_updates, ORDERS), ORDERS, {CUSTOMERS.name: customers}
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, with timestamps cast to match the orders schema."""
    latest = updates.groupBy("order_id").agg(
        latest_version(*_ORDER_VALUE_COLUMNS).alias("newest")
    )
    return coerce_timestamps(
        latest.select("order_id", "newest.*"), ORDER_TIMESTAMP_COLUMNS
    )


def upsert_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each order into ``orders``."""
    latest = materialize(get_latest_updates(updates).select(*ORDERS.columns))
    unchanged = join_dimension(
        orders.select(*ORDERS.columns),
        latest.select("order_id"),
        "order_id",
        "left_anti",
    )
    return unchanged.unionByName(latest)


def filter_newer_versions(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: those from ``get_latest_updates`` that are newer than the version in ``target``."""
    current_versions = target.select(
        "order_id",
        F.struct("changed_at", F.col("last_update_id").alias("update_id")).alias(
            "held"
        ),
        (F.col("outcome") != "inserted").alias("exported"),
    )
    is_newer = F.isnull("held.update_id") | (
        F.struct("changed_at", "update_id") > F.col("held")
    )
    change_type = (
        F.when(F.col("exported"), "updated").otherwise("inserted").alias("outcome")
    )
    newer_updates = latest_updates.join(current_versions, "order_id", "left").filter(
        is_newer
    )
    return newer_updates.select(
        *ORDERS.columns,
        F.col("update_id").alias("last_update_id"),
        change_type,
        "changed_at"
    )


def compute_monthly_revenue_changes(
    target: DataFrame, before: DataFrame, after: DataFrame, items: DataFrame
) -> DataFrame:
    """Return updated totals for the months affected by the changed orders; an emptied month has 0 orders.

    The totals are additive, so the old rows' contribution is subtracted and the new rows' is added.
    """
    affected_items = materialize(get_items_for_orders(items, after))
    count_columns = ("total_orders", "revenue_orders", "items_sold")
    retractions = monthly_revenue(before, affected_items).withColumns(
        {name: -F.col(name) for name in (*count_columns, "revenue")}
    )
    deltas = retractions.unionByName(monthly_revenue(after, affected_items)).withColumn(
        "touched", F.lit(True)
    )
    totals = (
        *(F.sum(name).alias(name) for name in count_columns),
        sum_money("revenue").alias("revenue"),
    )
    monthly_totals = (
        union_by_name([target, deltas])
        .groupBy("month")
        .agg(*totals, F.max("touched").alias("touched"))
    )
    return monthly_totals.filter("touched").select(*target.columns)


def find_affected_customers(
    before: DataFrame, after: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the unique customers referenced by the old or new version of a changed order."""
    customer_ids = before.select("customer_id").union(after.select("customer_id"))
    return (
        filter_by_keys(
            customers.select("customer_id", CUSTOMER_UNIQUE_ID),
            customer_ids,
            "customer_id",
        )
        .select(CUSTOMER_UNIQUE_ID)
        .distinct()
    )


def diff_purchase_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose purchase history changed, with the change type as ``outcome`` and any new values."""
    old, new = (
        df.select(CUSTOMER_UNIQUE_ID, F.struct(*HISTORY_VALUES).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed = old.join(new, CUSTOMER_UNIQUE_ID, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select(CUSTOMER_UNIQUE_ID, change_type.alias("outcome"), "new.*")
