"""Incrementally load order updates into an already loaded store, preserving all declared constraints.

Each batch is a single commit covering the orders, the rejected updates, the rows released from quarantine and the
order version log. If a run is interrupted, rerun the batch. Batches may overlap and arrive out of order.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.operators import constraints, order_changes
from tillworks.operators.joins import join_dimension, filter_by_keys
from tillworks.operators.numbering import add_row_numbers
from tillworks.plans.loading import (
    get_load_metadata,
    quarantine_table_name,
    require_loaded,
)
from tillworks.schema import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TableSpec,
)
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources.scratch import materialize, releasing_copies
from tillworks.sources.shop import CURRENT_ORDERS, ShopTables
from tillworks.sources.store import Draft, Store

# One row per updated order: its stored version, whether an update inserted it, and counts of rows released from quarantine.
UPDATE_LOG = "order_update_log"
UPDATE_QUARANTINE = quarantine_table_name(ORDER_UPDATES.name)

_RELEASE_COUNTS = {
    ITEMS: "items_released",
    PAYMENTS: "payments_released",
    REVIEWS: "reviews_released",
}


def _read_rows_for_orders(store: Store, table: str, orders_df: DataFrame) -> DataFrame:
    return store.read(table, only=lambda df: filter_by_keys(df, orders_df, "order_id"))


def _quarantine_updates(store: Store, draft: Draft, screened: DataFrame) -> None:
    """Quarantine invalid updates with their raw values, skipping those already quarantined by an earlier batch."""
    rejected_df = constraints.get_rejected_rows(screened).select(
        "sent.*", *constraints.REJECTION_COLUMNS
    )
    if UPDATE_QUARANTINE in store.tables():
        existing_ids_df = store.read(UPDATE_QUARANTINE).select(
            F.col("update_id").alias("known_id")
        )
        rejected_df = materialize(
            rejected_df.join(
                existing_ids_df,
                F.col("update_id").eqNullSafe(F.col("known_id")),
                "left_anti",
            )
        )
        if rejected_df.isEmpty():
            return
    draft.append(UPDATE_QUARANTINE, rejected_df)


def _find_newer_versions(store: Store, screened: DataFrame) -> DataFrame:
    """Return the latest valid update for each order, if it is newer than the stored version.

    ``arrives`` flags orders that are not stored yet, and ``logged`` holds the order's existing log entry, if any.
    """
    latest_df = materialize(
        order_changes.get_latest_updates(constraints.get_valid_rows(screened)),
        dense=True,
    )
    existing_df = _read_rows_for_orders(store, ORDERS.name, latest_df).select(
        "order_id", F.lit(False).alias("arrives")
    )
    versions_df = latest_df.join(existing_df, "order_id", "left").fillna(
        True, "arrives"
    )
    if UPDATE_LOG not in store.tables():
        counts_ddl = ", ".join(f"{name}: bigint" for name in _RELEASE_COUNTS.values())
        return versions_df.withColumn(
            "logged", F.lit(None).cast(f"struct<outcome: string, {counts_ddl}>")
        )
    log_df = _read_rows_for_orders(store, UPDATE_LOG, latest_df)
    stored_version = F.struct(
        "logged.changed_at", F.col("logged.last_update_id").alias("update_id")
    )
    versions_df = versions_df.join(
        log_df.select("order_id", F.struct(*log_df.columns).alias("logged")),
        "order_id",
        "left",
    )
    return versions_df.filter(
        F.isnull("logged") | (F.struct("changed_at", "update_id") > stored_version)
    )


def _release_quarantined_rows(
    store: Store, draft: Draft, spec: TableSpec, new_orders_df: DataFrame
) -> DataFrame | None:
    """Revalidate quarantined orphan rows that reference ``new_orders_df``; load and return those that now pass."""
    if quarantine_table_name(spec.name) not in store.tables():
        return None
    quarantine_df = store.read(quarantine_table_name(spec.name))
    is_orphaned = F.col("reason") == "orphaned"
    candidates_df = materialize(
        filter_by_keys(
            quarantine_df.filter(is_orphaned), new_orders_df, "order_id"
        ).select(*spec.columns)
    )
    if candidates_df.isEmpty():
        return None

    parent_tables = {
        key.parent: store.read(key.parent) for key in spec.foreign_keys
    } | {ORDERS.name: new_orders_df}
    validated_df = constraints.validate_foreign_keys(
        constraints.validate_typed_rows(candidates_df, spec), spec, parent_tables
    )
    validated_df = constraints.flag_duplicates(validated_df, spec)
    validated_df = materialize(
        constraints.flag_existing_keys(
            validated_df, spec, _read_rows_for_orders(store, spec.name, new_orders_df)
        )
    )
    released_df = constraints.get_valid_rows(validated_df).withColumnsRenamed(
        spec.renames
    )
    if spec.record_id:
        max_record_id = store.read(spec.name).agg(F.max(spec.record_id)).first()[0]
        released_df = add_row_numbers(
            released_df, spec.record_id, start=(max_record_id or 0) + 1
        )

    unmatched_df = join_dimension(
        quarantine_df.filter(is_orphaned), new_orders_df, "order_id", "left_anti"
    )
    remaining_df = (
        quarantine_df.filter(~is_orphaned)
        .unionByName(unmatched_df)
        .unionByName(constraints.get_rejected_rows(validated_df))
    )
    reason_deltas, *_ = run_concurrently(
        store.spark,
        lambda: Counter(dict(validated_df.groupBy("reason").count().collect())),
        lambda: draft.append(spec.name, released_df),
        lambda: draft.replace(quarantine_table_name(spec.name), remaining_df),
    )
    reason_deltas["orphaned"] -= reason_deltas.total()
    load_metadata = get_load_metadata(store)[spec.name]
    rejected_counts = {
        reason: count + reason_deltas[reason]
        for reason, count in load_metadata["rejected"].items()
    }
    draft.note(f"load/{spec.name}", load_metadata | {"rejected": rejected_counts})
    return released_df


def _build_log_entries(
    versions: DataFrame, released_dfs: list[DataFrame | None]
) -> DataFrame:
    """Build the ``UPDATE_LOG`` rows for newly stored ``versions``. An order keeps the outcome of its first update."""
    for name, released_df in zip(_RELEASE_COUNTS.values(), released_dfs):
        if released_df is None:
            versions = versions.withColumn(name, F.lit(0))
        else:
            versions = versions.join(
                released_df.groupBy("order_id").agg(F.count("*").alias(name)),
                "order_id",
                "left",
            )
    return versions.select(
        "order_id",
        F.coalesce(
            "logged.outcome", F.when(F.col("arrives"), "inserted").otherwise("updated")
        ).alias("outcome"),
        F.col("update_id").alias("last_update_id"),
        "changed_at",
        *(
            F.coalesce(f"logged.{name}", name, F.lit(0)).alias(name)
            for name in _RELEASE_COUNTS.values()
        ),
    )


def _write_order_versions(store: Store, draft: Draft, screened: DataFrame) -> None:
    versions_df = materialize(_find_newer_versions(store, screened), dense=True)
    if UPDATE_LOG in store.tables() and versions_df.isEmpty():
        return
    spark = store.spark
    new_orders_df = materialize(versions_df.filter("arrives").select("order_id"))
    released_dfs, inserted_count, _ = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark,
            lambda spec: _release_quarantined_rows(store, draft, spec, new_orders_df),
            _RELEASE_COUNTS,
        ),
        new_orders_df.count,
        lambda: draft.upsert(
            ORDERS.name, versions_df.select(*ORDERS.columns), ORDERS.key
        ),
    )
    draft.upsert(UPDATE_LOG, _build_log_entries(versions_df, released_dfs), ORDERS.key)
    load_metadata = get_load_metadata(store)[ORDERS.name]
    draft.note(
        f"load/{ORDERS.name}",
        load_metadata | {"rows_read": load_metadata["rows_read"] + inserted_count},
    )


def prepare_updates(store: Store, updates_df: DataFrame) -> Draft:
    """Validate and stage one batch of order updates, returning the draft for the caller to commit.

    Writes to the large tables are append-only, and only their rows for the updated orders are shuffled.
    """
    require_loaded(store)
    if CURRENT_ORDERS in store.tables():
        raise DataError(
            f"{store.path} takes its order updates unchecked, in the table {CURRENT_ORDERS}"
        )
    draft = store.draft()
    with releasing_copies(store.spark):
        validated_df = order_changes.validate_updates(
            updates_df, store.read(CUSTOMERS.name)
        )
        map_concurrently(
            store.spark,
            lambda step: step(store, draft, validated_df),
            (_quarantine_updates, _write_order_versions),
        )
    return draft


def summarize_updates(store: Store) -> DataFrame:
    """Return the outcome, rejected update count and released row counts for each order id seen in any update."""
    rejected_counts_df = (
        store.read(UPDATE_QUARANTINE)
        .groupBy("order_id")
        .agg(F.count("*").alias("updates_rejected"))
    )
    outcomes_df = materialize(
        store.read(UPDATE_LOG).join(rejected_counts_df, "order_id", "full")
    )
    statuses_df = _read_rows_for_orders(store, ORDERS.name, outcomes_df).select(
        "order_id", "order_status"
    )
    count_columns = ["updates_rejected", *_RELEASE_COUNTS.values()]
    summary_df = outcomes_df.join(statuses_df, "order_id", "left").fillna(
        {"outcome": "rejected"} | dict.fromkeys(count_columns, 0)
    )
    return summary_df.select(
        "order_id", "outcome", "last_update_id", "order_status", *count_columns
    )


def incremental_load(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load order updates from ``source`` into the ``target`` store and release quarantined rows of the new orders.

    The latest valid update for each order is upserted; invalid updates are quarantined with a rejection reason.
    Returns the result of ``summarize_updates``, which covers all batches since the store was loaded.
    """
    return summarize_updates(
        prepare_updates(
            Store(spark, target), ShopTables(spark, source)[ORDER_UPDATES.name]
        ).commit()
    )


JOBS = (incremental_load,)
