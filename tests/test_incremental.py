"""Tests for validating and loading order updates, and publishing tables and reports from the updated store."""

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, read_csv_folder
from tests.shops import FIVE_ORDERS, generate_messy_shop, write_exports, write_parquet
from tillworks import cli
from tillworks.errors import DataError
from tillworks.plans import customers, incremental, loading, publication
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

# Synthetic rows for order o9, which is missing from the export: a valid item and its duplicate, two invalid items
# and two identical reviews.
PENDING_ROWS = {
    "order_items": [
        *[("o9", 1, "p1", "s1", None, 7, 1)] * 2,
        ("o9", 2, "ghost", "s1", None, 7, 1),
        ("o9", 3, "p1", "s1", None, -7, 1),
    ],
    "reviews": [("r9", "o9", 4)] * 2,
}


def update(update_id, day, order_id, customer_id, status, bought="2018-05-01"):
    return (
        update_id,
        f"2018-06-0{day}",
        "2018-06-09",
        order_id,
        customer_id,
        status,
        bought,
        "junk",
        None,
        None,
        "2018-05-20",
    )


FIRST_BATCH = [
    update(1, 2, "o9", "c4", "shipped"),
    update(2, 3, "o1", "ghost", "canceled"),
]
SECOND_BATCH = [
    FIRST_BATCH[1],
    update(3, 1, "o9", "c1", "created"),
    update(4, 5, "o9", "c4", "canceled", bought="2018-02-30"),
    *[update(5, 1, "NA", "c1", "created")] * 2,
    update(6, 1, "o2", "c2", "shipped"),
    update(7, 1, "o2", "c2", "canceled"),
]


def test_incremental_load_handles_interrupted_replayed_and_late_batches(
    spark, tmp_path
):
    tables = FIVE_ORDERS | {
        name: FIVE_ORDERS[name] + rows for name, rows in PENDING_ROWS.items()
    }
    store = loading.LoadRun(
        Store(spark, f"{tmp_path}/store"), write_exports(tmp_path / "in", tables), True
    ).run()
    initial_reviews = store.read("reviews").collect()
    customers.customer_rfm(spark, store.path, store.path)
    first_batch_path = write_parquet(tmp_path / "first", {"order_updates": FIRST_BATCH})
    second_batch_path = write_parquet(
        tmp_path / "second", {"order_updates": SECOND_BATCH}
    )

    incremental.prepare_updates(
        store, ShopTables(spark, first_batch_path)["order_updates"]
    )
    assert store.read("order_items").count() == 5
    incremental.incremental_load(spark, first_batch_path, store.path)
    assert_rows_equal(
        incremental.incremental_load(spark, second_batch_path, store.path),
        [
            ("o9", "inserted", 1, "shipped", 1, 1, 0, 2),
            ("o2", "updated", 7, "canceled", 0, 0, 0, 0),
            ("o1", "rejected", None, "delivered", 1, 0, 0, 0),
            ("NA", "rejected", None, None, 1, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        store.read(incremental.UPDATE_QUARANTINE).select("update_id", "reason"),
        [(2, "orphaned"), (4, "missing_required"), (5, "missing_required")],
    )
    assert_rows_equal(
        store.read("order_items_quarantine").select("reason", "rejected_column"),
        [
            ("duplicate_key", "order_id,order_item_id"),
            ("orphaned", "product_id"),
            ("failed_check", "price"),
        ],
    )
    max_record_id = max(row.review_record_id for row in initial_reviews)
    released_reviews = [
        (max_record_id + offset, "r9", "o9", 4, None, None, None, None)
        for offset in (1, 2)
    ]
    assert_rows_equal(store.read("reviews"), initial_reviews + released_reviews)
    assert (
        customers.read_rfm(spark, store.path)
        .filter("customer_unique_id = 'u3'")
        .first()
        .monetary
        == 8
    )

    publication.publish_tables(spark, store.path, f"{tmp_path}/public")
    for name, metadata in loading.get_load_metadata(store).items():
        assert len(pq.read_table(tmp_path / "public" / name)) == metadata[
            "rows_read"
        ] - sum(metadata["rejected"].values())


def test_incremental_load_rejects_unloaded_store(spark, tmp_path):
    with pytest.raises(DataError, match="not a fully loaded store"):
        incremental.incremental_load(
            spark, write_parquet(tmp_path / "in", {}), f"{tmp_path}/store"
        )


def test_refresh_reuses_retrained_model_and_skips_unchanged_store(spark, tmp_path):
    store = loading.LoadRun(
        Store(spark, f"{tmp_path}/store"),
        write_exports(tmp_path / "in", generate_messy_shop()),
        True,
    ).run()
    refresh_args = [
        "refresh_reports",
        store.path,
        "--to",
        f"{tmp_path}/public",
        "--status",
        "delivered",
        "--top",
        "3",
    ]
    retrain_args = (
        "--retrain --seed 3 --starts 1 --cluster-counts 3 4 --other-seeds 5".split()
    )
    assert cli.main([*refresh_args, *retrain_args, "--output", f"{tmp_path}/fit"]) == 0
    assert list(read_csv_folder(tmp_path / "fit" / "seed_stability.csv").seed) == [3, 5]
    dashboard_rows = pq.read_table(tmp_path / "public" / "sales_dashboard").to_pylist()
    assert [row["label"] for row in dashboard_rows if row["panel"] == "status"] == [
        "delivered"
    ]
    assert len(pq.read_table(tmp_path / "public" / "top_categories")) == 3

    state_before = store.version(), set((tmp_path / "public").rglob("*"))
    assert cli.main(refresh_args) == 0
    assert (store.version(), set((tmp_path / "public").rglob("*"))) == state_before


def test_update_batch_is_materialized_once(spark, settings, copies, tmp_path):
    store = loading.LoadRun(
        Store(spark), write_exports(tmp_path / "in", FIVE_ORDERS), True
    ).run()
    batch_path = write_parquet(tmp_path / "batch", {"order_updates": FIRST_BATCH})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    summary_df = incremental.incremental_load(spark, batch_path, store.path)
    assert_rows_equal(
        summary_df.select("order_id", "outcome"),
        [("o9", "inserted"), ("o1", "rejected")],
    )
    assert sum("sent" in columns for columns in copies) == 1
