"""Tests that streaming results are independent of micro-batch size, arrival order and failure point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.shops import REVIEW_HEADER, make_arrow_table, generate_messy_shop
from tillworks.sources import files
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.store import Draft, Store
from tillworks.streaming import final_tables_sql, orders, reviews
from tillworks.streaming.feeds import Pace

ONE_FILE_PER_BATCH = Pace(max_bytes_per_batch=1)

STREAMS = {
    orders.stream_order_status: (
        "order_updates",
        final_tables_sql.CURRENT_ORDER_STATUS,
    ),
    orders.stream_order_quality: ("shop_orders", final_tables_sql.DAILY_ORDER_QUALITY),
    orders.stream_monthly_revenue: ("order_items", final_tables_sql.MONTHLY_TOTALS),
    orders.stream_customer_rfm: (
        "shop_orders",
        final_tables_sql.RFM_WITH_LAST_PURCHASE,
    ),
    reviews.stream_duplicate_reviews: (
        "reviews",
        final_tables_sql.DUPLICATE_REVIEW_IDS,
    ),
}


def set_up_source_tables(source_dir, tables, stream_table):
    """Write the static tables and create an empty input directory for ``stream_table``."""
    Path(source_dir, f"{stream_table}.parquet").mkdir(parents=True)
    for name in set(tables) - {stream_table}:
        pq.write_table(
            make_arrow_table(name, tables[name]), f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


def write_stream_file(source, table, file_id, rows):
    pq.write_table(
        make_arrow_table(table, rows), f"{source}/{table}.parquet/{file_id}.parquet"
    )


def run_and_crash(job, spark, source, target, after_commit):
    """Run ``job`` and inject a failure just before or after its first micro-batch commits to the store."""
    original_commit = Draft.commit

    def inject_failure(draft):
        if after_commit:
            original_commit(draft)
        raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "commit", inject_failure)
        job(spark, source, target, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_with_out_of_order_data_and_crashes(
    spark, settings, tmp_path, job
):
    settings({"spark.sql.shuffle.partitions": "2"})
    (stream_table, expected_sql), tables = STREAMS[job], generate_messy_shop(seed=3)
    rows = random.Random(0).sample(tables[stream_table], len(tables[stream_table]))
    source = set_up_source_tables(tmp_path / "in", tables, stream_table)
    target = f"{tmp_path}/store"

    write_stream_file(source, stream_table, 0, rows[0::3])
    job(spark, source, target, ONE_FILE_PER_BATCH)
    write_stream_file(source, stream_table, 1, rows[1::3])
    run_and_crash(job, spark, source, target, after_commit=False)
    run_and_crash(job, spark, source, target, after_commit=True)
    write_stream_file(source, stream_table, 2, rows[2::3])
    assert_matches_sql(
        job(spark, source, target, ONE_FILE_PER_BATCH), source, expected_sql
    )
    assert Store(spark, target).version() == 3


def test_review_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    source = set_up_source_tables(tmp_path / "in", {}, "review_files")
    store = Store(spark, f"{tmp_path}/store")
    content = f"{REVIEW_HEADER}\nr,o,5,,,,\nr,o,5,,,,\nr,o,6,,,,"
    for name in "ab":
        write_stream_file(source, "review_files", name, [(name, "2024-01-01", content)])
    run_and_crash(
        reviews.stream_review_ingest, spark, source, store.path, after_commit=True
    )
    stored_df = reviews.stream_review_ingest(
        spark, source, store.path, ONE_FILE_PER_BATCH
    )
    assert_rows_equal(stored_df.select("file_name"), "aabb")
    assert_rows_equal(
        store.read(reviews.REJECTED_REVIEWS).select("file_name", "record_number"),
        [("a", 3), ("b", 3)],
    )


@pytest.mark.parametrize(
    "job", [orders.stream_order_status, orders.stream_customer_rfm]
)
def test_stream_can_start_with_empty_source(spark, settings, tmp_path, job):
    settings({"spark.sql.shuffle.partitions": "2"})
    (stream_table, expected_sql), tables = STREAMS[job], generate_messy_shop()
    source = set_up_source_tables(tmp_path / "in", tables, stream_table)
    target = f"{tmp_path}/store"
    assert job(spark, source, target).isEmpty()
    write_stream_file(source, stream_table, 0, tables[stream_table])
    assert_matches_sql(job(spark, source, target), source, expected_sql)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_ingests_new_files_and_cleans_up_materialized_batches(
    spark, tmp_path
):
    source = set_up_source_tables(tmp_path / "in", {}, "review_files")
    store = Store(spark, f"{tmp_path}/store")
    trigger = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reviews.stream_review_ingest, spark, source, store.path, trigger
        )
        try:
            for expected_version, name in enumerate("ab", start=1):
                # Stage the file and rename it atomically so the stream never reads a partial file.
                rows = [(name, "2024-01-01", f"{REVIEW_HEADER}\nr,o,5,,,,")]
                pq.write_table(make_arrow_table("review_files", rows), tmp_path / name)
                (tmp_path / name).rename(
                    f"{source}/review_files.parquet/{name}.parquet"
                )
                deadline = time.monotonic() + 60
                while (
                    store.version() < expected_version and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(future.result().select("file_name"), "ab")
    scratch_dir = new_scratch_path(spark, "unused").rpartition("/")[0]
    assert not [
        name
        for name in files.list_names(spark, scratch_dir)
        if name.startswith("batch")
    ]
