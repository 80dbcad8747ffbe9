"""Tests for strict loads, quarantine loads and resuming an interrupted load. The data errors are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.shops import FIVE_ORDERS, generate_messy_shop, write_exports
from tillworks.errors import DataError
from tillworks.operators.conform import conform_to_schema
from tillworks.plans import inspection, sales
from tillworks.plans.loading import (
    LoadRun,
    load_dataset,
    summarize_load,
    load_with_quarantine,
    quarantine_table_name,
)
from tillworks.schema import CATEGORIES, CUSTOMERS, ITEMS, ORDERS, SOURCE_TABLES
from tillworks.sources.csv_files import SINGLE_LINE_TABLES_KEY, read_export
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.store import Store

TABLE_NAMES = [spec.name for spec in SOURCE_TABLES]


def with_extra_rows(**extra_rows):
    return {name: rows + extra_rows.get(name, []) for name, rows in FIVE_ORDERS.items()}


def collect_statuses(report):
    return [row.status for row in report.orderBy("load_order").collect()]


def test_clean_exports_load_all_rows_with_typed_and_renamed_columns(spark, tmp_path):
    exports = write_exports(tmp_path / "in", FIVE_ORDERS)
    store = Store(spark, f"{tmp_path}/store")
    report = load_dataset(spark, exports, store.path)
    assert_rows_equal(
        report,
        [
            (name, index + 1, "loaded", len(FIVE_ORDERS[name]))
            for index, name in enumerate(TABLE_NAMES)
        ],
    )

    assert ("c1", "u1", "01037", "lume", "XA") in store.read("customers").collect()
    product = store.read("products").filter("product_id = 'p1'").first()
    assert (
        product.product_name_length,
        product.product_description_length,
        product.product_photos_qty,
    ) == (2, None, 3)
    assert store.read("categories").columns == [
        "category_name_portuguese",
        "category_name_english",
    ]
    comment = FIVE_ORDERS["reviews"][0][4]
    answered_at = datetime(2018, 1, 16, 8, 0, 0, 250_000)
    assert_rows_equal(
        store.read("reviews"),
        [
            (1, "r1", "o1", 5, None, comment, None, answered_at),
            (2, "r1", "o2", 2, None, None, None, None),
        ],
    )
    assert_rows_equal(
        sales.category_revenue(spark, store.path),
        sales.category_revenue(spark, exports),
    )


@pytest.mark.parametrize(
    ("table", "row", "cause"),
    [
        ("customers", ("c1", "u1"), r"duplicate_key \(customer_id\)"),
        (
            "products",
            ("p9", None, None, None, None, "heavy"),
            r"unreadable \(product_weight_g\)",
        ),
        ("sellers", ("s9", "123456"), r"too_long \(seller_zip_code_prefix\)"),
        ("categories", ("a", "b", "surplus field"), r"unreadable \(whole record\)"),
        (
            "shop_orders",
            ("o9", "ghost", *FIVE_ORDERS["shop_orders"][0][2:]),
            r"orphaned \(customer_id\)",
        ),
    ],
)
def test_strict_load_fails_on_invalid_row_and_skips_remaining_tables(
    spark, tmp_path, table, row, cause
):
    exports = write_exports(tmp_path / "in", with_extra_rows(**{table: [row]}))
    store = Store(spark, f"{tmp_path}/store")
    with pytest.raises(DataError, match=cause):
        load_dataset(spark, exports, store.path, strict=True)
    assert store.tables() == TABLE_NAMES[: TABLE_NAMES.index(table)]
    assert not Path(store.path, table).exists()


def test_load_fails_on_missing_column_and_completes_after_export_is_fixed(
    spark, tmp_path
):
    exports = write_exports(tmp_path / "in", FIVE_ORDERS)
    store = Store(spark, f"{tmp_path}/store")
    Path(exports, "categories.csv").write_text("product_category_name\nlivros\n")
    assert (
        collect_statuses(load_dataset(spark, exports, store.path))
        == ["loaded"] * 3 + ["failed"] + ["skipped"] * 5
    )
    assert (
        "lacks the columns product_category_name_english"
        in store.notes()["load/failure"]
    )

    reordered_csv = (
        "reason,product_category_name_english,product_category_name\nx,books,livros\n"
    )
    Path(exports, "categories.csv").write_text(reordered_csv)
    assert collect_statuses(load_dataset(spark, exports, store.path)) == ["loaded"] * 9
    assert store.notes()["load/failure"] is None
    assert_rows_equal(store.read("categories"), [("livros", "books")])


def test_rejected_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    tables = with_extra_rows(
        shop_orders=[("o6", "c1", "NA", "2018-01-01", None, None, None, "2018-01-09")],
        order_items=[
            ("o1", 3, "p1", "s1", "yesterday", None, 1),
            ("o1", 4, "x" * 33, "s1", None, None, -1),
            ("o1", 5, "x" * 33, "s1", None, 1, -1),
            ("o1", 6, "ghost", "s1", None, 1, -1),
            ("o6", 7, "p1", "s1", None, 1, 1),
            ("o2", 8, "ghost", "s1", None, 1, 1),
            ("o2", 8, "p1", "s1", None, 0, 0),
            ("o2", 1, "p1", "s1", None, 1, 1),
        ],
    )
    store = Store(spark, f"{tmp_path}/store")
    load_with_quarantine(spark, write_exports(tmp_path / "in", tables), store.path)

    rejected = store.read(quarantine_table_name("order_items"))
    assert_rows_equal(
        rejected.select("order_item_id", "reason", "rejected_column"),
        [
            (3, "unreadable", "shipping_limit_date"),
            (4, "missing_required", "price"),
            (5, "too_long", "product_id"),
            (6, "failed_check", "freight_value"),
            (7, "orphaned", "order_id"),
            (8, "orphaned", "product_id"),
            (1, "duplicate_key", "order_id,order_item_id"),
        ],
    )
    assert "yesterday" in rejected.filter("reason = 'unreadable'").first().raw_record
    summary = summarize_load(store).filter("table_name = 'order_items'").first()
    assert (
        summary.rows_read,
        summary.rows_loaded,
        summary.rows_quarantined,
        summary.unreadable,
    ) == (13, 6, 7, 1)


def test_resumed_load_matches_uninterrupted_load(spark, tmp_path):
    exports = write_exports(tmp_path / "in", generate_messy_shop())
    store = Store(spark, f"{tmp_path}/store")
    first_run = LoadRun(store, exports, quarantine=True)
    first_run.run(SOURCE_TABLES[:5])
    first_run.prepare(ITEMS)
    assert "order_items" not in store.tables()
    order_files = store.read("shop_orders").inputFiles()

    resumed_report = load_with_quarantine(spark, exports, store.path)
    assert_rows_equal(resumed_report, load_with_quarantine(spark, exports))
    assert sorted(store.read("shop_orders").inputFiles()) == sorted(order_files)
    run_by_table = dict(
        summarize_load(store).select("table_name", "loaded_in_run").collect()
    )
    assert [run_by_table[name] for name in TABLE_NAMES] == [1] * 5 + [2] * 4
    assert (
        inspection.constraint_violations(spark, store.path)
        .filter("violations > 0")
        .collect()
        == []
    )
    assert (
        store.read("reviews")
        .groupBy("review_record_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )

    version = store.version()
    load_with_quarantine(spark, exports, store.path)
    assert store.version() == version


def test_conform_to_schema_drops_extra_columns_and_raises_on_missing_columns(spark):
    raw = create_local_dataframe(
        spark,
        [("x", "b", "a")],
        "extra string, " + ", ".join(reversed(CATEGORIES.ddl.split(", "))),
    )
    assert conform_to_schema(raw, CATEGORIES).first().asDict() == {
        "category_name_portuguese": "a",
        "category_name_english": "b",
    }
    with pytest.raises(DataError, match="lacks the columns product_category_name"):
        conform_to_schema(raw.drop("product_category_name"), CATEGORIES)


def test_unparseable_value_counts_as_failed_check(spark, tmp_path):
    exports = write_exports(
        tmp_path,
        with_extra_rows(order_items=[("o1", 3, "p1", "s1", "yesterday", 1, 1)]),
    )
    assert ("order_items", 6, 5, 0, 0, 1, 0, 0) in load_with_quarantine(
        spark, exports
    ).collect()


def test_single_line_export_is_parsed_once_in_parallel(
    spark, settings, as_if_large, monkeypatch, tmp_path
):
    items = [("o1", item_id, "p1", "s1", None, 1, 1) for item_id in range(3, 1_000)]
    exports = write_exports(tmp_path / "in", with_extra_rows(order_items=items))
    store = Store(spark, f"{tmp_path}/store")
    settings(
        {
            SINGLE_LINE_TABLES_KEY: "payments, order_items",
            "spark.sql.files.maxPartitionBytes": "4000",
        }
    )
    rows_parsed = spark.sparkContext.accumulator(0)
    partition_counts = {}
    count_row_udf = F.udf(
        lambda: rows_parsed.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(spark, table, path, **options):
        df = read_export(spark, table, path, **options)
        partition_counts[table] = df.rdd.getNumPartitions()
        return df.filter(count_row_udf())

    monkeypatch.setattr("tillworks.plans.loading.read_export", read_and_count)
    LoadRun(store, exports, quarantine=False).run()
    assert (
        partition_counts["order_items"] >= 5
        and store.read("order_items").count() == len(items) + 5
    )
    assert rows_parsed.value == len(items) + sum(map(len, FIVE_ORDERS.values()))


def test_large_table_is_materialized_once_during_load(
    spark, as_if_large, copies, tmp_path
):
    first_order = FIVE_ORDERS["shop_orders"][0]
    exports = write_exports(
        tmp_path / "in",
        with_extra_rows(shop_orders=[("o9", "ghost", *first_order[2:]), first_order]),
    )
    store = LoadRun(Store(spark), exports, quarantine=True).run([CUSTOMERS, ORDERS])
    assert sum("order_status" in columns for columns in copies) == 1
    rejected = store.read(quarantine_table_name(ORDERS.name)).select(
        "order_id", "reason"
    )
    assert_rows_equal(rejected, [("o9", "orphaned"), (first_order[0], "duplicate_key")])
