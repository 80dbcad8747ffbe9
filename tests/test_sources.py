"""Tests for CSV I/O, report output, table resolution and scratch storage."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import assert_rows_equal
from tests.shops import FIVE_ORDERS, write_exports, write_parquet
from tillworks.errors import DataError
from tillworks.plans.customers import read_rfm
from tillworks.plans.inspection import inspect_dataset
from tillworks.plans.sales import sales_kpis
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import (
    MALFORMED_RECORD_COLUMN,
    read_csv,
    read_report,
    write_csv,
)
from tillworks.sources.files import exists
from tillworks.sources.local import collect_bounded, create_local_dataframe
from tillworks.sources.reports import Reports
from tillworks.sources.scratch import materialize, releasing_copies, new_scratch_path
from tillworks.sources.shop import ShopTables, find_exports

# Synthetic comments covering values that need CSV quoting or are prone to being trimmed.
EDGE_CASE_TEXTS = ["a,b", 'say "hi"', '""', "one\ntwo", "one\r\ntwo", "cr\r"]
EDGE_CASE_TEXTS += [" ", "\t", " padded ", "back\\", '\\"', "#1", "🙂", "007"]


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, None),
        ("x" * 50_000, None),
    ]
    write_csv(
        create_local_dataframe(spark, rows, "first string, last string"),
        f"{tmp_path}/out",
    )
    assert_rows_equal(read_csv(spark, f"{tmp_path}/out"), rows)


def test_report_round_trip_preserves_typed_values(spark, tmp_path):
    column_types = {"at": "timestamp_ntz", "amount": "decimal(20,2)", "share": "double"}
    rows = [
        (datetime(2023, 3, 12, 2, 30, 0, 7), Decimal("-0.10"), 1 / 3),
        (datetime(2024, 1, 1), None, 1e-20),
    ]
    write_csv(
        create_local_dataframe(
            spark, rows, ", ".join(map(" ".join, column_types.items()))
        ),
        f"{tmp_path}/out",
    )
    assert_rows_equal(read_report(spark, f"{tmp_path}/out", column_types), rows)
    with pytest.raises(DataError, match="lacks the columns segment"):
        read_report(spark, f"{tmp_path}/out", {"segment": "string"})


def test_read_csv_applies_custom_null_markers_and_flags_malformed_records(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text("a,b\nNA,?\n1\n1,2,3\n")
    rows = read_csv(
        spark, f"{tmp_path}/in.csv", missing_marks=["?"], flag_malformed=True
    ).collect()
    assert [(row.a, row.b, bool(row[MALFORMED_RECORD_COLUMN])) for row in rows] == [
        ("NA", None, False),
        ("1", None, True),
        ("1", "2", True),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("header", ["a,b", '"a","b"'])
def test_read_csv_strips_byte_order_mark_from_header(
    spark, tmp_path, header, multi_line
):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2\n", encoding="utf-8-sig")
    df = read_csv(
        spark, f"{tmp_path}/in.csv", multi_line=multi_line, flag_malformed=True
    )
    assert df.first().asDict() == {"a": "1", "b": "2", MALFORMED_RECORD_COLUMN: None}


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_inspect_dataset_discovers_all_csv_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('a.b,c d\n"two\nlines",NA\n,x\n')
    (tmp_path / "nothing.csv").write_text("only\n")
    (tmp_path / "no header.csv").write_text("")
    (tmp_path / "readme.txt").write_text("not a data set")
    assert_rows_equal(
        inspect_dataset(spark, str(tmp_path)),
        [
            ("notes", "a.b", 1, 2, 2, 1, 50.0),
            ("notes", "c d", 2, 2, 2, 1, 50.0),
            ("nothing", "only", 1, 0, 1, 0, None),
        ],
    )


def test_summary_is_single_sorted_file_and_cannot_be_overwritten(spark, tmp_path):
    reports = Reports(spark, str(tmp_path))
    reports.write_summary("ids", spark.range(3).orderBy("id", ascending=False))
    with pytest.raises(FileExistsError, match="already exists"):
        reports.write("ids", spark.range(9))
    assert [
        part_file.read_text() for part_file in Path(reports.path("ids")).glob("*.csv")
    ] == ["id\n2\n1\n0\n"]


def test_parquet_and_csv_sources_return_same_tables(spark, tmp_path):
    parquet_tables = ShopTables(spark, write_parquet(tmp_path / "parquet", FIVE_ORDERS))
    csv_tables = ShopTables(spark, write_exports(tmp_path / "csv", FIVE_ORDERS))
    for name in ("customers", "products", "shop_orders", "order_items", "geolocation"):
        assert csv_tables[name].dtypes == parquet_tables[name].dtypes
        assert_rows_equal(csv_tables[name], parquet_tables[name])
    assert "payments" in csv_tables and "order_updates" not in csv_tables
    with pytest.raises(FileNotFoundError, match="order_updates"):
        csv_tables["order_updates"]


def test_renamed_exports_are_identified_by_header(spark, tmp_path):
    write_exports(tmp_path, FIVE_ORDERS)
    renamed_paths = {
        name: f"{tmp_path}/export{index}.csv" for index, name in enumerate(FIVE_ORDERS)
    }
    for name, path in renamed_paths.items():
        (tmp_path / f"{name}.csv").rename(path)
    assert find_exports(spark, str(tmp_path)) == renamed_paths
    assert sales_kpis(spark, str(tmp_path)).first().total_revenue == 350

    (tmp_path / "copy.csv").write_text(Path(renamed_paths["sellers"]).read_text())
    with pytest.raises(DataError, match="several exports could be sellers"):
        find_exports(spark, str(tmp_path))


def test_reads_tables_from_catalog(spark, tmp_path):
    shop = ShopTables(spark, write_parquet(tmp_path, FIVE_ORDERS))
    spark.sql("CREATE DATABASE small_shop")
    for name in ("customers", "shop_orders", "order_items"):
        shop[name].write.saveAsTable(f"small_shop.{name}")
    assert_rows_equal(
        read_rfm(spark, "catalog:small_shop"), read_rfm(spark, shop.location)
    )


def test_csv_is_splittable_when_multi_line_is_disabled(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "big.csv").write_text("a,b\n" + '1,"x,y"\n' * 1000)
    df = read_csv(spark, f"{tmp_path}/big.csv", multi_line=False, flag_malformed=True)
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [("1", "x,y", None)] * 1000)


def test_collect_bounded_enforces_max_rows(spark):
    assert len(collect_bounded(spark.range(5), "ids", max_rows=5)) == 5
    with pytest.raises(DataError, match="at most 5 ids"):
        collect_bounded(spark.range(6), "ids", max_rows=5)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_releasing_copies_deletes_only_data_materialized_in_scope(spark):
    materialized_dfs = [materialize(spark.range(1))]
    with releasing_copies(spark):
        materialized_dfs += map_concurrently(spark, materialize, [spark.range(2)])
    materialized_dfs.append(materialize(spark.range(3)))
    assert [exists(spark, df.inputFiles()[0]) for df in materialized_dfs] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "rows")


def test_map_concurrently_preserves_order_and_propagates_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        results = map_concurrently(
            spark, lambda n: (spark.range(n).count(), set(sc.getJobTags())), [3, 1, 2]
        )
    finally:
        sc.removeJobTag("nightly")
    assert results == [(3, {"nightly"}), (1, {"nightly"}), (2, {"nightly"})]
