"""Tests for exporting tables as CSV files for ingestion."""

from pathlib import Path

from tests.comparing import assert_rows_equal
from tests.shops import FIVE_ORDERS, write_parquet
from tillworks.sources.csv_files import SINGLE_LINE_TABLES_KEY
from tillworks.sources.shop import ShopTables


def test_scratch_exports_are_compressed_unless_they_must_be_splittable(
    spark, settings, tmp_path
):
    settings({SINGLE_LINE_TABLES_KEY: "payments"})
    shop = ShopTables(spark, write_parquet(tmp_path / "in", FIVE_ORDERS))
    export_uri = shop.csv_folder()
    export_dir = Path(export_uri.removeprefix("file:"))
    assert {part.suffix for part in export_dir.glob("reviews.csv/part-*")} == {".gz"}
    assert {part.suffix for part in export_dir.glob("payments.csv/part-*")} == {".csv"}
    assert_rows_equal(
        ShopTables(spark, export_uri)["reviews"],
        ShopTables(spark, shop.export_csv(f"{tmp_path}/plain"))["reviews"],
    )
