"""Read and validate the feed of small review CSV files, and append new reviews to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import constraints
from tillworks.operators.conform import find_type_errors
from tillworks.operators.joins import join_dimension, filter_by_keys
from tillworks.operators.numbering import add_row_numbers
from tillworks.operators.orders import deduplicate_orders
from tillworks.plans.loading import review_surrogate_keys
from tillworks.schema import REVIEWS
from tillworks.sources.csv_files import MALFORMED_RECORD_COLUMN
from tillworks.sources.embedded_csv import inspect_file_layouts, parse_file_records
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

FILE_OUTCOMES = "review_file_outcomes"


def _read_review_records(spark: SparkSession, source: str) -> DataFrame:
    return parse_file_records(
        ShopTables(spark, source)["review_files"], REVIEWS.columns
    )


def csv_scan_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Read all review file records as strings, regardless of each file's column order."""
    return _read_review_records(spark, source).drop("record_number")


def review_file_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List each review file with its record count, header, and any missing or extra columns."""
    return inspect_file_layouts(
        ShopTables(spark, source)["review_files"], REVIEWS.columns
    ).select(
        "file_name",
        "record_count",
        F.size("header").alias("column_count"),
        F.array_join("header", ",").alias("column_names"),
        F.array_join("lacking", ",").alias("lacking_columns"),
        F.array_join("extra", ",").alias("extra_columns"),
    )


def review_file_type_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return the file, record and column of each score or timestamp that cannot be parsed."""
    return find_type_errors(
        _read_review_records(spark, source),
        REVIEWS,
        place=["file_name", "record_number"],
    )


def _compute_file_outcomes(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    violations_df = validated_df.groupBy("file_name").agg(
        F.bool_or(F.col("reason") == constraints.UNREADABLE).alias("unreadable"),
        F.count("reason").alias("rejected"),
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.size("lacking") > 0, "lacking_column")
        .when(F.col("unreadable"), "bad_value")
        .when(F.col("rejected") > 0, "broken_rule")
        .otherwise("appended")
    )
    status_df = (
        inspect_file_layouts(files_df, REVIEWS.columns)
        .join(violations_df, "file_name", "left")
        .withColumn("status", status)
    )
    rows_appended = F.when(
        F.col("status") == "appended", F.col("record_count")
    ).otherwise(0)
    return status_df.select("file_name", "status", rows_appended.alias("rows_appended"))


def append_files(store: Store, files_df: DataFrame, orders_df: DataFrame) -> None:
    """Append the valid files in ``files_df`` to the store's reviews, and record every file's outcome.

    Rows and outcomes are committed atomically and files with a recorded outcome are skipped, so an interrupted run
    or a redelivery cannot append a file twice.
    """
    if FILE_OUTCOMES in store.tables():
        files_df = files_df.join(store.read(FILE_OUTCOMES), "file_name", "left_anti")
    parsed_df = materialize(
        constraints.validate_raw_rows(
            parse_file_records(files_df, REVIEWS.columns, MALFORMED_RECORD_COLUMN),
            REVIEWS,
        )
    )
    reviewed_orders_df = deduplicate_orders(
        filter_by_keys(orders_df.select("order_id"), parsed_df, "order_id")
    )
    validated_df = constraints.validate_foreign_keys(
        parsed_df, REVIEWS, {"shop_orders": reviewed_orders_df}
    )
    outcomes_df = materialize(_compute_file_outcomes(files_df, validated_df))

    valid_files_df = outcomes_df.filter(F.col("status") == "appended").select(
        "file_name"
    )
    new_reviews_df = join_dimension(
        parsed_df, valid_files_df, "file_name", "left_semi"
    ).select(*REVIEWS.columns)
    max_record_id = (
        store.read(REVIEWS.name).agg(F.max(REVIEWS.record_id)).first()[0] or 0
    )
    numbered_df = add_row_numbers(
        new_reviews_df, REVIEWS.record_id, start=max_record_id + 1
    )
    store.draft().append(REVIEWS.name, numbered_df).append(
        FILE_OUTCOMES, outcomes_df
    ).commit()


def append_review_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each new review file atomically, and return the outcomes of all files processed so far.

    If the store has no reviews table, it is first initialized from the reviews in ``source``.
    """
    store = Store(spark, target)
    if REVIEWS.name not in store.tables():
        store.draft().replace(
            REVIEWS.name, review_surrogate_keys(spark, source)
        ).commit()
    append_files(
        store, *ShopTables(spark, source).tables("review_files", "shop_orders")
    )
    return store.read(FILE_OUTCOMES)


JOBS = (
    csv_scan_reviews,
    review_file_inventory,
    review_file_type_errors,
    append_review_files,
)
