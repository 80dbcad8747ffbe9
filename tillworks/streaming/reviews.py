"""Streaming jobs that ingest reviews and detect duplicate review ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_structs, make_struct
from tillworks.operators.constraints import (
    get_rejected_rows,
    validate_raw_rows,
    get_valid_rows,
)
from tillworks.operators.joins import union_by_name
from tillworks.schema import REVIEW_FILES, REVIEWS
from tillworks.sources.csv_files import MALFORMED_RECORD_COLUMN
from tillworks.sources.embedded_csv import parse_file_records
from tillworks.sources.scratch import temporary_copy
from tillworks.sources.store import Draft, Store
from tillworks.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    write_stream_to_store,
    upsert_stream_to_store,
    read_table_stream,
)

INGESTED_REVIEWS = "live_reviews"
REJECTED_REVIEWS = "live_reviews_quarantine"
DUPLICATE_REVIEWS = "live_duplicate_reviews"


def stream_review_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid records from incoming review files to a typed table, and invalid ones to a quarantine table.

    A review may arrive before its order, so the foreign key to orders is not checked.
    """
    records = parse_file_records(
        read_table_stream(spark, source, REVIEW_FILES, pace),
        REVIEWS.columns,
        MALFORMED_RECORD_COLUMN,
    )

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        with temporary_copy(batch_df) as staged_df:
            draft.append(
                INGESTED_REVIEWS, get_valid_rows(staged_df).drop("record_number")
            )
            draft.append(REJECTED_REVIEWS, get_rejected_rows(staged_df))

    return write_stream_to_store(
        validate_raw_rows(records, REVIEWS),
        Store(spark, target),
        INGESTED_REVIEWS,
        append_batch,
        pace,
    )


def stream_duplicate_reviews(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track duplicate review ids with their distinct order and score counts and first and last answer timestamps.

    Streaming does not support exact distinct counts, and a set per id could grow without bound. Instead, each
    id's orders and scores are deduplicated and the remaining rows are counted.
    """
    reviews = read_table_stream(spark, source, REVIEWS, pace).filter(
        F.isnotnull("review_id")
    )
    exploded_values = explode_structs(
        [
            make_struct(order_id=F.col("order_id"), score=None),
            make_struct(order_id=None, score=F.col("review_score")),
        ]
    )
    distinct_values = deduplicate_stream(
        reviews.select("review_id", exploded_values), ["review_id", "order_id", "score"]
    )
    review_rows = reviews.select(
        "review_id", F.lit(True).alias("row"), "review_answer_timestamp"
    )
    review_stats = (
        union_by_name([review_rows, distinct_values])
        .groupBy("review_id")
        .agg(
            F.count("row").alias("row_count"),
            F.count("order_id").alias("unique_orders"),
            F.count("score").alias("unique_scores"),
            F.min("review_answer_timestamp").alias("first_answer"),
            F.max("review_answer_timestamp").alias("last_answer"),
        )
    )
    return upsert_stream_to_store(
        review_stats.filter(F.col("row_count") > 1),
        Store(spark, target),
        DUPLICATE_REVIEWS,
        "review_id",
        pace,
    )


JOBS = (stream_review_ingest, stream_duplicate_reviews)
