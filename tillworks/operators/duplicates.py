"""Duplicate detection for keys that should be unique. Null keys are treated as equal."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_counts
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return every row whose ``key`` occurs more than once, with the occurrence count as ``id_rows``.

    Duplicate keys are identified from the key column alone. There are usually few enough of them that the
    full rows are never shuffled.
    """
    keyed_df = df.withColumn(
        "_id",
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("null")),
    )
    duplicate_keys_df = materialize(
        keyed_df.groupBy("_id")
        .agg(F.count("*").alias("id_rows"))
        .filter(F.col("id_rows") > 1)
    )
    return join_dimension(keyed_df, duplicate_keys_df, "_id").select(
        *df.columns, "id_rows"
    )


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``total_rows``, non-null ``distinct_ids`` and ``duplicate_rows`` (including first occurrences)."""
    row_count = F.col("count")
    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_counts(row_count).alias("total_rows"),
            F.count(key).alias("distinct_ids"),
            sum_counts(F.when(row_count > 1, row_count)).alias("duplicate_rows"),
        )
    )


def count_duplicate_conflicts(
    df: DataFrame, key: str, compare_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``row_count`` and the distinct counts of ``compare_columns`` for each duplicated non-null ``key``.

    ``compare_columns`` maps each output column to the source column it counts. A count above 1 indicates a conflict.
    """
    duplicates_df = find_duplicate_rows(
        df.filter(F.col(key).isNotNull()).select(key, *compare_columns.values()), key
    )
    distinct_counts = (
        F.count_distinct(column).alias(name) for name, column in compare_columns.items()
    )
    return duplicates_df.groupBy(key, F.col("id_rows").alias("row_count")).agg(
        *distinct_counts
    )
