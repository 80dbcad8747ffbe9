"""Column statistics for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import (
    explode_structs,
    collection_literal,
    quote_identifier,
    make_struct,
)
from tillworks.functions.money import percent
from tillworks.operators.joins import union_by_name
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.local import create_local_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEASURES = ("mean", "std", "minimum", *QUARTILES, "maximum", "skewness")


def count_table_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_column: str
) -> DataFrame:
    """Return each ``table_name`` with its row count in ``output_column``."""
    zeros = create_local_dataframe(
        spark, ((table, 0) for table in tables), "table_name string, rows int"
    )
    ones = (
        df.select(F.lit(table).alias("table_name"), F.lit(1).alias("rows"))
        for table, df in tables.items()
    )
    return (
        union_by_name([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("rows").alias(output_column))
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's position, null count and null percentage, with the table's row and column counts."""
    non_null_counts = F.array(*(F.count(quote_identifier(name)) for name in df.columns))
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    null_count = F.col("row_count") - F.col("col")
    return counts.select("row_count", F.posexplode("filled")).select(
        collection_literal(df.columns, "array<string>")[F.col("pos")].alias(
            "column_name"
        ),
        (F.col("pos") + 1).alias("column_position"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        null_count.alias("missing_count"),
        percent(null_count, F.col("row_count")).alias("missing_pct"),
    )


def _skewness(column: Column) -> Column:
    """Compute sample skewness G1 (Joanes and Gill, 1998). Spark's built-in is the uncorrected population skewness."""
    n = F.count(column).cast("double")
    corrected = F.skewness(column) * F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, None)
        .when(F.min(column) == F.max(column), 0.0)
        .otherwise(corrected)
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null ``count``, mean, sample standard deviation, min, max, quartiles and skewness per ``feature``."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))

    def build_stats_struct(name: str) -> Column:
        column = F.col(name)
        return make_struct(
            feature=name,
            count=F.count(column),
            mean=F.avg(column),
            std=F.stddev_samp(column),
            minimum=F.min(column),
            maximum=F.max(column),
            skewness=_skewness(column),
        )

    unpivoted = numeric_df.unpivot([], list(columns), "feature", "number")
    quartiles = exact_quantiles(unpivoted, "number", QUARTILES, by=["feature"])
    stats = numeric_df.select(explode_structs(map(build_stats_struct, columns))).join(
        quartiles, "feature", "left"
    )
    return stats.select("feature", "count", *MEASURES)
