"""Key uniqueness and referential integrity checks. Violations are reported, never raised."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import sum_counts
from tillworks.operators.joins import union_by_name
from tillworks.schema import CUSTOMER_UNIQUE_ID


def count_rows_by_key(column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows for each non-null ``value`` of ``column``, with one count column named after each table.

    A single aggregation supports every uniqueness, foreign key and cardinality check on the column. No join
    is needed, and hot keys are partially aggregated before the shuffle.
    """
    tagged_df = union_by_name(
        df.select(F.col(column).alias("value"), F.lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("source") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return tagged_df.filter(F.col("value").isNotNull()).groupBy("value").agg(*counts)


def excess_row_count(count_column: str) -> Column:
    """Count the rows beyond the first in each group, given a column of group sizes."""
    return sum_counts(F.greatest(F.col(count_column) - 1, F.lit(0)))


def check_relationships(
    column: str,
    tables: Mapping[str, DataFrame],
    parent: str,
    cardinalities: bool = True,
) -> DataFrame:
    """Check that ``column`` is unique in the ``parent`` table and a valid foreign key in every other table.

    Violations are excess rows for the uniqueness check and distinct unmatched values for the foreign key check.
    If ``cardinalities`` is set, also report each child table's maximum number of rows per key.
    """

    def count_distinct_keys(table: str) -> Column:
        return F.count_if(F.col(table) > 0)

    def build_check_result(check_kind: str, table: str, **metrics: Column) -> Column:
        default_metrics = {
            "parent_values": None,
            "violations": None,
            "largest_group": None,
        }
        metric_columns = {
            name: F.lit(value).cast("bigint")
            for name, value in (default_metrics | metrics).items()
        }
        return make_struct(
            check_kind=check_kind,
            table_name=table,
            column_name=column,
            distinct_values=count_distinct_keys(table),
            **metric_columns,
        )

    results = [
        build_check_result("unique", parent, violations=excess_row_count(parent))
    ]
    for child in (name for name in tables if name != parent):
        unmatched_count = F.count_if((F.col(child) > 0) & (F.col(parent) == 0))
        results.append(
            build_check_result(
                "reference",
                child,
                parent_values=count_distinct_keys(parent),
                violations=unmatched_count,
            )
        )
        if cardinalities:
            results.append(
                build_check_result(
                    "cardinality", child, largest_group=F.nullifzero(F.max(child))
                )
            )
    report_df = count_rows_by_key(column, tables).select(explode_structs(results))
    return report_df.withColumn("passed", F.col("violations") == 0)


def find_orphan_keys(
    column: str, tables: Mapping[str, DataFrame], parent: str
) -> DataFrame:
    """Return each child table's values of ``column`` that are missing from the ``parent`` table, with row counts."""
    child_references = (
        make_struct(
            table_name=child,
            column_name=column,
            orphan_value=F.col("value"),
            row_count=F.col(child),
        )
        for child in tables
        if child != parent
    )
    orphans_df = count_rows_by_key(column, tables).filter(F.col(parent) == 0)
    return orphans_df.select(explode_structs(child_references)).filter(
        F.col("row_count") > 0
    )


def check_unique(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row with ``distinct_keys`` (excluding keys with nulls) and ``surplus_rows`` (treating nulls as equal)."""
    is_complete_key = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    )
    key_counts_df = df.groupBy(*key_columns).count()
    return key_counts_df.agg(
        F.count_if(is_complete_key).alias("distinct_keys"),
        excess_row_count("count").alias("surplus_rows"),
    )


def summarize_customer_identity(customers: DataFrame) -> DataFrame:
    """Return one row with the number of distinct customer IDs, unique customers and records per unique customer."""
    unique_customer_count = F.count_distinct(CUSTOMER_UNIQUE_ID)
    return customers.agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        unique_customer_count.alias("unique_customers"),
        F.try_divide(F.count("*"), unique_customer_count).alias("records_per_customer"),
    )


def summarize_repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with counts of unique customers with orders and repeat customers, and the maximum order rows per customer."""
    record_orders_df = (
        orders.groupBy("customer_id").count().join(customers, "customer_id")
    )
    customer_orders_df = (
        record_orders_df.filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.sum("count").alias("orders"))
    )
    return customer_orders_df.agg(
        F.count("*").alias("customers_with_orders"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.max("orders").alias("max_orders_per_customer"),
    )
