"""Profile the raw tables before loading. These jobs report data quality issues without failing on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import constraints, duplicates, estimates, geography, keys
from tillworks.operators.conform import replace_null_markers
from tillworks.operators.joins import (
    cross_join_summaries,
    union_by_name,
    union_with_labels,
)
from tillworks.operators.profiling import profile_missing_values
from tillworks.schema import ITEMS, PAYMENTS, REVIEWS, SOURCE_TABLES
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import list_datasets, read_export
from tillworks.sources.shop import ShopTables

# Columns with known skew, where a few values account for many of the rows.
_SKEWED_COLUMNS = {
    "order_items": ("seller_id", "product_id"),
    "shop_orders": ("customer_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

_REVIEW_CONFLICT_COLUMNS = {
    "unique_orders": "order_id",
    "unique_scores": "review_score",
    "unique_titles": "review_comment_title",
    "unique_messages": "review_comment_message",
}


def _read_related_tables(
    spark: SparkSession, source: str
) -> list[tuple[str, dict[str, DataFrame], str]]:
    """Return the key column, the parent and child tables, and the parent's name for each referenced key."""
    references = constraints.get_foreign_key_references(SOURCE_TABLES)
    table_names = (
        name
        for (parent, _), children in references.items()
        for name in (parent, *children)
    )
    tables = ShopTables(spark, source).by_name(table_names)
    return [
        (column, {name: tables[name] for name in (parent, *children)}, parent)
        for (parent, column), children in references.items()
    ]


def _read_reviews(spark: SparkSession, source: str) -> DataFrame:
    return replace_null_markers(
        ShopTables(spark, source)["reviews"].select(*REVIEWS.columns)
    )


def inspect_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Profile row, column and missing value counts for every CSV dataset in a directory, one row per column."""
    datasets = list_datasets(spark, ShopTables(spark, source).csv_folder())
    profiles = map_concurrently(
        spark,
        lambda name: profile_missing_values(read_export(spark, name, datasets[name])),
        datasets,
    )
    return union_with_labels("table_name", dict(zip(datasets, profiles)))


def validate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return a single-row summary of composite key uniqueness, customer identity, repeat customers and review ids."""
    customers, orders, items, payments, reviews = ShopTables(spark, source).tables(
        "customers", "shop_orders", "order_items", "payments", "reviews"
    )
    return cross_join_summaries(
        keys.check_unique(items, *ITEMS.key).select(
            F.col("surplus_rows").alias("item_duplicate_keys")
        ),
        keys.check_unique(payments, *PAYMENTS.key).select(
            F.col("surplus_rows").alias("payment_duplicate_keys")
        ),
        keys.summarize_customer_identity(customers),
        keys.summarize_repeat_customers(orders, customers),
        keys.check_unique(reviews, "review_id").toDF(
            "review_ids", "review_duplicate_rows"
        ),
    )


def validate_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Check uniqueness of the four primary keys, integrity of the six foreign keys, and rows per customer and order."""
    return union_by_name(
        keys.check_relationships(
            column, tables, parent, cardinalities=parent in ("customers", "shop_orders")
        )
        for column, tables, parent in _read_related_tables(spark, source)
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return foreign key values that have no parent row, so they can be fixed at the source."""
    return union_by_name(
        keys.find_orphan_keys(*relationship)
        for relationship in _read_related_tables(spark, source)
    )


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw rows that violate each declared constraint, to preview what a load would reject."""
    tables = ShopTables(spark, source).by_name(spec.name for spec in SOURCE_TABLES)
    cleaned_tables = {name: replace_null_markers(df) for name, df in tables.items()}
    return constraints.count_constraint_violations(cleaned_tables, SOURCE_TABLES)


def inspect_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Report each duplicate review id and whether its rows conflict, along with three table-level totals."""
    reviews = _read_reviews(spark, source)
    totals = duplicates.summarize_duplicates(reviews, "review_id").withColumnRenamed(
        "distinct_ids", "unique_review_ids"
    )
    conflicts = duplicates.count_duplicate_conflicts(
        reviews, "review_id", _REVIEW_CONFLICT_COLUMNS
    )
    return conflicts.withColumn("totals", totals.select(F.struct("*")).scalar()).select(
        *conflicts.columns, "totals.*"
    )


def duplicate_review_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return all rows with a duplicate review id, for side-by-side inspection."""
    return duplicates.find_duplicate_rows(_read_reviews(spark, source), "review_id")


def zip_prefix_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return one coordinate pair per zip prefix and identify customer and seller prefixes that cannot be geocoded."""
    return geography.compute_zip_prefix_coverage(
        *ShopTables(spark, source).tables("customers", "sellers", "geolocation")
    )


def approx_key_cardinalities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every id column, checking keys in a single scan without shuffling them."""
    id_columns = {
        spec.name: [
            field.name
            for field in spec.fields
            if field.type == "string" and field.name.endswith("_id")
        ]
        for spec in SOURCE_TABLES
    }
    tables = ShopTables(spark, source).by_name(
        name for name in id_columns if id_columns[name]
    )
    cardinalities = {
        name: estimates.estimate_key_cardinalities(df, id_columns[name])
        for name, df in tables.items()
    }
    return union_with_labels("table_name", cardinalities)


def approx_heavy_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters: sellers, products, customers and zip prefixes with at least 1% of their table's rows."""
    tables = ShopTables(spark, source).by_name(_SKEWED_COLUMNS)
    heavy_hitters = {
        name: union_by_name(
            estimates.find_heavy_hitters(df, column) for column in _SKEWED_COLUMNS[name]
        )
        for name, df in tables.items()
    }
    return union_with_labels("table_name", heavy_hitters)


JOBS = (
    inspect_dataset,
    validate_keys,
    validate_relationships,
    orphan_keys,
    constraint_violations,
    inspect_reviews,
    duplicate_review_rows,
    zip_prefix_coverage,
    approx_key_cardinalities,
    approx_heavy_keys,
)
