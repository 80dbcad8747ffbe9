"""Recency, frequency and monetary (RFM) metrics per customer.

``purchases`` is always the output of ``orders.build_purchases``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.errors import DataError, require_columns
from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import MONEY, sum_counts, sum_money
from tillworks.functions.times import month_of
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources.scratch import materialize

RFM_VALUES = ("recency", "frequency", "monetary")
RFM_COLUMNS = (CUSTOMER_UNIQUE_ID, *RFM_VALUES)
HISTORY_VALUES = ("last_purchase_date", "frequency", "monetary")


def _history_aggregates() -> list[Column]:
    return [
        F.max("purchase_date").alias("last_purchase_date"),
        F.count("*").alias("frequency"),
        sum_money("revenue").alias("monetary"),
    ]


def get_latest_date(df: DataFrame, column: str) -> date | None:
    """Return the maximum date in ``column``, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def build_purchase_histories(purchases: DataFrame) -> DataFrame:
    """Aggregate ``HISTORY_VALUES`` per customer. Unlike recency, these change only when the customer's orders do."""
    return purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(*_history_aggregates())


def with_recency(histories: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``recency``, the number of calendar days from the last purchase to ``as_of``.

    ``as_of`` defaults to the latest purchase date in the data, so results do not depend on the run date.
    """
    as_of = as_of or get_latest_date(histories, "last_purchase_date")
    return histories.withColumn(
        "recency", F.datediff(F.lit(as_of), "last_purchase_date")
    )


def customer_rfm(purchases: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute ``RFM_COLUMNS`` for each customer, ignoring purchases after ``as_of``.

    The aggregation is materialized, so the result is cheap to reuse.
    """
    if as_of:
        purchases = purchases.filter(F.col("purchase_date") <= as_of)
    return with_recency(
        materialize(build_purchase_histories(purchases), dense=True), as_of
    ).select(*RFM_COLUMNS)


def filter_paying_customers(rfm: DataFrame) -> DataFrame:
    """Keep customers with a positive monetary value. Those with only free or refunded orders cannot be segmented."""
    return rfm.filter(F.col("monetary") > 0)


def rfm_as_of(as_of: Column) -> Column:
    """Aggregate a customer's purchases up to ``as_of`` into a struct of RFM values and ``tenure`` in days."""
    within_cutoff = F.col("purchase_date") <= as_of
    purchase_date = F.when(within_cutoff, F.col("purchase_date"))
    return make_struct(
        recency=F.datediff(as_of, F.max(purchase_date)),
        frequency=F.count(purchase_date),
        monetary=sum_money(F.when(within_cutoff, F.col("revenue"))),
        tenure=F.datediff(as_of, F.min(purchase_date)),
    )


def run_rfm_checks(rfm: DataFrame) -> DataFrame:
    """Run the five data quality checks required for clustering.

    Returns one row per check, in order, with its violation count. The first failing check is flagged.
    """
    require_columns(rfm, RFM_COLUMNS, "the RFM table")
    values = {
        name: F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in RFM_VALUES
    }
    null_count = sum(
        F.isnull(value).cast("int")
        for value in (F.col(CUSTOMER_UNIQUE_ID), *values.values())
    )
    checks = {
        "duplicate_customers": F.count("*")
        - F.count_distinct(F.struct(CUSTOMER_UNIQUE_ID)),
        "missing_values": sum_counts(null_count),
        "negative_recency": F.count_if(values["recency"] < 0),
        "invalid_frequency": F.count_if(values["frequency"] <= 0),
        "invalid_monetary": F.count_if(values["monetary"] <= 0),
    }
    counts = rfm.agg(
        F.count("*").alias("rows"),
        *(count.alias(name) for name, count in checks.items()),
    )
    first_failure = F.coalesce(*(F.when(F.col(name) > 0, name) for name in checks))
    return counts.select(
        explode_structs(
            make_struct(
                check_order=order,
                check_name=name,
                violations=F.col(name),
                rows_checked=F.col("rows"),
                first_failure=first_failure.eqNullSafe(name),
            )
            for order, name in enumerate(checks, start=1)
        )
    )


def require_valid_rfm(rfm: DataFrame) -> DataFrame:
    """Return ``rfm`` unchanged, or raise ``DataError`` naming the first failing check in ``run_rfm_checks``."""
    failure = run_rfm_checks(rfm).filter("first_failure").first()
    if failure:
        raise DataError(
            f"the RFM table fails {failure.check_name} with {failure.violations} violations"
        )
    return rfm


def build_quarterly_snapshots(purchases: DataFrame) -> DataFrame:
    """Build quarter-end RFM snapshots from each customer's first purchase to the latest purchase date in the data.

    Purchases are aggregated once per customer and quarter; running totals are then forward-filled over
    quarters with no purchases.
    """
    quarter = F.trunc("purchase_date", "quarter").alias("quarter")
    quarterly_totals = materialize(
        purchases.groupBy(CUSTOMER_UNIQUE_ID, quarter).agg(*_history_aggregates())
    )
    max_date = F.lit(get_latest_date(quarterly_totals, "last_purchase_date")).cast(
        "date"
    )

    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy("quarter")
    cumulative = quarterly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window).cast(MONEY),
            "valid_to": F.coalesce(
                F.date_sub(F.lead("quarter").over(customer_window), 1), max_date
            ),
        }
    )
    filled = cumulative.withColumn(
        "quarter",
        F.explode(F.sequence("quarter", "valid_to", F.expr("INTERVAL 3 MONTH"))),
    )
    as_of = F.last_day(F.add_months("quarter", 2))
    recency = F.datediff(as_of, "last_purchase_date")
    return (
        filled.filter(as_of <= max_date)
        .withColumn("recency", recency)
        .select(as_of.alias("as_of"), *RFM_COLUMNS)
    )


def build_repeat_purchase_cohorts(purchases: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and revenue by monthly cohort and months since first purchase."""
    totals = purchases.groupBy(
        CUSTOMER_UNIQUE_ID, month_of("purchase_date").alias("month")
    ).agg(*_history_aggregates())
    with_cohort = totals.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        F.sum("frequency").alias("orders"),
        sum_money("monetary").alias("revenue"),
    )
    cohort_size = F.min_by("active_customers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_customers"),
        "active_customers",
        "orders",
        "revenue",
    )
