"""Customer analytics jobs: RFM values, feature engineering for clustering, cohorts and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import estimates, forecasts, rfm
from tillworks.operators.features import describe_features, fit_scaling
from tillworks.operators.orders import build_purchases
from tillworks.schema import CUSTOMER_RFM, ORDERS
from tillworks.sources.scratch import releasing_copies
from tillworks.sources.shop import CURRENT_ORDERS, PURCHASE_HISTORIES, ShopTables
from tillworks.sources.store import Store

RFM_TABLE = CUSTOMER_RFM.name
SNAPSHOT_TABLE = "rfm_snapshots"


def read_purchases(spark: SparkSession, source: str) -> DataFrame:
    """Read the orders at ``source`` that count towards customers' purchase histories."""
    return build_purchases(
        *ShopTables(spark, source).tables("shop_orders", "customers", "order_items")
    )


def read_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Read RFM values from the ``customer_rfm`` table at ``source``, falling back to computing them from orders.

    If order updates are merged into the store, its incrementally maintained purchase histories or orders take
    precedence whenever they are newer.
    """
    shop = ShopTables(spark, source)
    latest_table = max(
        (RFM_TABLE, PURCHASE_HISTORIES, CURRENT_ORDERS, ORDERS.name),
        key=shop.last_change,
    )
    if latest_table == PURCHASE_HISTORIES:
        return rfm.with_recency(Store(spark, source).read(latest_table)).select(
            *rfm.RFM_COLUMNS
        )
    if latest_table == RFM_TABLE and RFM_TABLE in shop:
        return shop[RFM_TABLE]
    return rfm.customer_rfm(read_purchases(spark, source))


def read_paying_customers(spark: SparkSession, source: str) -> DataFrame:
    """Read the RFM values of paying customers, the population used for segmentation."""
    return rfm.filter_paying_customers(read_rfm(spark, source))


def customer_rfm(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite the ``customer_rfm`` table. Downstream jobs read it when given ``target`` as their source."""
    with releasing_copies(spark):
        rfm_df = rfm.customer_rfm(read_purchases(spark, source), as_of)
        return (
            Store(spark, target)
            .draft()
            .replace(RFM_TABLE, rfm_df)
            .commit()
            .read(RFM_TABLE)
        )


def validate_rfm(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Run data quality checks on RFM values before clustering. If ``strict``, any violation fails the job."""
    rfm_df = read_rfm(spark, source)
    return rfm.run_rfm_checks(rfm.require_valid_rfm(rfm_df) if strict else rfm_df)


def rfm_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each paying customer's RFM values with their capped, log-transformed and standardised features."""
    customers_df = read_paying_customers(spark, source)
    return fit_scaling(customers_df).apply(customers_df)


def rfm_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the spread and skewness of the RFM values before and after feature preprocessing."""
    return describe_features(rfm_features(spark, source))


def approx_rfm_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of paying customers' RFM values."""
    percentiles_df = estimates.estimate_column_percentiles(
        read_paying_customers(spark, source), rfm.RFM_VALUES, (25, 50, 75, 99)
    )
    return percentiles_df.withColumnRenamed("count", "customers")


def rfm_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``rfm_snapshots`` table, with one partition of RFM values per past quarter end."""
    snapshots_df = rfm.build_quarterly_snapshots(read_purchases(spark, source))
    store = (
        Store(spark, target)
        .draft()
        .replace(SNAPSHOT_TABLE, snapshots_df, partition_by="as_of")
        .commit()
    )
    return store.read(SNAPSHOT_TABLE)


def repeat_purchase_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Report retention and revenue over time for each monthly acquisition cohort."""
    return rfm.build_repeat_purchase_cohorts(read_purchases(spark, source))


def approx_monthly_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct customer counts."""
    return estimates.estimate_monthly_customers(read_purchases(spark, source))


def churn_scores(
    spark: SparkSession, source: str, horizon_days: int = forecasts.HORIZON_DAYS
) -> DataFrame:
    """Predict and backtest each customer's churn probability, using the latest horizon as the holdout period."""
    return forecasts.backtest_churn(read_purchases(spark, source), horizon_days)


def customer_lifetime_value(
    spark: SparkSession, source: str, horizon_days: int = forecasts.HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's spend over the next horizon, for comparison with campaign costs."""
    return forecasts.predict_lifetime_value(read_purchases(spark, source), horizon_days)


def lifetime_value_backtest(
    spark: SparkSession, source: str, horizon_days: int = forecasts.HORIZON_DAYS
) -> DataFrame:
    """Backtest the lifetime value forecast over the latest horizon."""
    return forecasts.backtest_lifetime_value(
        read_purchases(spark, source), horizon_days
    )


JOBS = (
    customer_rfm,
    validate_rfm,
    rfm_features,
    rfm_distribution,
    approx_rfm_quantiles,
    rfm_snapshots,
    repeat_purchase_cohorts,
    approx_monthly_customers,
    churn_scores,
    customer_lifetime_value,
    lifetime_value_backtest,
)
