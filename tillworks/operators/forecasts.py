"""Customer churn and lifetime value forecasts.

Each forecast is trained on the period of equal length just before its cutoff date, using customer history at
the start of that period as features and purchases during it as labels. Training never uses data after the
cutoff, so backtests from an earlier cutoff are free of data leakage.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY, sum_money
from tillworks.operators.rfm import RFM_COLUMNS, get_latest_date, rfm_as_of
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.sources.scratch import materialize

HORIZON_DAYS = 180


@dataclass(frozen=True)
class _ForecastPeriods:
    """Customer RFM values at the start of each period, with ``next_orders`` and ``next_spend`` during it."""

    training: DataFrame
    forecast: DataFrame
    days: int


def _split_periods(
    purchases: DataFrame, horizon_days: int, held_out_days: int
) -> _ForecastPeriods:
    """Build the training and forecast periods around a cutoff ``held_out_days`` before the latest purchase."""
    purchases = materialize(
        purchases.select(CUSTOMER_UNIQUE_ID, "purchase_date", "revenue")
    )
    cutoff = F.date_sub(
        F.lit(get_latest_date(purchases, "purchase_date")).cast("date"), held_out_days
    )
    snapshot_dates = {
        "before": F.date_sub(cutoff, horizon_days),
        "cutoff": cutoff,
        "after": F.date_add(cutoff, horizon_days),
    }
    snapshots_df = materialize(
        purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
            *(rfm_as_of(date).alias(name) for name, date in snapshot_dates.items())
        )
    )

    def build_period(start: str, end: str) -> DataFrame:
        def compute_delta(metric: str) -> Column:
            return F.col(f"{end}.{metric}") - F.col(f"{start}.{metric}")

        label_columns = (
            compute_delta("frequency").alias("next_orders"),
            compute_delta("monetary").cast(MONEY).alias("next_spend"),
        )
        return snapshots_df.select(
            CUSTOMER_UNIQUE_ID, f"{start}.*", *label_columns
        ).filter(F.col("frequency") > 0)

    return _ForecastPeriods(
        build_period("before", "cutoff"), build_period("cutoff", "after"), horizon_days
    )


def _churn_probability(periods: _ForecastPeriods) -> Column:
    """Fit a logistic regression on recency and log frequency, and return the churn probability as an expression.

    Churn means no orders in the period. Customers with identical values are aggregated into one weighted row,
    which keeps training cheap at any scale.
    """
    features = {"idle": F.col("recency") / periods.days, "habit": F.log("frequency")}
    churn_label = (F.col("next_orders") == 0).cast("double").alias("label")
    weighted_df = materialize(
        periods.training.groupBy("recency", "frequency", churn_label).count()
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    customer_count = sum(label_counts.values())

    if len(label_counts) == 2:
        training_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(weighted_df.withColumns(features))
        model = LogisticRegression(weightCol="count", regParam=1 / customer_count).fit(
            training_df
        )
        terms = (
            feature * coefficient
            for feature, coefficient in zip(
                features.values(), model.coefficients.tolist()
            )
        )
        log_odds = sum(terms, F.lit(model.intercept))
    else:
        # With a single class or no training data, fall back to a smoothed base rate adjusted by recency.
        log_odds = (
            F.log(
                F.lit((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1))
            )
            + features["idle"]
        )
    return 1 / (1 + F.exp(-log_odds))


def _forecast_spend(periods: _ForecastPeriods) -> DataFrame:
    """Add ``predicted_spend`` and its three factors for each customer in the forecast period."""
    # Historical orders per period, damped for new customers.
    order_rate = F.col("frequency") * periods.days / (F.col("tenure") + periods.days)
    repeat_ratio = F.when(
        F.col("next_orders") > 0, (F.col("next_orders") - 1) / order_rate
    )
    avg_repeat_ratio = periods.training.agg(F.avg(repeat_ratio)).first()[0] or 0.0

    # Order value is unreliable for short histories, so smooth it by adding one average order per customer.
    historical_spend = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    avg_order_value = (
        periods.forecast.agg(F.avg(historical_spend / F.col("frequency"))).first()[0]
        or 0.0
    )

    factors_df = periods.forecast.withColumns(
        {
            "return_probability": 1 - _churn_probability(periods),
            "orders_if_returning": 1 + order_rate * avg_repeat_ratio,
            "expected_order_value": (historical_spend + avg_order_value)
            / (F.col("frequency") + 1),
        }
    )
    predicted_spend = (
        F.col("return_probability")
        * F.col("orders_if_returning")
        * F.col("expected_order_value")
    )
    return factors_df.withColumn("predicted_spend", predicted_spend)


def backtest_churn(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's ``churn_probability`` as of one horizon ago and whether they have since ``churned``."""
    periods = _split_periods(purchases, horizon_days, held_out_days=horizon_days)
    return periods.forecast.select(
        CUSTOMER_UNIQUE_ID,
        "recency",
        "frequency",
        (F.col("next_orders") == 0).alias("churned"),
        _churn_probability(periods).alias("churn_probability"),
    )


def predict_lifetime_value(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's ``predicted_spend`` over the horizon following the latest purchase.

    This is the product of return probability, expected orders if they return, and expected order value.
    """
    return _forecast_spend(
        _split_periods(purchases, horizon_days, held_out_days=0)
    ).select(
        *RFM_COLUMNS,
        "return_probability",
        "orders_if_returning",
        "expected_order_value",
        "predicted_spend",
    )


def backtest_lifetime_value(
    purchases: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare the forecast from one horizon ago with actual spend, by purchase history and overall (``All``).

    ``rmse`` is the per-customer error; ``flat_rmse`` is the baseline error of predicting the group's actual mean.
    """
    forecast_df = _forecast_spend(
        _split_periods(purchases, horizon_days, held_out_days=horizon_days)
    )
    history_segment = F.when(F.col("frequency") == 1, "One order").otherwise(
        "Repeat buyer"
    )
    actual_spend = F.col("next_spend").cast("double")
    report_df = (
        forecast_df.withColumn("history", history_segment)
        .rollup("history")
        .agg(
            F.count("*").alias("customers"),
            F.sum("return_probability").alias("predicted_buyers"),
            F.count_if(F.col("next_orders") > 0).alias("actual_buyers"),
            F.sum("predicted_spend").alias("predicted_total"),
            sum_money("next_spend").alias("actual_total"),
            F.sqrt(F.avg((F.col("predicted_spend") - actual_spend) ** 2)).alias("rmse"),
            F.stddev_pop(actual_spend).alias("flat_rmse"),
        )
    )
    return report_df.fillna("All", "history")
