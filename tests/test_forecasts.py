"""Tests for churn and lifetime value forecasts, evaluated on a holdout period."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, run_sql
from tillworks.operators import forecasts
from tillworks.operators.rfm import get_latest_date
from tillworks.plans import customers
from tillworks.plans.shared_sql import WITH_ORDERS
from tillworks.sources.local import create_local_dataframe

OUTCOMES_SQL = f"""{WITH_ORDERS}
SELECT customer_unique_id, (cutoff - max(day) FILTER (day <= cutoff))::INT, count(*) FILTER (day <= cutoff),
       max(day) <= cutoff
FROM (SELECT *, max(day) OVER () - 180 AS cutoff FROM purchases)
GROUP BY customer_unique_id, cutoff
HAVING min(day) <= cutoff
"""


def area_under_roc(scores, is_positive):
    pairwise_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_churn_scores_beat_recency_baseline_and_are_calibrated(spark, sample_data):
    result = customers.churn_scores(spark, sample_data)
    assert_rows_equal(
        result.drop("churn_probability"), run_sql(sample_data, OUTCOMES_SQL)[1]
    )
    scores = result.toPandas()
    assert area_under_roc(scores.churn_probability, scores.churned) > area_under_roc(
        scores.recency, scores.churned
    )
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.02
    )


def test_orders_after_cutoff_do_not_leak_into_churn_scores(spark, sample_data):
    purchases = customers.read_purchases(spark, sample_data)
    age_days = F.datediff(
        F.lit(get_latest_date(purchases, "purchase_date")), "purchase_date"
    )
    # Keep the latest purchase date because the cutoff is derived from it.
    without_holdout = purchases.where((age_days == 0) | (age_days >= 180))
    assert_rows_equal(
        *(
            forecasts.backtest_churn(df).drop("churned")
            for df in (purchases, without_holdout)
        )
    )


@pytest.mark.parametrize("years", [[], [2024], [2023, 2024], [2020, 2021, 2024]])
def test_forecasts_handle_insufficient_history(spark, years):
    rows = [(f"u{year}", date(year, 1, 1), -5) for year in years]
    purchases = create_local_dataframe(
        spark,
        rows,
        "customer_unique_id string, purchase_date date, revenue decimal(20,2)",
    )
    scores = forecasts.backtest_churn(purchases, horizon_days=200).collect()
    assert len(scores) == len(years[1:]) and all(
        0 < row.churn_probability < 1 for row in scores
    )
    assert [
        row.predicted_spend
        for row in forecasts.predict_lifetime_value(purchases).collect()
    ] == [0] * len(years)


def test_spend_forecast_beats_flat_baseline_on_holdout(spark, sample_data):
    overall = (
        customers.lifetime_value_backtest(spark, sample_data)
        .where("history = 'All'")
        .first()
    )
    assert overall.rmse < overall.flat_rmse
    assert overall.predicted_buyers == pytest.approx(overall.actual_buyers, rel=0.2)
    assert overall.predicted_total == pytest.approx(
        float(overall.actual_total), rel=0.3
    )


def test_lifetime_value_covers_all_customers_and_is_higher_for_active_repeat_buyers(
    spark, sample_data
):
    ltv_df = customers.customer_lifetime_value(spark, sample_data)
    assert_rows_equal(
        ltv_df.select(*ltv_df.columns[:4]), customers.read_rfm(spark, sample_data)
    )
    ltv_pdf = ltv_df.toPandas()
    is_active = (ltv_pdf.frequency > 1) & (ltv_pdf.recency < 90)
    assert (ltv_pdf.predicted_spend >= 0).all()
    assert (
        ltv_pdf.predicted_spend[is_active].mean()
        > 3 * ltv_pdf.predicted_spend[~is_active].mean()
    )
