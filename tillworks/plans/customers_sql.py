"""DuckDB reference queries for RFM values, features and cohorts."""

from tillworks.plans.shared_sql import WITH_ORDERS, sum_money_sql

PURCHASE_HISTORIES = f"""{WITH_ORDERS}
SELECT customer_unique_id, max(day) AS last_purchase_date, count(*) AS frequency, {sum_money_sql("amount")} AS monetary
FROM purchases
GROUP BY customer_unique_id
"""

CUSTOMER_RFM = f"""
SELECT customer_unique_id, (max(last_purchase_date) OVER () - last_purchase_date)::INT AS recency,
       frequency, monetary
FROM ({PURCHASE_HISTORIES})
"""

RFM_CHECKS = f"""
WITH checks AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS check_order,
           unnest(['duplicate_customers', 'missing_values', 'negative_recency', 'invalid_frequency',
                   'invalid_monetary']) AS check_name,
           unnest([count(*) - count(DISTINCT customer_unique_id),
                   4 * count(*) - count(customer_unique_id) - count(recency) - count(frequency)
                       - count(monetary),
                   count(*) FILTER (recency < 0), count(*) FILTER (frequency <= 0),
                   count(*) FILTER (monetary <= 0)]) AS violations,
           count(*) AS rows_checked
    FROM ({CUSTOMER_RFM})
)
SELECT *, check_order IS NOT DISTINCT FROM min(check_order) FILTER (violations > 0) OVER () AS first_failure
FROM checks
"""


def _standardise(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"if(min({column}) OVER () = max({column}) OVER (), 0, {z_score})"


RFM_FEATURES = f"""
WITH paying AS (
    SELECT * FROM ({CUSTOMER_RFM}) WHERE monetary > 0
), logged AS (
    SELECT *, least(frequency, frequency_cap) AS frequency_capped, frequency > frequency_cap AS was_capped,
           ln(1 + frequency_capped) AS frequency_log, ln(1 + monetary) AS monetary_log
    FROM (SELECT *, (SELECT quantile_cont(frequency, 0.99) FROM paying) AS frequency_cap FROM paying)
)
SELECT *, {_standardise("recency")} AS recency_scaled, {_standardise("frequency_log")} AS frequency_scaled,
       {_standardise("monetary_log")} AS monetary_scaled
FROM logged
"""

_DESCRIBED = "recency frequency monetary frequency_log monetary_log recency_scaled frequency_scaled monetary_scaled"

RFM_DISTRIBUTION = f"""
WITH long AS (
    SELECT unnest({_DESCRIBED.split()}) AS feature, unnest([{", ".join(_DESCRIBED.split())}]::DOUBLE[]) AS x
    FROM ({RFM_FEATURES})
    UNION ALL SELECT unnest({_DESCRIBED.split()}), NULL
), described AS (
    SELECT feature, count(x) AS customers, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum,
           CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness
    FROM long
    GROUP BY feature
)
SELECT feature, customers, if(abs(COLUMNS(* EXCLUDE (feature, customers))) < 1e-9, 0,
                              COLUMNS(* EXCLUDE (feature, customers))) AS '\\0'
FROM described
"""

RFM_SNAPSHOTS = f"""{WITH_ORDERS}, quarter_ends AS (
    SELECT as_of::DATE AS as_of
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS as_of FROM purchases)
    WHERE quarter(as_of) <> quarter(as_of + INTERVAL 1 DAY)
)
SELECT as_of, customer_unique_id, (as_of - max(day))::INT AS recency, count(*) AS frequency,
       {sum_money_sql("amount")} AS monetary
FROM quarter_ends JOIN purchases ON day <= as_of
GROUP BY as_of, customer_unique_id
"""

REPEAT_PURCHASE_COHORTS = f"""{WITH_ORDERS}, cohorts AS (
    SELECT customer_unique_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_customers
    FROM purchases
    GROUP BY customer_unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_customers,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS orders, {sum_money_sql("amount")} AS revenue
FROM purchases JOIN cohorts USING (customer_unique_id)
GROUP BY 1, 2, 3
"""
