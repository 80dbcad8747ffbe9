"""DuckDB reference queries for the order checks and delivery reports."""

from tillworks.plans.shared_sql import WITH_ORDERS, days, sum_money_sql
from tillworks.schema import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASED_AT,
)

_RANGES = "\n".join(
    f"UNION ALL SELECT 'range', '{column}', count(*) - count({column}), min({column}), max({column}), NULL"
    " FROM shop_orders"
    for column in ORDER_TIMESTAMP_COLUMNS
)

_COUNTS = "\n".join(
    f"UNION ALL SELECT '{section}', '{name}', count(*), NULL, NULL, NULL FROM shop_orders WHERE {condition}"
    for section, name, condition in (
        ("chronology", "approved_before_purchase", f"{APPROVED_AT} < {PURCHASED_AT}"),
        ("chronology", "carrier_before_purchase", f"{SHIPPED_AT} < {PURCHASED_AT}"),
        ("chronology", "delivered_before_purchase", f"{DELIVERED_AT} < {PURCHASED_AT}"),
        (
            "chronology",
            "estimated_before_purchase",
            f"{ESTIMATED_DELIVERY_AT} < {PURCHASED_AT}",
        ),
        ("delivery", "delivered", f"{DELIVERED_AT} IS NOT NULL"),
        ("delivery", "late", f"{DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}"),
        ("delivery", "on_time", f"{DELIVERED_AT} <= {ESTIMATED_DELIVERY_AT}"),
    )
)

ORDER_REPORT = f"""
SELECT 'status' AS section, order_status AS name, count(*) AS row_count,
       NULL::TIMESTAMP AS earliest, NULL::TIMESTAMP AS latest, NULL::DOUBLE AS days
FROM shop_orders
GROUP BY order_status
{_RANGES}
{_COUNTS}
UNION ALL SELECT 'delivery', 'mean_days', NULL, NULL, NULL, avg({days(PURCHASED_AT, DELIVERED_AT)})
FROM shop_orders
UNION ALL SELECT 'delivery', 'median_days', NULL, NULL, NULL, median({days(PURCHASED_AT, DELIVERED_AT)})
FROM shop_orders
"""

CARRIER_ANOMALIES = f"""
SELECT *, (epoch_us({PURCHASED_AT}) - epoch_us({SHIPPED_AT})) / 3600e6 AS carrier_lead_hours
FROM shop_orders
WHERE {SHIPPED_AT} < {PURCHASED_AT}
"""

ANOMALY_SUMMARY = f"""
WITH anomalies AS (SELECT *, carrier_lead_hours AS lead FROM ({CARRIER_ANOMALIES}))
SELECT 'status' AS section, order_status AS name, count(*)::DOUBLE AS value
FROM anomalies WHERE order_status IS NOT NULL GROUP BY order_status
UNION ALL
SELECT 'delivery', if({DELIVERED_AT} IS NULL, 'Missing', 'Has') || ' customer delivery date', count(*)
FROM anomalies GROUP BY 2
UNION ALL
SELECT 'magnitude', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([count(*), avg(lead), stddev_samp(lead), min(lead), quantile_cont(lead, 0.25), median(lead),
               quantile_cont(lead, 0.75), max(lead)])
FROM anomalies
"""

EARLIEST_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY {PURCHASED_AT}, order_id)::INT AS anomaly_rank, * EXCLUDE (carrier_lead_hours)
FROM ({CARRIER_ANOMALIES})
QUALIFY anomaly_rank <= 20
"""

DELIVERY_DURATIONS = f"""{WITH_ORDERS}
SELECT order_id, delivery_days, {days(ESTIMATED_DELIVERY_AT, DELIVERED_AT)} AS estimated_delay_days, is_late
FROM each_order
WHERE {DELIVERED_AT} IS NOT NULL
"""

DELIVERY_PERFORMANCE_BY_STATE = f"""{WITH_ORDERS}
SELECT coalesce(customer_state, 'Unknown') AS customer_state, month, count(*) AS delivered_orders,
       count(*) FILTER (is_late) AS late_orders, count(*) FILTER (NOT is_late) AS on_time_orders,
       avg(delivery_days) AS mean_days, median(delivery_days) AS median_days
FROM each_order JOIN customers USING (customer_id)
WHERE delivery_days IS NOT NULL
GROUP BY 1, 2
"""

SELLER_SCORECARD = f"""{WITH_ORDERS}, shipments AS (
    SELECT seller_id, order_id, is_late, delivery_days, count(*) AS items, sum(amount) AS amount
    FROM each_item JOIN each_order USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT seller_id, count(order_id) AS orders, coalesce(sum(items), 0)::BIGINT AS items_sold,
       {sum_money_sql("amount")} AS revenue, count(*) FILTER (is_late) AS late_orders,
       median(delivery_days) AS median_delivery_days
FROM sellers LEFT JOIN shipments USING (seller_id)
GROUP BY seller_id
"""

REVIEW_SCORES_BY_LATENESS = f"""{WITH_ORDERS}, judged AS (
    SELECT CASE WHEN {DELIVERED_AT} IS NULL THEN 'undelivered' WHEN {ESTIMATED_DELIVERY_AT} IS NULL THEN 'no_estimate'
                WHEN is_late THEN 'late' ELSE 'on_time' END AS outcome, review_score
    FROM (SELECT DISTINCT * FROM reviews) JOIN each_order USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT outcome, review_score, count(*) AS reviews,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share_pct
FROM judged
GROUP BY outcome, review_score
"""
