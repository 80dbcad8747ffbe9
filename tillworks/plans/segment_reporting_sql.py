"""DuckDB SQL for the default model's segment reports."""

from tillworks.operators.strategy import PLAYBOOK, Recommendation
from tillworks.plans.scoring_sql import SCORED_CUSTOMERS, WITH_SCORED
from tillworks.plans.shared_sql import WITH_ORDERS, sum_money_sql, rounded_ratio_sql
from tillworks.plans.upkeep_sql import with_updated_orders

_DISPLAY_RANK = "list_position(['Loyal High Value', 'High Value', 'Recent Low Value', 'At Risk'], segment)::INT"

_MEANS_AND_MEDIANS = ", ".join(
    f"{rounded_ratio_sql(f'sum({metric})', 'count(*)')} AS avg_{metric}, "
    f"{rounded_ratio_sql(f'median({metric}::DECIMAL(20, 3))', '1')} AS median_{metric}"
    for metric in ("recency", "frequency", "monetary")
)

_MEASURES = f"""count(*) AS customers,
    {rounded_ratio_sql("100 * count(*)", "(SELECT count(*) FROM scored)")} AS customer_percentage,
    {_MEANS_AND_MEDIANS}, {sum_money_sql("monetary")} AS total_revenue,
    {rounded_ratio_sql("100 * sum(monetary)", "(SELECT sum(monetary) FROM scored)")} AS revenue_percentage"""

_RECOMMENDATION_VALUES = ", ".join(
    "($$" + "$$, $$".join((segment, *recommendation)) + "$$)"
    for segment, recommendation in PLAYBOOK.items()
)

_WITH_MEASURES = f"""{WITH_SCORED},
measures AS (SELECT cluster, {_MEASURES}, segment FROM scored GROUP BY cluster, segment),
playbook (segment, {", ".join(Recommendation._fields)}) AS (VALUES {_RECOMMENDATION_VALUES})"""

CLUSTER_PROFILE = f"{_WITH_MEASURES} SELECT * EXCLUDE (total_revenue, revenue_percentage) FROM measures"

SEGMENT_PROFILE = (
    f"SELECT segment, * EXCLUDE (cluster, segment) FROM ({CLUSTER_PROFILE})"
)

SEGMENT_REVENUE = f"""{_WITH_MEASURES}
SELECT segment, customers, total_revenue, avg_monetary AS average_customer_value, revenue_percentage
FROM measures
"""

BUSINESS_SUMMARY = f"""{_WITH_MEASURES}
SELECT * EXCLUDE (total_revenue, revenue_percentage), total_revenue, revenue_percentage,
       avg_monetary AS average_customer_value, {_DISPLAY_RANK} AS display_rank
FROM measures
"""

SEGMENT_STRATEGY = f"""{_WITH_MEASURES}
SELECT segment, customers, customer_percentage, avg_recency, avg_frequency, avg_monetary, total_revenue,
       revenue_percentage, playbook.* EXCLUDE (segment),
       row_number() OVER (ORDER BY list_position(['Very High', 'High', 'Medium', 'Low'], priority), segment)
           ::INT AS priority_rank
FROM measures JOIN playbook USING (segment)
"""

SEGMENT_SCORECARD = f"""{WITH_SCORED}, scorecard AS (
    SELECT label, count(*) FILTER (segment = 'At Risk') AS at_risk_customers, {_MEASURES}
    FROM (SELECT *, unnest([segment, 'All']) AS label FROM scored)
    GROUP BY label
)
SELECT label AS segment, customers, at_risk_customers, customer_percentage, total_revenue,
       avg_monetary AS revenue_per_customer, avg_recency, avg_frequency
FROM scorecard
"""

EXECUTIVE_SUMMARY = f"""{_WITH_MEASURES}
(SELECT 'largest_segment' AS measure, segment, customer_percentage AS value
 FROM measures ORDER BY customers DESC, segment LIMIT 1)
UNION ALL
(SELECT 'largest_revenue', segment, revenue_percentage
 FROM measures ORDER BY total_revenue DESC, segment LIMIT 1)
UNION ALL
(SELECT 'highest_value', segment, avg_monetary FROM measures ORDER BY avg_monetary DESC, segment LIMIT 1)
UNION ALL
(SELECT 'highest_recency', segment, avg_recency FROM measures ORDER BY avg_recency DESC, segment LIMIT 1)
"""

_CHART_METRICS = [
    "customers",
    "customer_percentage",
    "avg_recency",
    "avg_frequency",
    "avg_monetary",
    "total_revenue",
]

CHART_SERIES = f"""{_WITH_MEASURES}
SELECT unnest({_CHART_METRICS}) AS metric, segment, {_DISPLAY_RANK} AS display_rank,
       unnest([{", ".join(_CHART_METRICS)}]::DOUBLE[]) AS value
FROM measures
"""

SCATTER_SAMPLE = f"""{WITH_SCORED}
SELECT customer_unique_id, segment, recency, frequency, ln(1 + monetary) AS monetary_log
FROM scored
ORDER BY md5('42:' || customer_unique_id), customer_unique_id
LIMIT 15000
"""

CAMPAIGN_TARGETS = f"""{_WITH_MEASURES}
SELECT customer_unique_id, segment, business_objective, recency, monetary,
       row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_unique_id) AS target_rank
FROM scored JOIN playbook USING (segment)
"""

SEGMENT_CATEGORY_REVENUE = f"""{WITH_ORDERS}, spending AS (
    SELECT segment, coalesce(category, 'Unknown') AS category, count(DISTINCT customer_unique_id) AS customers,
           count(*) AS items_sold, {sum_money_sql("each_item.amount")} AS revenue
    FROM ({SCORED_CUSTOMERS}) JOIN purchases USING (customer_unique_id) JOIN each_item USING (order_id)
    LEFT JOIN each_product USING (product_id)
    GROUP BY 1, 2
)
SELECT *, 100 * revenue::DOUBLE / sum(revenue) OVER (PARTITION BY segment) AS segment_share_pct FROM spending
"""

_COMPARED_COLUMNS = ("customers", "avg_recency", "avg_frequency", "avg_monetary")

RECONCILED_PROFILES = f"""
SELECT segment, {", ".join(f"stale.{name} AS stored_{name}, fresh.{name}" for name in _COMPARED_COLUMNS)},
       coalesce({" AND ".join(f"stale.{name} = fresh.{name}" for name in _COMPARED_COLUMNS)}, false) AS agrees
FROM ({CLUSTER_PROFILE}) stale FULL JOIN ({with_updated_orders(CLUSTER_PROFILE)}) fresh USING (segment)
"""
