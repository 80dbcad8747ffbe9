"""DuckDB SQL for the expected contents of the streaming tables once all input has been processed."""

from tillworks.plans.customers_sql import CUSTOMER_RFM, PURCHASE_HISTORIES
from tillworks.plans.sales_sql import MONTHLY_REVENUE
from tillworks.plans.shared_sql import WITH_ORDERS, parse_timestamp

CURRENT_ORDER_STATUS = f"""
SELECT order_id, update_id, changed_at, order_status,
       {parse_timestamp("order_delivered_customer_date")} AS order_delivered_customer_date,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS versions
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

DAILY_ORDER_QUALITY = f"""{WITH_ORDERS}
SELECT purchased::DATE AS purchase_date, count(*) AS orders,
       count(*) FILTER (order_approved_at < purchased) AS approved_before_purchase,
       count(*) FILTER (order_delivered_carrier_date < purchased) AS carrier_before_purchase,
       count(*) FILTER (order_delivered_customer_date < purchased) AS delivered_before_purchase,
       count(*) FILTER (order_estimated_delivery_date < purchased) AS estimated_before_purchase,
       count(order_delivered_customer_date) AS delivered_orders, count(*) FILTER (is_late) AS late_orders
FROM each_order
WHERE purchased IS NOT NULL
GROUP BY 1
"""

MONTHLY_TOTALS = f"SELECT * EXCLUDE (revenue_orders) FROM ({MONTHLY_REVENUE})"

RFM_WITH_LAST_PURCHASE = f"""
SELECT rfm.*, last_purchase_date
FROM ({CUSTOMER_RFM}) rfm JOIN ({PURCHASE_HISTORIES}) USING (customer_unique_id)
"""

DUPLICATE_REVIEW_IDS = """
SELECT review_id, count(*) AS row_count, count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT review_score) AS unique_scores, min(review_answer_timestamp) AS first_answer,
       max(review_answer_timestamp) AS last_answer
FROM reviews
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1
"""
