"""The sales reports in DuckDB SQL."""

from tillworks.plans.shared_sql import WITH_ORDERS, sum_money_sql, rounded_ratio_sql

_AVERAGE_ORDER_VALUE = rounded_ratio_sql(
    "sum(amount)", "count(DISTINCT each_item.order_id)", half_even=False
)

SALES_KPIS = f"""{WITH_ORDERS}
SELECT count(DISTINCT each_order.order_id) AS total_orders,
       count(DISTINCT each_item.order_id) AS revenue_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       {sum_money_sql("amount")} AS total_revenue,
       {_AVERAGE_ORDER_VALUE}::DECIMAL(20, 2) AS average_order_value,
       count(amount) AS total_items_sold
FROM each_order JOIN customers USING (customer_id) LEFT JOIN each_item USING (order_id)
"""

MONTHLY_REVENUE = f"""{WITH_ORDERS}
SELECT month, count(DISTINCT order_id) AS total_orders, count(DISTINCT order_id) AS revenue_orders,
       count(*) AS items_sold, {sum_money_sql("amount")} AS revenue
FROM each_order JOIN each_item USING (order_id)
WHERE is_sale
GROUP BY month
"""

CATEGORY_REVENUE = f"""{WITH_ORDERS}, totals AS (
    SELECT category, count(DISTINCT order_id) AS orders, count(*) AS items_sold, {sum_money_sql("amount")} AS revenue
    FROM each_order JOIN each_item USING (order_id) JOIN each_product USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY category
)
SELECT *, {rounded_ratio_sql("100 * revenue", "sum(revenue) OVER ()", half_even=False)} AS revenue_share_pct,
       row_number() OVER (ORDER BY revenue DESC, category)::INT AS revenue_rank
FROM totals
"""

_ITEMS_OF_KNOWN_CUSTOMERS = """
each_order JOIN customers USING (customer_id) JOIN each_item USING (order_id)
JOIN each_product USING (product_id)"""

CATEGORY_SALES = f"""{WITH_ORDERS}
SELECT category, count(*) AS items_sold, {sum_money_sql("price")} AS product_sales, {sum_money_sql("amount")} AS total_sales
FROM {_ITEMS_OF_KNOWN_CUSTOMERS}
GROUP BY category
"""

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC, category)::INT AS sales_rank, category, total_sales
FROM ({CATEGORY_SALES})
QUALIFY sales_rank <= 10
"""

SALES_CUBE = f"""{WITH_ORDERS}, facts AS (
    SELECT year(purchased)::INT AS purchase_year, coalesce(customer_state, 'Unknown') AS customer_state,
           category, order_id, customer_unique_id, amount
    FROM {_ITEMS_OF_KNOWN_CUSTOMERS}
    WHERE purchased IS NOT NULL
)
SELECT purchase_year, customer_state, category, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers, count(*) AS items_sold, {sum_money_sql("amount")} AS revenue
FROM facts
GROUP BY CUBE (purchase_year, customer_state, category)
HAVING count(*) > 0
"""

SALES_DASHBOARD = f"""{WITH_ORDERS}, panels AS (
    SELECT 'total' AS panel, 'All' AS label, * FROM each_order
    UNION ALL SELECT 'year', year(purchased)::VARCHAR, * FROM each_order WHERE purchased IS NOT NULL
    UNION ALL SELECT 'status', order_status, * FROM each_order
), counted AS (
    SELECT panel, label, order_id FROM panels JOIN customers USING (customer_id)
    UNION ALL SELECT 'total', 'All', NULL
)
SELECT panel, label, count(DISTINCT counted.order_id) AS orders, count(amount) AS items_sold,
       {sum_money_sql("amount")} AS total_sales, {_AVERAGE_ORDER_VALUE}::DECIMAL(20, 2) AS average_order_value
FROM counted LEFT JOIN each_item USING (order_id)
GROUP BY panel, label
"""

REVENUE_RECONCILIATION = f"""{WITH_ORDERS}
SELECT month, {sum_money_sql("amount")} AS all_revenue,
       {sum_money_sql("amount", "customer_unique_id IS NOT NULL")} AS kpi_revenue,
       {sum_money_sql("amount", "is_sale")} AS trend_revenue,
       {sum_money_sql("amount", "order_status = 'delivered' AND category IS NOT NULL")} AS delivered_revenue
FROM each_item LEFT JOIN each_order USING (order_id) LEFT JOIN customers USING (customer_id)
LEFT JOIN each_product USING (product_id)
GROUP BY month
"""

_WITH_ORDER_TOTALS = f"""{WITH_ORDERS}, sold AS (
    SELECT order_id, count(amount) AS items_sold, {sum_money_sql("amount")} AS revenue
    FROM each_order LEFT JOIN each_item USING (order_id)
    GROUP BY order_id
), paid AS (
    SELECT order_id, count(payment_sequential) AS payment_count, {sum_money_sql("payment_value")} AS paid_value
    FROM each_order LEFT JOIN (SELECT DISTINCT * FROM payments) USING (order_id)
    GROUP BY order_id
)"""

PAYMENT_RECONCILIATION = f"""{_WITH_ORDER_TOTALS}
SELECT order_id, order_status, revenue AS item_total, paid_value AS paid_total,
       (paid_value - revenue)::DECIMAL(20, 2) AS difference,
       CASE WHEN items_sold > 0 AND payment_count = 0 THEN 'no_payment'
            WHEN items_sold = 0 AND payment_count > 0 THEN 'no_items'
            WHEN paid_value > revenue THEN 'overpaid'
            WHEN paid_value < revenue THEN 'underpaid' END AS finding
FROM each_order JOIN sold USING (order_id) JOIN paid USING (order_id)
WHERE finding IS NOT NULL
"""

ORDER_FACTS = f"""{_WITH_ORDER_TOTALS}, reviewed AS (
    SELECT order_id, count(*) AS review_count,
           avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score
    FROM (SELECT DISTINCT * FROM reviews)
    GROUP BY order_id
)
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state, items_sold,
       revenue, payment_count, paid_value, coalesce(review_count, 0) AS review_count, avg_review_score,
       delivery_days, is_late
FROM each_order JOIN sold USING (order_id) JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id) LEFT JOIN customers USING (customer_id)
"""
