"""DuckDB reference queries for product pairs and recommendations, enumerating every pair in every basket."""

from tillworks.plans.shared_sql import WITH_ORDERS

_WITH_PAIRS = f"""{WITH_ORDERS}, lines AS (
    SELECT DISTINCT order_id, customer_unique_id, product_id
    FROM purchases JOIN each_item USING (order_id) JOIN products USING (product_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM lines
), shared AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS pair_orders,
           a.orders AS product_orders, b.orders AS companion_orders
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), pairs AS (
    SELECT *, pair_orders / product_orders AS confidence,
           confidence * (SELECT count(DISTINCT order_id) FROM lines) / companion_orders AS lift
    FROM shared
    WHERE pair_orders >= 2
)"""

PRODUCT_PAIRS = f"{_WITH_PAIRS} SELECT * FROM pairs"

RECOMMENDED_PRODUCTS = f"""{_WITH_PAIRS}, owned AS (
    SELECT DISTINCT customer_unique_id, product_id FROM lines
), candidates AS (
    SELECT customer_unique_id, companion_id AS product_id, max(confidence) AS score,
           first(owned.product_id ORDER BY confidence DESC, owned.product_id) AS because_of
    FROM owned JOIN pairs USING (product_id)
    GROUP BY customer_unique_id, companion_id
)
SELECT customer_unique_id,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id)::INT
           AS recommendation_rank,
       product_id, score, because_of
FROM candidates ANTI JOIN owned USING (customer_unique_id, product_id)
QUALIFY recommendation_rank <= 5
"""
