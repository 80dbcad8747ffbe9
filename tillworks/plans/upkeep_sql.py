"""DuckDB SQL that fully recomputes the stored tables with the order updates applied."""

from tillworks.plans.customers_sql import PURCHASE_HISTORIES
from tillworks.plans.sales_sql import MONTHLY_REVENUE
from tillworks.plans.shared_sql import null_if_missing, parse_timestamp
from tillworks.schema import ORDER_TIMESTAMP_COLUMNS

_TIMESTAMP_COLUMNS_SQL = ", ".join(
    f"{parse_timestamp('u.' + column)} AS {column}"
    for column in ORDER_TIMESTAMP_COLUMNS
)
_INVALID_TIMESTAMP_COUNT_SQL = " + ".join(
    f"({null_if_missing('u.' + column)} IS NOT NULL AND {parse_timestamp('u.' + column)} IS NULL)::INT"
    for column in ORDER_TIMESTAMP_COLUMNS
)

PARSED_UPDATE_TIMESTAMPS = f"SELECT DISTINCT update_id, order_id, {_TIMESTAMP_COLUMNS_SQL}, {_INVALID_TIMESTAMP_COUNT_SQL} AS junk_values FROM order_updates u"

UPDATED_ORDERS = f"""
SELECT order_id, customer_id, order_status, {_TIMESTAMP_COLUMNS_SQL}, update_id AS last_update_id,
       if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS outcome
FROM order_updates u
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT DISTINCT *, NULL, 'untouched' FROM shop_orders ANTI JOIN order_updates USING (order_id)
"""


def with_updated_orders(query: str) -> str:
    """Wrap ``query`` so it reads the updated orders instead of the exported ones."""
    return f"""
WITH updated AS ({UPDATED_ORDERS})
SELECT * FROM (WITH shop_orders AS (SELECT * FROM updated) SELECT * FROM ({query}))
"""


REFRESHED_MONTHLY_REVENUE = f"""
SELECT month, coalesce(fresh.total_orders, 0) AS total_orders, coalesce(fresh.items_sold, 0) AS items_sold,
       coalesce(fresh.revenue, 0) AS revenue, coalesce(stale.revenue, 0) AS previous_revenue
FROM ({with_updated_orders(MONTHLY_REVENUE)}) fresh FULL JOIN ({MONTHLY_REVENUE}) stale USING (month)
"""

CHANGED_PURCHASE_HISTORIES = f"""
SELECT customer_unique_id,
       CASE WHEN stale.frequency IS NULL THEN 'inserted' WHEN fresh.frequency IS NULL THEN 'deleted'
            ELSE 'updated' END AS outcome,
       fresh.last_purchase_date, fresh.frequency, fresh.monetary
FROM ({with_updated_orders(PURCHASE_HISTORIES)}) fresh
FULL JOIN ({PURCHASE_HISTORIES}) stale USING (customer_unique_id)
WHERE (fresh.last_purchase_date, fresh.frequency, fresh.monetary)
      IS DISTINCT FROM (stale.last_purchase_date, stale.frequency, stale.monetary)
"""
