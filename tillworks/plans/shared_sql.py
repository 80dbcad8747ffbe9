"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL is a simple reference implementation of each job, run over views named after the raw tables. It shares
no logic with the Spark code, so it serves as an independent check of the results.
"""

from tillworks.functions.text import NULL_MARKERS

_NULL_MARKERS = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value markers in ``expr`` with null."""
    return f"CASE WHEN {expr} NOT IN ({_NULL_MARKERS}) THEN {expr} END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that casts ``expr`` to a timestamp if it exactly matches a date or datetime format, else null."""
    pattern = r"(?:[1-9]\d{3}|0\d\d[1-9]|0\d[1-9]0|0[1-9]00)-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def days(start: str, end: str) -> str:
    """Return SQL for the fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def sum_money_sql(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over the rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(20, 2)"


def rounded_ratio_sql(numerator: str, denominator: str, half_even: bool = True) -> str:
    """Return SQL for a ratio of counts or amounts, rounded to two decimals using integer arithmetic.

    Ties round to even if ``half_even`` is true, and away from zero otherwise.
    """
    dividend = f"abs(({numerator}) * 10000)::HUGEINT"
    divisor = f"nullif(abs(({denominator}) * 100)::HUGEINT, 0)"
    round_up_on_tie = f"({dividend} // {divisor}) % 2" if half_even else "1"
    hundredths = f"{dividend} // {divisor} + (2 * ({dividend} % {divisor}) + {round_up_on_tie} > {divisor})::INT"
    return f"(sign({numerator}) * sign({denominator}) * ({hundredths}) / 100)"


# Shared CTEs: deduplicated orders and items with derived columns, product categories and qualifying purchases.
WITH_ORDERS = f"""
WITH each_order AS (
    SELECT *, order_purchase_timestamp AS purchased,
           date_trunc('month', order_purchase_timestamp)::DATE AS month,
           order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AS is_sale,
           {days("order_purchase_timestamp", "order_delivered_customer_date")} AS delivery_days,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM (SELECT DISTINCT * FROM shop_orders)
), each_item AS (
    SELECT DISTINCT *, coalesce(price + freight_value, 0) AS amount FROM order_items
), each_product AS (
    SELECT product_id, coalesce(product_category_name_english, product_category_name, 'Unknown') AS category
    FROM products LEFT JOIN categories USING (product_category_name)
), purchases AS (
    SELECT order_id, customer_unique_id, purchased::DATE AS day, month, sum(amount) AS amount
    FROM each_order JOIN customers USING (customer_id) JOIN each_item USING (order_id)
    WHERE is_sale
    GROUP BY ALL
)"""
