"""The load logic for the raw tables, in DuckDB SQL. The constraint definitions are intentionally duplicated."""

from tillworks.plans.shared_sql import null_if_missing

REQUIRED_COLUMNS = {
    "customers": "customer_id customer_unique_id",
    "products": "product_id",
    "sellers": "seller_id",
    "categories": "product_category_name",
    "shop_orders": "order_id customer_id order_status order_purchase_timestamp order_estimated_delivery_date",
    "order_items": "order_id order_item_id product_id seller_id price freight_value",
    "payments": "order_id payment_sequential payment_type payment_installments payment_value",
    "reviews": "review_id order_id",
    "geolocation": "geolocation_zip_code_prefix",
}
LENGTHS = {
    "customers": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_zip_code_prefix": 5,
        "customer_state": 2,
    },
    "products": {"product_id": 32},
    "sellers": {"seller_id": 32, "seller_zip_code_prefix": 5, "seller_state": 2},
    "shop_orders": {"order_id": 32, "customer_id": 32},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32},
    "payments": {"order_id": 32},
    "reviews": {"review_id": 32, "order_id": 32},
    "geolocation": {"geolocation_zip_code_prefix": 5, "geolocation_state": 2},
}
CHECKS = {
    "order_items": {"price": ">= 0", "freight_value": ">= 0"},
    "payments": {"payment_installments": ">= 0", "payment_value": ">= 0"},
    "reviews": {"review_score": "BETWEEN 1 AND 5"},
}
FOREIGN_KEYS = {
    "shop_orders": {"customer_id": "customers"},
    "order_items": {
        "order_id": "shop_orders",
        "product_id": "products",
        "seller_id": "sellers",
    },
    "payments": {"order_id": "shop_orders"},
    "reviews": {"order_id": "shop_orders"},
}
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "categories": "product_category_name",
    "shop_orders": "order_id",
    "order_items": "order_id,order_item_id",
    "payments": "order_id,payment_sequential",
}


def violation_conditions(
    table: str, parent_prefix: str = ""
) -> dict[str, dict[str, str]]:
    """Return SQL predicates for constraint violations in ``table``, by kind and column, excluding key uniqueness."""
    return {
        "required": {
            column: f"{null_if_missing(column + '::VARCHAR')} IS NULL"
            for column in REQUIRED_COLUMNS[table].split()
        },
        "length": {
            column: f"length({null_if_missing(column)}) > {max_length}"
            for column, max_length in LENGTHS.get(table, {}).items()
        },
        "check": {
            column: f"NOT {column} {condition}"
            for column, condition in CHECKS.get(table, {}).items()
        },
        "reference": {
            column: f"{null_if_missing(column)} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_prefix}{parent})"
            for column, parent in FOREIGN_KEYS.get(table, {}).items()
        },
    }


def _validation_ctes(table: str) -> str:
    conditions = violation_conditions(table, parent_prefix="sound_")
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{kind}'"
        for kind in conditions
        for condition in conditions[kind].values()
    )
    return f"""judged_{table} AS (SELECT *, CASE {when_clauses} ELSE 'sound' END AS verdict FROM {table}),
sound_{table} AS (SELECT {"DISTINCT " + PRIMARY_KEYS[table] if table in PRIMARY_KEYS else "*"}
                  FROM judged_{table} WHERE verdict = 'sound')"""


def _rejection_counts_query(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM sound_{table}) AS rows_loaded,
       count(*) FILTER (verdict = 'required') AS missing_required,
       count(*) FILTER (verdict = 'length') AS too_long,
       count(*) FILTER (verdict = 'check') AS failed_check,
       count(*) FILTER (verdict = 'reference') AS orphaned,
       count(*) FILTER (verdict = 'sound') - (SELECT count(*) FROM sound_{table}) AS duplicate_key
FROM judged_{table}
"""


ROWS_BY_REJECTION_REASON = f"WITH {', '.join(map(_validation_ctes, REQUIRED_COLUMNS))} {'UNION ALL'.join(map(_rejection_counts_query, REQUIRED_COLUMNS))}"

STRICT_LOAD_STATUS = f"""
WITH tables AS (
    SELECT *, list_position({list(REQUIRED_COLUMNS)}, table_name)::INT AS load_order FROM ({ROWS_BY_REJECTION_REASON})
), first_bad AS (
    SELECT min(load_order) AS place FROM tables WHERE rows_loaded < rows_read
)
SELECT table_name, load_order,
       CASE WHEN load_order = place THEN 'failed' WHEN load_order > place THEN 'skipped' ELSE 'loaded' END
           AS status,
       if(status = 'loaded', rows_read, 0) AS rows_loaded
FROM (SELECT *, (SELECT place FROM first_bad) AS place FROM tables)
"""


def _parse_count(column: str) -> str:
    number_expr = rf"regexp_extract({column}, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)"
    return f"try_cast(round_even(try_cast({number_expr} AS DOUBLE), 0) AS INT)"


CONFORMED_PRODUCTS = f"""
SELECT product_id, product_category_name,
       {_parse_count("product_name_lenght")} AS product_name_length,
       {_parse_count("product_description_lenght")} AS product_description_length,
       {_parse_count("product_photos_qty")} AS product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
"""
