"""Data quality checks on the raw tables, in DuckDB SQL."""

from tillworks.plans.loading_sql import (
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    violation_conditions,
)
from tillworks.plans.shared_sql import null_if_missing
from tillworks.schema import SOURCE_TABLES

_UNION = "\nUNION ALL\n"
_FOREIGN_KEYS = [
    (child, column, parent)
    for child, parents in FOREIGN_KEYS.items()
    for column, parent in parents.items()
]

MISSING_VALUES = _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, {position} AS column_position,
       count(*) AS row_count, {len(spec.columns)} AS column_count,
       count(*) - count({null_if_missing(column + "::VARCHAR")}) AS missing_count,
       100 * missing_count / nullif(count(*), 0) AS missing_pct
FROM {spec.name}"""
    for spec in SOURCE_TABLES
    for position, column in enumerate(spec.columns, start=1)
)

KEY_FINDINGS = """
WITH buyers AS (
    SELECT count(*) AS orders FROM shop_orders JOIN customers USING (customer_id) GROUP BY customer_unique_id
)
SELECT (SELECT count(*) - count(DISTINCT (order_id, order_item_id)) FROM order_items) AS item_duplicate_keys,
       (SELECT count(*) - count(DISTINCT (order_id, payment_sequential)) FROM payments)
           AS payment_duplicate_keys,
       count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT customer_unique_id) AS unique_customers,
       count(*) / nullif(count(DISTINCT customer_unique_id), 0) AS records_per_customer,
       (SELECT count(*) FROM buyers) AS customers_with_orders,
       (SELECT count(*) FROM buyers WHERE orders > 1) AS repeat_customers,
       (SELECT max(orders) FROM buyers) AS max_orders_per_customer,
       (SELECT count(DISTINCT review_id) FROM reviews) AS review_ids,
       (SELECT count(*) - count(DISTINCT [review_id]) FROM reviews) AS review_duplicate_rows
FROM customers
"""

RELATIONSHIP_FINDINGS = _UNION.join(
    [
        *(
            f"""SELECT 'unique' AS check_kind, '{table}' AS table_name, '{PRIMARY_KEYS[table]}' AS column_name,
       count(DISTINCT {PRIMARY_KEYS[table]}) AS distinct_values, NULL::BIGINT AS parent_values,
       count(*) - distinct_values AS violations, NULL::BIGINT AS largest_group, violations = 0 AS passed
FROM {table}"""
            for table in ("customers", "shop_orders", "products", "sellers")
        ),
        *(
            f"""SELECT 'reference', '{child}', '{column}', count(DISTINCT {column}),
       (SELECT count(DISTINCT {column}) FROM {parent}), count(DISTINCT orphan), NULL, count(orphan) = 0
FROM (SELECT *, if({column} IN (SELECT {column} FROM {parent}), NULL, {column}) AS orphan FROM {child})"""
            for child, column, parent in _FOREIGN_KEYS
        ),
        *(
            f"""SELECT 'cardinality', '{child}', '{column}', count(*), NULL, NULL, max(n), NULL
FROM (SELECT count(*) AS n FROM {child} WHERE {column} IS NOT NULL GROUP BY {column})"""
            for child, column, _ in _FOREIGN_KEYS
            if column in ("customer_id", "order_id")
        ),
    ]
)

ORPHAN_KEYS = _UNION.join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS orphan_value,
       count(*) AS row_count
FROM {child} ANTI JOIN {parent} USING ({column})
WHERE {column} IS NOT NULL
GROUP BY {column}"""
    for child, column, parent in _FOREIGN_KEYS
)

CONSTRAINT_VIOLATIONS = _UNION.join(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{kind}' AS kind, '{column}' AS column_name,
       count(*) AS violations
FROM {table} WHERE {condition}"""
            for table in REQUIRED_COLUMNS
            for kind, conditions in violation_conditions(table).items()
            for column, condition in conditions.items()
        ),
        *(
            f"""SELECT '{table}', 'key', '{key}', count(*) - count(DISTINCT ({key}))
FROM {table} WHERE NOT ({" OR ".join(map(violation_conditions(table)["required"].get, key.split(",")))})"""
            for table, key in PRIMARY_KEYS.items()
        ),
    ]
)

_REVIEW_TEXT_COLUMNS = (
    "review_id",
    "order_id",
    "review_comment_title",
    "review_comment_message",
)

_WITH_ID_ROWS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY review_id) AS id_rows
    FROM (SELECT * REPLACE ({", ".join(f"{null_if_missing(column)} AS {column}" for column in _REVIEW_TEXT_COLUMNS)}) FROM reviews)
)"""

DUPLICATE_REVIEW_ROWS = f"{_WITH_ID_ROWS} SELECT * FROM counted WHERE id_rows > 1"

REPEATED_REVIEW_IDS = f"""{_WITH_ID_ROWS}
SELECT review_id, count(*) AS row_count, count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT review_score) AS unique_scores, count(DISTINCT review_comment_title) AS unique_titles,
       count(DISTINCT review_comment_message) AS unique_messages,
       (SELECT count(*) FROM counted) AS total_rows,
       (SELECT count(DISTINCT review_id) FROM counted) AS unique_review_ids,
       (SELECT count(*) FROM counted WHERE id_rows > 1) AS duplicate_rows
FROM counted
WHERE id_rows > 1 AND review_id IS NOT NULL
GROUP BY review_id
"""

ZIP_PREFIX_COVERAGE = """
WITH mentions AS (
    SELECT customer_zip_code_prefix AS zip_code_prefix, 'customer' AS kind FROM customers
    UNION ALL SELECT seller_zip_code_prefix, 'seller' FROM sellers
    UNION ALL SELECT geolocation_zip_code_prefix, 'point' FROM geolocation
), places AS (
    SELECT zip_code_prefix, count(*) AS points, median(lat) AS median_lat, median(lng) AS median_lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix,
                 geolocation_lat::DOUBLE AS lat, geolocation_lng::DOUBLE AS lng
          FROM geolocation)
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY zip_code_prefix
)
SELECT zip_code_prefix, count(*) FILTER (kind = 'customer') AS customer_records,
       count(*) FILTER (kind = 'seller') AS sellers, count(*) FILTER (kind = 'point') AS geolocation_rows,
       coalesce(points, 0) AS points, median_lat, median_lng
FROM mentions LEFT JOIN places USING (zip_code_prefix)
WHERE zip_code_prefix IS NOT NULL
GROUP BY ALL
"""
