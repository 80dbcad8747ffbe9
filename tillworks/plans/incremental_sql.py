"""DuckDB reference queries that rebuild a store from the raw tables, before and after validated order updates."""

from tillworks.plans.loading_sql import (
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    violation_conditions,
)
from tillworks.plans.shared_sql import null_if_missing, parse_timestamp
from tillworks.schema import ORDER_TIMESTAMP_COLUMNS, SPECS

_ORDER_CHILD_TABLES = ("order_items", "payments", "reviews")


def _is_valid(table: str, state: str) -> str:
    violations = (
        condition
        for conditions in violation_conditions(table, f"{state}_").values()
        for condition in conditions.values()
    )
    return f"CASE WHEN {' OR '.join(f'({condition})' for condition in violations)} THEN false ELSE true END"


def _valid_rows_cte(table: str, state: str) -> str:
    select_exprs = (
        (
            f"{null_if_missing(field.name)} AS {field.name}"
            if field.type == "string"
            else field.name
        )
        for field in SPECS[table].fields
    )
    valid_rows_sql = f"SELECT * FROM {table} WHERE {_is_valid(table, state)}"
    return f"{state}_{table} AS (SELECT {'DISTINCT' if table in PRIMARY_KEYS else ''} {', '.join(select_exprs)} FROM ({valid_rows_sql}))"


_TYPED_COLUMNS = [
    f"{null_if_missing(name)} AS {name}"
    for name in ("order_id", "customer_id", "order_status")
]
_TYPED_COLUMNS += [
    f"{parse_timestamp(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS
]
_UNCHANGED_TABLE_CTES = [
    f"updated_{name} AS (FROM loaded_{name})"
    for name in REQUIRED_COLUMNS
    if name not in ("shop_orders", *_ORDER_CHILD_TABLES)
]

# The start of a WITH clause that defines two CTEs per table: ``loaded_<table>`` and ``updated_<table>``.
_WITH_STATES = f"""
WITH {", ".join(_valid_rows_cte(table, "loaded") for table in REQUIRED_COLUMNS)},
judged_updates AS (
    SELECT *, {_is_valid("shop_orders", "loaded")} AS sound
    FROM (SELECT DISTINCT update_id, changed_at, order_id AS sent_id, {", ".join(_TYPED_COLUMNS)} FROM order_updates)
), winners AS (
    SELECT * FROM judged_updates WHERE sound
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), updated_shop_orders AS (
    SELECT * EXCLUDE (update_id, changed_at, sent_id, sound) FROM winners
    UNION ALL SELECT * FROM loaded_shop_orders ANTI JOIN winners USING (order_id)
), {", ".join(_UNCHANGED_TABLE_CTES)}, {", ".join(_valid_rows_cte(table, "updated") for table in _ORDER_CHILD_TABLES)}"""


def with_store_tables(query: str, updated: bool) -> str:
    """Wrap ``query`` to run on a store's tables after the initial load or, if ``updated``, after the order updates."""
    table_ctes = ", ".join(
        f"{name} AS (FROM {'updated' if updated else 'loaded'}_{name})"
        for name in REQUIRED_COLUMNS
    )
    return f"{_WITH_STATES} SELECT * FROM (WITH {table_ctes} SELECT * FROM ({query}))"


def _released_row_count(table: str) -> str:
    count_subqueries = (
        f"(SELECT count(*) FROM {state}_{table} WHERE order_id = sent_id)"
        for state in ("updated", "loaded")
    )
    return " - ".join(count_subqueries)


UPDATE_OUTCOMES = f"""{_WITH_STATES}
SELECT sent_id AS order_id,
       CASE WHEN update_id IS NULL THEN 'rejected'
            WHEN sent_id IN (SELECT order_id FROM loaded_shop_orders) THEN 'updated' ELSE 'inserted' END AS outcome,
       update_id AS last_update_id, stored.order_status, updates_rejected,
       {_released_row_count("order_items")} AS items_released, {_released_row_count("payments")} AS payments_released,
       {_released_row_count("reviews")} AS reviews_released
FROM (SELECT sent_id, count(*) FILTER (NOT sound) AS updates_rejected FROM judged_updates GROUP BY sent_id)
LEFT JOIN winners USING (sent_id)
LEFT JOIN updated_shop_orders stored ON stored.order_id = sent_id
"""
