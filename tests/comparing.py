"""Table comparison helpers that ignore row order and apply a tolerance to floating-point values only."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a report's CSV files in filename order, as a consumer without Spark would."""
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_floats,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, including duplicate counts and Python value types."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """``actual`` has the columns and rows of ``query`` over the tables in ``folder``."""
    columns, rows = run_sql(data_dir, query)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)
