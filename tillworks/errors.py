"""Errors caused by invalid data rather than by the code or the cluster."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when the input data is invalid."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``DataError`` naming the dataset and all missing columns if ``df`` lacks any of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise DataError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )
