"""Transfer small tables, such as cluster centroids or a load report, between Python and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.errors import DataError


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow launches no tasks and gives Spark the exact size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = 10_000
) -> list[Row]:
    """Collect ``df`` to the driver, raising ``DataError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise DataError(f"expected at most {max_rows} {description}")
    return rows


def materialize_small_table(df: DataFrame, description: str) -> DataFrame:
    """Materialize ``df`` in driver memory. The row count is bounded, so the result is safe to broadcast."""
    return create_local_dataframe(
        df.sparkSession, collect_bounded(df, description), df.schema.toDDL()
    )
