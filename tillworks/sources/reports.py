"""Write a job's CSV reports to its output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources import files
from tillworks.sources.csv_files import write_csv
from tillworks.sources.local import materialize_small_table
from tillworks.sources.scratch import new_scratch_path


class Reports:
    """Writes ``<name>.csv`` into ``folder``, or into a scratch folder if none is given.

    Reports are never overwritten. Use a separate folder for each run, such as one named after the run date.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "reports")

    def path(self, name: str) -> str:
        """Return the path of the named report."""
        return f"{self.folder}/{name}.csv"

    def has(self, name: str) -> bool:
        """Return whether the report exists."""
        return files.exists(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a report of any size as part files and return ``df``."""
        write_csv(df, self.path(name), partition_by)
        return df

    def write_summary(
        self, name: str, df: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Write ``columns`` of a small DataFrame to a single file, preserving row order.

        Returns the materialized DataFrame with all its columns, so it can be reused without recomputation.
        """
        summary_df = materialize_small_table(df, f"rows in {name}")
        write_csv(summary_df.select(*columns).coalesce(1), self.path(name))
        return summary_df
