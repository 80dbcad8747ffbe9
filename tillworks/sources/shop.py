"""Read the marketplace tables from a single location in any supported storage format."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.functions.text import parse_as
from tillworks.schema import ORDERS, SOURCE_TABLES, SPECS
from tillworks.session import map_concurrently
from tillworks.sources import files
from tillworks.sources.csv_files import (
    is_single_line,
    list_datasets,
    read_csv,
    read_export,
    write_csv,
)
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.store import Store

_CATALOG_PREFIX = "catalog:"

# Store tables that order updates are merged into.
CURRENT_ORDERS = "current_orders"
PURCHASE_HISTORIES = "purchase_histories"


def find_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table to its CSV export path, matching on ``<table>.csv`` first and then on header columns."""
    datasets = list_datasets(spark, folder)
    exports = {name: path for name, path in datasets.items() if name in SPECS}
    unmatched_paths = [path for name, path in datasets.items() if name not in SPECS]
    headers = map_concurrently(
        spark, lambda path: set(read_csv(spark, path).columns), unmatched_paths
    )
    for spec in (spec for spec in SOURCE_TABLES if spec.name not in exports):
        matching_paths = [
            path
            for path, header in zip(unmatched_paths, headers)
            if header.issuperset(spec.columns)
        ]
        if len(matching_paths) > 1:
            raise DataError(
                f"several exports could be {spec.name}: {', '.join(matching_paths)}"
            )
        if matching_paths:
            exports[spec.name] = matching_paths[0]
    return exports


class ShopTables:
    """Lazily reads each table from ``<name>.parquet``, a CSV export, a store or ``catalog:<database>``.

    This lets the same job inspect raw exports before a load and report on the loaded tables afterwards.
    Columns always use their raw names. Unparseable values in a CSV export become null here; only
    loading treats them as errors. Orders read from a store include any merged updates.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._database = (
            location.removeprefix(_CATALOG_PREFIX)
            if location.startswith(_CATALOG_PREFIX)
            else None
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_names = {loaded: raw for raw, loaded in SPECS[name].renames.items()}
            self._opened[name] = self._open(name).withColumnsRenamed(raw_names)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        if self._database:
            return self.spark.catalog.tableExists(f"{self._database}.{name}")
        has_files = (
            files.exists(self.spark, f"{self.location}/{name}.parquet")
            or name in self._exports
        )
        return has_files or name in Store(self.spark, self.location).tables()

    def last_change(self, name: str) -> int:
        """Return the store version that last wrote the table, or 0 if this location is not a store containing it."""
        return (
            0 if self._database else Store(self.spark, self.location).last_change(name)
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, listing their files and reading their schemas concurrently."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def by_name(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the same DataFrames as ``tables``, keyed by table name."""
        names = list(dict.fromkeys(names))
        return dict(zip(names, self.tables(*names)))

    def export_csv(self, folder: str, compressed: bool = False) -> str:
        """Write the nine source tables to ``folder`` as ``<name>.csv``, and return the folder.

        ``compressed`` gzips the part files, except for single-line tables, which would no longer be splittable.
        """

        def export_table(name: str) -> None:
            codec = (
                "gzip" if compressed and not is_single_line(self.spark, name) else None
            )
            write_csv(self[name], f"{folder}/{name}.csv", compression=codec)

        map_concurrently(
            self.spark, export_table, [spec.name for spec in SOURCE_TABLES]
        )
        return folder

    def csv_folder(self) -> str:
        """Return this location if it contains CSV files; otherwise export to a new scratch folder and return that."""
        if not self._database and list_datasets(self.spark, self.location):
            return self.location
        return self.export_csv(new_scratch_path(self.spark, "exports"), compressed=True)

    @cached_property
    def _exports(self) -> dict[str, str]:
        return find_exports(self.spark, self.location)

    def _open(self, name: str) -> DataFrame:
        if self._database:
            return self.spark.table(f"{self._database}.{name}")
        if files.exists(self.spark, f"{self.location}/{name}.parquet"):
            return self.spark.read.parquet(f"{self.location}/{name}.parquet")
        if name not in self._exports:
            store = Store(self.spark, self.location)
            if name == ORDERS.name and store.last_change(CURRENT_ORDERS):
                return store.read(CURRENT_ORDERS).select(*ORDERS.columns)
            return store.read(name)
        raw_df = read_export(self.spark, name, self._exports[name])
        typed_fields = (
            field
            for field in SPECS[name].strictly_typed
            if field.name in raw_df.columns
        )
        return raw_df.withColumns(
            {
                f.name: parse_as(F.col(f.name), f.type, fractions=True)
                for f in typed_fields
            }
        )
