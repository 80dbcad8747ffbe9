"""Load raw CSV exports into a store of typed tables, enforcing all declared constraints."""

import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.operators import constraints
from tillworks.operators.conform import conform_to_schema
from tillworks.operators.numbering import add_row_numbers
from tillworks.operators.profiling import count_table_rows
from tillworks.schema import PRODUCTS, REVIEWS, SOURCE_TABLES, TableSpec
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import read_export
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.scratch import materialize, releasing_copies
from tillworks.sources.shop import ShopTables, find_exports
from tillworks.sources.store import Draft, Store

log = logging.getLogger(__name__)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows rejected from ``table``."""
    return f"{table}_quarantine"


def get_load_metadata(store: Store) -> dict[str, dict]:
    """Return each committed table's ``run``, ``rows_read`` and ``rejected`` counts by reason, in load order."""
    metadata = store.notes()
    return {
        spec.name: metadata[f"load/{spec.name}"]
        for spec in SOURCE_TABLES
        if f"load/{spec.name}" in metadata
    }


def require_loaded(store: Store) -> Store:
    """Return ``store`` if it is fully loaded; otherwise raise ``DataError`` listing the missing source tables."""
    load_metadata = get_load_metadata(store)
    if missing_tables := [
        spec.name for spec in SOURCE_TABLES if spec.name not in load_metadata
    ]:
        raise DataError(
            f"{store.path} is not a fully loaded store: it lacks {', '.join(missing_tables)}"
        )
    return store


class LoadRun:
    """A single load of the CSV files in ``csv_dir``, skipping tables already loaded into ``store``.

    If ``quarantine`` is set, invalid rows are quarantined with their reason. Otherwise any invalid row fails its table.
    """

    def __init__(self, store: Store, csv_dir: str, quarantine: bool):
        self._store = store
        self._datasets = find_exports(store.spark, csv_dir)
        self._quarantine = quarantine
        self._run = 1 + max(
            (entry["run"] for entry in get_load_metadata(store).values()), default=0
        )

    def run(self, specs: Sequence[TableSpec] = SOURCE_TABLES) -> Store:
        """Commit the tables sequentially, raising ``DataError`` on the first failure.

        Consecutive tables that do not depend on each other are prepared concurrently.
        """
        committed = set(get_load_metadata(self._store))
        while pending := [spec for spec in specs if spec.name not in committed]:
            ready = list(
                takewhile(
                    lambda spec: all(
                        key.parent in committed for key in spec.foreign_keys
                    ),
                    pending,
                )
            )
            if not ready:
                raise ValueError(f"{pending[0].name} must be loaded after its parents")
            for spec, result in zip(
                ready, map_concurrently(self._store.spark, self._try_to_prepare, ready)
            ):
                if isinstance(result, DataError):
                    raise result
                result.commit()
                committed.add(spec.name)
        return self._store

    def prepare(self, spec: TableSpec) -> Draft:
        """Validate and write one table, returning a draft for the caller to commit."""
        validated_df = self._screen(spec)
        validation_counts = (
            validated_df.groupBy("reason", "rejected_column").count().collect()
        )
        violations = sorted((row for row in validation_counts if row.reason), key=str)
        if violations and not self._quarantine:
            messages = (
                f"{count} rows {reason} ({column or 'whole record'})"
                for reason, column, count in violations
            )
            raise DataError(f"{spec.name} has {', '.join(messages)}")

        tables = {
            spec.name: constraints.get_valid_rows(validated_df).withColumnsRenamed(
                spec.renames
            )
        }
        if self._quarantine:
            rejected_df = constraints.get_rejected_rows(validated_df).select(
                *spec.columns, *constraints.REJECTION_COLUMNS
            )
            tables[quarantine_table_name(spec.name)] = rejected_df
        draft = self._store.draft()
        map_concurrently(
            self._store.spark, lambda name: draft.replace(name, tables[name]), tables
        )

        rejection_counts = dict.fromkeys(
            (constraints.UNREADABLE, *constraints.RULE_REASONS), 0
        )
        for reason, _, count in violations:
            rejection_counts[reason] += count
        rows_read = sum(row["count"] for row in validation_counts)
        return draft.note(
            f"load/{spec.name}",
            {"run": self._run, "rows_read": rows_read, "rejected": rejection_counts},
        )

    def _try_to_prepare(self, spec: TableSpec) -> Draft | DataError:
        try:
            with releasing_copies(self._store.spark):
                return self.prepare(spec)
        except DataError as error:
            return error

    def _screen(self, spec: TableSpec) -> DataFrame:
        """Return the table's rows with validation results, using a staged copy to avoid reparsing the CSV."""
        if spec.name not in self._datasets:
            raise DataError(
                f"there is no {spec.name}.csv and no other export with its columns"
            )
        raw_df = read_export(
            self._store.spark, spec.name, self._datasets[spec.name], flag_malformed=True
        )
        parsed_df = constraints.validate_raw_rows(raw_df, spec, fractions=True).select(
            *spec.columns, *constraints.REJECTION_COLUMNS
        )
        parents = {
            key.parent: self._store.read(key.parent) for key in spec.foreign_keys
        }
        validated_df = constraints.validate_foreign_keys(
            constraints.stage_rows(parsed_df, spec.record_id), spec, parents
        )
        return constraints.flag_duplicates(validated_df, spec).select(
            *filter(None, [spec.record_id]), *parsed_df.columns
        )


def load_dataset(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load each table atomically, parents first, stopping at the first table with an invalid row.

    Returns the status of every table. The cause of a failure is logged and saved in the store's metadata; if
    ``strict`` is set, it is also raised.
    """
    store = Store(spark, target)
    error_message = None
    try:
        LoadRun(store, ShopTables(spark, source).csv_folder(), quarantine=False).run()
    except DataError as error:
        error_message = str(error)
        log.error("The load stopped: %s", error_message)
    store.draft().note("load/failure", error_message).commit()
    if error_message and strict:
        raise DataError(error_message)

    load_metadata = get_load_metadata(store)
    statuses = (
        ["loaded"] * len(load_metadata) + ["failed"] + ["skipped"] * len(SOURCE_TABLES)
    )
    rows = (
        (spec.name, index + 1, statuses[index])
        for index, spec in enumerate(SOURCE_TABLES)
    )
    status_df = create_local_dataframe(
        spark, rows, "table_name string, load_order int, status string"
    )
    loaded_counts_df = count_table_rows(
        spark, {name: store.read(name) for name in load_metadata}, "rows_loaded"
    )
    return status_df.join(loaded_counts_df, "table_name", "left").fillna(0)


def summarize_load(store: Store) -> DataFrame:
    """Return each loaded table's run number and counts of rows read, loaded, quarantined and rejected by reason."""
    load_metadata = get_load_metadata(store)
    reasons = (constraints.UNREADABLE, *constraints.RULE_REASONS)
    metadata_df = create_local_dataframe(
        store.spark,
        (
            (
                name,
                entry["run"],
                entry["rows_read"],
                *map(entry["rejected"].get, reasons),
            )
            for name, entry in load_metadata.items()
        ),
        "table_name string, loaded_in_run int, "
        + ", ".join(f"{name} bigint" for name in ("rows_read", *reasons)),
    )
    loaded_counts_df = count_table_rows(
        store.spark, {name: store.read(name) for name in load_metadata}, "rows_loaded"
    )
    quarantine_tables = {
        name: store.read(quarantine_table_name(name))
        for name in load_metadata
        if any(load_metadata[name]["rejected"].values())
    }
    quarantine_counts_df = count_table_rows(
        store.spark, quarantine_tables, "rows_quarantined"
    )
    return (
        metadata_df.join(loaded_counts_df, "table_name")
        .join(quarantine_counts_df, "table_name", "left")
        .fillna(0)
    )


def load_with_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load valid rows and quarantine the rest. Rerunning resumes an interrupted load.

    Returns per-table row counts, where rows read equals rows loaded plus rows rejected by each constraint. A value
    that cannot be parsed counts as a failed check; the quarantine and ``summarize_load`` keep the specific reason.
    """
    store = LoadRun(
        Store(spark, target), ShopTables(spark, source).csv_folder(), quarantine=True
    ).run()
    summary_df = summarize_load(store).withColumn(
        "failed_check", F.col("failed_check") + F.col(constraints.UNREADABLE)
    )
    return summary_df.select(
        "table_name", "rows_read", "rows_loaded", *constraints.RULE_REASONS
    )


def conform_products(spark: SparkSession, source: str) -> DataFrame:
    """Rename raw product columns to the target schema and cast the three manually entered counts to integers."""
    return conform_to_schema(ShopTables(spark, source)["products"], PRODUCTS)


def review_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Add a sequential surrogate key, starting at 1, to every review row because review ids are not unique."""
    return add_row_numbers(
        ShopTables(spark, source)["reviews"].select(*REVIEWS.columns), REVIEWS.record_id
    )


JOBS = (load_dataset, load_with_quarantine, conform_products, review_surrogate_keys)
