"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet exposes partial writes to readers, so every write goes to a new directory and a small versioned
JSON commit file then lists the directories that make up each table::

    <store>/_tables/<table>/write=00000003-<id>/part-*.parquet
    <store>/_commits/00000003.json
    <store>/<table>/part-*.parquet      (a plain copy for other tools, made by ``publish``)

A job that stops before writing its commit file leaves the tables unchanged. A store supports concurrent readers
and a single writer. A long-running job deletes its own files once no retained version references them; files
written by earlier jobs are never deleted.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.session import get_parquet_codec
from tillworks.sources import files
from tillworks.sources.publishing import TablePublisher
from tillworks.sources.scratch import new_scratch_path

_WRITE = "write"
_DELETED_COLUMN = "_deleted"

# Above this many data or change directories, the most recent small ones are compacted.
_MAX_FOLDERS = 12

# Compaction rewrites the whole table instead if the changes reach this fraction of its base size in bytes.
_REWRITE_THRESHOLD = 0.25

RowFilter = Callable[[DataFrame], DataFrame]


def _all_rows(df: DataFrame) -> DataFrame:
    return df


@dataclass
class _TableManifest:
    """A table's file layout: ``folders`` hold the base rows, ``changes`` hold upserts and deletes by ``key``."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    version: int = 0


class Store:
    """A versioned table store at ``path``, or in a scratch directory if no path is given.

    The last ``kept_versions`` versions are retained, along with any pinned versions.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, kept_versions: int = 20
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "store")
        self._kept_versions = max(1, kept_versions)
        self._own = files.ManagedPaths(spark)

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        latest_commit = files.find_last_name(
            self.spark, f"{self.path}/_commits", "[0-9]*.json"
        )
        return int(latest_commit.removesuffix(".json")) if latest_commit else 0

    def last_change(self, name: str) -> int:
        """Return the version that last modified a table, or 0 if the table does not exist."""
        manifest = self._listing(name)
        return manifest.version if manifest else 0

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return list(self._record()["tables"])

    def notes(self) -> dict:
        """Return the metadata that jobs have recorded with their commits, such as progress markers."""
        return self._record()["notes"]

    def read(
        self, name: str, version: int | None = None, only: RowFilter = _all_rows
    ) -> DataFrame:
        """Read a table snapshot at ``version`` (default: latest). Later commits do not affect the result.

        ``only`` filters the rows. It is applied before upserts are merged in, to avoid shuffling the rest
        of a large table.
        """
        manifest = self._listing(name, version)
        if manifest is None:
            raise FileNotFoundError(f"no table {name} in {self.path}")
        return self._rows(name, manifest, only)

    def create_views(self) -> None:
        """Register each table's latest snapshot as a temporary view with the same name."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def publish(
        self,
        name: str,
        publisher: TablePublisher | None = None,
        public_name: str | None = None,
    ) -> DataFrame:
        """Export a table's latest snapshot as plain Parquet and return its rows.

        The default location is ``<store>/<name>``. The export is skipped if the published copy is up to date.
        """
        version = self.version()
        df = self.read(name, version)
        manifest = self._listing(name, version)
        fingerprint = " ".join(
            [str(manifest.version), *manifest.folders, *manifest.changes]
        )
        (publisher or TablePublisher(self.spark, self.path)).replace(
            public_name or name, df, fingerprint
        )
        return df

    def unused_folders(self) -> list[str]:
        """List the directories not referenced by the latest or any pinned version, for storage cleanup."""
        referenced_paths = self._paths_in_use(1)
        table_roots = map(self._root, self.tables())
        write_paths = (
            f"{root}/{name}"
            for root in table_roots
            for name in files.list_names(self.spark, root)
        )
        return [
            path for path in write_paths if path not in referenced_paths
        ] + TablePublisher(self.spark, self.path).superseded()

    def draft(self) -> "Draft":
        """Begin a transaction."""
        return Draft(self)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _root(self, name: str) -> str:
        return f"{self.path}/_tables/{name}"

    def _record(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {"tables": {}, "notes": {}, "pins": {}}
        return json.loads(files.read_text(self.spark, self._commit_file(version)))

    def _paths_in_use(self, num_versions: int) -> set[str]:
        """Return the commit files and directories of the last ``num_versions`` versions and all pinned versions."""
        latest, paths = self.version(), set()
        for version in {
            *range(latest, latest - num_versions, -1),
            *self._record(latest)["pins"].values(),
        }:
            if files.exists(self.spark, self._commit_file(version)):
                paths.add(self._commit_file(version))
                for name, manifest in self._record(version)["tables"].items():
                    write_dirs = (
                        folder.partition("/")[0]
                        for folder in manifest["folders"] + manifest["changes"]
                    )
                    paths.update(
                        f"{self._root(name)}/{write_dir}" for write_dir in write_dirs
                    )
        return paths

    def _listing(self, name: str, version: int | None = None) -> _TableManifest | None:
        entry = self._record(version)["tables"].get(name)
        return _TableManifest(**entry) if entry else None

    def _scan(
        self, name: str, manifest: _TableManifest, folders: Sequence[str]
    ) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(_DELETED_COLUMN, "boolean")
            .add(_WRITE, "string")
        )
        reader = self.spark.read.schema(schema).option("basePath", self._root(name))
        return reader.parquet(*(f"{self._root(name)}/{folder}" for folder in folders))

    def _newest_changes(
        self, name: str, manifest: _TableManifest, folders: Sequence[str]
    ) -> DataFrame:
        changes = self._scan(name, manifest, folders)
        if len(folders) == 1:
            return changes.drop(_WRITE)
        latest_row = F.max_by(F.struct(*changes.drop(_WRITE).columns), _WRITE).alias(
            "row"
        )
        return changes.groupBy(*manifest.key).agg(latest_row).select("row.*")

    def _rows(
        self, name: str, manifest: _TableManifest, only: RowFilter = _all_rows
    ) -> DataFrame:
        columns = StructType.fromJson(manifest.schema).fieldNames()
        base_df = only(self._scan(name, manifest, manifest.folders)).select(*columns)
        if not manifest.changes:
            return base_df
        changed_keys = self._scan(name, manifest, manifest.changes).select(
            *manifest.key
        )
        upserts = self._newest_changes(name, manifest, manifest.changes).filter(
            ~F.col(_DELETED_COLUMN)
        )
        return (
            base_df.join(changed_keys, manifest.key, "left_anti")
            .select(*columns)
            .union(only(upserts).select(*columns))
        )


class Draft:
    """A transaction that stages at most one write per table. Readers see nothing until ``commit``."""

    def __init__(self, store: Store):
        self._store = store
        self._listings: dict[str, _TableManifest] = {}
        self._notes: dict = {}
        self._pins: dict[str, int] = {}
        self._written: list[str] = []

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> "Draft":
        """Overwrite the table with ``df``, optionally partitioned by ``partition_by``."""
        folders = (
            self._write_partitions(name, df, partition_by)
            if partition_by
            else [self._write(name, df)]
        )
        self._listings[name] = _TableManifest(df.schema.jsonValue(), folders)
        return self

    def append(self, name: str, df: DataFrame) -> "Draft":
        """Append ``df`` to the table."""
        manifest = self._listings[name] = self._extend(name, df)
        manifest.folders.append(self._write(name, df))
        if len(manifest.folders) > _MAX_FOLDERS:
            to_compact = self._small_end(name, manifest.folders)
            compacted_df = self._store._scan(
                name, manifest, manifest.folders[to_compact]
            ).select(*df.columns)
            manifest.folders[to_compact] = [
                self._write(name, compacted_df.hint("rebalance"))
            ]
        return self

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> "Draft":
        """Overwrite the ``column`` partitions present in ``df``, leaving other partitions untouched."""
        manifest = self._extend(name, df)
        if not all(f"/{column}=" in folder for folder in manifest.folders):
            raise ValueError(f"table {name} is not split by {column}")
        folders = manifest.folders + self._write_partitions(name, df, column)
        manifest.folders = list(
            {folder.partition("/")[2]: folder for folder in folders}.values()
        )
        self._listings[name] = manifest
        return self

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deleted: Column | None = None,
    ) -> "Draft":
        """Upsert rows by their non-null ``key``, and delete those where ``deleted`` is true.

        ``df`` must have one row per key. The cost scales with the size of the changes, not of the table.
        """
        manifest = self._listings[name] = self._extend(name, df, key)
        changes = df.withColumn(
            _DELETED_COLUMN,
            F.lit(False) if deleted is None else deleted.eqNullSafe(True),
        )
        manifest.changes.append(self._write(name, changes))
        manifest.key = list(key)
        if len(manifest.changes) > _MAX_FOLDERS:
            if sum(self._sizes(name, manifest.changes)) >= _REWRITE_THRESHOLD * sum(
                self._sizes(name, manifest.folders)
            ):
                return self.replace(name, self._store._rows(name, manifest))
            to_compact = self._small_end(name, manifest.changes)
            compacted_df = self._store._newest_changes(
                name, manifest, manifest.changes[to_compact]
            )
            manifest.changes[to_compact] = [self._write(name, compacted_df)]
        return self

    def note(self, key: str, value: object) -> "Draft":
        """Record a small JSON value under ``key`` in the commit metadata."""
        self._notes[key] = value
        return self

    def pin(self, key: str) -> "Draft":
        """Record the current version under ``key`` and retain it until that key is pinned again."""
        self._pins[key] = self._store.version()
        return self.note(key, self._pins[key])

    def commit(self) -> Store:
        """Atomically make all staged writes visible to readers."""
        store = self._store
        version = store.version() + 1
        commit_record = store._record(version - 1)
        for name, manifest in self._listings.items():
            commit_record["tables"][name] = asdict(manifest) | {"version": version}
        commit_record["notes"].update(self._notes)
        commit_record["pins"].update(self._pins)
        files.create_text(
            store.spark, store._commit_file(version), json.dumps(commit_record)
        )
        store._own.add(store._commit_file(version), *self._written)
        if version > store._kept_versions:
            store._own.remove_all_but(store._paths_in_use(store._kept_versions))
        return store

    def _extend(
        self, name: str, df: DataFrame, key: Sequence[str] = ()
    ) -> _TableManifest:
        """Load or create the table's manifest, and validate ``df``'s schema and the upsert key against it."""
        manifest = self._store._listing(name) or _TableManifest(df.schema.jsonValue())
        stored_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(manifest.schema)
        }
        if stored_dtypes != dict(df.dtypes):
            raise ValueError(
                f"table {name} has the columns {stored_dtypes}, not {dict(df.dtypes)}"
            )
        if manifest.changes and manifest.key != list(key):
            raise ValueError(f"table {name} is kept by upserts on {manifest.key}")
        return manifest

    def _sizes(self, name: str, folders: Sequence[str]) -> list[int]:
        return [
            files.size(self._store.spark, f"{self._store._root(name)}/{folder}")
            for folder in folders
        ]

    def _small_end(self, name: str, folders: Sequence[str]) -> slice:
        """Return the trailing slice of ``folders`` to compact.

        Start with the last two and extend backwards while the preceding one is no larger than the slice's total size.
        """
        sizes = self._sizes(name, folders)
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return slice(start, None)

    def _write_partitions(self, name: str, df: DataFrame, column: str) -> list[str]:
        write_dir = self._write(name, df, column)
        partitions = files.list_names(
            self._store.spark, f"{self._store._root(name)}/{write_dir}"
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        write_dir = f"{_WRITE}={self._store.version() + 1:08d}-{uuid4().hex[:12]}"
        writer = df.write.partitionBy(*partition_by)
        writer.parquet(
            f"{self._store._root(name)}/{write_dir}",
            compression=get_parquet_codec(self._store.spark),
        )
        self._written.append(f"{self._store._root(name)}/{write_dir}")
        return write_dir
