"""Publish plain Parquet tables at stable paths for consumers that do not use the store format."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import get_parquet_codec
from tillworks.sources import files

# Identifies the copy in a published folder. Parquet readers skip names that start with an underscore.
_PUBLICATION_METADATA_FILE = "_publication.json"

# IDs of the copies written by this process, which it can safely delete.
_owned_copies: set[str] = set()


class TablePublisher:
    """Publishes tables to ``<folder>/<name>``. Assumes a single writer per folder.

    Each copy is written to a hidden staging path and renamed into place, so readers never see a partial table or
    mixed versions. The path is briefly absent between the two renames. The previous copy is deleted if this
    process wrote it; copies from earlier jobs are archived in a hidden folder and listed by ``superseded``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._aside = f"{folder}/_published"

    def read(self, name: str) -> DataFrame:
        """Read a published table as plain Parquet. The DataFrame is valid until the table is republished."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def replace(self, name: str, df: DataFrame, version: str) -> None:
        """Publish ``df``, unless the published table is already at ``version``."""
        path = f"{self.folder}/{name}"
        previous_metadata = self._label(path)
        if previous_metadata.get("edition") == version:
            return
        copy_id = uuid4().hex
        cleanup_paths = files.ManagedPaths(self.spark)
        staging_path = f"{self._aside}/{name}-{copy_id}"
        backup_path = f"{self._aside}/{name}-{uuid4().hex}"
        cleanup_paths.add(staging_path)
        try:
            df.write.parquet(staging_path, compression=get_parquet_codec(self.spark))
            files.create_text(
                self.spark,
                f"{staging_path}/{_PUBLICATION_METADATA_FILE}",
                json.dumps({"edition": version, "copy": copy_id}),
            )
            self._swap(staging_path, path, backup_path)
            _owned_copies.add(copy_id)
            if previous_metadata.get("copy") in _owned_copies:
                cleanup_paths.add(backup_path)
        finally:
            cleanup_paths.remove_all_but(set())

    def superseded(self) -> list[str]:
        """Return the paths of unused copies left by earlier jobs."""
        return [
            f"{self._aside}/{name}"
            for name in files.list_names(self.spark, self._aside)
        ]

    def _label(self, path: str) -> dict:
        metadata_path = f"{path}/{_PUBLICATION_METADATA_FILE}"
        return (
            json.loads(files.read_text(self.spark, metadata_path))
            if files.exists(self.spark, metadata_path)
            else {}
        )

    def _swap(self, staging_path: str, path: str, backup_path: str) -> None:
        try:
            if files.exists(self.spark, path):
                files.publish(self.spark, path, backup_path)
            files.publish(self.spark, staging_path, path)
        finally:
            if not files.exists(self.spark, path) and files.exists(
                self.spark, backup_path
            ):
                files.publish(self.spark, backup_path, path)
