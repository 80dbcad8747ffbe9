"""Helpers for folder listings and small text files on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` (empty if it is missing), excluding hidden entries that Spark skips."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name in ``folder`` matching the glob ``pattern``, if any. The listing stays in the JVM."""
    fs, glob_path = _resolve_hadoop_path(
        spark, _GLOB_CHARACTER.sub(r"\\\g<0>", folder) + f"/{pattern}"
    )
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final ``path``, which must not already exist."""
    require_path_absent(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise if ``path`` already exists."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/_{name}.{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


class ManagedPaths:
    """Tracks files and folders that the caller created at previously unused paths and can safely delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def add(self, *paths: str) -> None:
        """Register newly created ``paths`` for cleanup."""
        self._paths.update(paths)

    def remove_all_but(self, retained_paths: set[str]) -> None:
        """Delete all tracked paths except ``retained_paths``."""
        for path in sorted(self._paths - retained_paths):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._paths &= retained_paths


class ScratchFolder:
    """A uniquely named temporary folder created under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on JVM shutdown."""
        self._system.deleteOnExit(self._location)
