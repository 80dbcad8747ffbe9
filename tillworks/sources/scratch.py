"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import default_settings, get_parquet_codec
from tillworks.sources.files import ScratchFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STEP_FOLDER_KEY = "tillworks.stepFolder"

_application_folders: dict[str, str] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = ScratchFolder(spark, shared_folder, "tillworks")
        folder.remove_at_exit()
        _application_folders[shared_folder] = folder.path
    return _application_folders[shared_folder]


def _copy(df: DataFrame, path: str, dense: bool) -> DataFrame:
    df.write.parquet(
        path, compression=get_parquet_codec(df.sparkSession) if dense else None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, release_shuffles: bool = False, dense: bool = False
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and return a DataFrame that reads the copy.

    Unlike a cache, the copy survives executor loss and needs no unpersist. Unlike a checkpoint, it supports
    column pruning, and Spark uses its actual size to decide whether to broadcast it. ``release_shuffles``
    deletes the upstream shuffle files immediately instead of waiting for garbage collection.
    ``dense`` uses stronger compression, which is worthwhile for full-table copies.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getLocalProperty(
        _STEP_FOLDER_KEY
    ) or _get_application_folder(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF if release_shuffles else {}):
        return _copy(df, f"{folder}/rows-{uuid4().hex}", dense)


@contextmanager
def releasing_copies(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on block exit rather than on application exit.

    Use for steps that persist their output elsewhere. Also covers actions run through ``map_concurrently``.
    """
    sc = spark.sparkContext
    step_folder = ScratchFolder(spark, _get_application_folder(spark), "step")
    previous_path = sc.getLocalProperty(_STEP_FOLDER_KEY)
    sc.setLocalProperty(_STEP_FOLDER_KEY, step_folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_FOLDER_KEY, previous_path)
        step_folder.remove()


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete the copy on block exit, so long-running streams do not accumulate files."""
    with releasing_copies(df.sparkSession):
        yield materialize(df)
