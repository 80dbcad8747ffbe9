"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 9


def build_session(app_name: str = "tillworks") -> SparkSession:
    """Build the session for CLI runs. Master, memory and shared folders come from the Spark configuration."""
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    settings = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or Zstandard, which compresses random IDs unlike Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def count_scan_tasks(df: DataFrame) -> int:
    """Return the number of tasks used to scan ``df``."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    Submitting jobs concurrently keeps small tables from leaving the cluster idle. Each thread inherits the
    caller's job group and tags, so cancelling the caller cancels these jobs too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent ``actions`` with ``map_concurrently`` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)
