"""Helpers to read a table as a stream and write its micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schema import TableSpec
from tillworks.session import default_settings, get_shuffle_partitions
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.store import Draft, Store

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limit and trigger interval.

    Without an ``interval``, such as "1 minute", a job processes the available files and then returns.
    """

    max_bytes_per_batch: int = 16 * 2**30
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession, source: str, spec: TableSpec, trigger_config: Pace
) -> DataFrame:
    """Read the table's Parquet files as a stream with its declared schema."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxBytesPerTrigger", trigger_config.max_bytes_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{source}/{{{spec.name}.parquet}}")


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by ``key``, keeping the first row to arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a hot key would overload
    one task. To limit skew, rows are first deduplicated with a salt derived from their input partition.
    """
    salted_df = stream.withColumn(
        "_lane", F.spark_partition_id() % get_shuffle_partitions(stream.sparkSession)
    )
    return (
        salted_df.dropDuplicates([*key, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key))
    )


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    table: str,
    write_batch: Callable[[Draft, DataFrame], object],
    trigger_config: Pace,
) -> DataFrame:
    """Stage each micro-batch of new or changed rows with ``write_batch``, commit it, and return ``table``.

    The batch id is committed with the rows, so a batch that Spark replays after a restart is not applied
    twice.
    """
    progress_key = f"stream/{table}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes().get(progress_key, -1):
            # The batch is already committed, but Spark only checkpoints its state once the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = store.draft()
        write_batch(draft, batch_df)
        draft.note(progress_key, batch_id).commit()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with default_settings(store.spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start(checkpointLocation=f"{store.path}/_checkpoints/{table}")
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if table not in store.tables():
        draft = store.draft()
        write_batch(
            draft, create_local_dataframe(store.spark, [], stream.schema.toDDL())
        )
        draft.commit()
    return store.read(table)


def upsert_stream_to_store(
    agg_df: DataFrame, store: Store, table: str, key: str, trigger_config: Pace
) -> DataFrame:
    """Upsert a streaming aggregation into ``table`` by ``key``, writing only the rows that change."""
    return write_stream_to_store(
        agg_df,
        store,
        table,
        lambda draft, batch_df: draft.upsert(table, batch_df, [key]),
        trigger_config,
    )
