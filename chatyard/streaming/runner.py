"""Start streaming jobs and dispatch their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatyard.session import temporary_defaults, temporary_settings
from chatyard.staging import PartitionedStaging, Staging

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A running query pins these for its state store, but micro-batch shuffles must adapt to data size.
_SHUFFLE_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")


def for_each_staged_batch(
    stream: DataFrame,
    process_batch: Callable[..., None],
    condense: Callable[[DataFrame], DataFrame] | None = None,
    split_by: str | None = None,
    **aggregates: Column,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each staged micro-batch and its aggregates.

    Staging avoids recomputing the batch on every read and lets downstream queries use adaptive
    query execution, which Spark disables for stateful streams.

    If given, ``condense`` transforms the batch before staging and aggregation. ``split_by`` names
    a boolean column to partition by, so that ``process_batch`` can read each partition separately.
    """
    spark = stream.sparkSession

    def stage_and_process(batch: DataFrame, _batch_id: int) -> None:
        settings = {}
        if condense:
            batch = condense(batch)
            settings = {name: spark.conf.get(name) for name in _SHUFFLE_SETTINGS}
        with (
            PartitionedStaging(spark, split_by) if split_by else Staging(spark)
        ) as staging:
            with temporary_settings(batch.sparkSession, settings):
                staged, metrics = staging.keep_and_measure(batch, **aggregates)
            process_batch(staged, **metrics)

    return stream.writeStream.outputMode("update").foreachBatch(stage_and_process)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from ``checkpoint``, a directory shared by all executors.

    With a ``trigger_interval``, such as ``"5 minutes"``, the job runs indefinitely. Otherwise it
    stops after processing all available data. State is stored in RocksDB rather than on the heap
    unless the session is configured differently.

    The number of ``state_partitions`` cannot change after the first start, so choose it for the
    expected state size. It defaults to the session's number of shuffle partitions.
    """
    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with temporary_defaults(spark, state_settings), temporary_settings(
        spark, partition_settings
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
