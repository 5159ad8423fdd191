"""Replay historical data through a streaming job to backfill its tables or test a restart."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from chatyard.staging import Staging
from chatyard.streaming.runner import start


def replay(
    job: Callable[..., DataStreamWriter], *tables: tuple[DataFrame, str]
) -> None:
    """Run ``job`` with one stream per table, each paired with its arrival order column.

    The first two thirds of the data arrive in two micro-batches. The job then stops, the last third
    is added to the source, and the job restarts from its checkpoint.
    """
    spark = tables[0][0].sparkSession
    # The state is discarded afterwards, so it only needs to be sized for the current cluster.
    parallelism = spark.sparkContext.defaultParallelism
    with Staging(spark) as staging:
        sources = [
            _ReplaySource(rows, arrival_column, staging)
            for rows, arrival_column in tables
        ]
        checkpoint = staging.new_path()
        for chunk_ids in ([0, 1], [2]):
            streams = [source.land(chunk_ids) for source in sources]
            start(
                spark, job(*streams), checkpoint, state_partitions=parallelism
            ).awaitTermination()


class _ReplaySource:
    """A file source that replays a table's rows unchanged, in three chunks by arrival order."""

    def __init__(self, rows: DataFrame, arrival_column: str, staging: Staging) -> None:
        self._rows, self._staging = rows, staging
        self._waiting = staging.new_path()
        self._landed = staging.new_path()
        arrival = col(arrival_column)
        split_points = rows.agg(
            percentile_approx(arrival, [1 / 3, 2 / 3], 100)
        ).first()[0]
        if split_points is None:
            rows.write.parquet(self._landed)
        else:
            chunk_id = sum(
                (arrival > split_point).cast("int") for split_point in split_points
            )
            rows.withColumn("wave", chunk_id).write.partitionBy("wave").parquet(
                self._waiting
            )

    def land(self, chunk_ids: Sequence[int]) -> DataFrame:
        """Publish the given chunks and return a stream with about one micro-batch per chunk."""
        for chunk_id in chunk_ids:
            self._staging.move(
                f"{self._waiting}/wave={chunk_id}", f"{self._landed}/{chunk_id}"
            )
        spark = self._rows.sparkSession
        schema = self._rows.schema
        landed = spark.read.schema(schema).parquet(
            self._landed, recursiveFileLookup=True
        )
        files_per_trigger = math.ceil(len(landed.inputFiles()) / len(chunk_ids))
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_trigger
        )
        return reader.parquet(self._landed, recursiveFileLookup=True)
