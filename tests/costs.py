"""Collect Spark stage metrics to check how often a job reads, shuffles and writes its rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    bytes_read: int
    rows_read: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        row_counts = (
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        metrics.append(
            StageMetrics(stage.numCompleteTasks(), stage.inputBytes(), *row_counts)
        )
