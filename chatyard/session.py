"""Spark session and configuration helpers.

Results are independent of configuration: every job returns the same rows in any session time zone
and with ANSI mode on or off. Library defaults only affect performance and never override user
settings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

#: Split skewed join partitions even if that adds a shuffle downstream. By default Spark avoids
#: the extra shuffle and processes the skewed key in a single task.
SKEW_JOIN_CONFIG = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests. Failed tasks are retried once."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Compilation dominates query time on small data, so cache and reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Skip local checksum files, which double the cost of a write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    builder = SparkSession.builder.master(f"local[{cores},2]").appName("chatyard")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_partition_listing(spark: SparkSession) -> None:
    """Default partition discovery to one task per core rather than one per partition."""
    cores = str(spark.sparkContext.defaultParallelism)
    set_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules to be pickled by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
