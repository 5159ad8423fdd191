"""Stage intermediate results in the cluster's shared directory.

A staged DataFrame is computed only once and survives executor loss. Parquet provides column
pruning and size statistics, so Spark broadcasts a staged DataFrame only when it is small.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from itertools import count
from typing import Any, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatyard.session import SKEW_JOIN_CONFIG, temporary_defaults

_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)

# Spark sorts each task's rows by partition unless the writer limit exceeds a boolean's two values.
_UNSORTED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="chatyard-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the staging directories and scratch databases created inside the block.

    Results are often read after the job that wrote them has returned, so only the caller knows when
    cleanup is safe. Run the job and save or show its result inside this block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_scope.reset, _cleanup_scope.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the innermost :func:`temporary_results` block, if any, exits."""
    if stack := _cleanup_scope.get():
        stack.callback(callback)


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    register_cleanup(
        lambda: _get_file_system(spark, path).delete(_hadoop_path(spark, path), True)
    )
    return path


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory so they can be read after the job has returned."""
    return _write_and_read(
        rows.sparkSession, rows, new_staging_path(rows.sparkSession, prefix)
    )


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with temporary_defaults(rows.sparkSession, SKEW_JOIN_CONFIG):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Staging:
    """A per-job staging directory, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_staging_path(spark, "staging")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        _get_file_system(self._spark, self._folder).delete(
            _hadoop_path(self._spark, self._folder), True
        )

    def new_path(self) -> str:
        """Return an unused path in the staging directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a DataFrame that reads the staged copy."""
        return _write_and_read(self._spark, rows, self.new_path())

    def keep_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage ``rows`` like :meth:`keep` and compute ``aggregates`` in the same pass."""
        observation = Observation()
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.keep(rows.observe(observation, *agg_exprs)), observation.get

    def move(self, source: str, target: str) -> None:
        """Move ``source``, if it exists, to ``target``. Both must be in the staging directory."""
        if not all(path.startswith(f"{self._folder}/") for path in (source, target)):
            raise ValueError(f"only paths inside {self._folder} can be moved")
        fs = _get_file_system(self._spark, self._folder)
        src = _hadoop_path(self._spark, source)
        dst = _hadoop_path(self._spark, target)
        if fs.exists(src) and not (fs.mkdirs(dst.getParent()) and fs.rename(src, dst)):
            raise OSError(f"cannot move {source} to {target}")


class PartitionedStaging(Staging):
    """Staging partitioned by a boolean column, so that filters on it use partition pruning."""

    def __init__(self, spark: SparkSession, flag_column: str) -> None:
        super().__init__(spark)
        self._flag = flag_column

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, partitioned by the flag column, and read them back."""
        path = self.new_path()
        with temporary_defaults(
            rows.sparkSession, SKEW_JOIN_CONFIG | _UNSORTED_WRITE_CONFIG
        ):
            rows.write.partitionBy(self._flag).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
