"""Compact the small files that repeated appends leave in a table's date partitions."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import DatedTable, Dates

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

#: After a load, a partition is compacted once it has at least this many small files.
COMPACTION_MIN_FILES = 50


def file_statistics(table: DatedTable) -> DataFrame:
    """Return ``files``, ``bytes`` and ``rows`` per partition without reading data columns."""
    files = table.read().select(
        table.date_column, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        files.groupBy(*files.columns)
        .count()
        .groupBy(table.date_column)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact(
    table: DatedTable,
    statistics: DataFrame | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Dates:
    """Compact partitions whose files average under half the target size, and return their dates.

    ``statistics`` holds the :func:`file_statistics` of the candidate partitions (default: all).
    Each partition is split into one slice per output file, so large ones are written in parallel.
    """
    if statistics is None:
        statistics = file_statistics(table)
    is_fragmented = (col("files") > 1) & (
        col("bytes") / col("files") < target_bytes / 2
    )
    fragmented = statistics.filter(is_fragmented).collect()
    slice_counts = {
        stats[table.date_column]: math.ceil(stats.bytes / target_bytes)
        for stats in fragmented
    }
    if fragmented:
        num_tasks = sum(stats.bytes for stats in fragmented) // target_bytes
        rows = _repartition_by_slice(
            table,
            slice_counts,
            max(num_tasks, table.spark.sparkContext.defaultParallelism),
        )
        # Validate the row count from the file footers before the old files are replaced.
        actual_count = rows.count()
        expected_count = sum(stats.rows for stats in fragmented)
        if actual_count != expected_count:
            raise RuntimeError(
                f"compacting {table.name} would write {actual_count} rows, not {expected_count}"
            )
        table.replace_dates(slice_counts, rows, as_partitioned=True)
    log.info("compacted %d dates of %s", len(slice_counts), table.name)
    return frozenset(slice_counts)


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact all date-partitioned tables: chats, quarantines, logs and streaming tables."""
    for table in warehouse.dated_tables():
        compact(table)


def compact_fragmented_partitions(
    table: DatedTable,
    dates: Collection[date | None],
    min_files: int = COMPACTION_MIN_FILES,
) -> Dates:
    """Compact the given partitions that have at least ``min_files`` files, e.g. after a load.

    If no partition reaches the threshold, the only cost is a file listing.
    """
    file_counts = Counter(
        path.rpartition("/")[0] for path in table.read_dates(dates).inputFiles()
    )
    if max(file_counts.values(), default=0) < min_files:
        return frozenset()
    is_candidate = table.on(dates) & (col("files") >= min_files)
    return compact(table, file_statistics(table).filter(is_candidate))


def _repartition_by_slice(
    table: DatedTable, slice_counts: dict[date | None, int], num_tasks: int
) -> DataFrame:
    """Read the given dates and repartition each across at most one task per slice."""
    slice_count = when(lit(False), 1)
    for count in set(slice_counts.values()) - {1}:
        matching_dates = [day for day in slice_counts if slice_counts[day] == count]
        slice_count = slice_count.when(table.on(matching_dates), count)
    # Hash the row's file position so that slice assignment is deterministic across task retries.
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    rows = table.read_dates(slice_counts).withColumn(
        "_slice", pmod(position_hash, slice_count.otherwise(1))
    )
    return rows.repartition(num_tasks, table.date_column, "_slice").drop("_slice")
