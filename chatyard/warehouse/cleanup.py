"""Chat table maintenance: delete date ranges, deduplicate rows and repair null dates."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    conv,
    count,
    count_if,
    getbit,
    lit,
    sha2,
    shiftright,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
)

from chatyard.dates import DateRange
from chatyard.functions.times import parse_twelve_hour_start, utc_date
from chatyard.operators.chats import START_COLUMN
from chatyard.staging import Staging
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.journal import FINISHED, Journal
from chatyard.warehouse.tables import collect_dates_agg, parse_partition_dates

log = logging.getLogger(__name__)


class RepairCounts(NamedTuple):
    """Counts of rows whose date was repaired and rows whose date is still null."""

    repaired: int
    still_undated: int


def delete_range(warehouse: Warehouse, date_range: DateRange) -> int:
    """Delete the chats in a date range and return the deleted count. Null dates never match."""
    table = warehouse.chats
    dates_to_drop = [day for day in table.dates() if day in date_range]
    deleted_count = table.read_dates(dates_to_drop).count()
    table.drop_dates(dates_to_drop)
    log.info("deleted %d rows of %s from %s", deleted_count, date_range, table.name)
    return deleted_count


def remove_copies(warehouse: Warehouse) -> int:
    """Keep the latest load of each id, drop exact duplicates and return the removed row count.

    Distinct rows that tie on id and ingestion time are all kept. Rows with a null id are not
    versions of each other, so they are removed only if they are exact duplicates. Only partitions
    with rows to remove are rewritten. Rows to keep are selected by hash and tracked in bitmaps of
    their file positions, so full rows are shuffled at most once.
    """
    table = warehouse.chats
    with Staging(warehouse.spark) as staging:
        versions = staging.keep(_distinct_rows(table.read()))
        latest_loads = versions.groupBy("id").agg(F.max("loaded").alias("last_loaded"))
        should_keep = ~(col("loaded") < col("last_loaded")).eqNullSafe(True)
        bitmaps = staging.keep(
            versions.join(latest_loads, "id", "left")
            .groupBy("chat_date", "place.file", "place.block")
            .agg(
                bitmap_construct_agg(when(should_keep, col("place.bit"))).alias(
                    "survivors"
                ),
                (F.sum("copies") - count_if(should_keep)).alias("surplus"),
            )
        )
        totals = bitmaps.filter("surplus > 0").agg(
            collect_dates_agg("chat_date"), F.sum("surplus")
        )
        partition_names, removed_count = totals.fillna(0).first()
        if dates := parse_partition_dates(partition_names):
            deduplicated = _filter_by_bitmap(table.read_dates(dates), bitmaps)
            table.replace_dates(dates, deduplicated, as_partitioned=True)
    log.info("removed %d surplus rows from %s", removed_count, table.name)
    return removed_count


def _row_location() -> Column:
    """Return a row's location: ``file`` hash, bitmap bucket (``block``) and ``bit`` position."""
    row_number = col("_metadata.row_index") + 1
    return struct(
        xxhash64("_metadata.file_path").alias("file"),
        bitmap_bucket_number(row_number).alias("block"),
        bitmap_bit_position(row_number).alias("bit"),
    )


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Return the id, date, ingestion time, count and first location of each distinct row."""
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = unhex(sha2(to_json(struct(*df.columns), json_options), 256))
    keys = (
        "id",
        "chat_date",
        col("ingestion_timestamp").alias("loaded"),
        digest.alias("digest"),
    )
    aggregations = count("*").alias("copies"), F.min("place").alias("place")
    projected = df.select(*keys, _row_location().alias("place"))
    return projected.groupBy(*projected.columns[:-1]).agg(*aggregations).drop("digest")


def _filter_by_bitmap(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose bit is set in their bucket's ``survivors`` bitmap."""
    with_location = df.select(
        struct(*df.columns).alias("row"), _row_location().alias("place")
    )
    bit = col("bit").cast("int")
    byte = conv(F.hex(substr("survivors", shiftright(bit, 3) + 1, lit(1))), 16, 10)
    joined = with_location.select("row", "place.*").join(bitmaps, ["file", "block"])
    return joined.filter(getbit(byte.cast("int"), bit % 8) == 1).select("row.*")


def repair_undated(warehouse: Warehouse) -> RepairCounts:
    """Move undated chats with a 12-hour start time to the correct date partition.

    Only the null partition is read. Rows are appended to their new partitions before being removed
    from it, so an interruption loses no data and the next run finishes without creating duplicates.
    """
    table = warehouse.chats
    reparsed = table.read_dates([None]).withColumn(
        START_COLUMN, parse_twelve_hour_start(col("startDate"))
    )
    has_date = col("chat_date").isNotNull()
    journal = Journal(warehouse, "undated_repair")
    with Staging(warehouse.spark) as staging:
        rows, metrics = staging.keep_and_measure(
            reparsed.withColumn("chat_date", utc_date(col(START_COLUMN))),
            repaired=count_if(has_date),
            still_undated=count_if(~has_date),
        )
        if metrics["repaired"]:
            journal.append_once(table, rows.filter(has_date))
            table.replace_dates([None], rows.filter(~has_date))
    journal.record(FINISHED)
    counts = RepairCounts(**metrics)
    log.info("dated %d rows, %d stay undated in %s", *counts, table.name)
    return counts
