"""Strategies for loading a pull into the chat table.

Each takes the responses of a pull, creates the table if needed, and validates the whole batch
before writing. A failed or empty pull is a no-op, so a source outage never clears a partition.
Loads do not deduplicate: a chat sent twice is stored twice.

A pull can also contain *out-of-window* chats: undated chats, and evening chats whose UTC date falls
after the window because the source uses local time. Each strategy handles them differently.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatyard.dates import DateRange
from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.functions.times import local_date
from chatyard.operators.chats import OVERVIEW_COLUMNS, START_COLUMN
from chatyard.operators.messages import flatten
from chatyard.warehouse.batch import StagedBatch, validated_batch
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.quarantine import quarantine_out_of_window_chats
from chatyard.warehouse.tables import WriteResult, DatedTable, Dates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's input counts and the changes it made to the chat table."""

    chats_pulled: int
    responses_rejected: int
    rows_written: int
    #: Partition dates with rows added or removed, including those outside the window.
    changed_dates: Dates


def reload_window(
    warehouse: Warehouse,
    pull: DataFrame,
    window: DateRange,
    run_time: datetime,
    show: bool = False,
) -> LoadResult:
    """Overwrite the window's partitions with the pulled chats, and append out-of-window chats.

    No pulled chat is lost, but every rerun appends the out-of-window chats again. If ``show`` is
    set, print the date, names, duration and message count of the first chats after loading.
    """
    table = warehouse.create_chat_table()
    existing_dates = table.dates()
    retained_dates = {day for day in existing_dates if day not in window}
    with validated_batch(warehouse, pull, run_time) as batch:
        result = WriteResult()
        if batch.chat_count:
            result += table.replace_dates(
                existing_dates - retained_dates,
                batch.rows.filter(~table.on(retained_dates)),
            )
        if result.rows < batch.chat_count:
            result += table.append(batch.rows.filter(table.on(retained_dates)))
        if show:
            batch.rows.select(*OVERVIEW_COLUMNS).show()
    return _build_load_result(table, batch, result)


def backfill_window(
    warehouse: Warehouse, pull: DataFrame, window: DateRange, run_time: datetime
) -> LoadResult:
    """Overwrite the window's partitions with the pulled chats, and quarantine out-of-window chats.

    Idempotent for both the table and the quarantine. Without in-window chats, nothing is replaced.
    """
    table = warehouse.create_chat_table()
    with validated_batch(warehouse, pull, run_time) as batch:
        result = WriteResult()
        dates = table.dates_of(batch.rows)
        if any(day not in window for day in dates):
            quarantine_out_of_window_chats(
                warehouse, filter_outside_window(batch.chats, window)
            )
        if any(day in window for day in dates):
            result = replace_window(table, window, batch.rows)
    return _build_load_result(table, batch, result)


def reload_source_days(
    warehouse: Warehouse,
    pull: DataFrame,
    window: DateRange,
    run_time: datetime,
    zone: str = DESK_TIMEZONE,
) -> LoadResult:
    """Replace only the chats whose local start date in ``zone`` falls within the window.

    Overwriting whole UTC partitions also deletes the evening before the window, which the pull does
    not include. This load preserves that evening and writes the window's last one, so consecutive
    windows leave no gaps and reruns are idempotent. Chats outside the local window are quarantined.
    """
    table = warehouse.create_chat_table()
    in_window = window.covers(local_date(col(START_COLUMN), zone))
    utc_window = window.in_utc(zone)
    with validated_batch(warehouse, pull, run_time) as batch:
        result = WriteResult()
        quarantine_out_of_window_chats(warehouse, batch.chats.filter(~in_window))
        rows = batch.rows.filter(in_window)
        if not rows.isEmpty():
            boundary_rows = table.read_dates(
                [utc_window.first, utc_window.last]
            ).filter(~in_window)
            result = table.replace_dates(
                [day for day in table.dates() if day in utc_window],
                boundary_rows.unionByName(rows, allowMissingColumns=True),
            )
    return _build_load_result(table, batch, result)


def append_pull(
    warehouse: Warehouse, pull: DataFrame, run_time: datetime
) -> LoadResult:
    """Append a manual pull without deleting any chats, and rebuild the messages table from it."""
    with validated_batch(warehouse, pull, run_time) as batch:
        return append_batch(warehouse, batch)


def append_batch(warehouse: Warehouse, batch: StagedBatch) -> LoadResult:
    """Like :func:`append_pull`, but take a validated batch that the caller can reuse."""
    table = warehouse.create_chat_table()
    result = WriteResult()
    if batch.chat_count:
        result = table.append(batch.rows)
        rebuild_messages(warehouse, batch.rows)
    return _build_load_result(table, batch, result)


def rebuild_messages(warehouse: Warehouse, chats: DataFrame) -> int:
    """Overwrite the messages table's data and schema with the messages of normalized chats."""
    rows_written = warehouse.messages.rebuild(flatten(chats))
    log.info("wrote %d messages to %s", rows_written, warehouse.messages.name)
    return rows_written


def replace_window(
    table: DatedTable, window: DateRange, rows: DataFrame
) -> WriteResult:
    """Overwrite the window with the in-window ``rows``, clearing partitions with no new rows."""
    existing_dates = [day for day in table.dates() if day in window]
    return table.replace_dates(
        existing_dates, rows.filter(window.covers(col("chat_date")))
    )


def filter_outside_window(rows: DataFrame, window: DateRange) -> DataFrame:
    """Return the chats whose date is null or outside the window."""
    return rows.filter(~window.covers(col("chat_date")))


def _build_load_result(
    table: DatedTable, batch: StagedBatch, result: WriteResult
) -> LoadResult:
    log.info(
        "pulled %d chats, wrote %d rows to %s",
        batch.chat_count,
        result.rows,
        table.name,
    )
    return LoadResult(batch.chat_count, batch.rejected_count, result.rows, result.dates)
