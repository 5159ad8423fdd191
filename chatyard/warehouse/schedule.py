"""The daily job: load the pull mode's window, then run data quality checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.operators.volume import recent_volume
from chatyard.sources.responses import get_latest_pull
from chatyard.warehouse.compaction import compact_fragmented_partitions
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.loads import LoadResult, reload_window

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Data quality metrics for the chat table after a load."""

    #: Total row count, including historical and undated rows.
    total_records: int
    #: Chat, message and visitor counts for each recent date, newest first.
    recent_days: DataFrame

    def as_text(self) -> str:
        """Format the report for a log or terminal: the total, then one line per recent date."""
        daily_lines = (
            f"{row.chat_date}: {row.chat_count} chats, {row.total_messages or 0} messages,"
            f" {row.unique_visitors} visitors"
            for row in self.recent_days.collect()
        )
        return "\n".join([f"{self.total_records} chats stored", *daily_lines])


def check_quality(warehouse: Warehouse, today: date) -> QualityReport:
    """Count the stored chats and summarise recent daily volume."""
    chats = warehouse.chats.read()
    total = chats.count()
    log.info("%s holds %d chats", warehouse.chats.name, total)
    return QualityReport(total, recent_volume(chats, today))


def scheduled_run(
    warehouse: Warehouse,
    responses: DataFrame,
    run_time: datetime,
    mode: Mode = Mode.FULL,
) -> tuple[LoadResult, QualityReport]:
    """Load the latest landed pull for the mode's window, and report on data quality.

    A missing, failed or empty pull leaves the table unchanged. A failed write raises an exception.
    """
    window = get_pull_window(mode, get_run_date(run_time))
    return load_and_check(
        warehouse, get_latest_pull(responses, window), window, run_time
    )


def load_and_check(
    warehouse: Warehouse,
    pull: DataFrame,
    window: DateRange,
    run_time: datetime,
    show: bool = False,
) -> tuple[LoadResult, QualityReport]:
    """Reload a window, compact fragmented out-of-window partitions and report on data quality."""
    load_result = reload_window(warehouse, pull, window, run_time, show)
    compact_fragmented_partitions(
        warehouse.chats, [day for day in load_result.changed_dates if day not in window]
    )
    report = check_quality(warehouse, get_run_date(run_time))
    log.info("after the load of %s:\n%s", window, report.as_text())
    return load_result, report
