"""Inclusive date ranges and the source pull window for each load mode."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

#: The first day of a full load.
HISTORY_START = date(2023, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"date range {self} ends before it begins")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def covers(self, day: Column) -> Column:
        """Check whether a date column is in the range. Null dates return false, not null."""
        return day.isNotNull() & day.between(self.first, self.last)

    def in_utc(self, zone: str) -> DateRange:
        """Return the UTC dates that overlap this range when it is interpreted in ``zone``."""
        start = datetime.combine(self.first, time.min, ZoneInfo(zone))
        end = datetime.combine(self.last, time.max, ZoneInfo(zone))
        return DateRange(start.astimezone(UTC).date(), end.astimezone(UTC).date())

    def calendar(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Build a date spine with one row per date in the range, in column ``col_name``."""
        offsets = spark.range(0, len(self), numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(col_name)
        )


class Mode(StrEnum):
    """How much history a scheduled run reloads."""

    FULL = "full"
    INCREMENTAL = "incremental"


def get_pull_window(mode: Mode, today: date) -> DateRange:
    """Return the dates to pull. Both modes end yesterday because today's chats are incomplete."""
    yesterday = today - timedelta(days=1)
    return DateRange(HISTORY_START if Mode(mode) is Mode.FULL else yesterday, yesterday)


def get_run_date(run_time: datetime) -> date:
    """Return the run's UTC date. Naive datetimes are rejected as they depend on the host's zone."""
    if run_time.tzinfo is None:
        raise ValueError("run_time needs a time zone")
    return run_time.astimezone(UTC).date()
