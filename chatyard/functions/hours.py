"""Support desk business-hours expressions for timestamp columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    unix_millis,
    when,
)

from chatyard.functions.times import DAY_MS, HOUR_MS

DESK_TIMEZONE = "America/New_York"

ONLINE = "online"
AFTER_HOURS = "after_hours"
WEEKEND = "weekend"

_WEEK_MS = 7 * DAY_MS
_MONDAY_BEFORE_EPOCH_MS = -3 * DAY_MS


@dataclass(frozen=True)
class BusinessHours:
    """A weekly schedule covering hours ``[opens, closes)`` on the first ``workdays`` days.

    Hours are in local time for ``zone``, so they follow daylight saving time. Holidays are not
    supported. All methods return null for a null timestamp.
    """

    zone: str = DESK_TIMEZONE
    opens: int = 9
    closes: int = 17
    workdays: int = 5

    def weekday(self, timestamp: Column) -> Column:
        """Return the local day of the week, from 1 (Monday) to 7 (Sunday)."""
        return (pmod(self._clock_ms(timestamp), _WEEK_MS) / DAY_MS).cast("int") + 1

    def hour(self, timestamp: Column) -> Column:
        """Return the local hour of the day, from 0 to 23."""
        return (pmod(self._clock_ms(timestamp), DAY_MS) / HOUR_MS).cast("int")

    def is_open_slot(self, weekday: Column, hour: Column) -> Column:
        """Check whether a local weekday and hour fall within business hours."""
        return (weekday <= self.workdays) & hour.between(self.opens, self.closes - 1)

    def is_online(self, timestamp: Column) -> Column:
        """Check whether a timestamp falls within business hours."""
        return self.is_open_slot(self.weekday(timestamp), self.hour(timestamp))

    def state(self, timestamp: Column) -> Column:
        """Classify a timestamp as ``online``, ``weekend`` or ``after_hours`` (workdays only)."""
        return (
            when(self.is_online(timestamp), ONLINE)
            .when(self.weekday(timestamp) > self.workdays, WEEKEND)
            .when(timestamp.isNotNull(), AFTER_HOURS)
        )

    def open_millis(self, start: Column, end: Column) -> Column:
        """Return the business time between two timestamps in milliseconds, computed in O(1).

        Uses local wall-clock time, so it assumes DST transitions occur outside business hours.
        """
        return self._open_ms_until(end) - self._open_ms_until(start)

    def _clock_ms(self, timestamp: Column) -> Column:
        """Return local wall-clock milliseconds since 00:00 on the Monday before the epoch."""
        return (
            unix_millis(from_utc_timestamp(timestamp, self.zone))
            - _MONDAY_BEFORE_EPOCH_MS
        )

    def _open_ms_until(self, timestamp: Column) -> Column:
        local_ms = self._clock_ms(timestamp)
        weekday = self.weekday(timestamp)
        shift_ms = (self.closes - self.opens) * HOUR_MS
        past_shifts = floor(local_ms / _WEEK_MS) * self.workdays
        past_shifts += least(weekday - 1, lit(self.workdays))
        since_open_ms = greatest(pmod(local_ms, DAY_MS) - self.opens * HOUR_MS, lit(0))
        today_ms = least(since_open_ms, lit(shift_ms))
        return past_shifts * shift_ms + when(weekday > self.workdays, 0).otherwise(
            today_ms
        )


#: Monday to Friday, 09:00 to 17:00 in New York.
DESK_HOURS = BusinessHours()
