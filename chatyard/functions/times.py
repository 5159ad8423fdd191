"""Date and time expressions independent of the session time zone. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MS = 1_000 * HOUR_SECONDS
DAY_MS = 1_000 * DAY_SECONDS

# The source formats chat start times in UTC as 'yyyy-MM-dd HH:mm:ss a': 24-hour time followed by a
# matching AM/PM marker. Validating with a regex first keeps parsing strict under every
# spark.sql.legacy.timeParserPolicy and avoids a parser exception for each malformed value.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_MINUTES_SECONDS_PATTERN = r":[0-5]\d:[0-5]\d"
_START_PATTERN = rf"(?i){_DATE_PATTERN} (?:(?:0\d|1[01]){_MINUTES_SECONDS_PATTERN} AM|(?:1[2-9]|2[0-3]){_MINUTES_SECONDS_PATTERN} PM)\z"
_TWELVE_HOUR_START_PATTERN = (
    rf"(?i){_DATE_PATTERN} (?:0[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M\z"
)

# Inclusive bounds of the years 1900..9999, in epoch milliseconds.
_VALID_EPOCH_MS_RANGE = (-2_208_988_800_000, 253_402_300_799_999)


def _parse_as_utc(text: Column) -> Column:
    return concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")


def parse_start(text: Column) -> Column:
    """Parse a start time such as ``2024-01-05 14:30:00 PM``. Return null for other formats."""
    return when(text.rlike(_START_PATTERN), _parse_as_utc(text))


def parse_twelve_hour_start(text: Column) -> Column:
    """The instant of a start written on a 12-hour clock, such as ``2024-01-05 02:30:00 PM``."""
    is_pm = substring(text, 21, 1).isin("P", "p").cast("int")
    is_hour_12 = (substring(text, 12, 2) == "12").cast("int")
    seconds = (
        unix_seconds(_parse_as_utc(text)) + (is_pm - is_hour_12) * 12 * HOUR_SECONDS
    )
    return when(text.rlike(_TWELVE_HOUR_START_PATTERN), timestamp_seconds(seconds))


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def local_date(timestamp: Column, zone: Column | str) -> Column:
    """Return the timestamp's date in ``zone``, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def plausible_millis(millis: Column) -> Column:
    """Replace epoch milliseconds outside the years 1900..9999 with null."""
    return when(millis.between(*_VALID_EPOCH_MS_RANGE), millis)


def format_epoch_millis(millis: Column) -> Column:
    """Format epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``, truncating toward zero."""
    seconds = call_function("div", plausible_millis(millis), lit(1_000))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", seconds, epoch).cast("string")
