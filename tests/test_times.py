"""Tests for start time parsing, message timestamps, date ranges and business hours."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.functions import times
from chatyard.functions.hours import DESK_HOURS, BusinessHours
from tests.rows import at, days, evaluate, january, start_text

INSTANTS = st.datetimes(
    datetime(1995, 1, 1), datetime(2035, 1, 1), timezones=st.just(UTC)
)
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def test_parse_start_requires_exact_format(any_session):
    cases = {
        "2025-01-05 14:30:00 PM": at("2025-01-05 14:30"),
        "2025-01-05 00:30:00 AM": at("2025-01-05 00:30"),
        "2025-01-05 12:30:00 pm": at("2025-01-05 12:30"),
        "2024-02-29 11:59:59 AM": at("2024-02-29 11:59:59"),
        "2025-01-05 02:30:00 PM": None,
        "2025-01-05 12:30:00 AM": None,
        "2025-01-05 24:00:00 AM": None,
        "2025-01-05 14:30:60 PM": None,
        "2025-02-29 10:00:00 AM": None,
        "2025-01-05 14:30:00": None,
        "2025-01-05 14:30:00.0 PM": None,
        "2025-01-05T14:30:00 PM": None,
        "2025-1-5 14:30:00 PM": None,
        " 2025-01-05 14:30:00 PM": None,
        "2025-01-05 14:30:00 PM\n": None,
        "": None,
        None: None,
    }
    parsed = evaluate(any_session, times.parse_start(col("text")), "text string", cases)
    assert dict(zip(cases, parsed)) == cases


def test_parse_twelve_hour_start(any_session):
    cases = {
        "2025-01-05 02:30:00 PM": at("2025-01-05 14:30"),
        "2025-01-05 12:30:00 am": at("2025-01-05 00:30"),
        "2025-01-05 12:30:00 PM": at("2025-01-05 12:30"),
        "2025-01-05 00:30:00 PM": None,
        "2025-01-05 14:30:00 AM": None,
        "2025-02-30 02:30:00 PM": None,
    }
    start_col = times.parse_twelve_hour_start(col("text"))
    assert (
        dict(zip(cases, evaluate(any_session, start_col, "text string", cases)))
        == cases
    )


@FEW_EXAMPLES_SETTINGS
@given(st.lists(INSTANTS, min_size=100, max_size=100))
def test_start_time_round_trips_through_format_and_parse(any_session, instants):
    start_col = times.parse_start(col("text"))
    result_col = struct(
        start_col.alias("start"), times.utc_date(start_col).alias("day")
    )
    assert evaluate(
        any_session, result_col, "text string", map(start_text, instants)
    ) == [
        {"start": instant.replace(microsecond=0), "day": instant.date()}
        for instant in instants
    ]


def test_format_epoch_millis_truncates_toward_zero_and_returns_null_on_overflow(
    any_session,
):
    cases = {
        1_736_087_400_999: "2025-01-05 14:30:00",
        -1: "1970-01-01 00:00:00",
        -1_999: "1969-12-31 23:59:59",
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    formatted = evaluate(
        any_session, times.format_epoch_millis(col("ms")), "ms long", cases
    )
    assert dict(zip(cases, formatted)) == cases


def test_business_hours_boundaries_use_local_time(any_session):
    cases = {
        at("2025-01-06 13:59:59.999999"): "after_hours",
        at("2025-01-06 14:00"): "online",
        at("2025-01-06 21:59:59.999999"): "online",
        at("2025-01-06 22:00"): "after_hours",
        at("2025-03-10 13:00"): "online",
        at("2025-07-07 21:00"): "after_hours",
        at("2025-01-04 04:59"): "after_hours",
        at("2025-01-04 05:00"): "weekend",
        at("2025-01-06 04:59"): "weekend",
        at("1969-12-26 15:00"): "online",
        None: None,
    }
    actual = evaluate(any_session, DESK_HOURS.state(col("at")), "at timestamp", cases)
    assert dict(zip(cases, actual)) == cases


def _is_open(hours, instant):
    local = instant.astimezone(ZoneInfo(hours.zone))
    return (
        local.isoweekday() <= hours.workdays
        and hours.opens <= local.hour < hours.closes
    )


@pytest.mark.parametrize(
    "hours", [DESK_HOURS, BusinessHours("Australia/Adelaide", 8, 20, workdays=6)]
)
@FEW_EXAMPLES_SETTINGS
@given(st.lists(st.tuples(INSTANTS, st.integers(0, 3_000)), min_size=30, max_size=30))
def test_open_millis_matches_brute_force_quarter_hour_count(spark, hours, spans):
    step = timedelta(minutes=15)
    spans = [
        (start.replace(minute=45, second=0, microsecond=0), n) for start, n in spans
    ]
    spans += [(at("2023-03-10 21:30"), 300), (at("2023-11-03 20:30"), 300)]
    actual = evaluate(
        spark,
        hours.open_millis(col("start"), col("end")),
        "start timestamp, end timestamp",
        [(start, start + n * step) for start, n in spans],
    )
    assert actual == [
        900_000 * sum(_is_open(hours, start + i * step) for i in range(n))
        for start, n in spans
    ]


def test_incremental_and_full_pull_windows_end_yesterday():
    assert get_pull_window(Mode.INCREMENTAL, january(31)) == days(30, 30)
    assert get_pull_window("full", january(31)) == DateRange(
        date(2023, 1, 1), january(30)
    )


def test_in_utc_extends_date_range_for_timezone_offset():
    assert days(8, 12).in_utc("America/New_York") == days(8, 13)
    assert days(8, 12).in_utc("Asia/Tokyo") == days(7, 12)
    assert days(8, 12).in_utc("UTC") == days(8, 12)


def test_invalid_parameters_raise_value_error():
    with pytest.raises(ValueError, match="ends before"):
        days(2, 1)
    with pytest.raises(ValueError, match="time zone"):
        get_run_date(datetime(2024, 1, 31))
    with pytest.raises(ValueError, match="weekly"):
        get_pull_window("weekly", january(31))
