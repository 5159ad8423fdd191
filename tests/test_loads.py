"""Tests for how each load type affects the chat table, its data files and the quarantine tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from chatyard import schemas
from chatyard.dates import HISTORY_START, DateRange, Mode
from chatyard.sources.landing import land, read_responses
from chatyard.warehouse import loads
from chatyard.warehouse.backlog import pull_log, replay_backlog
from chatyard.warehouse.batch import record_verdicts, validated_batch
from chatyard.warehouse.quarantine import REJECTED_RESPONSES, OUT_OF_WINDOW_CHATS
from chatyard.warehouse.resumable import BATCH_SAVED, ResumableLoad
from chatyard.warehouse.schedule import check_quality, scheduled_run
from chatyard.warehouse.summaries import daily_summary, refresh_daily_summary
from chatyard.warehouse.tables import WriteResult
from tests.costs import stages_run
from tests.files import get_files_by_date, keeping_files
from tests.rows import (
    EARLIER,
    NOW,
    at,
    chat,
    days,
    january,
    message,
    response,
    responses,
    append_chats,
    values,
)

WINDOW = days(1, 3)


@pytest.fixture
def stocked(warehouse):
    append_chats(
        warehouse,
        chat("a", 1),
        chat("b", 2),
        chat("c", 3),
        chat("z", 9),
        chat("n", None),
    )
    return warehouse


@pytest.fixture
def pull(spark):
    chats = [chat("b2", 2, messages=[message(), None]), chat("z2", 9), chat("n2", None)]
    return responses(spark, response(chats, WINDOW), response("<html>", WINDOW))


def _read_chat_ids(warehouse):
    return values(warehouse.chats.read(), "id")


def test_reload_replaces_window_and_appends_out_of_window_chats(stocked, pull, capsys):
    with keeping_files(stocked.chats, january(9), None):
        result = loads.reload_window(stocked, pull, WINDOW, NOW, show=True)

    assert _read_chat_ids(stocked) == ["b2", "n", "n2", "z", "z2"]
    assert (result.chats_pulled, result.rows_written, result.responses_rejected) == (
        3,
        3,
        1,
    )
    assert result.changed_dates == {*map(january, (1, 2, 3, 9)), None}
    expected_output = ["chat_date", "2024-01-02", "2024-01-09", "NULL"]
    assert (
        re.findall(r"^\| *([\w-]+)", capsys.readouterr().out, re.MULTILINE)
        == expected_output
    )
    rejected_df = REJECTED_RESPONSES.table(stocked).read()
    assert values(rejected_df, "verdict", "body") == [("bad_json", "<html>")]


@pytest.mark.parametrize(
    "load", [loads.reload_window, loads.backfill_window, loads.reload_source_days]
)
def test_failed_or_empty_pull_leaves_table_unchanged(spark, stocked, load):
    files_before = get_files_by_date(stocked.chats)
    failed_pull = responses(
        spark, response([], WINDOW), response([chat("x", 2)], WINDOW, status=500)
    )
    assert load(stocked, failed_pull, WINDOW, NOW).changed_dates == set()
    assert get_files_by_date(stocked.chats) == files_before


def test_backfill_is_idempotent_for_chat_and_quarantine_tables(stocked, pull):
    with keeping_files(stocked.chats, january(9), None):
        for _ in range(2):
            loads.backfill_window(stocked, pull, WINDOW, NOW)

    assert _read_chat_ids(stocked) == ["b2", "n", "z"]
    quarantined_df = OUT_OF_WINDOW_CHATS.table(stocked).read()
    assert values(quarantined_df, "id", "reason") == [
        ("n2", "undated"),
        ("z2", "outside_window"),
    ]
    assert REJECTED_RESPONSES.table(stocked).read().count() == 1


def test_backfill_with_only_out_of_window_chats_replaces_nothing(spark, stocked):
    loads.backfill_window(
        stocked, responses(spark, response([chat("z2", 9)])), WINDOW, NOW
    )
    assert _read_chat_ids(stocked) == ["a", "b", "c", "n", "z"]


def test_consecutive_source_day_reloads_do_not_drop_or_duplicate_evening_chats(
    spark, warehouse
):
    for day in (5, 6, 6, 5):
        evening = at(f"2024-01-0{day + 1} 02:00")
        page = response([chat(f"noon {day}", day), chat(f"evening {day}", evening)])
        loads.reload_source_days(warehouse, responses(spark, page), days(day, day), NOW)
    assert _read_chat_ids(warehouse) == ["evening 5", "evening 6", "noon 5", "noon 6"]


def test_append_pull_keeps_existing_chats_and_rebuilds_message_table(
    spark, stocked, pull
):
    stocked.messages.rebuild(spark.range(5))
    assert loads.append_pull(stocked, pull, NOW).chats_pulled == 3
    assert len(_read_chat_ids(stocked)) == 8
    messages_df = stocked.messages.read()
    assert len(messages_df.columns) == 11
    assert values(messages_df, "chat_id", "message_body") == [
        ("b2", "hello"),
        ("b2", None),
    ]


def test_first_run_creates_table_even_without_a_pull(spark, warehouse):
    _, report = scheduled_run(warehouse, responses(spark), NOW)
    assert warehouse.chats.read().schema == schemas.CHAT_TABLE
    columns = spark.catalog.listColumns(warehouse.chats.name)
    assert [column.name for column in columns if column.isPartition] == ["chat_date"]
    assert report.as_text() == "0 chats stored"


def test_scheduled_run_selects_pull_by_mode(spark, warehouse):
    landed_df = responses(
        spark,
        response(
            [chat("full", 30), chat("old", 2)], DateRange(HISTORY_START, january(30))
        ),
        response([chat("daily", 30, visitorId="v")], days(30, 30)),
    )
    scheduled_run(warehouse, landed_df, NOW)
    assert _read_chat_ids(warehouse) == ["full", "old"]
    _, report = scheduled_run(warehouse, landed_df, NOW, Mode.INCREMENTAL)
    assert _read_chat_ids(warehouse) == ["daily", "old"]
    assert (
        report.as_text()
        == "2 chats stored\n2024-01-30: 1 chats, 0 messages, 1 visitors"
    )


def test_quality_report_uses_seven_day_lookback_and_sorts_newest_first(warehouse):
    append_chats(warehouse, *(chat("c", day) for day in (2, 3, 10, 20, None)))
    report = check_quality(warehouse, january(10))
    assert report.total_records == 5
    assert [row.chat_date.day for row in report.recent_days.collect()] == [20, 10, 3]


def test_backlog_replay_matches_sequential_loads(spark, stocked):
    pulls = [
        (
            days(1, 4),
            [chat("p1", 1), chat("p1", 2), chat("p1 stray", 5), chat("p1", None)],
        ),
        (days(2, 2), []),
        (days(2, 5), [chat("p3", 3), chat("p3 stray", 1), chat("p3 stray", 9)]),
        (days(3, 3), [chat("p4 stray", 4)]),
    ]
    pages = [
        response(chats, window, NOW + timedelta(hours=n))
        for n, (window, chats) in enumerate(pulls)
    ]
    baseline = stocked.scratch(spark)
    baseline.chats.append(stocked.chats.read())
    for (window, _), page in zip(pulls, pages):
        loads.reload_window(baseline, responses(spark, page), window, page["pulled_at"])

    replay_backlog(stocked, responses(spark, *pages))
    assert values(stocked.chats.read()) == values(baseline.chats.read())
    assert values(pull_log(stocked).read(), "outcome") == ["applied"] * 3 + ["skipped"]
    assert replay_backlog(stocked, responses(spark, *pages)) == WriteResult()


def test_late_arriving_pull_does_not_overwrite_newer_data(spark, warehouse):
    newer = response([chat("new", 2)], days(2, 2), NOW)
    older = response([chat("kept", 1), chat("outdated", 2)], days(1, 2), EARLIER)
    replay_backlog(warehouse, responses(spark, newer))
    replay_backlog(warehouse, responses(spark, newer, older))
    assert _read_chat_ids(warehouse) == ["kept", "new"]


def test_replay_is_idempotent_and_independent_of_page_arrival_order(spark, stocked):
    first_page = response([chat("new", 2), chat("stray", 1)], days(2, 2))
    late_page = response([chat("late", 2), chat("late", None)], days(2, 2))
    late_pull = response([chat("older", 1), chat("outdated", 2)], days(1, 2), EARLIER)
    empty = response([], days(3, 3))
    nonempty = response([chat("filled", 3)], days(3, 3))
    replay_backlog(stocked, responses(spark, first_page, empty))
    landed_df = responses(
        spark, first_page, empty, late_page, late_page, late_pull, nonempty
    )
    replay_backlog(stocked, landed_df)
    assert replay_backlog(stocked, landed_df) == WriteResult()
    assert _read_chat_ids(stocked) == [
        "filled",
        "late",
        "late",
        "n",
        "new",
        "older",
        "stray",
        "z",
    ]


def test_replaying_late_page_scans_previously_landed_data_once(
    spark, warehouse, tmp_path
):
    landing_dir, body_size = str(tmp_path), 2_000_000
    land(
        responses(
            spark, response([chat("long", messages=[message(body="x" * body_size)])])
        ),
        landing_dir,
    )
    replay_backlog(warehouse, read_responses(spark, landing_dir))
    land(responses(spark, response([chat("late")])), landing_dir)
    with stages_run(spark) as stages:
        replay_backlog(warehouse, read_responses(spark, landing_dir))
    assert _read_chat_ids(warehouse) == ["late", "long"]
    assert sum(stage.bytes_read for stage in stages) // body_size == 1


@pytest.mark.parametrize(
    "view",
    [lambda df: df, lambda df: df.union(df), lambda df: df.distinct()],
    ids=["as landed", "twice", "distinct"],
)
def test_replay_detects_new_pages_in_file_with_applied_pages(
    spark, warehouse, tmp_path, view
):
    landing_dir = f"{tmp_path}/100% a+b é"
    applied = response([chat("a", 2)])
    late = response([chat("late", None), chat(None, 2)])
    land(responses(spark, applied), landing_dir)
    replay_backlog(warehouse, view(read_responses(spark, landing_dir)))
    mixed_df = responses(
        spark, applied, late, response([]), response(None, status=None)
    )
    land(mixed_df.coalesce(1), landing_dir)
    land(responses(spark, late), landing_dir)
    landed_df = view(read_responses(spark, landing_dir))
    with keeping_files(warehouse.chats, january(2)):
        replay_backlog(warehouse, landed_df)
    assert replay_backlog(warehouse, landed_df) == WriteResult()
    assert _read_chat_ids(warehouse) == ["a", "late", None]
    assert values(pull_log(warehouse).read(), "chats") == [0, 0, 1, 2]
    assert values(REJECTED_RESPONSES.table(warehouse).read(), "verdict") == [
        "request_failed"
    ]


def test_extra_message_field_with_wrong_type_is_null_without_failing_batch(
    spark, warehouse
):
    messages = [
        {"seen": True},
        {"seen": "true"},
        {"seen": 1},
        {"seen": {}},
        {"Seen": True},
        None,
    ]
    page = responses(spark, response([chat("a", messages=messages)]))
    with validated_batch(
        warehouse, page, NOW, StructType.fromDDL("seen boolean")
    ) as batch:
        assert values(batch.rows, "messages.seen") == [[True] + [None] * 5]


def test_resumed_load_reuses_saved_batch_and_drops_staging_tables(spark, stocked, pull):
    ResumableLoad(stocked, "monday", WINDOW).run(pull, NOW, until=BATCH_SAVED)
    updated_pull = responses(spark, response([chat("other", 2)], WINDOW))
    for _ in range(2):
        ResumableLoad(stocked, "monday", WINDOW).run(updated_pull, NOW)
    assert _read_chat_ids(stocked) == ["b2", "n", "n2", "z", "z2"]
    assert not spark.catalog.listTables(stocked.database, "*monday*")


def test_summary_refresh_recomputes_only_specified_dates(stocked):
    refresh_daily_summary(stocked, stocked.chats.read(), stocked.chats.dates())
    stocked.chats.drop_dates([january(1)])
    append_chats(stocked, chat("more", 2), chat("unnoticed", 3))
    refresh_daily_summary(stocked, stocked.chats.read(), {january(1), january(2)})
    assert values(daily_summary(stocked), "chat_date", "chat_count") == [
        (january(2), 2),
        (january(3), 1),
        (january(9), 1),
    ]


def test_response_validation_quarantines_without_loading(warehouse, pull):
    validation_table = record_verdicts(warehouse, pull)
    assert values(validation_table.read(), "verdict", "chat_count") == [
        ("accepted", 3),
        ("bad_json", 0),
    ]
    assert values(REJECTED_RESPONSES.table(warehouse).read(), "body") == ["<html>"]
    assert not warehouse.chats.exists()
