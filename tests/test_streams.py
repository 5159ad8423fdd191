"""What each stream's table shows between micro-batches, as late and corrected rows arrive."""

import re
from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.sql.functions import day

from chatyard import schemas
from chatyard.session import temporary_settings
from chatyard.sources.datasets import DATASET_SCHEMAS
from chatyard.streaming import chats, presses
from chatyard.streaming.replay import replay
from chatyard.streaming.responses import append_responses, mirror_latest_pulls
from chatyard.streaming.runner import start
from chatyard.warehouse.erasure import erase_visitors
from chatyard.warehouse.quarantine import (
    RECORDS_WITHOUT_ID,
    REJECTED_RESPONSES,
    OUT_OF_WINDOW_CHATS,
)
from chatyard.warehouse.summaries import daily_summary
from chatyard.warehouse.tables import DatedTable
from tests.costs import stages_run
from tests.files import keeping_files
from tests.rows import (
    EARLIER,
    NOW,
    at,
    chat,
    days,
    frame,
    january,
    message,
    to_epoch_millis,
    response,
    append_chats,
    values,
)

_numbers = count()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Given a job and the layouts of its inputs, a function that runs it on more rows of each."""

    def attach(job, *layouts):
        def deliver(*batches):
            streams = []
            for n, (layout, rows) in enumerate(zip(layouts, batches, strict=True)):
                frame(spark, layout, rows).write.mode("append").parquet(
                    f"{tmp_path}/{n}"
                )
                streams.append(
                    spark.readStream.schema(layout).parquet(f"{tmp_path}/{n}")
                )
            start(
                spark, job(warehouse, *streams), f"{tmp_path}/checkpoint"
            ).awaitTermination()

        return deliver

    return attach


def _make_record(chat_id, start_at, fetched_at, **fields):
    return chat(
        chat_id, start_at, record_id=next(_numbers), fetched_at=fetched_at, **fields
    )


def _press(time):
    return next(_numbers), at(time), NOW, "v", "app"


def test_a_correction_moves_a_chat_and_a_late_old_version_does_not(warehouse, feed):
    append_chats(warehouse, chat(None, 1), chat("other", 9))
    deliver = feed(chats.upsert_deliveries, schemas.CHAT_RECORD)
    with keeping_files(warehouse.chats, january(9)):
        deliver([_make_record("a", 1, EARLIER), _make_record(None, 9, EARLIER)])
        deliver([_make_record("a", 2, NOW)])
        deliver([_make_record("a", None, EARLIER)])
    assert values(warehouse.chats.read(), "id", "chat_date") == [
        ("a", january(2)),
        ("other", january(9)),
        (None, january(1)),
    ]
    assert RECORDS_WITHOUT_ID.table(warehouse).read().count() == 1


def test_an_upsert_replaces_loaded_rows_on_any_date_and_changes_no_other_id(
    warehouse, feed
):
    append_chats(
        warehouse, chat("a", 1), chat("twice", 1), chat("twice", 1), chat("n", None)
    )
    deliver = feed(chats.upsert_deliveries, schemas.CHAT_RECORD)
    with keeping_files(warehouse.chats, january(1), None):
        deliver([_make_record("b", 1, NOW), _make_record("c", None, NOW)])
        deliver([_make_record("b", 1, EARLIER), _make_record("c", 1, EARLIER)])
    append_chats(warehouse, chat("a", 3))
    deliver([_make_record("a", 2, NOW)])
    stored = values(warehouse.chats.read(), "id", day("chat_date"))
    assert stored == [
        ("a", 2),
        ("b", 1),
        ("c", None),
        ("n", None),
        ("twice", 1),
        ("twice", 1),
    ]


def test_an_upsert_takes_copies_nulls_and_ids_that_look_like_numbers_or_dates(
    warehouse, feed
):
    deliver = feed(chats.upsert_deliveries, schemas.CHAT_RECORD)
    nameless = [_make_record(None, 1, NOW), _make_record(None, None, NOW)]
    number = str(nameless[0]["record_id"])
    odd = [_make_record(name, 3, NOW) for name in ("", number, "2024-01-01", "a chat")]
    moving = [
        _make_record("a", 1, EARLIER, visitorId="v"),
        _make_record("a", None, NOW),
    ]
    unnumbered = [
        chat("a", 4, fetched_at=NOW + timedelta(days=1)),
        chat(None, 4, fetched_at=NOW),
    ]
    deliver([])
    deliver((nameless + odd + moving + unnumbered + [_make_record("a", 2, None)]) * 2)
    with keeping_files(warehouse.chats, january(3), None):
        deliver(nameless)
        deliver(odd + moving)
    expected = [(record["id"], january(3), None) for record in odd] + [
        ("a", None, None)
    ]
    assert values(warehouse.chats.read(), "id", "chat_date", "visitorId") == sorted(
        expected
    )
    assert warehouse.chats.read().columns == [
        "record_id",
        "fetched_at",
        *schemas.CHAT_TABLE.names,
    ]
    held = RECORDS_WITHOUT_ID.table(warehouse).read().drop("arrival_month")
    assert values(held) == values(frame(warehouse.spark, schemas.CHAT_RECORD, nameless))


def test_an_upsert_stages_a_batch_once_and_quarantines_without_reading_its_chats(
    spark, feed
):
    deliver = feed(chats.upsert_deliveries, schemas.CHAT_RECORD)
    deliver([_make_record("0", 1, EARLIER), _make_record(None, 1, EARLIER)])
    with stages_run(spark) as stages:
        deliver(
            [
                _make_record(None, 1, NOW),
                *(_make_record(str(n), 1, NOW) for n in range(100)),
            ]
        )
    # The source for the rows and for the state; the staged chats for their ids and for the write.
    assert sum(stage.rows_read for stage in stages) // 100 == 4
    # Into the source folder, the staging and the table.
    assert sum(stage.rows_written for stage in stages) // 100 == 3


def test_an_upsert_spreads_its_chats_wider_than_its_state(spark, warehouse, tmp_path):
    delivered = frame(
        spark, schemas.CHAT_RECORD, (_make_record(str(n), 1, NOW) for n in range(100))
    )
    delivered.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(schemas.CHAT_RECORD).parquet(f"{tmp_path}/in")
    writer = chats.upsert_deliveries(warehouse, stream)
    as_if_large = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, as_if_large), stages_run(spark) as stages:
        start(
            spark, writer, f"{tmp_path}/checkpoint", state_partitions=1
        ).awaitTermination()
    assert [stage.tasks for stage in stages if stage.rows_written == 100] == [8, 8]


def _chat_of(visitor):
    said = [message(sent=to_epoch_millis(at("2024-01-03 15:00"))), message(sent=None)]
    return _make_record(
        f"c{visitor}", 3, NOW, visitorId=f"chatting {visitor}", messages=said
    )


def _press_of(visitor):
    return (
        next(_numbers),
        at(f"2024-01-0{1 + visitor % 7} 15:00"),
        NOW,
        f"v{visitor}",
        "app",
    )


SINGLE_ROW_COSTS = {
    chats.upsert_deliveries: ([_chat_of], 1),
    chats.summarise_days: ([_chat_of], 2),
    chats.feed_messages: ([_chat_of], 2),
    presses.count_demand: ([_press_of], 2),
    presses.track_sessions: ([_press_of], 2),
    presses.track_abandoned: ([_press_of, _chat_of], 2),
}


@pytest.mark.parametrize("job", SINGLE_ROW_COSTS, ids=lambda job: job.__name__)
def test_one_new_row_writes_a_row_or_two_however_many_are_stored(
    feed, monkeypatch, job
):
    makers, expected = SINGLE_ROW_COSTS[job]
    layouts = (
        schemas.CHAT_RECORD if make is _chat_of else schemas.CONTACT_ATTEMPT
        for make in makers
    )
    deliver = feed(job, *layouts)
    deliver(*([make(n) for n in range(70)] for make in makers))
    changes, insert = [], DatedTable._insert

    def counted(table, rows, overwrite):
        changes.append(insert(table, rows, overwrite))
        return changes[-1]

    monkeypatch.setattr(DatedTable, "_insert", counted)
    deliver(*([make(70)] for make in makers))
    assert sum(change.rows for change in changes) == expected


def test_the_summary_follows_a_chat_to_a_day_that_the_calendar_reform_skipped(
    warehouse, feed
):
    deliver = feed(chats.summarise_days, schemas.CHAT_RECORD)
    skipped = at("1582-10-10 12:00")
    deliver(
        [
            _make_record("a", 1, EARLIER, visitorId="v", messages=[None]),
            _make_record("b", skipped, NOW),
        ]
    )
    deliver([_make_record("a", skipped, NOW)])
    assert values(daily_summary(warehouse)) == [(skipped.date(), 2, None, 0)]


def test_an_untimed_message_lies_where_it_first_arrived_and_is_found_there(
    warehouse, feed
):
    deliver = feed(chats.feed_messages, schemas.CHAT_RECORD)
    said = [message(sent=None), message(sent=0), message(sent=1_704_000_000)]
    deliver([_make_record("a", 1, at("2024-01-02 12:00"), messages=said[:2])])
    deliver([_make_record("a", 1, NOW, messages=said)])
    stored = values(
        chats.message_feed_table(warehouse).read(), "message_timestamp_ms", "week"
    )
    assert stored == [(0, january(1)), (1_704_000_000, january(29)), (None, january(1))]


def _override_broadcast_threshold(spark, limit):
    return temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})


def _make_conversation(length):
    return _make_record(
        "a",
        1,
        NOW,
        messages=[message(sent=to_epoch_millis(NOW) + n) for n in range(length)],
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_the_feed_holds_null_and_repeated_messages_once(spark, warehouse, feed, limit):
    deliver = feed(chats.feed_messages, schemas.CHAT_RECORD)
    blank = message(None, None, None)
    empty = message(body="")
    timed = message(sent=to_epoch_millis(NOW))
    silent = [_make_record("s", 1, NOW, messages=said) for said in (None, [], [None])]
    early = _make_record(
        "a", 1, at("2024-01-02 12:00"), messages=[blank, None, timed, timed]
    )
    later = [
        _make_record(name, None, NOW, messages=[empty, blank])
        for name in ("a", "b", None)
    ]
    with _override_broadcast_threshold(spark, limit):
        deliver(silent)
        deliver([early, early, _make_record("b", 1, None, messages=[blank])])
        deliver(later)
    stored = chats.message_feed_table(warehouse).read()
    expected = [("a", ""), ("a", "hello"), ("a", None), ("b", ""), ("b", None)]
    assert values(stored, "chat_id", "message_body") == expected


def test_the_feed_reads_a_large_batch_once_and_shuffles_no_history_for_a_small_one(
    spark, feed
):
    deliver = feed(chats.feed_messages, schemas.CHAT_RECORD)
    deliver([_make_conversation(1_000)])
    with _override_broadcast_threshold(spark, "10k"):
        with stages_run(spark) as large:
            deliver([_make_conversation(2_000)])
        with stages_run(spark) as small:
            deliver([_make_conversation(2)])
    # The stored thousand and the arriving two thousand.
    assert sum(stage.rows_read for stage in large) // 1_000 == 3
    assert sum(stage.rows_shuffled for stage in small) < 10


def test_the_feed_reads_the_bodies_from_its_source_once(
    spark, warehouse, tmp_path, capsys
):
    frame(spark, schemas.CHAT_RECORD, [_chat_of(1)]).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(schemas.CHAT_RECORD).parquet(f"{tmp_path}/in")
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query = start(
            spark, chats.feed_messages(warehouse, stream), f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        query.explain()
    scans = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert sum("body" in scan for scan in scans) == 1


@pytest.mark.parametrize("job", [append_responses, mirror_latest_pulls])
def test_a_response_that_lands_again_counts_once_in_any_micro_batch(
    warehouse, feed, job
):
    deliver = feed(job, schemas.RESPONSE)
    pages = [response([chat("a", 1)]), response("<html>")]
    deliver(pages * 2)
    deliver(pages)
    assert values(warehouse.chats.read(), "id") == ["a"]
    assert REJECTED_RESPONSES.table(warehouse).read().count() == 1


def test_erasure_reaches_the_tables_of_presses(spark, warehouse):
    attempts = (
        frame(spark, schemas.CONTACT_ATTEMPT, map(_press_of, (1, 2))),
        "attempt_id",
    )
    deliveries = frame(spark, schemas.CHAT_RECORD, [_chat_of(1)]), "record_id"
    replay(partial(presses.track_sessions, warehouse), attempts)
    replay(partial(presses.track_abandoned, warehouse), attempts, deliveries)
    erase_visitors(
        warehouse,
        frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "v1")]),
        NOW,
    )
    for table in (presses.sessions_table, presses.abandoned_table):
        assert values(table(warehouse).read(), "visitorId") == ["v2"]


def test_the_state_has_the_partitions_that_were_asked_for(spark, warehouse, tmp_path):
    frame(spark, schemas.CHAT_RECORD, [_chat_of(1)]).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(schemas.CHAT_RECORD).parquet(f"{tmp_path}/in")
    writer = chats.summarise_days(warehouse, stream)
    start(
        spark, writer, f"{tmp_path}/checkpoint", state_partitions=3
    ).awaitTermination()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_a_later_pull_takes_over_its_dates_only_once_it_has_a_chat(warehouse, feed):
    deliver = feed(mirror_latest_pulls, schemas.RESPONSE)
    older = response([chat("a", 1), chat("b", 2)], days(1, 2), EARLIER)
    deliver([older, response([], days(2, 3)), response(None, days(2, 3), status=500)])
    assert values(warehouse.chats.read(), "id") == ["a", "b"]

    deliver([response([chat("stray", 1)], days(2, 3))])
    assert values(warehouse.chats.read(), "id") == ["a"]
    assert values(OUT_OF_WINDOW_CHATS.table(warehouse).read(), "id") == ["stray"]
    assert values(REJECTED_RESPONSES.table(warehouse).read(), "verdict") == [
        "request_failed"
    ]


def test_a_chat_turns_overdue_by_the_clock_and_is_cleared_by_its_reply(warehouse, feed):
    deliver = feed(chats.watch_replies, schemas.CHAT_RECORD)
    asked = at("2024-01-07 23:00")
    due = asked + timedelta(days=1)
    question = message(sent=to_epoch_millis(asked))

    deliver([_make_record("a", asked, due, messages=[question])])
    assert values(chats.overdue_replies(warehouse), "id") == []
    deliver([_make_record(None, None, due + timedelta(microseconds=1))])
    assert values(chats.overdue_replies(warehouse), "id") == ["a"]
    deliver(
        [
            _make_record(
                "a",
                asked,
                NOW,
                messages=[question, message("agent", sent=to_epoch_millis(NOW))],
            )
        ]
    )
    assert values(chats.overdue_replies(warehouse), "id") == []


def test_a_late_press_joins_two_sessions_across_the_end_of_a_week(warehouse, feed):
    deliver = feed(presses.track_sessions, schemas.CONTACT_ATTEMPT)
    first = _press("2024-01-07 23:30")
    last = _press("2024-01-08 00:30")
    deliver([first, last])
    assert values(presses.sessions_table(warehouse).read(), "attempts") == [1, 1]
    deliver([_press("2024-01-08 00:00"), last])
    sessions = presses.sessions_table(warehouse).read()
    assert values(sessions, "session_start", "last_press", "attempts") == [
        (first[1], last[1], 3)
    ]


def test_a_late_chat_clears_a_press_of_the_week_before(warehouse, feed):
    deliver = feed(
        presses.track_abandoned, schemas.CONTACT_ATTEMPT, schemas.CHAT_RECORD
    )
    placeholders = [
        _make_record("b", None, NOW, startDate=text, visitorId="v")
        for text in ("0001-01-01 00:00:00 AM", "9999-12-31 23:59:59 PM", "")
    ]
    deliver([_press("2024-01-07 23:50")], placeholders)
    assert values(presses.abandoned_table(warehouse).read(), "state") == ["weekend"]
    deliver([], [_make_record("a", at("2024-01-08 00:20"), NOW, visitorId="v")])
    assert values(presses.abandoned_table(warehouse).read()) == []
