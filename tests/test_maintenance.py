"""Tests for warehouse maintenance operations. Contact details and card numbers are synthetic."""

from functools import partial

from pyspark.sql.functions import col, lit

from chatyard.schemas import CHAT_TABLE
from chatyard.sources.datasets import DATASET_SCHEMAS
from chatyard.streaming.chats import feed_messages, summarise_days
from chatyard.streaming.replay import replay
from chatyard.warehouse import cleanup, loads, privacy
from chatyard.warehouse.batch import record_verdicts
from chatyard.warehouse.erasure import erase_visitors, erasure_log
from chatyard.warehouse.legacy import fold_in_messages, orphan_messages
from chatyard.warehouse.quarantine import (
    RECORDS_WITHOUT_ID,
    quarantine_records_without_id,
)
from chatyard.warehouse.upsert import upsert_chats
from chatyard.warehouse.validation import validate_and_store_records
from tests.files import keeping_files
from tests.rows import (
    NOW,
    at,
    chat,
    days,
    frame,
    january,
    message,
    records,
    response,
    responses,
    append_chats,
    values,
)


def test_delete_range_returns_row_count_and_skips_undated_chats(warehouse):
    append_chats(warehouse, *(chat("c", day) for day in (1, 2, 2, 4, 5, None)))
    with keeping_files(warehouse.chats, january(1), january(5), None):
        assert [cleanup.delete_range(warehouse, days(2, 4)) for _ in range(2)] == [3, 0]
    assert values(warehouse.chats.read(), "chat_date") == [january(1), january(5), None]


def test_dedupe_keeps_latest_load_and_rewrites_only_affected_partitions(warehouse):
    append_chats(warehouse, chat("moved", None), chat(None, 1), chat("clean", 2))
    latest = [
        chat("moved", 3),
        chat(None, 1),
        chat(None, 1),
        chat("tie"),
        chat("tie", visits=2),
    ]
    append_chats(warehouse, *latest, loaded_at=NOW)
    with keeping_files(warehouse.chats, january(2), january(3), january(5)):
        assert [cleanup.remove_copies(warehouse) for _ in range(2)] == [2, 0]
    assert values(warehouse.chats.read(), "id") == [
        "clean",
        "moved",
        "tie",
        "tie",
        None,
        None,
    ]


def test_repair_appends_to_correct_partition_and_counts_unrepaired_rows(warehouse):
    afternoon = chat("afternoon", startDate="2024-01-05 02:30:00 PM")
    append_chats(
        warehouse,
        chat("dated", 5),
        afternoon,
        afternoon,
        chat("hopeless", startDate="soon"),
    )
    with keeping_files(warehouse.chats, january(5)):
        assert [cleanup.repair_undated(warehouse) for _ in range(2)] == [(2, 1), (0, 1)]
    assert values(warehouse.chats.read_dates([None]), "id") == ["hopeless"]
    assert warehouse.chats.read_dates([january(5)]).count() == 3


def test_upsert_moves_a_corrected_chat_and_quarantines_records_without_an_id(
    spark, warehouse
):
    append_chats(
        warehouse,
        chat("a", 1, visits=1),
        chat("a", None),
        chat("other", 2),
        chat(None, 2),
    )
    deliveries = records(
        spark, chat("a", 1), chat("a", 3), chat("new", None), chat(None, 4)
    )
    with keeping_files(warehouse.chats, january(2)):
        assert [upsert_chats(warehouse, deliveries, NOW) for _ in range(2)] == [
            (1, 1),
            (0, 2),
        ]
    assert values(warehouse.chats.read(), "id", "chat_date", "visits") == [
        ("a", january(3), None),
        ("new", None, None),
        ("other", january(2), None),
        (None, january(2), None),
    ]
    assert values(RECORDS_WITHOUT_ID.table(warehouse).read(), "record_id") == [3]


def test_erasure_logs_each_request_without_personal_data(spark, warehouse):
    append_chats(
        warehouse,
        chat("by both", 1, visitorId="v1", visitorEmail="ana@mail.test"),
        chat("by id", None, visitorId="v1", visitorEmail="shared@mail.test"),
        chat("by email", 1, visitorId="v2", visitorEmail=" ANA@mail.test"),
        chat("neighbour", 1, visitorId="v2", visitorEmail="shared@mail.test"),
        chat("placeholder", 2, visitorId="", visitorEmail="n/a"),
    )
    null_id_df = records(spark, chat(None, visitorId="v1"), chat(None, visitorId="v2"))
    quarantine_records_without_id(warehouse, null_id_df)
    requests = [
        (1, NOW, "v1", "Ana@mail.test"),
        (2, NOW, "v1", None),
        (3, NOW, "", "n/a"),
    ]

    with keeping_files(warehouse.chats, january(2)):
        assert (
            erase_visitors(
                warehouse,
                frame(spark, DATASET_SCHEMAS["erasure_requests"], requests),
                NOW,
            )
            == 3
        )

    assert values(warehouse.chats.read(), "id") == ["neighbour", "placeholder"]
    assert values(RECORDS_WITHOUT_ID.table(warehouse).read(), "visitorId") == ["v2"]
    log_df = erasure_log(warehouse).read().drop("erased_at", "erased_on")
    assert values(log_df) == [(1, 3), (2, 2), (3, 0)]


def test_erasure_cascades_to_flattened_messages(spark, warehouse):
    messages = [message()]
    append_chats(
        warehouse,
        chat("a", visitorEmail="ana@x", messages=messages),
        chat("b", messages=messages),
    )
    loads.rebuild_messages(warehouse, warehouse.chats.read())
    requests_df = frame(
        spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, None, "ana@x")]
    )
    erase_visitors(warehouse, requests_df, NOW)
    assert values(warehouse.messages.read(), "chat_id") == ["b"]


def test_erasure_does_not_match_messages_on_chat_id_alone(spark, warehouse):
    def make_chat(chat_id, visitor, day=1):
        email = f"{visitor}@mail.test"
        messages = [message(body=visitor)]
        return chat(
            chat_id, day, visitorId=visitor, visitorEmail=email, messages=messages
        )

    append_chats(
        warehouse,
        *(
            make_chat(chat_id, v)
            for chat_id in ("shared", None)
            for v in ("ana", "bob")
        ),
    )
    append_chats(
        warehouse, make_chat("reloaded", "ana", 2), make_chat("gone", "eve", 2)
    )
    loads.rebuild_messages(warehouse, warehouse.chats.read())
    loads.reload_window(
        warehouse,
        responses(spark, response([make_chat("reloaded", "ana", 2)])),
        days(2, 2),
        NOW,
    )
    requests_df = frame(
        spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "eve", "ana@mail.test")]
    )
    assert erase_visitors(warehouse, requests_df, NOW) == 3
    assert values(warehouse.messages.read(), "chat_id", "message_body") == [
        ("shared", "bob"),
        (None, "bob"),
    ]


def test_erasure_removes_visitor_from_all_tables(spark, warehouse):
    chats = [
        chat(
            chat_id,
            day,
            visitorId=name,
            visitorEmail=f"{name}@x",
            messages=[message(body=name)],
        )
        for name in ("ana", "bob")
        for chat_id, day in ((name, 1), (f"{name}2", None), (None, 1))
    ]
    pages = responses(
        spark, response(chats), response([*chats, chat("bad", visits="x")])
    )
    loads.backfill_window(warehouse, pages, days(1, 1), NOW)
    record_verdicts(warehouse, pages)
    validate_and_store_records(warehouse, records(spark, *chats))
    orphan_messages(warehouse).rebuild(
        frame(spark, "chat_id string", [("ana2",), ("bob2",), (None,)])
    )
    for job in (feed_messages, summarise_days):
        replay(partial(job, warehouse), (records(spark, *chats), "record_id"))

    def count_mentions(name):
        return {
            table.name: str(table.read().collect()).count(name)
            for table in warehouse.tables()
        }

    bob_counts = {
        table: count for table, count in count_mentions("bob").items() if count
    }
    erase_visitors(
        warehouse,
        frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, None, "ana@x")]),
        NOW,
    )
    assert len(bob_counts) == 8 and bob_counts.items() <= count_mentions("bob").items()
    assert not any(count_mentions("ana").values())
    assert values(orphan_messages(warehouse).read()) == ["bob2", None]
    assert values(warehouse.table("sound_records").read(), "id") == ["bob"]


def test_erasure_skips_unrelated_tables(spark, warehouse):
    unrelated_table = warehouse.table("someone_elses")
    unrelated_table.rebuild(records(spark, chat("a", visitorId="v")))
    erase_visitors(
        warehouse,
        frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "v")]),
        NOW,
    )
    assert values(unrelated_table.read(), "id") == ["a"]


def test_message_migration_backfills_empty_chats_keeps_orphans_and_drops_legacy_table(
    spark, warehouse
):
    existing_messages = [message(body="own")]
    append_chats(
        warehouse,
        chat("bare", 1, messages=[]),
        chat("whole", 2, messages=existing_messages),
        chat(None, 2),
    )
    legacy_rows = [
        (chat_id, "visitor", None, 0, "old")
        for chat_id in ("bare", "bare", "whole", "x", None)
    ]
    warehouse.messages.rebuild(
        frame(spark, DATASET_SCHEMAS["legacy_messages"], legacy_rows)
    )

    with keeping_files(warehouse.chats, january(2)):
        fold_in_messages(warehouse)
        fold_in_messages(warehouse)

    assert values(warehouse.chats.read(), "id", "messages", "message_count") == [
        ("bare", [message(body="old")], 1),
        ("whole", existing_messages, 1),
        (None, None, None),
    ]
    assert values(orphan_messages(warehouse).read(), "chat_id") == ["x", None]
    assert not warehouse.messages.exists()


def test_message_migration_accepts_current_flat_schema(warehouse):
    append_chats(warehouse, chat("a", 1, messages=[message(sent=1_999)]), chat("a", 2))
    loads.rebuild_messages(warehouse, warehouse.chats.read())
    fold_in_messages(warehouse)
    assert values(warehouse.chats.read(), "messages") == [[message(sent=1_999)]] * 2


def test_migration_erasure_and_upsert_handle_duplicates_across_files(spark, warehouse):
    for _ in range(3):
        append_chats(
            warehouse, *[chat("a", 1), chat("a", None), chat("b", 1, visitorId="v")] * 2
        )
    legacy_rows = [("a", "visitor", None, 0, "old")]
    warehouse.messages.rebuild(
        frame(spark, DATASET_SCHEMAS["legacy_messages"], legacy_rows)
    )

    fold_in_messages(warehouse)
    assert values(warehouse.chats.read(), "message_count") == [1] * 12 + [None] * 6
    requests_df = frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "v")])
    assert erase_visitors(warehouse, requests_df, NOW) == 6
    assert upsert_chats(warehouse, records(spark, chat("a", 2)), NOW) == (0, 1)
    assert values(warehouse.chats.read(), "id", "chat_date") == [("a", january(2))]
    assert warehouse.chats.read().schema == CHAT_TABLE


def test_card_masking_rewrites_only_affected_partitions(warehouse):
    messages = [None, message(body=None), message(body="use 4111-1111-1111-1111")]
    append_chats(
        warehouse,
        chat("card", 1, messages=messages),
        chat("clean", 2, messages=[message()]),
    )
    with keeping_files(warehouse.chats, january(2)):
        assert [privacy.mask_stored_card_numbers(warehouse) for _ in range(2)] == [1, 0]
    masked = [*messages[:2], message(body="use ****-****-****-****")]
    assert values(warehouse.chats.read_dates([january(1)]), "messages") == [masked]


def test_contact_details_expire_by_chat_date_with_ingestion_time_fallback(warehouse):
    append_chats(
        warehouse, chat("old undated", None, ip="::1"), loaded_at=at("2024-01-01 06:00")
    )
    append_chats(
        warehouse, *(chat(f"day {day}", day, ip="::1") for day in (1, 2, None))
    )
    with keeping_files(warehouse.chats, january(2)):
        assert [
            privacy.clear_contact_details(warehouse, january(2)) for _ in range(2)
        ] == [2, 0]
    assert values(warehouse.chats.read().dropna(subset=["ip"]), "id") == [
        "day 2",
        "day None",
    ]


def test_expired_chat_keeps_only_agent_nicknames(warehouse):
    messages = [
        message(sender, nickname="Ana")
        for sender in ("visitor", "Visitor", None, "Agent")
    ]
    append_chats(
        warehouse,
        chat("old", 1, messages=[*messages, None]),
        chat("recent", 2, messages=messages),
    )
    assert [privacy.clear_contact_details(warehouse, january(2)) for _ in range(2)] == [
        1,
        0,
    ]
    cleared = [{**msg, "nickname": None} for msg in messages[:3]]
    assert values(warehouse.chats.read(), "id", "messages") == [
        ("old", [*cleared, messages[3], None]),
        ("recent", messages),
    ]


def test_dedupe_keeps_correct_rows_in_large_file(spark, warehouse):
    range_df = spark.range(0, 100_000, numPartitions=1)
    ids_df = range_df.select((col("id") % 70_001).cast("string").alias("id"))
    warehouse.create_chat_table().append(
        ids_df.withColumns(
            {"ingestion_timestamp": lit(NOW), "chat_date": lit(january(1))}
        )
    )
    assert cleanup.remove_copies(warehouse) == 29_999
    assert values(warehouse.chats.read(), "id") == values(ids_df.distinct())


def test_validation_writes_each_record_to_exactly_one_table(spark, warehouse):
    valid_chat = chat("sound", messages=[message(sent=1), message(sent=1)])
    invalid_chat = chat(
        "", duration=-1, messages=[message(sent=2), None, message(sent=1)]
    )
    deliveries = records(spark, valid_chat, invalid_chat)
    tables = validate_and_store_records(warehouse, deliveries.union(deliveries))
    assert values(tables.sound.read(), "id") == ["sound"]
    assert values(tables.faulty.read(), "broken_rules") == [
        ["no_id", "negative_duration", "untimed_message", "messages_out_of_order"]
    ]
