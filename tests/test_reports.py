"""Test reports with hand-computed examples, non-default parameters and chat table input."""

from functools import partial

import pytest

from chatyard.functions.hours import BusinessHours
from chatyard.plans import snapshot
from chatyard.reports import agents, conversations, demand, replies, traffic, visitors
from chatyard.schemas import CONTACT_ATTEMPT
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.summaries import estimate_visitors, store_visitor_sketches
from chatyard.warehouse.upsert import upsert_chats
from tests.comparing import assert_same_rows
from tests.rows import (
    NOW,
    at,
    chat,
    frame,
    january,
    message,
    to_epoch_millis,
    records,
    values,
)


@pytest.fixture(scope="module")
def deliveries_and_table(spark, extracts):
    deliveries = snapshot.records(spark, extracts["awkward"])
    warehouse = Warehouse.scratch(spark)
    upsert_chats(warehouse, deliveries, NOW)
    return deliveries, warehouse.chats.read()


@pytest.mark.parametrize(
    "report",
    [
        agents.daily_workload,
        agents.handovers,
        conversations.transcripts,
        partial(conversations.search, words=["pool"]),
        demand.staffing,
        replies.monthly_waits,
        traffic.rollup,
        visitors.profiles,
    ],
)
def test_report_returns_same_rows_for_deliveries_and_chat_table(
    deliveries_and_table, report
):
    assert_same_rows(*(report(chats).toArrow() for chats in deliveries_and_table))


def test_business_hours_wait_excludes_weekends(any_session):
    friday = at("2024-01-05 21:30")
    monday = at("2024-01-08 14:15")
    messages = [
        message(sent=to_epoch_millis(friday)),
        message("agent", sent=to_epoch_millis(monday)),
    ]
    waits = replies.business_hours_wait_times(
        records(any_session, chat("a", friday, messages=messages)), NOW
    )
    assert values(waits, "open_wait_ms") == [45 * 60_000]


def test_overlapping_chat_time_is_counted_once_across_midnight(spark):
    intervals = [
        ("2024-01-05 23:00", 7_200),
        ("2024-01-06 00:30", 1_800),
        ("2024-01-06 01:00", 60),
    ]
    chats = [
        chat(start, at(start), agentId="a", duration=seconds)
        for start, seconds in intervals
    ]
    peak = agents.peak_concurrency(records(spark, *chats))
    assert values(peak) == [("a", 3, 2, at("2024-01-06 00:30"), 7_260)]


def test_rolling_volume_counts_distinct_visitors_with_shorter_lookback(spark):
    visits = [(1, "a"), (2, "a"), (2, ""), (3, None), (5, "a")]
    chats = [
        chat(f"c{n}", day, visitorId=visitor) for n, (day, visitor) in enumerate(visits)
    ]
    rolling_df = visitors.rolling_volume(records(spark, *chats), days=1)
    assert values(rolling_df, "chat_date", "window_chats", "window_visitors") == [
        (january(1), 1, 1),
        (january(2), 3, 2),
        (january(3), 3, 2),
        (january(5), 1, 1),
    ]


def test_identities_link_transitively_by_email_and_phone(spark):
    # These contact details are synthetic.
    contacts = [
        ("c", "ana@mail.test", "0"),
        ("b", " ANA@mail.test", None),
        ("b", "n/a", "555-0100"),
    ]
    contacts += [("a", None, "(555) 0100"), ("d", "n/a", "0")]
    chats = [
        chat(None, visitorId=v, visitorEmail=email, visitorPhone=phone)
        for v, email, phone in contacts
    ]
    groups = visitors.identity_groups(records(spark, *chats))
    assert values(groups) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_routing_uses_custom_business_hours(spark):
    saturday_morning = frame(spark, CONTACT_ATTEMPT, [(1, at("2024-01-06 07:00"))])
    berlin_hours = BusinessHours("Europe/Berlin", opens=8, workdays=6)
    assert values(demand.route_contacts(saturday_morning), "route") == ["leave_message"]
    assert values(demand.route_contacts(saturday_morning, berlin_hours), "route") == [
        "live_chat"
    ]


def test_visitor_sketches_merge_across_batches_and_ignore_duplicates(spark, warehouse):
    for batch in ([(1, "a"), (1, "")], [(1, "a"), (2, "a"), (2, "b")]):
        chats = records(
            spark, *(chat("c", day, visitorId=visitor) for day, visitor in batch)
        )
        sketches = store_visitor_sketches(warehouse, chats)
    estimates = values(estimate_visitors(sketches.read()), "grain", "visitors_estimate")
    assert estimates == [("all", 3), ("day", 2), ("day", 2), ("month", 3)]


@pytest.mark.parametrize("words", ["refund", [], ["refund", ""]])
def test_search_requires_non_empty_list_of_words(spark, words):
    with pytest.raises(ValueError, match="list of one or more words"):
        conversations.search(records(spark), words)
