"""Test operators that avoid a naive window or join against pure Python results on skewed data."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from chatyard.operators.chats import START_COLUMN, current_chats
from chatyard.operators.components import connected_components
from chatyard.operators.following import with_following_chat
from chatyard.operators.messages import flatten, nest_messages
from chatyard.operators.quantiles import exact_percentiles
from chatyard.operators.sessions import build_partial_sessions, with_session
from chatyard.operators.versions import version_history
from chatyard.staging import Staging
from tests.rows import (
    EARLIER,
    NOW,
    at,
    chat,
    frame,
    message,
    records,
    append_chats,
    values,
)

HALF_HOUR = timedelta(minutes=30)
MICROSECOND = timedelta(microseconds=1)
BEFORE_MIDNIGHT = at("2024-01-05 20:00")


def _random_time_near_quarter_hour(rng, num_quarter_hours):
    return (
        BEFORE_MIDNIGHT
        + rng.randrange(num_quarter_hours) * HALF_HOUR / 2
        + _jitter(rng)
    )


def _jitter(rng):
    return rng.choice([-1, 0, 0, 1]) * MICROSECOND


def test_current_chats_takes_all_fields_from_latest_delivery(spark):
    deliveries = records(
        spark,
        chat("a", agentId="first", visits=1, fetched_at=NOW),
        chat("a", agentId=None, visits=2, fetched_at=NOW),
        chat("a", agentId="late", visits=3, fetched_at=EARLIER),
        chat(None),
    )
    assert values(current_chats(deliveries, "agentId", "visits")) == [("a", None, 2)]


def test_current_chats_returns_latest_load_from_chat_table(warehouse):
    append_chats(warehouse, chat("a", visits=1), loaded_at=NOW)
    append_chats(warehouse, chat("a", visits=2), loaded_at=EARLIER)
    assert values(current_chats(warehouse.chats.read(), "visits")) == [("a", 1)]


def test_nesting_undoes_flattening(warehouse):
    senders_and_times = [("visitor", 1), ("agent", 2), (None, 2), ("agent", None)]
    sorted_messages = [message(sender, sent=sent) for sender, sent in senders_and_times]
    append_chats(
        warehouse,
        chat("a", messages=sorted_messages[::-1]),
        chat("b", messages=[]),
        chat("c"),
    )
    assert values(nest_messages(flatten(warehouse.chats.read()))) == [
        ("a", sorted_messages)
    ]


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    chain = Random(1).sample(range(400), 400)
    expected = [
        set(chain),
        set(range(400, 700)),
        *({n, n + 1} for n in range(700, 720, 2)),
    ]
    edges = [
        *pairwise(chain),
        *((400, leaf) for leaf in range(400, 700)),
        *[(n, n + 1) for n in range(700, 720, 2)] * 2,
    ]
    nodes_by_component = defaultdict(set)
    with Staging(spark) as staging:
        components = connected_components(frame(spark, "a int, b int", edges), staging)
        for node, component in values(components):
            nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_following_chat_matches_brute_force_search(any_session):
    rng = Random(2)
    visitors = ["kiosk"] * 3 + ["rare", "", None]
    attempts = [
        (n, rng.choice(visitors), _random_time_near_quarter_hour(rng, 40))
        for n in range(400)
    ]
    chats = [
        (
            _random_time_near_quarter_hour(rng, 40).replace(microsecond=0),
            f"c{n}",
            rng.choice(visitors),
        )
        for n in range(40)
    ]

    def find_next_chat(attempt_id, visitor, pressed_at):
        candidates = [
            (start - pressed_at, chat_id)
            for start, chat_id, chat_visitor in chats
            if visitor
            and chat_visitor == visitor
            and pressed_at <= start <= pressed_at + HALF_HOUR
        ]
        delay, chat_id = min(candidates, default=(None, None))
        return attempt_id, chat_id, delay // MICROSECOND if candidates else None

    result_df = with_following_chat(
        frame(
            any_session, "number int, visitorId string, pressed_at timestamp", attempts
        ),
        frame(
            any_session, f"{START_COLUMN} timestamp, id string, visitorId string", chats
        ),
    )
    assert values(result_df, "number", "chat_id", "delay_us") == [
        find_next_chat(*attempt) for attempt in attempts
    ]


def test_sessions_match_sequential_sessionization(any_session):
    rng = Random(3)
    attempts = [
        (rng.choice("aaab"), _random_time_near_quarter_hour(rng, 200))
        for _ in range(200)
    ]
    expected = []
    for visitor, pressed_at in sorted(attempts):
        if (
            expected
            and expected[-1][0] == visitor
            and pressed_at - expected[-1][2] <= HALF_HOUR
        ):
            _, session_start, _, attempt_count = expected.pop()
            expected.append((visitor, session_start, pressed_at, attempt_count + 1))
        else:
            expected.append((visitor, pressed_at, pressed_at, 1))

    schema = "visitorId string, pressed_at timestamp"
    even_df, odd_df = (
        build_partial_sessions(frame(any_session, schema, attempts[n::2]))
        for n in (0, 1)
    )
    sessions = (
        with_session(even_df.union(odd_df)).select("visitorId", "session.*").distinct()
    )
    assert values(sessions) == expected


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_exact_percentiles_match_nearest_rank(spark, percent):
    rng = Random(4)
    groups = {
        "spread": [rng.randrange(10 ** rng.randrange(1, 19)) for _ in range(500)],
        "tied": [7] * 90 + [0] * 5 + [8] * 5,
        "single": [3],
    }
    rows = [(key, value) for key in groups for value in (*groups[key], None)] + [
        ("nulls", None)
    ]
    input_df = frame(spark, "key string, n long", rows)
    result_df = exact_percentiles(input_df, ["key"], "n", {"percentile": percent})
    assert dict(values(result_df)) == {
        key: sorted(group)[(len(group) * percent - 1) // 100]
        for key, group in groups.items()
    }


def test_version_history_of_chat_spanning_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    rng = Random(5)
    visits_by_chat = {
        "a": [1, 1, 2, 1],
        "hot": [rng.choice([1, 1, 1, None]) for _ in range(120)] + [3] * 60 + [4],
        "z": [1],
    }
    rows = [
        (chat_id, visits)
        for chat_id in visits_by_chat
        for visits in visits_by_chat[chat_id]
    ]
    expected = []
    for chat_id in visits_by_chat:
        start_ids = [
            record_id
            for record_id, row in enumerate(rows)
            if row[0] == chat_id and row != rows[record_id - 1]
        ]
        end_times = [
            EARLIER + timedelta(seconds=record_id) for record_id in start_ids[1:]
        ] + [None]
        expected += [
            (chat_id, n, *span)
            for n, span in enumerate(zip(start_ids, end_times), start=1)
        ]

    deliveries = records(
        session, *(chat(chat_id, visits=visits) for chat_id, visits in rows)
    )
    history = version_history(deliveries.union(deliveries.filter(col("visits") == 1)))
    assert values(history, "id", "version", "record_id", "valid_to") == expected
