"""Tests for text, message and queueing expressions. Contacts and card numbers are synthetic."""

import math
from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from chatyard.functions import text
from chatyard.functions.messages import first_exchange, message_count
from chatyard.functions.queueing import erlang_staffing
from tests.rows import at, chat, evaluate, message, to_epoch_millis, records, values


def _evaluate_by_input(session, function, inputs):
    return dict(
        zip(inputs, evaluate(session, function(col("text")), "text string", inputs))
    )


def test_url_host(any_session):
    hosts = {
        "HTTPS://WWW.Park.Example:8443/a?b": "park.example",
        "http://www.www.park.example#top": "www.park.example",
        "http://park.example?next=http://other.example": "park.example",
        "http:///path": None,
        " http://park.example": None,
        "app-x://park": None,
        None: None,
    }
    assert _evaluate_by_input(any_session, text.url_host, hosts) == hosts


def test_contact_keys_are_null_for_placeholders(any_session):
    emails = {" Ana@Mail.Test ": "ana@mail.test", "n/a": None, "": None, None: None}
    phones = {
        "+1 (555) 010-0": "15550100",
        "123456": None,
        "٠١٢٣٤٥٦٧": None,
        None: None,
    }
    assert _evaluate_by_input(any_session, text.email_key, emails) == emails
    assert _evaluate_by_input(any_session, text.phone_key, phones) == phones


def test_has_any_word_matches_whole_words_literally(any_session):
    expected = {
        "REFUND!": True,
        "no_refund": True,
        "x" * 50_000 + " refund": True,
        "fee (a.b)": True,
        "axb": False,
        "refunds": False,
        "refund2": False,
        "érefund": False,
        "𝒜refund": False,
        None: None,
    }
    actual = _evaluate_by_input(
        any_session, lambda body: text.has_any_word(body, "refund", "a.b"), expected
    )
    assert actual == expected


def test_card_number_count_requires_full_digit_sequence_with_valid_checksum(
    any_session,
):
    counts = {
        "no4111111111111111x": 1,
        "4111 1111-1111 1111  4111111111111111": 2,
        "4222222222222": 1,
        "4111 1111 1111 1112": 0,
        "4111  1111 1111 1111": 0,
        "0000 4111 1111 1111 1111": 0,
        "4111 1111 1111 1111-0000": 0,
        "0 " * 50_000: 0,
        None: None,
    }
    assert _evaluate_by_input(any_session, text.card_number_count, counts) == counts


def test_masking_changes_only_the_digits_of_card_numbers(any_session):
    masked = {
        "4111 1111-1111 1111": "**** ****-**** ****",
        "a4111111111111112,4222222222222\n😊 7": "a4111111111111112,*************\n😊 7",
        "site 12": "site 12",
        "": "",
        None: None,
    }
    assert _evaluate_by_input(any_session, text.mask_card_numbers, masked) == masked


def test_message_count_distinguishes_null_from_empty(any_session):
    message_lists = [[], [None, message(sent=None)], None]
    chats = records(
        any_session, *(chat("c", messages=messages) for messages in message_lists)
    )
    assert values(chats, message_count()) == [0, 2, None]


def test_first_exchange_orders_by_timestamp_and_ignores_early_messages(any_session):
    start = at("2024-01-05 15:00")
    events = [
        ("agent", 9),
        ("agent", 7),
        ("agent", 1),
        ("Agent", 6),
        ("visitor", 5),
        ("visitor", -1),
    ]
    messages = [
        None,
        *(message(sender, sent=to_epoch_millis(start) + ms) for sender, ms in events),
    ]
    chats = records(any_session, chat("c", messages=messages))
    expected = {
        "start_ms": to_epoch_millis(start),
        "asked_ms": to_epoch_millis(start) + 5,
    }

    without_cutoff = first_exchange(lit(start))
    assert values(chats, without_cutoff) == [
        expected | {"replied_ms": to_epoch_millis(start) + 7}
    ]
    with_cutoff = first_exchange(lit(start), until=at("2024-01-05 15:00:00.006"))
    assert values(chats, with_cutoff) == [expected | {"replied_ms": None}]


def _reference_erlang_c_slots(load, handle_time):
    blocking_prob = 1.0
    for slots in count(1):
        blocking_prob = load * blocking_prob / (slots + load * blocking_prob)
        if slots > load:
            wait_prob = slots * blocking_prob / (slots - load * (1 - blocking_prob))
            service_level = 1 - wait_prob * math.exp(-(slots - load) * 60 / handle_time)
            if service_level >= 0.8:
                return slots, service_level


def test_erlang_staffing_matches_reference_implementation_across_loads(spark):
    loads = (1 / 3_600, 0.5, 1.0, 24.0, 181.3, 5_000.0, 400_000.5)
    cases = [
        (load, handle_time) for load in loads for handle_time in (1.0, 300.0, 86_400.0)
    ]
    staffing = erlang_staffing(col("load"), col("handling"), 0.8, 60)
    for case, actual in zip(
        cases, evaluate(spark, staffing, "load double, handling double", cases)
    ):
        slots, service_level = _reference_erlang_c_slots(*case)
        assert (actual["slots"], actual["level"]) == (
            slots,
            pytest.approx(service_level, rel=1e-9),
        )
