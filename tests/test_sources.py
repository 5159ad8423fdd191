"""Tests for response validation, landing and API pulls, with fake data, errors and credentials."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, repeat, replace

from chatyard import schemas
from chatyard.operators.chats import normalize, with_derived_columns
from chatyard.reports.pulls import schema_drift
from chatyard.sources import landing
from chatyard.sources.api import BasicAuth, HttpSource, pull_by_day
from chatyard.sources.datasets import DATASET_SCHEMAS
from chatyard.sources.erasure import erase_landed
from chatyard.sources.json_text import split_body_by_chat
from chatyard.sources.request import ChatRequest
from chatyard.sources.responses import (
    extract_accepted_chats,
    validate_responses,
    get_latest_pull,
    rejected,
    recover_valid_chats,
)
from tests.rows import (
    EARLIER,
    NOW,
    at,
    chat,
    days,
    frame,
    january,
    records,
    response,
    responses,
    values,
)


def _make_response_body(chats):
    return f'{{"apiStatus": "Success", "chats": {chats}}}'


EXPECTED_STATUSES = {
    _make_response_body("[]"): "accepted",
    _make_response_body("null"): "accepted",
    '\n {"apiStatus":\n"Success"} \n': "accepted",
    _make_response_body(
        '[{"id": 5, "visitorName": {"a": [1]}, "new": 1.5, "messages": [null, {}]}]'
    ): "accepted",
    _make_response_body(
        '[{"duration": -2147483648, "messages": [{"timestamp": 4294967296}]}]'
    ): "accepted",
    _make_response_body(
        f'[{{"id": {"7" * 1_100}, "new": {"[" * 1_100}{"]" * 1_100}}}]'
    ): "accepted",
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "<html></html>": "bad_json",
    f"[{_make_response_body('[]')}]": "bad_json",
    _make_response_body("[]")[:-1]: "bad_json",
    _make_response_body("[]") + "x": "bad_json",
    _make_response_body("[]") + "," + _make_response_body("[]"): "bad_json",
    _make_response_body("[]") + "]}": "bad_json",
    _make_response_body('[{"duration": "7"}]')[:-2]: "bad_json",
    "{'apiStatus': 'Success'}": "bad_json",
    "{}": "api_error",
    '{"apiStatus": "success"}': "api_error",
    '{"APISTATUS": "Success"}': "api_error",
    '{"chats": 3, "apiStatus": "Error"}': "api_error",
    _make_response_body("{}"): "bad_types",
    _make_response_body('""'): "bad_types",
    _make_response_body("[null]"): "bad_types",
    _make_response_body("[[]]"): "bad_types",
    _make_response_body('[{"duration": "7"}]'): "bad_types",
    _make_response_body('[{"duration": ""}]'): "bad_types",
    _make_response_body('[{"duration": 7.0}]'): "bad_types",
    _make_response_body('[{"visits": true}]'): "bad_types",
    _make_response_body('[{"visits": 2147483648}]'): "bad_types",
    _make_response_body('[{"messages": {}}]'): "bad_types",
    _make_response_body('[{"messages": ["hello"]}]'): "bad_types",
    _make_response_body(
        '[{"messages": [{"timestamp": 9223372036854775808}]}]'
    ): "bad_types",
}


def test_validation_classifies_response_bodies(any_session):
    validated_df = validate_responses(
        responses(any_session, *map(response, EXPECTED_STATUSES))
    )
    assert dict(values(validated_df, "body", "verdict")) == EXPECTED_STATUSES


def test_failed_request_is_rejected_regardless_of_body(spark):
    pages_df = responses(
        spark, *(response([chat("a")], status=code) for code in (399, 400, None))
    )
    assert values(
        validate_responses(pages_df), "http_status", "verdict", "chat_count"
    ) == [
        (399, "accepted", 1),
        (400, "request_failed", 0),
        (None, "request_failed", 0),
    ]


def test_api_message_is_set_only_for_api_errors(spark):
    bodies = [
        '{"apiStatusMessage": "No"}',
        "{}",
        '{"apiStatus":"Success","apiStatusMessage":"Ok"}',
    ]
    validated_df = validate_responses(responses(spark, *map(response, bodies)))
    assert values(validated_df, "api_message") == ["No", "Unknown error", None]


def test_invalid_chat_rejects_only_its_page_and_valid_chats_are_recoverable(spark):
    invalid_page = response([chat("a"), chat("b", duration="7"), None, chat("c")])
    validated_df = validate_responses(
        responses(spark, invalid_page, response([chat("d"), chat(5)]))
    )
    assert values(extract_accepted_chats(validated_df), "position", "id") == [
        (1, "d"),
        (2, "5"),
    ]
    assert values(rejected(validated_df), "body") == [invalid_page["body"]]
    assert values(recover_valid_chats(rejected(validated_df)), "position", "id") == [
        (1, "a"),
        (4, "c"),
    ]


def test_latest_pull_matches_exact_window_and_includes_failures(spark):
    failed = response(None, days(1, 2), EARLIER, status=None)
    older = response([chat("a")], days(1, 2), at("2024-01-03 06:00"))
    wider = response([chat("b")], days(1, 3), NOW)
    latest_df = get_latest_pull(responses(spark, older, failed, wider), days(1, 2))
    assert values(latest_df, "response_id") == [failed["response_id"]]


def test_landing_preserves_raw_responses(any_session, tmp_path):
    pulled_at = at("2024-01-31 06:00:00.123456")
    bodies = [*EXPECTED_STATUSES, 'a\r\n"b"\u2028\0😊']
    pages_df = responses(
        any_session, *(response(body, days(1, 2), pulled_at) for body in bodies)
    )
    failed_df = responses(any_session, response(None, status=None))
    landing.land(pages_df, str(tmp_path))
    landing.land(failed_df, str(tmp_path))

    assert values(landing.read_responses(any_session, str(tmp_path))) == values(
        pages_df.union(failed_df)
    )
    landed = landing.read_chats(any_session, str(tmp_path))
    assert landed.chats.count() == 3
    assert landed.rejected.count() == 2 + sum(
        v != "accepted" for v in EXPECTED_STATUSES.values()
    )


def test_landing_does_not_truncate_large_body(spark, tmp_path):
    prefix, suffix = _make_response_body('[{"messages": [{"body": "PASTE"}]}]').split(
        "PASTE"
    )
    body = concat(lit(prefix), repeat("body", 25_000_000), lit(suffix))
    landing.land(
        responses(spark, response("x")).withColumn("body", body), str(tmp_path)
    )
    chats_df = landing.read_chats(spark, str(tmp_path)).chats
    assert values(chats_df, length(col("messages.body")[0])) == [25_000_000]


def test_schema_drift_and_chat_recovery_handle_large_messages(spark):
    large_chat = chat("a", new=1, messages=[{"body": "PASTE", "seen": True}])
    pages_df = responses(
        spark,
        response([large_chat]),
        response([large_chat, chat("b", visits="x"), chat("c")]),
    )
    pages_df = pages_df.withColumn(
        "body", replace("body", lit("PASTE"), repeat(lit("x"), 25_000_000))
    )
    assert values(schema_drift(pages_df), "level", "field") == [
        ("chat", "new"),
        ("message", "seen"),
    ]
    assert values(
        recover_valid_chats(rejected(validate_responses(pages_df))), "id"
    ) == ["a", "c"]


def test_externally_saved_bodies_are_read_as_one_pull(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        _make_response_body(json.dumps([chat("a")], indent=2))
    )
    (tmp_path / "2.json").write_text("Gateway Timeout")
    validated_df = validate_responses(
        landing.read_saved_bodies(spark, str(tmp_path), days(1, 2), NOW)
    )
    assert values(validated_df, "verdict", "chat_count") == [
        ("accepted", 1),
        ("bad_json", 0),
    ]


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (ChatRequest(app_id="", visitor_id=""), ["evening", "noon", "undated"]),
        (ChatRequest(app_id="w1"), ["noon", "undated"]),
        (ChatRequest(app_id="w1", visitor_id="v1"), ["undated"]),
        (ChatRequest(january(5), january(5)), ["evening", "noon"]),
        (ChatRequest(january(5), january(5), timezone=None), ["noon"]),
        (ChatRequest(date_from=january(6), timezone="Asia/Tokyo"), ["evening", "noon"]),
        (ChatRequest(date_to=january(4)), []),
    ],
)
def test_request_filters_match_source_behaviour(spark, wanted, ids):
    chats_df = records(
        spark,
        chat("noon", at("2024-01-05 17:00"), appId="w1", visitorId="V1"),
        chat("evening", at("2024-01-06 04:59:59")),
        chat("undated", None, appId="w1", visitorId="v1"),
    )
    assert values(wanted.select(with_derived_columns(chats_df)), "id") == ids


def test_normalize_returns_all_columns_for_empty_input(spark):
    assert set(schemas.CHAT_TABLE.names) < set(normalize(records(spark)).columns)


def test_pull_by_day_retries_and_distinguishes_failed_from_empty_days(
    any_session, tmp_path
):
    attempted_days = set()

    def fake_open_url(request, timeout):
        params = dict(parse_qsl(urlsplit(request.full_url).query))
        day = params["date_from"]
        assert params == {
            "date_from": day,
            "date_to": day,
            "app_id": "w 1",
            "timezone": "UTC",
        }
        assert (request.get_header("Authorization"), timeout) == (
            "Basic ZGVtbzpub25l",
            60,
        )
        if day == "2024-01-03" or day not in attempted_days:
            attempted_days.add(day)
            raise TimeoutError
        if day == "2024-01-04":
            raise HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"busy"))
        chats = (
            [{"id": "a", "messages": [None]}, {"id": "b"}]
            if day == "2024-01-01"
            else []
        )
        http_response = io.BytesIO(
            json.dumps({"apiStatus": "Success", "chats": chats}).encode()
        )
        http_response.status = 200
        return http_response

    (tmp_path / "secret").write_text("demo:none\n")
    auth = BasicAuth(f"{tmp_path}/secret")
    source = HttpSource(
        "https://chat.test", auth, 2, retry_pauses=[0], open_url=fake_open_url
    )
    request = ChatRequest(
        january(1), january(4), app_id="w 1", visitor_id="", timezone="UTC"
    )
    report = pull_by_day(any_session, source, request, NOW, f"{tmp_path}/landing")

    assert report.failed_dates == [january(3), january(4)]
    assert values(
        report.days, F.day("request_date"), "chats", "total_messages", "failure"
    ) == [
        (1, 2, 1, None),
        (2, 0, 0, None),
        (3, None, None, "request_failed"),
        (4, None, None, "request_failed"),
    ]
    assert values(report.responses, "http_status") == [200, 200, 503, None]


@given(
    st.lists(
        st.text('"\\[]{},é ') | st.dictionaries(st.just("chats"), st.lists(st.none()))
    ),
    st.data(),
)
def test_body_is_split_at_chat_boundaries_for_any_chunk_size(chats, data):
    body = json.dumps({"x": {"chats": [1]}, "y": "chats", "chats": chats, "z": [2, 3]})
    size = data.draw(st.integers(1, len(body)))
    prefix, *chat_texts, suffix = (
        t
        for _, t in split_body_by_chat(
            body[n : n + size] for n in range(0, len(body), size)
        )
    )
    assert prefix + ",".join(chat_texts) + suffix == body
    assert [json.loads(text) for text in chat_texts if text] == chats


def test_large_response_lands_in_bounded_pages_accepted_only_on_success(
    spark, tmp_path
):
    ids = [f"é{n:03}" for n in range(300)]
    body = json.dumps(
        {"chats": [chat(chat_id) for chat_id in ids], "apiStatus": "Success"},
        ensure_ascii=False,
    )
    bodies = {
        "1": body,
        "2": body[:-900],
        "3": body.replace("Success", "Error"),
        "4": body,
    }
    interrupted = []

    class FlakyResponse(io.BytesIO):
        status = 200

        def read(self, size):
            if self.day == "4" and self.tell() > 5_000 and not interrupted:
                interrupted.append(True)
                raise TimeoutError
            return super().read(size)

    def fake_open_url(request, timeout):
        day = dict(parse_qsl(urlsplit(request.full_url).query))["date_from"][-1]
        http_response = FlakyResponse(bodies[day].encode())
        http_response.day = day
        return http_response

    source = HttpSource(
        "https://chat.test", retry_pauses=[0], open_url=fake_open_url, page_chars=999
    )
    report = pull_by_day(
        spark, source, ChatRequest(january(1), january(4)), NOW, str(tmp_path)
    )
    assert report.failed_dates == [january(2), january(3)]
    assert values(
        extract_accepted_chats(validate_responses(report.responses)), "id"
    ) == sorted(ids * 2)
    assert max(values(report.responses, length("body"))) < 1_200
    assert report.responses.count() == len(set(values(report.responses, "response_id")))


def test_erasure_removes_visitor_data_from_all_landed_files(spark, tmp_path):
    target_chats = '{"visitorId": 77}, {"visitorEmail": " \\u0041na@mail.test"}'
    other_chats = ' {"visitorId": 77.0, "n": 1e400}, null, {"visitorId": ""}'
    expected_bodies = {
        _make_response_body(f"[{target_chats},{other_chats}]"): _make_response_body(
            f"[{other_chats}]"
        ),
        f'{{"chats": [{target_chats}], "more": [1]}}': '{"chats": [], "more": [1]}',
        _make_response_body(f"[{target_chats}]")[:-1]: None,
        f"[{_make_response_body(f'[{target_chats}]')}]": None,
        "<html>": "<html>",
    }
    pages = [
        *map(response, expected_bodies),
        response([chat("a", visitorId="7")], days(2, 2)),
    ]
    landing.land(responses(spark, *pages), str(tmp_path))
    unaffected_files = set(tmp_path.glob("*=2024-01-02/*"))
    requests_df = frame(
        spark,
        DATASET_SCHEMAS["erasure_requests"],
        [(1, NOW, "77", "ana@mail.test"), (2, NOW, "")],
    )

    changes = [
        values(erase_landed(requests_df, str(tmp_path)), "action", "removed_chats")
        for _ in range(2)
    ]
    assert changes == [[("cleared", 0)] * 2 + [("edited", 2)] * 2, []]
    assert values(landing.read_responses(spark, str(tmp_path))) == [
        tuple(
            {**page, "body": expected_bodies.get(page["body"], page["body"])}.values()
        )
        for page in pages
    ]
    assert not any("mail.test" in path.read_text() for path in tmp_path.rglob("*.json"))
    assert unaffected_files and unaffected_files == set(tmp_path.glob("*=2024-01-02/*"))
