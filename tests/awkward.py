"""Generate small edge-case extracts. All data is synthetic, including the corrupted pages.

Values are drawn from short lists to force duplicate keys, timestamp ties and exact boundary values.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from chatyard import schemas
from chatyard.dates import DateRange
from chatyard.sources.datasets import DATASET_SCHEMAS
from tests.rows import (
    NOW,
    make_arrow_table,
    at,
    days,
    january,
    message,
    to_epoch_millis,
    response,
    start_text,
)

_TIMESTAMPS = [
    at(text)
    for text in (
        "2022-12-31 23:59:59",
        "2023-01-01 00:00:00",
        "2023-03-01 04:59:59",
        "2023-03-10 21:30:00",
        "2023-06-30 23:59:59",
        "2023-11-05 05:30:00",
        "2024-01-08 03:00:00",
        "2024-01-12 21:59:59",
        "2024-01-13 02:00:00",
        "2024-01-23 23:30:00",
        "2024-01-30 13:59:59",
        "2024-01-30 18:00:00",
        "2024-02-29 12:00:00",
    )
]
_TIME_GAPS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 1, 1_799, 1_800, 1_801, 86_400)
]
_UNPARSEABLE_STARTS = [
    None,
    "",
    "2024-01-30 02:30:00 PM",
    "2024-01-09 12:30:00 am",
    "2023-02-30 10:00:00 AM",
    "2024-01-30 14:30:00",
    "2024-01-30 14:30:00 PM\n",
]
_BODIES = [
    None,
    "",
    " \t\n",
    "Is the POOL  open?",
    "is the pool open?\r\n",
    "A Refund, please",
    "refunds and érefund and 𝒜refund",
    'my "deposit"\\ 😊',
    "deposit_refund",
    "4111 1111 1111 1111 or 4111-1111-1111-1111, not 4111 1111 1111 1112",
    "0 4111 1111 1111 1111 0000",
    "ÄÖ Привет",
]
_VISITORS = [None, "", " ", "v1", "V1", "v2", "v3", "é", "😊", "￮"] + [
    "7d00c0de51a7e001"
] * 5
_APPS = [None, "", "w-101", "w-101", "w-102", "w-103", "w-104", "w-105"]
_URLS = [
    None,
    "",
    "?x",
    "park.example/a",
    "https://WWW.Park.example:8080/a?b#c",
    "http://park.example/a#b?c",
    "https://www.www.other.example",
    "https:///a",
    " https://park.example",
]
_FIELD_VALUES = {
    "appId": _APPS,
    "accountId": [None, "", "acct-1", "acct-2"],
    "referrer": _URLS,
    "userAgent": [None, "Browser Mobile", "Browser"],
    "ip": [None, "10.0.0.1", "::1"],
    "page": _URLS,
    "visitorId": _VISITORS,
    "visitorName": [None, "", "  ", "\t", "Ana", " Bo "],
    "visitorPhone": [None] * 150 + ["0", "123456", "555-0100", "(555) 0100"],
    "visitorEmail": [None] * 90
    + ["", "n/a", "n/a", "ana@mail.test", " ANA@mail.test", "bo@x"],
    "agentName": [None, "", "Kim", "Kim ", "KIM"],
    "agentId": [None, "", "a1", "a1", "a2", "a3"],
    "duration": [None, -1, 0, 1, 1_800, 1_800, 3_600, 86_400, 86_401, 2**31 - 1],
    "visits": [None, -(2**31), 0, 3],
}
_BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    '{"apiStatus": "Success", "chats": [{"id": "cut',
    '{"apiStatus": "Success", "chats": []} {}',
    '{"apiStatus": "success", "chats": [{"duration": "7"}]}',
    '{"apiStatus": "Error", "apiStatusMessage": "Slow down"}',
    '{"apiStatus": "Success", "chats": {}}',
    '{"apiStatus": "Success", "chats": [null, {"id": "fine"}, 3, [], "text"]}',
    '{"apiStatus": "Success", "chats": [{"id": 1}, {"visits": 2147483648}, {"duration": 1.5}]}',
    '{"apiStatus": "Success", "chats": [{"messages": [{"timestamp": "1"}]}, {"messages": []}]}',
]
_WINDOWS = [
    *[DateRange(date(2023, 1, 1), january(30)), days(1, 31), days(8, 12), days(30, 30)]
    * 2,
    days(23, 23),
    days(24, 24),
    days(29, 29),
]
_DRIFTED_COLUMNS_DDL = "tags array<string>, rating int, department string"


def write_extracts(output_dir: Path, seed: int = 1, *, empty: bool = False) -> str:
    """Write every extract with edge-case rows (none if ``empty``) and return the directory path."""
    base_fields = [
        field for field in schemas.CHAT if field.name not in ("ip", "visitorPhone")
    ]
    drifted_schema = StructType(
        [*StructType.fromDDL(_DRIFTED_COLUMNS_DDL), *reversed(base_fields)]
    )
    for name, rows in _EdgeCaseGenerator(seed).extracts().items():
        table = make_arrow_table(
            DATASET_SCHEMAS[name] or drifted_schema, [] if empty else rows
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._pick = self._random.choice

    def extracts(self) -> dict[str, list]:
        pick, random_ts = self._pick, self._moment
        load_times = [NOW - timedelta(hours=age) for age in (0, 0, 30, 500, 7_000)]
        timezones = {
            "w-101": "Asia/Tokyo",
            "w-102": None,
            "w-103": "Mars/Base",
            "w-104": "+02:00",
        }
        return {
            "chat_records": self._with_copies(
                {"record_id": n, "fetched_at": pick(load_times), **chat}
                for n, chat in enumerate(
                    self._with_copies(self._chat() for _ in range(500))
                )
            ),
            "stored_chats": self._with_copies(
                {"ingestion_timestamp": pick(load_times[2:]), **self._chat()}
                for _ in range(150)
            ),
            "drifted_chats": self._with_copies(
                {
                    "tags": pick([None, [], ["vip", None]]),
                    "rating": pick([None, 5]),
                    **self._chat(),
                }
                for _ in range(10)
            ),
            "api_responses": [
                page for window in _WINDOWS for page in self._pull(window)
            ],
            "legacy_messages": self._with_copies(
                (self._id(), *self._message(NOW).values()) for _ in range(200)
            ),
            "contact_attempts": self._with_copies(self._press(n) for n in range(400)),
            "erasure_requests": [
                (1, NOW, "v1", "ana@MAIL.test "),
                (2, NOW, "", "n/a"),
                (3, NOW, None, None),
                (4, NOW, "v1", ""),
            ],
            "chat_reviews": [
                (
                    n,
                    self._id() or "gone",
                    random_ts(),
                    pick([None, "booking", "login"]),
                    n % 3 > 0,
                )
                for n in range(300)
            ],
            "chat_apps": [
                (app, "acct-1", None, timezone) for app, timezone in timezones.items()
            ],
        }

    def _with_copies(self, rows) -> list:
        return [row for row in rows for _ in range(self._pick([1] * 8 + [2, 3]))]

    def _id(self) -> str | None:
        return self._pick(
            [None, "", "hot", "hot", *[f"c{self._random.randrange(300)}"] * 12]
        )

    def _moment(self) -> datetime:
        return self._pick(_TIMESTAMPS) + self._pick(_TIME_GAPS)

    def _message(self, start: datetime) -> dict:
        pick = self._pick
        millis = to_epoch_millis(start + pick(_TIME_GAPS)) + pick(
            [-1, 0, 0, 1, 3 * 86_400_000]
        )
        sent_at = pick(
            [millis] * 20 + [None, 0, -1, -1_001, millis // 1_000, 2**62, -(2**63)]
        )
        sender = pick(["visitor"] * 4 + ["agent"] * 4 + ["system", "Agent", None])
        return message(
            sender, pick(_BODIES), sent_at, pick([None, "", "Kim", "Kim", "kim", "Lee"])
        )

    def _chat(self) -> dict:
        pick, start = self._pick, self._moment()
        messages = [
            pick([self._message(start)] * 9 + [None])
            for _ in range(pick([0, 1, 3, 5, 8]))
        ]
        starts = [start_text(start)] * 6 + [
            start_text(start).lower(),
            pick(_UNPARSEABLE_STARTS),
        ]
        return {
            "id": self._id(),
            "startDate": pick(starts),
            "messages": pick([self._with_copies(messages)] * 7 + [None]),
            **{name: pick(choices) for name, choices in _FIELD_VALUES.items()},
        }

    def _press(self, attempt_id: int) -> tuple:
        pick = self._pick
        event_time = (
            self._moment()
            - pick(_TIME_GAPS)
            + timedelta(microseconds=pick([-1, 0, 0, 1]))
        )
        return (
            attempt_id,
            pick([event_time] * 15 + [None]),
            NOW,
            pick(_VISITORS),
            pick(_APPS),
        )

    def _pull(self, window: DateRange) -> list[dict]:
        pick = self._pick
        fetched_at = NOW - timedelta(hours=pick(range(5)))
        bodies = [
            self._body(),
            self._body(),
            *(pick(_BAD_BODIES) for _ in range(pick([0, 4]))),
        ]
        statuses = [200] * 12 + [399, 400, None]
        return [response(body, window, fetched_at, pick(statuses)) for body in bodies]

    def _body(self) -> str:
        pick = self._pick
        extras = [
            {},
            {},
            {"id": 7},
            {"Id": None},
            {"geo": {"city": "x"}},
            {"messages": [{"a": 1}]},
        ]
        chats = [
            {name: value for name, value in self._chat().items() if value is not None}
            | extra
            for extra in self._random.choices(extras, k=pick([0, 5, 12]))
        ]
        page = {"chats": self._with_copies(chats), "apiStatus": "Success"}
        return json.dumps(
            page, indent=pick([None, 1]), ensure_ascii=pick([True, False])
        )
