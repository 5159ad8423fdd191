"""Pull a date range from the chat-history API as daily requests distributed across executors."""

from __future__ import annotations

import base64
import codecs
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
    xxhash64,
)

from chatyard import schemas
from chatyard.dates import DateRange
from chatyard.operators.chats import START_COLUMN, with_derived_columns
from chatyard.sources.json_text import BEFORE, CHAT, split_body_by_chat
from chatyard.sources.landing import land, read_landed
from chatyard.sources.request import ChatRequest
from chatyard.sources.responses import SUCCESS_STATUS, is_accepted, validate_responses
from chatyard.staging import Staging, materialize

log = logging.getLogger(__name__)

#: Maps a DataFrame of requests (see :func:`build_daily_requests`) to a DataFrame of responses. A
#: response may span several pages. A page that references a parent response in ``part_of`` is
#: valid only if that parent is accepted.
ChatSource = Callable[[DataFrame], DataFrame]

_REQUEST_FIELDS = [field.name for field in fields(ChatRequest)]
_PAGE_SCHEMA = (
    "request_id long, pulled_at timestamp, date_from date, date_to date,"
    " attempt int, page int, http_status int, body string"
)


class PullReport(NamedTuple):
    """Summary and landed responses of a day-by-day pull."""

    #: Per ``request_date``: ``chats``, ``total_messages``, ``first_start``, ``last_start`` and
    #: ``failure``. A failed day has its verdict in ``failure`` and null counts rather than zeros.
    days: DataFrame
    failed_dates: list[date]
    #: The landed responses for all days, which can be loaded as a single pull.
    responses: DataFrame


@dataclass(frozen=True)
class BasicAuth:
    """Builds Basic auth headers from an ``account:token`` file that must exist on every executor."""

    path: str

    def __call__(self) -> dict[str, str]:
        credentials = Path(self.path).read_bytes().strip()
        return {"Authorization": f"Basic {base64.b64encode(credentials).decode()}"}


@dataclass(frozen=True)
class HttpSource:
    """A :data:`ChatSource` that calls the API over HTTP.

    ``headers`` is called on the executors to keep credentials out of query plans and logs. At most
    ``connections`` requests run concurrently. Timeouts, connection errors and HTTP 429 or 5xx are
    retried after each delay in ``retry_pauses``. A final failure is also returned as a response.

    Responses are streamed. A page is emitted whenever the buffered chats reach ``page_chars``, so
    no task holds an entire high-volume day in memory.
    """

    url: str
    headers: Callable[[], Mapping[str, str]] = dict
    connections: int = 8
    timeout_seconds: float = 60
    retry_pauses: Sequence[float] = (2, 10)
    open_url: Callable = urllib.request.urlopen
    page_chars: int = 8 << 20

    def __call__(self, requests: DataFrame) -> DataFrame:
        repartitioned = requests.repartition(self.connections, "date_from")
        keyed_requests = repartitioned.withColumn(
            "request_id", xxhash64(to_json(struct("*")))
        )
        final_page_id = xxhash64("request_id", "attempt", lit(0))
        return keyed_requests.mapInPandas(self._answer, _PAGE_SCHEMA).withColumns(
            {
                "response_id": xxhash64("request_id", "attempt", "page"),
                "part_of": when(col("page") > 0, final_page_id),
            }
        )

    def _answer(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for index, params in enumerate(batch[_REQUEST_FIELDS].to_dict("records")):
                request_row = batch.iloc[[index]][["request_id", *schemas.PULL_KEY]]
                query_params = {name: value for name, value in params.items() if value}
                for attempt, page, status, body in self._get(query_params):
                    yield request_row.assign(
                        attempt=attempt, page=page, http_status=status, body=body
                    )

    def _get(self, query_params: Mapping[str, object]) -> Iterator[tuple]:
        url = f"{self.url}?{urllib.parse.urlencode(query_params)}"
        request = urllib.request.Request(url, headers=dict(self.headers()))
        for attempt, delay in enumerate([*self.retry_pauses, None]):
            for page, status, body in self._send(request):
                is_retryable = (
                    not status
                    or status >= 500
                    or status == HTTPStatus.TOO_MANY_REQUESTS
                )
                if not is_retryable or delay is None:
                    yield attempt, page, status, body
                    if page == 0:
                        return
            time.sleep(delay)

    def _send(self, request: urllib.request.Request) -> Iterator[tuple]:
        """Send a request and yield each page's number, status and body. The final page is 0."""
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                chunks = iter(partial(response.read, self.page_chars), b"")
                for page, body in self._pages(
                    codecs.iterdecode(chunks, "utf-8", "replace")
                ):
                    yield page, response.status, body
        except urllib.error.HTTPError as error:
            yield 0, error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            yield 0, None, None

    def _pages(self, chunks: Iterator[str]) -> Iterator[tuple[int, str]]:
        """Yield full pages in new envelopes, then the remaining chats in the original envelope."""
        prefix, chats, buffered_chars, page = "", [], 0, 0
        for kind, text in split_body_by_chat(chunks):
            if kind == BEFORE:
                prefix = text
            elif kind == CHAT:
                if buffered_chars >= self.page_chars and text.strip():
                    page += 1
                    yield page, f'{{"apiStatus":"{SUCCESS_STATUS}","chats":[{",".join(chats)}]}}'
                    chats, buffered_chars = [], 0
                chats.append(text)
                buffered_chars += len(text)
            else:
                yield 0, prefix + ",".join(chats) + text


def build_daily_requests(
    spark: SparkSession, request: ChatRequest, pulled_at: datetime
) -> DataFrame:
    """Build one request row per date, with ``pulled_at`` and the :class:`ChatRequest` fields."""
    if not (request.date_from and request.date_to):
        raise ValueError("a day-by-day pull needs both date_from and date_to")
    days = DateRange(request.date_from, request.date_to).calendar(spark, "date_from")
    return days.withColumns(
        {
            "date_to": col("date_from"),
            "app_id": lit(request.app_id).cast("string"),
            "visitor_id": lit(request.visitor_id).cast("string"),
            "timezone": lit(request.timezone).cast("string"),
            "pulled_at": lit(pulled_at),
        }
    )


def fetch_and_land_responses(
    source: ChatSource, requests: DataFrame, pull: ChatRequest, landing_dir: str
) -> None:
    """Fetch responses from ``source`` and land them under the full date range of ``pull``.

    If landed under their own dates, they would be read back as separate pulls, and each would
    delete the evening chats loaded by the previous one.
    """
    with Staging(requests.sparkSession) as staging:
        responses = source(requests)
        if "part_of" in responses.columns:
            responses = _resolve_page_attempts(staging.keep(responses))
        metadata_cols = {
            "request_date": col("date_from"),
            "selective": lit(pull.is_selective),
        }
        window_cols = {"date_from": lit(pull.date_from), "date_to": lit(pull.date_to)}
        land(responses.withColumns(metadata_cols | window_cols), landing_dir)


def _resolve_page_attempts(pages: DataFrame) -> DataFrame:
    """Mark the pages of rejected responses as failed and drop pages from superseded attempts."""
    final_pages = pages.where(isnull("part_of"))
    verdicts = validate_responses(final_pages).select(
        col("response_id").alias("part_of"), "verdict"
    )
    # Safe to broadcast because there is only one row per day.
    child_pages = pages.join(broadcast(verdicts), "part_of")
    child_pages = child_pages.withColumn(
        "http_status", when(is_accepted(), col("http_status"))
    )
    return final_pages.unionByName(child_pages.drop("verdict"))


def pull_by_day(
    spark: SparkSession,
    source: ChatSource,
    request: ChatRequest,
    pulled_at: datetime,
    landing_dir: str,
) -> PullReport:
    """Fetch each requested date from ``source``, land the responses and return a report.

    A single request for a long date range would send one huge response to one task, and a failure
    would lose every day. The report is computed from the landed files.
    """
    requests = build_daily_requests(spark, request, pulled_at)
    fetch_and_land_responses(source, requests, request, landing_dir)
    same_window = (col("date_from") == request.date_from) & (
        col("date_to") == request.date_to
    )
    same_pull = (col("pulled_at") == pulled_at) & (
        col("selective") == request.is_selective
    )
    landed = read_landed(spark, landing_dir).where(same_window & same_pull)
    daily_summary = materialize(
        _summarize_requests(requests, validate_responses(landed)), "pull-report"
    )
    failed_rows = (
        daily_summary.where(col("failure").isNotNull()).select("request_date").collect()
    )
    failed_dates = sorted(row.request_date for row in failed_rows)
    if failed_dates:
        log.warning("requests failed for %s", ", ".join(map(str, failed_dates)))
    return PullReport(
        daily_summary, failed_dates, landed.select(*schemas.RESPONSE.names)
    )


def _summarize_requests(requests: DataFrame, validated: DataFrame) -> DataFrame:
    exploded = posexplode_outer("chats").alias("index", "chat")
    chats = validated.select(
        col("request_date").alias("date_from"), "verdict", exploded
    )
    daily_stats = (
        with_derived_columns(chats.select("date_from", "verdict", "index", "chat.*"))
        .groupBy("date_from")
        .agg(
            count("index").alias("chats"),
            coalesce(F.sum("message_count"), lit(0)).alias("total_messages"),
            F.min(START_COLUMN).alias("first_start"),
            F.max(START_COLUMN).alias("last_start"),
            F.min(when(~is_accepted(), col("verdict"))).alias("rejection"),
        )
    )
    failure = when(col("chats").isNull(), "no_response").otherwise(col("rejection"))
    metric_cols = ("chats", "total_messages", "first_start", "last_start")
    return requests.join(daily_stats, "date_from", "left").select(
        col("date_from").alias("request_date"),
        *(when(failure.isNull(), col(name)).alias(name) for name in metric_cols),
        failure.alias("failure"),
    )
