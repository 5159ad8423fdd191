"""Helpers to build test inputs and collect small results. All chats and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatyard import schemas
from chatyard.dates import DateRange
from chatyard.operators.chats import normalize
from chatyard.warehouse.database import Warehouse

NOW = datetime(2024, 1, 31, 18, tzinfo=UTC)
EARLIER = NOW - timedelta(days=1)

_response_ids = count(1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(moment: datetime) -> int:
    return round(moment.timestamp() * 1_000)


def january(day: int) -> date:
    return date(2024, 1, day)


def days(first: int, last: int) -> DateRange:
    return DateRange(january(first), january(last))


def start_text(moment: datetime) -> str:
    return f"{moment:%Y-%m-%d %H:%M:%S} {'AM' if moment.hour < 12 else 'PM'}"


def message(
    sender: str | None = "visitor",
    body: str | None = "hello",
    sent: int | None = 0,
    nickname: str | None = None,
) -> dict:
    return {"type": sender, "nickname": nickname, "timestamp": sent, "body": body}


def chat(
    chat_id: str | None, start: datetime | int | None = 5, **fields: object
) -> dict:
    """Build a chat. `start` is a datetime, a day of January 2024 (15:00 UTC), or None (undated)."""
    if isinstance(start, int):
        start = datetime(2024, 1, start, 15, tzinfo=UTC)
    return {"id": chat_id, "startDate": start and start_text(start), **fields}


def response(
    content: list[dict] | str | None,
    window: DateRange = days(1, 31),
    pulled_at: datetime = NOW,
    status: int | None = 200,
) -> dict:
    """Build an API response row from a list of chats (wrapped in a success body) or a raw body."""
    if isinstance(content, list):
        content = json.dumps({"apiStatus": "Success", "chats": content})
    request = {
        "pulled_at": pulled_at,
        "date_from": window.first,
        "date_to": window.last,
    }
    return {
        "response_id": next(_response_ids),
        **request,
        "http_status": status,
        "body": content,
    }


def make_arrow_table(
    schema: StructType | str, rows: Iterable[dict | tuple]
) -> pa.Table:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def records(spark: SparkSession, *chats: dict) -> DataFrame:
    """Build chat records, defaulting to sequential IDs and fetch times one second apart."""
    rows = (
        {"record_id": index, "fetched_at": EARLIER + timedelta(seconds=index), **fields}
        for index, fields in enumerate(chats)
    )
    return frame(spark, schemas.CHAT_RECORD, rows)


def responses(spark: SparkSession, *pages: dict) -> DataFrame:
    return frame(spark, schemas.RESPONSE, pages)


def append_chats(
    warehouse: Warehouse, *chats: dict, loaded_at: datetime = EARLIER
) -> None:
    df = normalize(frame(warehouse.spark, schemas.CHAT, chats), loaded_at)
    warehouse.create_chat_table().append(df)


def values(df: DataFrame, *columns: Column | str) -> list:
    """Collect rows as tuples (scalars for a single column), sorted ascending with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_nulls_last_key
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def _nulls_last_key(row: tuple) -> list:
    return [
        (cell is None, repr(cell) if isinstance(cell, list | dict) else cell)
        for cell in row
    ]


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate an expression for each input and return the results in input order."""
    df = frame(
        spark, schema, (item if isinstance(item, tuple) else (item,) for item in inputs)
    )
    return df.select(expression.alias("value")).toArrow()["value"].to_pylist()
