"""Convert between chats with nested messages and one row per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnull,
    sort_array,
    struct,
    transform,
)

from chatyard import schemas
from chatyard.functions.times import format_epoch_millis
from chatyard.operators.chats import START_COLUMN

#: Maps each nested message field to its column name in the flat messages table.
FLAT_COLUMN_NAMES = {
    "type": "message_type",
    "nickname": "sender_nickname",
    "timestamp": "message_timestamp_ms",
    "body": "message_body",
}

_MESSAGE_SORT_ORDER = ("timestamp", "type", "nickname", "body")


def flatten_message_fields(message: Column) -> list[Column]:
    """Return the fields of a message struct, aliased to their flat column names."""
    return [message[field].alias(name) for field, name in FLAT_COLUMN_NAMES.items()]


def flatten(chats: DataFrame) -> DataFrame:
    """Explode normalized chats into rows of the messages table, one per array element.

    A chat without messages produces no rows; a null element produces a row of null message fields.
    ``message_timestamp`` is a UTC string in whole seconds; ``message_timestamp_ms`` is the exact time.
    """
    message = col("message")
    return chats.withColumn("message", explode("messages")).select(
        col("id").alias("chat_id"),
        col("visitorId").alias("visitor_id"),
        col("agentId").alias("agent_id"),
        "chat_date",
        START_COLUMN,
        *flatten_message_fields(message),
        format_epoch_millis(message["timestamp"]).alias("message_timestamp"),
        "ingestion_timestamp",
    )


def nest_messages(messages: DataFrame) -> DataFrame:
    """Aggregate flat message rows into one ``messages`` array per ``chat_id``.

    Flat rows are unordered, so the array is sorted by timestamp, type, nickname and body, ascending
    with nulls last. Each array is stored in a single row, so row size grows with the conversation.
    """
    sort_keys = [
        key
        for field in _MESSAGE_SORT_ORDER
        for key in (
            isnull(FLAT_COLUMN_NAMES[field]),
            col(FLAT_COLUMN_NAMES[field]).alias(field),
        )
    ]
    sorted_messages = transform(
        sort_array(collect_list(struct(*sort_keys))),
        lambda message: struct(
            *(message[field].alias(field) for field in schemas.MESSAGE_FIELDS)
        ),
    )
    return messages.groupBy("chat_id").agg(sorted_messages.alias("messages"))
