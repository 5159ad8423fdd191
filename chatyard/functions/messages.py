"""Expressions over a chat's nested ``messages`` column.

Each references only the fields it needs, so Parquet scans can use nested column pruning. This
matters most for ``body``, which accounts for most of the data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    get,
    lit,
    struct,
    transform,
    unix_millis,
)

VISITOR = "visitor"
AGENT = "agent"
SYSTEM = "system"


def message_count() -> Column:
    """Count messages, including null elements. Return null for a null array."""
    return array_size("messages.timestamp")


def message_field_by_sender(sender: str, field: str) -> Column:
    """Extract ``field`` from messages whose type exactly matches ``sender``, in array order."""
    zipped = arrays_zip(col("messages.type"), col(f"messages.{field}"))
    return F.filter(zipped, lambda message: message["type"] == sender)[field]


def opening_question() -> Column:
    """Return the body of the visitor's first message."""
    return get(message_field_by_sender(VISITOR, "body"), 0)


def visitor_text() -> Column:
    """Concatenate visitor messages with newlines, or return an empty string if there are none."""
    return concat_ws("\n", message_field_by_sender(VISITOR, "body"))


def first_exchange(start: Column, until: datetime | None = None) -> Column:
    """Return a struct of the chat's ``start_ms``, ``asked_ms`` and ``replied_ms`` timestamps.

    The question is the earliest visitor message at or after ``start``; the reply is the earliest
    agent message at or after the question. These lower bounds exclude invalid message timestamps
    (zero, or seconds instead of milliseconds). Messages after ``until`` are ignored.
    """

    def first_sent_ms(sender: str, min_ms: Column) -> Column:
        def is_in_range(sent_ms: Column) -> Column:
            if until is None:
                return sent_ms >= min_ms
            return sent_ms.between(min_ms, unix_millis(lit(until)))

        return array_min(
            F.filter(message_field_by_sender(sender, "timestamp"), is_in_range)
        )

    def build_struct(start_ms: Column, asked_ms: Column) -> Column:
        replied_ms = first_sent_ms(AGENT, asked_ms).alias("replied_ms")
        return struct(
            start_ms.alias("start_ms"), asked_ms.alias("asked_ms"), replied_ms
        )

    return _evaluate_once(
        unix_millis(start),
        lambda start_ms: _evaluate_once(
            first_sent_ms(VISITOR, start_ms),
            lambda asked_ms: build_struct(start_ms, asked_ms),
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row rather than per array element."""
    return transform(array(value), func)[0]
