"""Match chat button presses to the next chat with a forward as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from chatyard.functions.text import non_empty
from chatyard.functions.times import DAY_SECONDS
from chatyard.operators.chats import START_COLUMN

#: A chat that starts more than this long after a press is not attributed to it.
ATTRIBUTION_WINDOW_SECONDS = 30 * 60

_MICROS_PER_SECOND = 1_000_000


def with_following_chat(presses: DataFrame, chats: DataFrame) -> DataFrame:
    """Join each press to the visitor's first chat starting at the same time or up to 30 minutes later.

    ``presses`` has ``visitorId`` and ``pressed_at``; ``chats`` has ``visitorId``, ``id`` and the
    start timestamp. Adds ``chat_id`` (ties broken by lowest id) and ``delay_us``. Both are null if
    no chat matches, or if the press has no timestamp or visitor id.

    A range join would pair every press of a hot key, such as a kiosk, with all its chats. Instead,
    both inputs are unioned into a timeline with one row per visitor and second, partitioned by
    visitor and day, and scanned in reverse. Each window partition therefore has at most one row per
    second of the day and its overlap with the next.
    """
    has_visitor_id = non_empty(col("visitorId"))
    second = col("second")
    # Chat starts are whole seconds, so rounding a press up to a whole second finds the same chat.
    just_before_press = timestamp_micros(unix_micros("pressed_at") - 1)
    presses = presses.withColumn("second", unix_seconds(just_before_press) + 1)

    press_events = presses.filter(has_visitor_id & second.isNotNull()).select(
        "visitorId", "second", floor(second / DAY_SECONDS).alias("day")
    )
    overlapping_days = sequence(
        floor((second - ATTRIBUTION_WINDOW_SECONDS) / DAY_SECONDS),
        floor(second / DAY_SECONDS),
    )
    chat_events = (
        chats.filter(has_visitor_id)
        .withColumn("second", unix_seconds(START_COLUMN))
        .select(
            "visitorId",
            "second",
            explode(overlapping_days).alias("day"),
            struct("second", "id").alias("chat"),
        )
    )
    reverse_window = Window.partitionBy("visitorId", "day").orderBy(second.desc())
    next_chats = (
        press_events.unionByName(chat_events, allowMissingColumns=True)
        .groupBy("visitorId", "day", "second")
        .agg(
            F.min("chat").alias("chat"), bool_or(col("chat").isNull()).alias("pressed")
        )
        .withColumn("chat", F.min("chat").over(reverse_window))
        .filter("pressed")
        .select("visitorId", "second", "chat")
    )

    delay_us = col("chat.second") * _MICROS_PER_SECOND - unix_micros("pressed_at")
    in_attribution_window = delay_us <= ATTRIBUTION_WINDOW_SECONDS * _MICROS_PER_SECOND
    return (
        presses.join(next_chats, ["visitorId", "second"], "left")
        .withColumn("chat_id", when(in_attribution_window, col("chat.id")))
        .withColumn("delay_us", when(in_attribution_window, delay_us))
        .drop("second", "chat")
    )
