"""Sessionize button presses using partial sessions that can be merged incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
)

from chatyard.functions.times import period_number

#: Inactivity timeout: a longer gap between a visitor's presses starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def build_partial_sessions(presses: DataFrame) -> DataFrame:
    """Compute ``session_start``, ``last_press`` and ``attempts`` per visitor and half hour.

    Presses within one half hour always belong to the same session. Pre-aggregating them leaves at
    most 48 rows per visitor per day for :func:`with_session` to sort.
    """
    half_hour = period_number(col("pressed_at"), SESSION_GAP_SECONDS).alias("half_hour")
    partial_sessions = presses.groupBy("visitorId", half_hour).agg(
        F.min("pressed_at").alias("session_start"),
        F.max("pressed_at").alias("last_press"),
        count("*").alias("attempts"),
    )
    return partial_sessions.drop("half_hour")


def with_session(partial_sessions: DataFrame) -> DataFrame:
    """Add the merged ``session`` to each partial session, as a struct of the same three fields.

    Inputs may overlap in time and may be previously merged sessions, but must not share a press.
    """
    visitor_window = Window.partitionBy("visitorId").orderBy("session_start")
    previous_end = F.max("last_press").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_us = unix_micros("session_start") - unix_micros(previous_end)
    is_new_session = coalesce(gap_us > SESSION_GAP_SECONDS * 1_000_000, lit(True))
    numbered_sessions = partial_sessions.withColumn(
        "begins", is_new_session
    ).withColumn("number", count_if("begins").over(visitor_window))
    session_window = Window.partitionBy("visitorId", "number")
    session = struct(
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("last_press").over(session_window).alias("last_press"),
        F.sum("attempts").over(session_window).alias("attempts"),
    )
    return numbered_sessions.select(*partial_sessions.columns, session.alias("session"))
