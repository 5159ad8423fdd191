"""Streaming jobs that maintain tables from chat button presses.

Output tables are partitioned by day to limit how many rows an update rewrites. Tables that only
record received events are append-only and partitioned by week.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from chatyard.functions.hours import DESK_HOURS, BusinessHours
from chatyard.functions.text import non_empty
from chatyard.functions.times import utc_date, utc_hour, utc_week
from chatyard.operators.chats import START_COLUMN, with_derived_columns
from chatyard.operators.following import ATTRIBUTION_WINDOW_SECONDS, with_following_chat
from chatyard.operators.sessions import (
    SESSION_GAP_SECONDS,
    build_partial_sessions,
    with_session,
)
from chatyard.staging import Staging
from chatyard.streaming.runner import for_each_staged_batch
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import (
    DatedTable,
    collect_dates_agg,
    parse_partition_dates,
    null_safe_join,
)

#: Lower and upper bounds of a set of timestamps, in epoch seconds; both are None if it is empty.
TimeBounds = tuple[int | None, int | None]


def demand_table(warehouse: Warehouse) -> DatedTable:
    """Return the table of ``attempts`` and desk ``state`` per ``appId`` and UTC ``hour_start``."""
    return warehouse.dated_table("hourly_demand", "day")


def count_demand(
    warehouse: Warehouse, attempts: DataFrame, hours: BusinessHours = DESK_HOURS
) -> DataStreamWriter:
    """Maintain hourly counts of distinct attempts by event time.

    Only the apps and hours present in a micro-batch are recomputed.
    """
    presses = warehouse.dated_table("demand_presses", "week")
    demand = demand_table(warehouse)
    key_columns = ["appId", "hour_start"]
    hour = col("hour_start")

    def process_batch(batch: DataFrame, extent: TimeBounds, days: list[str]) -> None:
        weeks = presses.append(batch.distinct()).dates
        presses_in_range = presses.read_dates(weeks).filter(
            hour.between(*_pad_time_bounds(extent))
        )
        counts = (
            null_safe_join(presses_in_range, batch, key_columns, "semi")
            .groupBy(*key_columns)
            .agg(
                hours.state(hour).alias("state"),
                count_distinct("attempt_id").alias("attempts"),
                utc_date(hour).alias("day"),
            )
        )
        demand.create(counts.schema)
        demand.rewrite(
            parse_partition_dates(days),
            lambda stored: null_safe_join(
                stored, batch, key_columns, "anti"
            ).unionByName(counts),
        )

    pressed_at = col("pressed_at")
    bucketed_attempts = attempts.filter(pressed_at.isNotNull()).select(
        "attempt_id",
        "appId",
        utc_hour(pressed_at).alias("hour_start"),
        utc_week(pressed_at).alias("week"),
    )
    return for_each_staged_batch(
        bucketed_attempts,
        process_batch,
        extent=_time_bounds_agg(hour),
        days=collect_dates_agg(utc_date(hour)),
    )


def sessions_table(warehouse: Warehouse) -> DatedTable:
    """Return the table of visitor sessions, including open ones, partitioned by last press date."""
    return warehouse.dated_table("visitor_sessions", "day")


def track_sessions(warehouse: Warehouse, attempts: DataFrame) -> DataStreamWriter:
    """Maintain visitor sessions. A late press can extend a session or merge two sessions.

    Sessions are updated incrementally, so an unbounded one, such as a kiosk's, is never recomputed.
    Increments are not idempotent, so each micro-batch first saves its changes to a write-ahead log.
    After a restart, it replays those changes instead of recomputing them.
    """
    sessions = sessions_table(warehouse)
    processed_presses = warehouse.dated_table("session_presses", "week")
    change_log = warehouse.table("session_changes")
    # An extended session may keep its start time, but its attempt count always changes.
    merge_key = ["visitorId", "session_start", "attempts"]

    def process_batch(
        batch: DataFrame, fingerprint: Decimal | None, extent: TimeBounds
    ) -> None:
        presses = batch.distinct()
        batch_key = lit(str(fingerprint))
        is_current_batch = col("batch") == batch_key
        is_retry = (
            change_log.exists()
            and not change_log.read().filter(is_current_batch).isEmpty()
        )
        if not is_retry:
            partial_sessions = build_partial_sessions(
                processed_presses.unseen(presses, ["attempt_id"])
            )
            sessions.create(
                partial_sessions.withColumn("day", utc_date(col("last_press"))).schema
            )
            lower, upper = _pad_time_bounds(
                extent, SESSION_GAP_SECONDS, SESSION_GAP_SECONDS
            )
            in_range = (col("day") >= utc_date(lower)) & (col("session_start") <= upper)
            changes = _session_changes(
                sessions.read().filter(in_range), partial_sessions
            )
            change_log.rebuild(changes.withColumn("batch", batch_key))
        new_sessions = change_log.read().filter("is_new").drop("is_new", "batch")
        with Staging(warehouse.spark) as staging:
            inserts = (
                staging.keep(sessions.unseen(new_sessions, merge_key))
                if is_retry
                else new_sessions
            )
            sessions.merge(
                remove=change_log.read().filter("NOT is_new"),
                add=inserts,
                key=merge_key,
            )
        processed_presses.append(presses.select("attempt_id", "week"))

    return for_each_staged_batch(
        _filter_valid_presses(attempts).withColumn("week", utc_week(col("pressed_at"))),
        process_batch,
        fingerprint=F.sum(xxhash64("attempt_id").cast("decimal(38, 0)")),
        extent=_time_bounds_agg(col("pressed_at")),
    )


def _session_changes(stored: DataFrame, partial_sessions: DataFrame) -> DataFrame:
    """Return new or extended sessions (``is_new``) and the stored sessions they replace."""
    stored = stored.join(partial_sessions, "visitorId", "left_semi")
    sessionized = with_session(
        stored.unionByName(partial_sessions, allowMissingColumns=True)
    )
    is_stored = col("day").isNotNull()
    original_session = struct("session_start", "last_press", "attempts")
    changes = sessionized.filter(
        ~is_stored | (col("attempts") < col("session.attempts"))
    ).select(
        "visitorId",
        when(is_stored, original_session).otherwise(col("session")).alias("session"),
        (~is_stored).alias("is_new"),
    )
    day = utc_date(col("session.last_press")).alias("day")
    return changes.select("visitorId", "session.*", day, "is_new").distinct()


def abandoned_table(warehouse: Warehouse) -> DatedTable:
    """Return the table of presses not yet followed by a chat, with desk ``state`` at press time."""
    return warehouse.dated_table("abandoned_attempts", "day")


def track_abandoned(
    warehouse: Warehouse,
    attempts: DataFrame,
    records: DataFrame,
    hours: BusinessHours = DESK_HOURS,
) -> DataStreamWriter:
    """Maintain the table of presses after which the visitor started no chat within 30 minutes.

    Any version of any chat can match a press and remove it, no matter how late either arrives.
    New presses are joined to stored chat starts, and new starts to stored abandoned presses. Both
    lookups are limited to the micro-batch's visitors and time range.
    """
    abandoned = abandoned_table(warehouse)
    chat_starts = warehouse.dated_table("chat_starts", "week")
    pressed_at = col("pressed_at")
    started_at = col(START_COLUMN)
    presses = _filter_valid_presses(attempts).withColumns(
        {"state": hours.state(pressed_at), "day": utc_date(pressed_at)}
    )
    chats = (
        with_derived_columns(records)
        .filter(started_at.isNotNull() & non_empty(col("visitorId")))
        .select("id", "visitorId", started_at, utc_week(started_at).alias("week"))
    )

    def process_batch(
        batch: DataFrame, pressed: TimeBounds, started: TimeBounds
    ) -> None:
        new_presses = batch.dropna(subset=["attempt_id"]).select(*presses.columns)
        new_starts = batch.dropna(subset=[START_COLUMN]).select(*chats.columns)
        chat_starts.append(new_starts.distinct())
        abandoned.create(presses.schema)

        lower, upper = _pad_time_bounds(pressed, after=ATTRIBUTION_WINDOW_SECONDS)
        in_range = col("week").between(utc_week(lower), utc_week(upper))
        in_range &= started_at.between(lower, upper)
        stored_starts = (
            chat_starts.read().filter(in_range).join(new_presses, "visitorId", "semi")
        )
        lower, upper = _pad_time_bounds(started, before=ATTRIBUTION_WINDOW_SECONDS)
        in_range = col("day").between(utc_date(lower), utc_date(upper))
        stored_presses = (
            abandoned.read().filter(in_range).join(new_starts, "visitorId", "semi")
        )

        unseen_presses = abandoned.unseen(new_presses.distinct(), ["attempt_id"])
        candidates = unseen_presses.withColumn("is_listed", lit(False)).unionByName(
            stored_presses.withColumn("is_listed", lit(True))
        )
        attributed = with_following_chat(
            candidates, new_starts.unionByName(stored_starts)
        )
        with Staging(warehouse.spark) as staging:
            changes = staging.keep(
                attributed.filter(col("is_listed") == isnotnull("delay_us"))
            )
            inserts = changes.filter("NOT is_listed").select(*presses.columns)
            abandoned.merge(
                remove=changes.filter("is_listed"), add=inserts, key=["attempt_id"]
            )

    events = presses.unionByName(chats, allowMissingColumns=True)
    return for_each_staged_batch(
        events,
        process_batch,
        pressed=_time_bounds_agg(pressed_at),
        started=_time_bounds_agg(started_at),
    )


def _filter_valid_presses(attempts: DataFrame) -> DataFrame:
    """Return the presses that have a timestamp and a visitor id."""
    valid_attempts = attempts.filter(
        isnotnull("pressed_at") & non_empty(col("visitorId"))
    )
    return valid_attempts.select("attempt_id", "visitorId", "pressed_at")


def _time_bounds_agg(timestamp: Column) -> Column:
    """Return an aggregate expression for the :data:`TimeBounds` of a timestamp column."""
    return array(F.min(unix_seconds(timestamp)), F.max(unix_seconds(timestamp)) + 1)


def _pad_time_bounds(
    bounds: TimeBounds, before: int = 0, after: int = 0
) -> list[Column]:
    """Return the bounds as timestamp columns, padded by ``before`` and ``after`` seconds."""
    lower, upper = (lit(bound).cast("long") for bound in bounds)
    return [timestamp_seconds(lower - before), timestamp_seconds(upper + after)]
