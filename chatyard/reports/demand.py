"""Reports on demand relative to business hours: routing, daily and weekly patterns, and staffing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_divide,
)

from chatyard.functions.hours import (
    AFTER_HOURS,
    DESK_HOURS,
    ONLINE,
    WEEKEND,
    BusinessHours,
)
from chatyard.functions.queueing import erlang_staffing
from chatyard.functions.text import non_empty
from chatyard.functions.times import HOUR_SECONDS, local_date, utc_hour
from chatyard.operators.chats import START_COLUMN, get_dated_chats, has_valid_duration
from chatyard.operators.following import with_following_chat
from chatyard.operators.volume import volume_measures

# The support page's route and display text for each desk state.
_LIVE_CHAT = {
    "route": "live_chat",
    "title": "Start Live Chat",
    "subject": "Chat Support Request",
}
_LEAVE_MESSAGE = {
    "route": "leave_message",
    "title": "Leave a Message",
    "subject": "Support Message",
}
_ROUTING = {
    ONLINE: {**_LIVE_CHAT, "notice": "Connecting you to a live agent..."},
    AFTER_HOURS: {
        **_LEAVE_MESSAGE,
        "notice": "Our agents are currently offline. "
        "You can leave a message and we'll get back to you within 24 hours.",
    },
    WEEKEND: {
        **_LEAVE_MESSAGE,
        "notice": "Our agents are currently offline during weekends. "
        "You can leave a message and we'll get back to you within 24 hours.",
    },
}


def route_contacts(attempts: DataFrame, hours: BusinessHours = DESK_HOURS) -> DataFrame:
    """Return the support page's routing for each contact attempt, or nulls if it has no timestamp."""

    def lookup_routing_field(field: str) -> Column:
        values = lit([routing[field] for routing in _ROUTING.values()])
        return map_from_arrays(lit(list(_ROUTING)), values)[col("state")].alias(field)

    return attempts.withColumn("state", hours.state(col("pressed_at"))).select(
        "attempt_id",
        (col("state") == ONLINE).alias("is_online"),
        "state",
        *map(lookup_routing_field, _ROUTING[ONLINE]),
    )


def conversions(attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Return each attempt with the chat that followed within 30 minutes and its delay, or nulls."""
    distinct_attempts = attempts.select(
        "attempt_id", "visitorId", "pressed_at"
    ).distinct()
    joined = with_following_chat(
        distinct_attempts, get_dated_chats(records, "visitorId")
    )
    return joined.select("attempt_id", "chat_id", "delay_us")


def daily_availability(
    records: DataFrame, hours: BusinessHours = DESK_HOURS
) -> DataFrame:
    """Return chat volume and the number of unassigned chats by local date and desk state."""
    day = local_date(col(START_COLUMN), hours.zone).alias("local_date")
    return (
        get_dated_chats(records, "visitorId", "agentId", "message_count")
        .groupBy(day, hours.state(col(START_COLUMN)).alias("state"))
        .agg(
            *volume_measures(),
            count_if(~non_empty(col("agentId"))).alias("without_agent"),
        )
    )


def weekly_profile(
    records: DataFrame, attempts: DataFrame, hours: BusinessHours = DESK_HOURS
) -> DataFrame:
    """Count chats and contact attempts in each of the 168 local hours of the week."""

    def to_hourly_slots(df: DataFrame, timestamp_col: str, kind: str) -> DataFrame:
        ts = col(timestamp_col)
        return df.filter(ts.isNotNull()).select(
            hours.weekday(ts), hours.hour(ts), lit(kind)
        )

    all_slots = records.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("local_hour"),
        lit("slot").alias("kind"),
    )
    distinct_attempts = attempts.select("attempt_id", "pressed_at").distinct()
    slot_counts = (
        all_slots.union(to_hourly_slots(get_dated_chats(records), START_COLUMN, "chat"))
        .union(to_hourly_slots(distinct_attempts, "pressed_at", "press"))
        .groupBy("weekday", "local_hour")
        .agg(
            hours.is_open_slot(col("weekday"), col("local_hour")).alias("is_online"),
            count_if(col("kind") == "chat").alias("chats"),
            count_if(col("kind") == "press").alias("attempts"),
        )
    )
    total_chats = F.sum("chats").over(Window.partitionBy())
    return slot_counts.withColumn("chat_share", try_divide("chats", total_chats))


def staffing(
    records: DataFrame,
    target_level: float = 0.8,
    answer_seconds: float = 60,
    hours: BusinessHours = DESK_HOURS,
) -> DataFrame:
    """Estimate the chat slots needed in each business hour to meet service level ``target_level``."""
    online_chats = get_dated_chats(records, "duration").filter(
        has_valid_duration() & hours.is_online(col(START_COLUMN))
    )
    hourly_load = online_chats.groupBy(
        utc_hour(col(START_COLUMN)).alias("hour_start")
    ).agg(
        count("*").alias("chats"),
        (F.sum("duration") / HOUR_SECONDS).alias("offered_load"),
        avg("duration").alias("handling"),
    )
    requirement = erlang_staffing(
        col("offered_load"), col("handling"), target_level, answer_seconds
    )
    return hourly_load.withColumn("need", requirement).select(
        "hour_start",
        "chats",
        "offered_load",
        col("need.slots").cast("int").alias("slots_needed"),
        col("need.level").alias("service_level"),
    )
