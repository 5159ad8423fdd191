"""Streaming jobs. Each replays extracts into an empty warehouse and returns the resulting table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatyard.plans.snapshot import DERIVED_COLUMNS, attempts, records, responses
from chatyard.streaming import chats, presses
from chatyard.streaming.replay import replay
from chatyard.streaming.responses import append_responses, mirror_latest_pulls
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.summaries import daily_summary


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the chats from every accepted response exactly once.

    Chats are available within minutes of landing, and an invalid page never fails the stream.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(append_responses, warehouse),
        (responses(spark, data_dir), "response_id"),
    )
    return warehouse.chats.read().select(
        "response_id", "position", "id", "visitorId", *DERIVED_COLUMNS
    )


def stream_window_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each date's chats with those from the latest pull that covers the date.

    The table converges to the same rows regardless of the arrival order of overlapping pulls' pages.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(mirror_latest_pulls, warehouse),
        (responses(spark, data_dir), "response_id"),
    )
    return warehouse.chats.read().select(
        "id", "visitorId", *DERIVED_COLUMNS, "pulled_at"
    )


def stream_chat_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries and return the latest version of each chat.

    Corrections are applied on arrival and are never overwritten by a late-arriving older version.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(chats.upsert_deliveries, warehouse),
        (records(spark, data_dir), "record_id"),
    )
    return warehouse.chats.read().select(
        "id",
        "record_id",
        "fetched_at",
        "visitorId",
        "agentId",
        "duration",
        *DERIVED_COLUMNS,
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the daily volume of the current chats.

    A correction retracts the previous version's contribution, so a live dashboard stays exact.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(chats.summarise_days, warehouse),
        (records(spark, data_dir), "record_id"),
    )
    return daily_summary(warehouse)


def stream_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed of messages, deduplicated across all versions of each chat.

    Every delivery contains the full chat so far, but consumers of the feed see each message once.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(chats.feed_messages, warehouse), (records(spark, data_dir), "record_id")
    )
    return (
        chats.message_feed_table(warehouse).read().drop("visitor_id", "digest", "week")
    )


def stream_overdue_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track visitors who have waited more than 24 hours for a first reply.

    These are the support desk's open SLA breaches. A chat is removed once it gets a reply.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(chats.watch_replies, warehouse), (records(spark, data_dir), "record_id")
    )
    return chats.overdue_replies(warehouse)


def stream_contact_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contact attempts (chat button presses) per app and hour.

    Spikes are visible as they happen. A late-arriving attempt is counted in its event-time hour.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(presses.count_demand, warehouse),
        (attempts(spark, data_dir), "attempt_id"),
    )
    return presses.demand_table(warehouse).read().drop("day")


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's contact attempts.

    A session with many attempts indicates a visitor repeatedly trying to reach support.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(presses.track_sessions, warehouse),
        (attempts(spark, data_dir), "attempt_id"),
    )
    return presses.sessions_table(warehouse).read().drop("day")


def stream_abandoned_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track contact attempts that were not followed by a chat.

    These count as abandoned. An attempt is removed if its matching chat arrives late.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(presses.track_abandoned, warehouse),
        (attempts(spark, data_dir), "attempt_id"),
        (records(spark, data_dir), "record_id"),
    )
    return presses.abandoned_table(warehouse).read().drop("day")
