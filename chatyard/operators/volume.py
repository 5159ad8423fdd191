"""Chat volume measures shared by most reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

#: Lookback period of the quality report, in days before today.
LOOKBACK_DAYS = 7


def chat_count() -> Column:
    """Count rows, including duplicates."""
    return count("*").alias("chat_count")


def total_messages() -> Column:
    """Sum the message counts; the result is null if every message array is null."""
    return F.sum("message_count").alias("total_messages")


def unique_visitors() -> Column:
    """Return the exact count of distinct visitor ids, including the empty string but excluding null."""
    return count_distinct("visitorId").alias("unique_visitors")


def volume_measures() -> list[Column]:
    """Return the aggregate expressions for chat, message and unique visitor counts."""
    return [chat_count(), total_messages(), unique_visitors()]


def daily_volume(chats: DataFrame) -> DataFrame:
    """Count chats, messages and unique visitors per ``chat_date``; null dates form one group."""
    return chats.groupBy("chat_date").agg(*volume_measures())


def recent_volume(
    chats: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the daily volume starting ``lookback_days`` before ``today``, newest first.

    There is no upper bound, so future-dated chats remain visible as data quality issues.
    """
    recent_chats = chats.filter(
        col("chat_date") >= today - timedelta(days=lookback_days)
    )
    return daily_volume(recent_chats).orderBy(desc("chat_date"))
