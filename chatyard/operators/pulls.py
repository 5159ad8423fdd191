"""Resolve overlapping pulls by selecting the latest pull for each date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sequence, struct

from chatyard.schemas import PULL_KEY


def pull_key_struct() -> Column:
    """Return a row's pull key as a struct; a later pull compares greater."""
    return struct(*PULL_KEY)


def date_owners(pulls: DataFrame) -> DataFrame:
    """Map each ``chat_date`` in any pull's date range to its ``owner``: the latest pull covering it."""
    latest_per_range = pulls.groupBy("date_from", "date_to").agg(
        F.max("pulled_at").alias("pulled_at")
    )
    covered_dates = latest_per_range.filter(
        col("date_from") <= col("date_to")
    ).withColumn("chat_date", explode(sequence("date_from", "date_to")))
    return covered_dates.groupBy("chat_date").agg(
        F.max(pull_key_struct()).alias("owner")
    )


def with_owning_pull(chats: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the ``owner`` of each chat's date, or null if no pull covers it.

    ``owners`` has one narrow row per date, so it is small enough to broadcast.
    """
    return chats.join(broadcast(owners), "chat_date", "left")
