"""Visitor reports: profiles, retention cohorts, rolling volume and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lead,
    least,
    lit,
    max_by,
    months_between,
    posexplode,
    struct,
    unix_date,
    when,
)

from chatyard.functions.text import email_key, is_blank, non_empty, phone_key
from chatyard.functions.times import utc_month
from chatyard.operators.chats import START_COLUMN, current_chats, get_dated_chats
from chatyard.operators.components import connected_components
from chatyard.operators.volume import LOOKBACK_DAYS, chat_count, total_messages
from chatyard.staging import Staging, materialize


def profiles(records: DataFrame) -> DataFrame:
    """Return each visitor's totals and the latest non-blank value of each contact field."""

    def latest_non_blank(field: str) -> Column:
        # An undated chat has a null start timestamp, which sorts first.
        return max_by(field, when(~is_blank(col(field)), struct(START_COLUMN, "id")))

    contact_cols = ("visitorName", "visitorEmail", "visitorPhone")
    chats = current_chats(
        records,
        "visitorId",
        "appId",
        START_COLUMN,
        "visits",
        "message_count",
        *contact_cols,
    )
    return (
        chats.filter(non_empty(col("visitorId")))
        .groupBy("visitorId")
        .agg(
            count("*").alias("chats"),
            count_distinct("appId").alias("apps"),
            F.min(START_COLUMN).alias("first_start"),
            F.max(START_COLUMN).alias("last_start"),
            F.max("visits").alias("max_visits"),
            total_messages(),
            latest_non_blank("visitorName").alias("latest_name"),
            latest_non_blank("visitorEmail").alias("latest_email"),
            latest_non_blank("visitorPhone").alias("latest_phone"),
        )
    )


def cohorts(records: DataFrame) -> DataFrame:
    """Compute monthly retention, with visitors grouped into cohorts by first chat month."""
    monthly_chats = (
        get_dated_chats(records, "visitorId")
        .filter(non_empty(col("visitorId")))
        .groupBy("visitorId", utc_month(col(START_COLUMN)).alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("visitorId"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = monthly_chats.groupBy("cohort_month", months_since).agg(
        count("*").alias("visitors"), F.sum("count").alias("chats")
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("retained_share", col("visitors") / cohort_size)


def rolling_volume(records: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute rolling chat, message and exact distinct visitor counts for each date with chats.

    The window covers the date and the preceding ``days`` days. A visitor enters it on a chat date
    and exits ``days`` + 1 days later or on their next chat date, whichever comes first. The running
    sum of entries minus exits gives the distinct count without exploding each chat into every
    window that contains it.
    """
    visits = (
        get_dated_chats(records, "visitorId", "message_count")
        .groupBy("visitorId", "chat_date")
        .agg(chat_count(), total_messages())
    )
    next_visit = lead("chat_date").over(
        Window.partitionBy("visitorId").orderBy("chat_date")
    )
    visits = visits.withColumn(
        "exit_date", least(next_visit, date_add("chat_date", days + 1))
    )

    is_entry = col("is_exit") == 0
    visitor_delta = col("visitorId").isNotNull().cast("long")
    daily_totals = (
        visits.select(
            "*", posexplode(array("chat_date", "exit_date")).alias("is_exit", "day")
        )
        .groupBy("day")
        .agg(
            F.sum(when(is_entry, col("chat_count"))).alias("chat_count"),
            F.sum(when(is_entry, col("total_messages"))).alias("messages"),
            F.sum(when(is_entry, visitor_delta).otherwise(-visitor_delta)).alias(
                "net_entries"
            ),
        )
    )
    # An unpartitioned window is safe here because only one row per date remains.
    running_window = Window.orderBy(unix_date("day"))
    lookback_window = running_window.rangeBetween(-days, 0)
    return daily_totals.select(
        col("day").alias("chat_date"),
        "chat_count",
        F.sum("chat_count").over(lookback_window).alias("window_chats"),
        F.sum("messages").over(lookback_window).alias("window_messages"),
        F.sum("net_entries").over(running_window).alias("window_visitors"),
    ).filter(col("chat_count") > 0)


def identity_groups(records: DataFrame) -> DataFrame:
    """Group visitor ids that share an email address or phone number, directly or transitively.

    All versions of each chat are considered. A group is identified by its minimum visitor id, and
    an unlinked id forms its own group. Ids that share a contact are linked to their minimum id
    rather than pairwise, so even a widely shared contact adds only one edge per id.
    """
    contact_keys = array(email_key(col("visitorEmail")), phone_key(col("visitorPhone")))
    visitor_contacts = records.filter(non_empty(col("visitorId"))).select(
        "visitorId", explode(contact_keys).alias("contact")
    )
    with Staging(records.sparkSession) as staging:
        visitor_contacts = staging.keep(visitor_contacts.distinct())
        contact_stats = (
            visitor_contacts.dropna()
            .groupBy("contact")
            .agg(F.min("visitorId").alias("first_holder"), count("*").alias("holders"))
        )
        shared_contacts = staging.keep(contact_stats.filter(col("holders") > 1))
        edges = visitor_contacts.join(shared_contacts, "contact").select(
            "visitorId", "first_holder"
        )
        members = staging.keep(
            connected_components(edges, staging).toDF("visitorId", "component")
        )
        groups = staging.keep(
            members.groupBy("component").agg(
                F.min("visitorId").alias("group_id"), count("*").alias("group_size")
            )
        )
        visitors = visitor_contacts.select("visitorId").distinct()
        grouped = visitors.join(
            members.join(groups, "component"), "visitorId", "left"
        ).select(
            "visitorId",
            coalesce("group_id", "visitorId").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
        return materialize(grouped, "identity-groups")
