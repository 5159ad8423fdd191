"""Reports on chat traffic by account, app, page and referrer."""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    desc,
    find_in_set,
    grouping_id,
    lit,
    percentile_approx,
    row_number,
    try_make_timestamp,
    when,
)

from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.functions.text import non_empty, url_host, strip_url_query
from chatyard.functions.times import local_date, utc_month
from chatyard.operators.chats import START_COLUMN, current_chats, get_dated_chats
from chatyard.operators.volume import chat_count, unique_visitors, volume_measures

# Broadcast the app lookup up to this many rows, since a high-volume app would skew a shuffle join.
_MAX_BROADCAST_APPS = 1_000_000

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


@functools.cache
def _zone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def _is_valid_timezone(zone: Column) -> Column:
    """Check whether ``zone`` is an IANA name (not an offset or alias) that Spark supports."""
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    return (find_in_set(zone, lit(_zone_names())) > 0) & is_supported


def daily_volume_by_app(
    records: DataFrame, apps: DataFrame, default_zone: str = DESK_TIMEZONE
) -> DataFrame:
    """Return each app's daily volume in its site's time zone, falling back to ``default_zone``."""
    app_zones = apps.filter(_is_valid_timezone(col("time_zone"))).select(
        "appId", "time_zone"
    )
    if apps.count() <= _MAX_BROADCAST_APPS:
        app_zones = broadcast(app_zones)
    day = local_date(col(START_COLUMN), col("time_zone")).alias("local_date")
    return (
        get_dated_chats(records, "appId", "visitorId", "message_count")
        .join(app_zones, "appId", "left")
        .fillna({"time_zone": default_zone})
        .groupBy("appId", day, "time_zone")
        .agg(*volume_measures())
    )


def rollup(records: DataFrame) -> DataFrame:
    """Roll up chat volume at each ``level``: ``month`` (per app), ``app``, ``account`` and ``total``.

    Distinct visitors are recomputed at every level. Null keys in the data form their own groups.
    """
    keys = ["accountId", "appId", "chat_month"]
    month = utc_month(col(START_COLUMN)).alias("chat_month")
    chats = current_chats(
        records, "accountId", "appId", month, "visitorId", "message_count"
    )
    level = lit(["month", "app", "account", "total"])[bit_count(grouping_id())]
    totals = chats.rollup(*keys).agg(level.alias("level"), *volume_measures())
    return totals.select(
        "level", *keys, "chat_count", "total_messages", "unique_visitors"
    )


def busiest_pages(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each app's ``top_n`` pages by chats started, ignoring URL query strings and fragments.

    Spark limits each app to ``top_n`` pages before the ranking shuffle.
    """
    page_url = strip_url_query(col("page")).alias("page_url")
    chats = current_chats(records, "appId", "visitorId", page_url).filter(
        non_empty(col("page_url"))
    )
    rank_window = Window.partitionBy("appId").orderBy(desc("chat_count"), "page_url")
    top_pages = (
        chats.groupBy("appId", "page_url")
        .agg(chat_count(), unique_visitors())
        .withColumn("page_rank", row_number().over(rank_window))
        .filter(col("page_rank") <= top_n)
    )
    app_totals = chats.groupBy(col("appId").alias("app")).agg(
        count("*").alias("app_chats")
    )
    return top_pages.join(app_totals, col("appId").eqNullSafe(col("app"))).select(
        "appId",
        "page_rank",
        "page_url",
        "chat_count",
        "unique_visitors",
        (col("chat_count") / col("app_chats")).alias("app_share"),
    )


def referrers(records: DataFrame) -> DataFrame:
    """Count chats, unique visitors and chats with an email address per channel and referrer host.

    The ``channel`` is ``direct`` without a referrer, ``unknown`` if it has no host, ``internal`` if
    the host matches that of the chat's page, and otherwise ``external``.
    """
    host = col("referrer_host")
    channel = (
        when(~non_empty(col("referrer")), "direct")
        .when(host.isNull(), "unknown")
        .when(host == url_host(col("page")), "internal")
        .otherwise("external")
    )
    chats = current_chats(
        records.withColumn("referrer_host", url_host(col("referrer"))),
        channel.alias("channel"),
        "referrer_host",
        "visitorId",
        col("visitorEmail").contains("@").alias("has_email"),
    )
    return chats.groupBy("channel", "referrer_host").agg(
        chat_count(), unique_visitors(), count_if("has_email").alias("with_email")
    )


def duration_quantiles(records: DataFrame) -> DataFrame:
    """Return each app's approximate p50, p90 and p99 chat duration, using mergeable sketches."""
    quantiles = percentile_approx("duration", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        current_chats(records, "appId", "duration")
        .filter(col("duration") >= 0)
        .groupBy("appId")
        .agg(
            count("*").alias("chats"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
