"""Reports on agent workload and performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    sha2,
    struct,
    timestamp_seconds,
    transform,
    trim,
    unix_seconds,
    when,
)

from chatyard.functions.messages import AGENT, message_field_by_sender
from chatyard.functions.text import non_empty
from chatyard.functions.times import DAY_SECONDS, period_number, utc_month
from chatyard.operators.chats import (
    START_COLUMN,
    current_chats,
    get_dated_chats,
    has_valid_duration,
)
from chatyard.operators.volume import chat_count, total_messages, unique_visitors


def _get_assigned_chats(records: DataFrame, *columns: str) -> DataFrame:
    return get_dated_chats(records, "agentId", *columns).filter(
        non_empty(col("agentId"))
    )


def directory(records: DataFrame) -> DataFrame:
    """Return one row per agent id with its canonical ``agent_name``.

    The source has multiple spellings of an agent's name. The canonical name is the most frequent
    spelling after trimming spaces, with ties broken by sort order. Undated chats are included.
    """
    name = nullif(trim("agentName"), lit("")).alias("name")
    spellings = (
        current_chats(records, "agentId", name, START_COLUMN)
        .filter(non_empty(col("agentId")))
        .groupBy("agentId", "name")
        .agg(
            count("*").alias("chats"),
            F.min(START_COLUMN).alias("first"),
            F.max(START_COLUMN).alias("last"),
        )
    )
    name_sort_key = when(isnotnull("name"), struct(-col("chats"), "name"))
    return spellings.groupBy("agentId").agg(
        min_by("name", name_sort_key).alias("agent_name"),
        count("name").alias("spellings"),
        F.sum("chats").alias("chats"),
        F.min("first").alias("first_start"),
        F.max("last").alias("last_start"),
    )


def daily_workload(records: DataFrame) -> DataFrame:
    """Return daily volume and mean handle time per agent, ranked by chat count; ties share a rank."""
    workload = (
        _get_assigned_chats(records, "visitorId", "message_count", "duration")
        .groupBy("chat_date", "agentId")
        .agg(
            chat_count(),
            unique_visitors(),
            total_messages(),
            avg(when(has_valid_duration(), col("duration"))).alias("mean_duration"),
        )
    )
    # Rank the distinct chat counts, since each date has far fewer of them than it has agents.
    rank_window = Window.partitionBy("chat_date").orderBy(desc("chat_count"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    histogram = workload.groupBy("chat_date", "chat_count").count()
    ranks = histogram.select(
        "chat_date", "chat_count", rank.cast("int").alias("day_rank")
    )
    return workload.join(ranks, ["chat_date", "chat_count"]).select(
        *workload.columns, "day_rank"
    )


def peak_concurrency(records: DataFrame) -> DataFrame:
    """Return each agent's peak concurrent chats, when the peak first occurred, and total busy time.

    A chat covers the half-open interval [start, end) and is split at midnight if it crosses it.
    The sweep line can then process each day independently, with at most one row per second in a
    window partition regardless of the agent's chat volume.
    """

    def make_event(
        day: Column, second: Column, delta: int, new_chats: int = 0
    ) -> Column:
        return struct(
            day.alias("day"),
            second.alias("second"),
            lit(delta).alias("change"),
            lit(new_chats).alias("chats"),
        )

    day = period_number(col(START_COLUMN), DAY_SECONDS)
    start = unix_seconds(START_COLUMN)
    midnight = (day + 1) * DAY_SECONDS
    end = start + col("duration")
    same_day = [
        make_event(day, start, +1, new_chats=1),
        make_event(day, least(end, midnight), -1),
    ]
    next_day = [make_event(day + 1, midnight, +1), make_event(day + 1, end, -1)]
    events = when(end > midnight, array(*same_day, *next_day)).otherwise(
        array(*same_day)
    )

    agent_day_window = Window.partitionBy("agentId", "day").orderBy("second")
    intervals = (
        _get_assigned_chats(records, "duration")
        .filter(has_valid_duration())
        .select("agentId", inline(events))
        .groupBy("agentId", "day", "second")
        .agg(F.sum("change").alias("change"), F.sum("chats").alias("chats"))
        .withColumns(
            {
                "open": F.sum("change").over(agent_day_window),
                "length": lead("second").over(agent_day_window) - col("second"),
            }
        )
    )
    first_peak = max_by("second", struct("open", -col("second")))
    return intervals.groupBy("agentId").agg(
        F.sum("chats").alias("chats"),
        F.max("open").alias("peak_chats"),
        timestamp_seconds(first_peak).alias("peak_at"),
        F.sum(when(col("open") > 0, col("length"))).alias("busy_seconds"),
    )


def handovers(records: DataFrame) -> DataFrame:
    """Count handovers and distinct chats for each ordered pair of agents.

    A handover is a change of nickname between consecutive agent messages.
    """
    agent_nicknames = F.filter(message_field_by_sender(AGENT, "nickname"), non_empty)
    adjacent_pairs = transform(
        "speakers",
        lambda name, index: struct(
            name.alias("from_nickname"), get("speakers", index + 1).alias("to_nickname")
        ),
    )
    transitions = F.filter(
        adjacent_pairs, lambda pair: pair["from_nickname"] != pair["to_nickname"]
    )
    chats = current_chats(
        records.withColumn("speakers", agent_nicknames), transitions.alias("changes")
    )
    return (
        chats.select("id", inline("changes"))
        .groupBy("from_nickname", "to_nickname")
        .agg(count("*").alias("handovers"), count_distinct("id").alias("chats"))
    )


def repeat_contacts(records: DataFrame) -> DataFrame:
    """Return each agent's share of chats whose visitor started another chat within 24 hours.

    Unassigned chats form one group. Every chat except a visitor's last on a date has a follow-up,
    so only that last chat is compared with the visitor's next date. The window then sorts one row
    per visitor and date, even for a hot key such as a kiosk.
    """
    agent_id = nullif("agentId", lit("")).alias("agentId")
    chats = get_dated_chats(records, "visitorId", agent_id).filter(
        non_empty(col("visitorId"))
    )
    visitor_days = chats.groupBy("visitorId", "chat_date").agg(
        F.min(START_COLUMN).alias("first_start"),
        F.max(struct(START_COLUMN, "id", "agentId")).alias("last"),
    )
    next_start = lead("first_start").over(
        Window.partitionBy("visitorId").orderBy("chat_date")
    )
    gap_seconds = unix_seconds(next_start) - unix_seconds(f"last.{START_COLUMN}")
    resolved_chats = visitor_days.withColumn("pause", gap_seconds).filter(
        col("pause").isNull() | (col("pause") > DAY_SECONDS)
    )
    is_resolved = col("is_settled")
    flagged_rows = chats.select("agentId", lit(False).alias("is_settled")).union(
        resolved_chats.select("last.agentId", lit(True))
    )
    counts = flagged_rows.groupBy("agentId").agg(
        count_if(~is_resolved).alias("chats"),
        (count_if(~is_resolved) - count_if(is_resolved)).alias("followed_up"),
    )
    return counts.withColumn("repeat_rate", col("followed_up") / col("chats"))


def sample_for_review(
    records: DataFrame, sample_size: int = 5, salt: str = "review:"
) -> DataFrame:
    """Sample up to ``sample_size`` chats per agent and month, each with its sampling ``weight``.

    Chats are ordered by a salted hash of their id, so the sample is deterministic. Spark limits
    each group to ``sample_size`` rows before the shuffle.
    """
    keys = ["agentId", "chat_month"]
    chats = _get_assigned_chats(records).withColumn(
        "chat_month", utc_month(col(START_COLUMN))
    )
    sample_window = Window.partitionBy(*keys).orderBy(
        sha2(concat(lit(salt), "id"), 256)
    )
    ranked = chats.select(*keys, row_number().over(sample_window).alias("pick"), "id")
    populations = chats.groupBy(*keys).agg(count("*").alias("population"))
    weight = col("population") / least("population", lit(sample_size))
    return (
        ranked.filter(col("pick") <= sample_size)
        .join(populations, keys)
        .withColumn("weight", weight)
    )
