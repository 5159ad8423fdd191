"""Reports on first reply time.

See :func:`~chatyard.functions.messages.first_exchange` for the definitions of question and reply.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    timestamp_millis,
    try_subtract,
    unix_millis,
    when,
)

from chatyard.functions.hours import DESK_HOURS, ONLINE, BusinessHours
from chatyard.functions.messages import first_exchange
from chatyard.functions.times import DAY_MS, utc_month
from chatyard.operators.chats import START_COLUMN, current_chats
from chatyard.operators.quantiles import exact_percentiles

#: The support page promises a reply within 24 hours to a message left outside business hours.
REPLY_SLA_MS = DAY_MS


def _get_chats_with_question(
    records: DataFrame, hours: BusinessHours, until: datetime | None = None
) -> DataFrame:
    """Return current chats that have a question, with their timings and the desk state at chat start."""
    exchange = first_exchange(col(START_COLUMN), until).alias("exchange")
    # Read the start time from the exchange struct. Selecting it separately would add a projection
    # that prevents Spark from pruning the nested message bodies.
    return (
        current_chats(records, "agentId", exchange)
        .select(
            "id",
            "agentId",
            "exchange.*",
            timestamp_millis("exchange.start_ms").alias(START_COLUMN),
        )
        .filter(col("asked_ms").isNotNull())
        .withColumn("state", hours.state(col(START_COLUMN)))
        .withColumn("wait_ms", try_subtract("replied_ms", "asked_ms"))
    )


def reply_sla_outcomes(
    records: DataFrame, now: datetime, hours: BusinessHours = DESK_HOURS
) -> DataFrame:
    """Evaluate the 24-hour reply SLA for each question left outside business hours.

    The ``outcome`` is ``kept`` or ``late`` if answered, and ``pending`` or ``overdue`` otherwise.
    """
    outcome = (
        when(col("wait_ms") <= REPLY_SLA_MS, "kept")
        .when(col("replied_ms").isNotNull(), "late")
        .when(unix_millis(lit(now)) - col("asked_ms") > REPLY_SLA_MS, "overdue")
        .otherwise("pending")
    )
    return (
        _get_chats_with_question(records, hours, until=now)
        .filter(col("state") != ONLINE)
        .select(
            "id",
            "state",
            timestamp_millis("asked_ms").alias("asked_at"),
            timestamp_millis("replied_ms").alias("replied_at"),
            outcome.alias("outcome"),
        )
    )


def monthly_waits(records: DataFrame, hours: BusinessHours = DESK_HOURS) -> DataFrame:
    """Return question and reply counts and the mean, exact p50 and p90 wait by month and desk state."""
    keys = ["chat_month", "state"]
    waits = _get_chats_with_question(records, hours).withColumn(
        "chat_month", utc_month(col(START_COLUMN))
    )
    totals = waits.groupBy(*keys).agg(
        count("*").alias("asked"),
        count("replied_ms").alias("answered"),
        avg("wait_ms").alias("mean_wait_ms"),
    )
    percentiles = exact_percentiles(
        waits, keys, "wait_ms", {"p50_wait_ms": 50, "p90_wait_ms": 90}
    )
    return totals.join(percentiles, keys, "left")


def business_hours_wait_times(
    records: DataFrame, now: datetime, hours: BusinessHours = DESK_HOURS
) -> DataFrame:
    """Return each answered chat's total wait time and the portion within business hours."""
    business_wait_ms = hours.open_millis(
        timestamp_millis("asked_ms"), timestamp_millis("replied_ms")
    )
    answered = _get_chats_with_question(records, hours, until=now).filter(
        col("replied_ms").isNotNull()
    )
    return answered.select(
        "id", "agentId", "wait_ms", business_wait_ms.alias("open_wait_ms")
    )
