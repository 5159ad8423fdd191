"""Normalize raw chats for the chat table and deduplicate deliveries to each chat's latest version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from chatyard import schemas
from chatyard.functions.messages import message_count
from chatyard.functions.times import DAY_SECONDS, parse_start, utc_date

START_COLUMN = "chat_start_timestamp"

#: Deliveries of one chat are ordered by these columns; the greatest is the current version.
DELIVERY_ORDER = ("fetched_at", "record_id")

#: The columns shown after a load.
OVERVIEW_COLUMNS = (
    "chat_date",
    "visitorName",
    "agentName",
    "duration",
    "message_count",
)


def with_derived_columns(chats: DataFrame) -> DataFrame:
    """Add ``message_count``, the start timestamp and its UTC ``chat_date``, unless already present.

    A chat with an unparseable start is kept as *undated*, with a null start timestamp and date.
    """
    if START_COLUMN in chats.columns:
        return chats
    derived_columns = {
        "message_count": message_count(),
        START_COLUMN: parse_start(col("startDate")),
    }
    return chats.withColumns(derived_columns).withColumn(
        "chat_date", utc_date(col(START_COLUMN))
    )


def normalize(
    chats: DataFrame, loaded_at: datetime | Column | None = None
) -> DataFrame:
    """Add the chat table's audit and derived columns to raw chats, keeping all rows and columns.

    ``loaded_at`` sets ``ingestion_timestamp`` and defaults to the current time.
    """
    ingested_at = current_timestamp() if loaded_at is None else lit(loaded_at)
    audit_columns = {
        "ingestion_timestamp": ingested_at,
        "processing_date": utc_date(ingested_at),
    }
    return with_derived_columns(chats.withColumns(audit_columns))


def current_chats(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and the given columns from each chat's latest version, dropping null ids.

    ``records`` are deliveries or chat table rows; for the latter, the last row ingested is the
    latest. Ties are broken by the given columns, so the result is deterministic across task retries.

    ``columns`` may use the derived columns. They are computed before the shuffle, so a report that
    needs one value from the messages shuffles only that value. Partial aggregation within each task
    prevents skew from ids with many deliveries.
    """
    order_columns = (
        DELIVERY_ORDER if "fetched_at" in records.columns else ("ingestion_timestamp",)
    )
    version = struct(*(col(name).alias(f"_{name}") for name in order_columns), *columns)
    latest_versions = (
        with_derived_columns(records.filter(col("id").isNotNull()))
        .select("id", version.alias("version"))
        .groupBy("id")
        .agg(F.max("version").alias("version"))
    )
    return latest_versions.select("id", "version.*").drop(
        *(f"_{name}" for name in order_columns)
    )


def get_dated_chats(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, start timestamp, ``chat_date`` and ``columns`` for current chats with a start."""
    chats = current_chats(records, START_COLUMN, *columns).filter(
        col(START_COLUMN).isNotNull()
    )
    return chats.withColumn("chat_date", utc_date(col(START_COLUMN)))


def content_digest() -> Column:
    """Return the SHA-256 of a chat's source fields, to compare chats without shuffling their messages.

    JSON distinguishes null from empty and preserves array order, so digests match exactly when the
    fields do.
    """
    return unhex(sha2(to_json(struct(*schemas.CHAT_FIELDS)), 256))


def has_valid_duration() -> Column:
    """Return whether the duration is between one second and one day; other values are widget errors."""
    return col("duration").between(1, DAY_SECONDS)
