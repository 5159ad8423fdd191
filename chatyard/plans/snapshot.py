"""Shared job helpers for reading the extracts and restoring the warehouse as of the snapshot."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatyard.dates import DateRange
from chatyard.operators.chats import START_COLUMN, normalize
from chatyard.sources.datasets import read_dataset
from chatyard.sources.responses import get_latest_pull
from chatyard.warehouse.database import Warehouse

#: Snapshot timestamp of the sample extracts, and the last month they cover.
SNAPSHOT_TIME = datetime(2024, 1, 31, 18, tzinfo=UTC)
LAST_MONTH = DateRange(date(2024, 1, 1), date(2024, 1, 31))

#: Columns derived from a chat's source fields.
DERIVED_COLUMNS = ("message_count", START_COLUMN, "chat_date")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source chat records."""
    return read_dataset(spark, data_dir, "chat_records")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses from all pulls."""
    return read_dataset(spark, data_dir, "api_responses")


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contact attempts (chat button clicks)."""
    return read_dataset(spark, data_dir, "contact_attempts")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously loaded chats, normalized to the chat table schema."""
    return normalize(
        read_dataset(spark, data_dir, "stored_chats"), col("ingestion_timestamp")
    )


def pull(spark: SparkSession, data_dir: str, window: DateRange) -> DataFrame:
    """Return the responses from the latest pull for a date window."""
    return get_latest_pull(responses(spark, data_dir), window)


def restore_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and seed its chat table with the previously loaded chats."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_chat_table().append(stored(spark, data_dir))
    return warehouse


def restore_legacy_messages(warehouse: Warehouse, data_dir: str) -> None:
    """Restore the legacy messages table with its original schema."""
    warehouse.messages.rebuild(
        read_dataset(warehouse.spark, data_dir, "legacy_messages")
    )


def list_stored_chats(warehouse: Warehouse) -> DataFrame:
    """Return all chat table rows, selecting the columns that identify version and load time."""
    version_columns = ("id", "visitorId", "agentId", "startDate", "duration")
    return warehouse.chats.read().select(
        *version_columns, *DERIVED_COLUMNS, "ingestion_timestamp"
    )
