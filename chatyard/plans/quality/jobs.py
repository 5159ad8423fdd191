"""Data quality checks for source chat records, and source-to-warehouse reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from chatyard.dates import Mode, get_pull_window, get_run_date
from chatyard.operators.versions import version_history
from chatyard.plans.snapshot import SNAPSHOT_TIME, records, stored
from chatyard.reports import conversations, coverage, deliveries
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.validation import validate_and_store_records


def chat_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into valid and invalid tables and return one row per rule violation.

    Consumers of the valid table can rely on an id, a start time and chronological messages.
    """
    invalid_table = validate_and_store_records(
        Warehouse.scratch(spark), records(spark, data_dir)
    ).faulty
    return invalid_table.read().select(
        "record_id", explode("broken_rules").alias("rule"), "id"
    )


def duplicate_chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chats received more than once, distinguishing exact duplicates from updates.

    Exact duplicates only need deduplication, whereas a changed date causes a date-based load to
    leave a stale row behind.
    """
    return deliveries.find_duplicate_chats(records(spark, data_dir))


def chat_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chat's version history with validity intervals (SCD Type 2).

    This supports point-in-time queries of a chat's state in the source.
    """
    return version_history(records(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chats that are missing, extra, stale or duplicated in the warehouse.

    Row counts can match while contents differ, so every field is compared with the source by id.
    """
    return coverage.reconcile(records(spark, data_dir), stored(spark, data_dir))


def missing_day_ranges(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find date ranges that are missing from the stored history and need a backfill.

    Each range's source chat count distinguishes a failed load from days with no traffic.
    """
    history_window = get_pull_window(Mode.FULL, get_run_date(run_time))
    return coverage.find_missing_ranges(
        stored(spark, data_dir), records(spark, data_dir), history_window
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each scalar column.

    This shows which columns are suitable for use as keys or in reports.
    """
    return deliveries.field_profile(records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days from chat start to first and last arrival.

    This shows how much late-arriving data a yesterday-only load misses, and how long the lookback
    window should be.
    """
    return deliveries.arrival_lags(records(spark, data_dir))


def volume_anomalies(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each day's stored chat count with the recent baseline for that weekday.

    Low volume suggests a failed load; high volume suggests a duplicate load or a real spike.
    """
    history_window = get_pull_window(Mode.FULL, get_run_date(run_time))
    return coverage.detect_volume_anomalies(stored(spark, data_dir), history_window)


def card_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that contain a payment card number in violation of the chat terms.

    The result identifies the messages without exposing the card numbers.
    """
    return conversations.shared_card_numbers(records(spark, data_dir))
