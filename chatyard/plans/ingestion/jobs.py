"""Jobs that parse, validate and filter raw API responses and source chat records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.operators.chats import (
    OVERVIEW_COLUMNS,
    START_COLUMN,
    normalize,
    with_derived_columns,
)
from chatyard.plans import snapshot
from chatyard.plans.snapshot import DERIVED_COLUMNS, SNAPSHOT_TIME
from chatyard.reports import pulls
from chatyard.sources import landing
from chatyard.sources.request import ChatRequest
from chatyard.sources.responses import validate_responses, rejected, recover_valid_chats
from chatyard.staging import new_staging_path
from chatyard.warehouse.batch import record_verdicts
from chatyard.warehouse.database import Warehouse

_SINCE_MARCH = DateRange(date(2023, 3, 1), date(2024, 1, 30))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response and quarantine the rejected ones with their raw bodies.

    Without validation, a failed page would be indistinguishable from a day with no chats.
    """
    verdict_table = record_verdicts(
        Warehouse.scratch(spark), snapshot.responses(spark, data_dir)
    )
    return verdict_table.read().select(
        "response_id", "verdict", "chat_count", "api_message"
    )


def landed_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses as JSON files and read back chats from valid pages, with lineage columns.

    Retaining the raw bodies makes loads replayable and every chat traceable to its source.
    """
    landing_dir = new_staging_path(spark, "landing")
    landing.land(snapshot.responses(spark, data_dir), landing_dir)
    lineage_columns = ("response_id", "position")
    visitor_columns = ("visitorId", "visitorName", "visitorPhone")
    return landing.read_chats(spark, landing_dir).chats.select(
        *lineage_columns,
        "id",
        "appId",
        "startDate",
        *visitor_columns,
        "duration",
        "visits",
        "messages",
    )


def chat_normalize(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Normalize source records and return their overview, start time and audit columns.

    Every load derives these columns. An unparseable start time leaves the chat undated instead of
    failing the job.
    """
    chats = normalize(snapshot.records(spark, data_dir), run_time)
    audit_columns = ("ingestion_timestamp", "processing_date")
    return chats.select(
        "record_id", "id", *OVERVIEW_COLUMNS, START_COLUMN, *audit_columns
    )


def app_range_extract(
    spark: SparkSession,
    data_dir: str,
    app_id: str = "w-101",
    window: DateRange = _SINCE_MARCH,
    zone: str = DESK_TIMEZONE,
) -> DataFrame:
    """Extract one app's source records for a date range in the given time zone.

    The filters mirror the source API's request parameters, so the result shows what a pull should
    have returned.
    """
    request = ChatRequest(window.first, window.last, app_id=app_id, timezone=zone)
    chats = request.select(with_derived_columns(snapshot.records(spark, data_dir)))
    return chats.select(
        "record_id", "id", "visitorId", START_COLUMN, "chat_date", "local_date"
    )


def visitor_history_extract(
    spark: SparkSession,
    data_dir: str,
    visitor_id: str = "7d00c0de51a7e001",
    app_id: str = "",
) -> DataFrame:
    """Extract all source records for one visitor, including messages.

    Use this for data subject access requests, or when an agent needs a visitor's full history.
    """
    request = ChatRequest(app_id=app_id, visitor_id=visitor_id)
    chats = request.select(with_derived_columns(snapshot.records(spark, data_dir)))
    return chats.select(
        "record_id", "id", "appId", "agentName", START_COLUMN, "messages"
    )


def load_dry_run(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview what each load mode would pull, delete and lose, without modifying any data.

    Run this before a reload: ids reported as lost exist only in the warehouse and would be
    permanently deleted.
    """
    source_records = snapshot.records(spark, data_dir)
    stored_chats = snapshot.stored(spark, data_dir)
    return pulls.dry_run(source_records, stored_chats, get_run_date(run_time))


def pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's outcome and its counts of pages, chats and out-of-window chats.

    This distinguishes low traffic from a failed pull, and shows how many rows would be duplicated
    by loading the pull again.
    """
    return pulls.pull_health(snapshot.responses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source fields that are missing from the declared schema.

    Loads ignore unknown keys, so this report surfaces new fields and shows how far back they can be
    backfilled.
    """
    return pulls.schema_drift(snapshot.responses(spark, data_dir))


def rejected_chat_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid chats from pages rejected because another chat has a type mismatch.

    They can be inspected or loaded without waiting for the source to fix the page.
    """
    chats = recover_valid_chats(
        rejected(validate_responses(snapshot.responses(spark, data_dir)))
    )
    lineage_columns = ("response_id", "position")
    return with_derived_columns(chats).select(
        *lineage_columns, "id", "visitorId", *DERIVED_COLUMNS
    )


def pull_retry_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List the date ranges to retry because their latest pull had errors or is missing.

    Each row can be passed directly to a backfill.
    """
    history_window = get_pull_window(Mode.FULL, get_run_date(run_time))
    return pulls.ranges_to_retry(snapshot.responses(spark, data_dir), history_window)
