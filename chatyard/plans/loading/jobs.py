"""Chat table load jobs. Each returns the table's rows after the load unless noted otherwise."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.operators.chats import normalize
from chatyard.plans import snapshot
from chatyard.plans.snapshot import (
    LAST_MONTH,
    SNAPSHOT_TIME,
    restore_warehouse,
    list_stored_chats,
)
from chatyard.staging import materialize
from chatyard.warehouse import loads
from chatyard.warehouse.backlog import replay_backlog
from chatyard.warehouse.batch import validated_batch
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.resumable import WINDOW_REPLACED, ResumableLoad
from chatyard.warehouse.schedule import check_quality, scheduled_run
from chatyard.warehouse.summaries import daily_summary, refresh_daily_summary

_BACKFILL_RANGE = DateRange(date(2024, 1, 8), date(2024, 1, 12))


def initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create the database and chat table, load the full history and return all columns.

    This bootstraps a new warehouse. Rejected pages are quarantined, and each date partition is
    written to as few files as its size allows.
    """
    warehouse = Warehouse.scratch(spark)
    _load_latest_pull(warehouse, data_dir, Mode.FULL, run_time)
    return warehouse.chats.read()


def full_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reload the full history through yesterday and display the batch.

    This picks up all source corrections. Dates no longer present in the source are cleared;
    undated chats and dates outside the window are preserved.
    """
    warehouse = restore_warehouse(spark, data_dir)
    _load_latest_pull(warehouse, data_dir, Mode.FULL, run_time, show=True)
    return list_stored_chats(warehouse)


def daily_incremental_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Replace yesterday's partition without rewriting any others, and display the batch.

    This is the low-cost daily run. If yesterday's pull failed or was empty, the table is left
    unchanged.
    """
    warehouse = restore_warehouse(spark, data_dir)
    _load_latest_pull(warehouse, data_dir, Mode.INCREMENTAL, run_time, show=True)
    return list_stored_chats(warehouse)


def _load_latest_pull(
    warehouse: Warehouse,
    data_dir: str,
    mode: Mode,
    run_time: datetime,
    show: bool = False,
) -> None:
    """Load the latest pull for the mode's window."""
    window = get_pull_window(mode, get_run_date(run_time))
    pull = snapshot.pull(warehouse.spark, data_dir, window)
    loads.reload_window(warehouse, pull, window, run_time, show)


def manual_range_pull(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = LAST_MONTH,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Append the pull for a date range and rebuild the messages table.

    Use this to fill a gap manually. It is append-only, so loading an already stored range creates
    duplicates. Returns row counts by date for the pull and both tables.
    """
    warehouse = restore_warehouse(spark, data_dir)
    with validated_batch(
        warehouse, snapshot.pull(spark, data_dir, window), run_time
    ) as batch:
        load_result = loads.append_batch(warehouse, batch)
        pulled_dates = materialize(batch.rows.select("chat_date"), "pulled-dates")
    chats = warehouse.chats.read()
    dfs_by_metric = {
        "pulled_chats": pulled_dates,
        "table_chats": chats,
        "message_rows": (
            warehouse.messages.read() if load_result.chats_pulled else chats.limit(0)
        ),
    }
    pulled_df, stored_df, messages_df = (
        df.select("chat_date", lit(name).alias("kind"))
        for name, df in dfs_by_metric.items()
    )
    count_exprs = (count_if(col("kind") == name).alias(name) for name in dfs_by_metric)
    return (
        pulled_df.union(stored_df)
        .union(messages_df)
        .groupBy("chat_date")
        .agg(*count_exprs)
    )


def quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Drop the legacy messages table and return recent daily volume with the total row count.

    Run this after a load to spot missing, duplicated or future-dated days in the chat table.
    """
    warehouse = restore_warehouse(spark, data_dir)
    snapshot.restore_legacy_messages(warehouse, data_dir)
    report = check_quality(warehouse, get_run_date(run_time))
    warehouse.messages.drop()
    return report.recent_days.withColumn(
        "total_records", lit(report.total_records).cast("long")
    )


def scheduled_runs_with_report(
    spark: SparkSession,
    data_dir: str,
    runs: int = 12,
    last_run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run incremental loads for consecutive days and return the last run's quality report.

    This simulates a daily scheduler and continues past days with a missing, failed or empty
    pull.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    warehouse = restore_warehouse(spark, data_dir)
    responses = snapshot.responses(spark, data_dir)
    for days_back in reversed(range(runs)):
        run_time = last_run_time - timedelta(days=days_back)
        _, report = scheduled_run(warehouse, responses, run_time, Mode.INCREMENTAL)
    return report.recent_days


def messages_table_rebuild(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rebuild the legacy messages table from all source messages and return its rows.

    The flattened table serves tools that cannot read nested arrays. It is derived, so its data and
    schema are overwritten rather than migrated.
    """
    warehouse = Warehouse.scratch(spark)
    snapshot.restore_legacy_messages(warehouse, data_dir)
    loads.rebuild_messages(
        warehouse, normalize(snapshot.records(spark, data_dir), run_time)
    )
    return warehouse.messages.read()


def pull_backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed pulls twice; the pull log makes the second replay a no-op.

    After an outage, this gives the same result as loading the pulls sequentially, but writes each
    date partition only once.
    """
    warehouse = restore_warehouse(spark, data_dir)
    for _ in range(2):
        replay_backlog(warehouse, snapshot.responses(spark, data_dir))
    return list_stored_chats(warehouse)


def load_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = LAST_MONTH,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Interrupt a load between delete and append, resume it, then rerun it after completion.

    This recovery drill shows that a mid-load crash causes no data loss or duplicate chats.
    """
    warehouse = restore_warehouse(spark, data_dir)
    pull = snapshot.pull(spark, data_dir, window)
    ResumableLoad(warehouse, "drill", window).run(pull, run_time, until=WINDOW_REPLACED)
    for _ in range(2):
        ResumableLoad(warehouse, "drill", window).run(pull, run_time)
    return list_stored_chats(warehouse)


def range_backfill(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = _BACKFILL_RANGE,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Backfill a date range twice to show that table and quarantine writes are idempotent.

    Undated and out-of-window chats are quarantined, since appending them would create duplicates
    on a rerun.
    """
    warehouse = restore_warehouse(spark, data_dir)
    for _ in range(2):
        loads.backfill_window(
            warehouse, snapshot.pull(spark, data_dir, window), window, run_time
        )
    return list_stored_chats(warehouse)


def source_day_reload(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = _BACKFILL_RANGE,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Reload a date range in the source's time zone to avoid losing or duplicating evening chats.

    Evening chats in New York fall on the next UTC date, so deleting by UTC date removes chats that
    the pull does not contain.
    """
    warehouse = restore_warehouse(spark, data_dir)
    loads.reload_source_days(
        warehouse, snapshot.pull(spark, data_dir, window), window, run_time
    )
    return list_stored_chats(warehouse)


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = LAST_MONTH,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the daily summary, reload a range, refresh the changed dates and return the summary.

    Dashboards read the small summary table. The refresh is incremental, so its cost scales with
    the partitions the load changed.
    """
    warehouse = restore_warehouse(spark, data_dir)
    refresh_daily_summary(warehouse, warehouse.chats.read(), warehouse.chats.dates())
    pull = snapshot.pull(spark, data_dir, window)
    load_result = loads.reload_window(warehouse, pull, window, run_time)
    refresh_daily_summary(warehouse, warehouse.chats.read(), load_result.changed_dates)
    return daily_summary(warehouse)
