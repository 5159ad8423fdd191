"""Chat table maintenance jobs. Each returns the resulting table's rows unless noted otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    floor,
    pmod,
    unix_seconds,
)
from pyspark.sql.types import StructType

from chatyard.dates import DateRange, Mode, get_pull_window, get_run_date
from chatyard.functions.times import DAY_SECONDS, parse_start
from chatyard.operators.chats import DELIVERY_ORDER, START_COLUMN, normalize
from chatyard.operators.volume import volume_measures
from chatyard.plans import snapshot
from chatyard.plans.snapshot import (
    DERIVED_COLUMNS,
    SNAPSHOT_TIME,
    restore_warehouse,
    list_stored_chats,
)
from chatyard.sources import landing
from chatyard.sources.datasets import read_dataset
from chatyard.sources.erasure import erase_landed, extract_chat_identifiers
from chatyard.staging import materialize, new_staging_path
from chatyard.warehouse import cleanup, privacy
from chatyard.warehouse.batch import validated_batch
from chatyard.warehouse.compaction import compact, file_statistics
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.erasure import erase_visitors
from chatyard.warehouse.legacy import fold_in_messages
from chatyard.warehouse.upsert import upsert_chats

_EXPIRED_RANGE = DateRange(date(2023, 1, 1), date(2023, 6, 30))
_BAD_LOAD_RANGE = DateRange(date(2024, 1, 30), date(2024, 1, 30))


def append_new_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append a batch with added, missing and reordered columns, evolving the table schema.

    Columns are matched by name, so source schema drift does not require rewriting existing
    rows.
    """
    warehouse = restore_warehouse(spark, data_dir)
    warehouse.chats.append(
        normalize(read_dataset(spark, data_dir, "drifted_chats"), run_time)
    )
    return _select_merged_columns(warehouse)


def append_new_message_fields(
    spark: SparkSession,
    data_dir: str,
    fields: str = "seen boolean",
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Append the full pull with extra message fields, then yesterday's pull without them.

    The loads are timestamped an hour apart. The nested message schema evolves without rewriting
    existing rows, so loads can alternate between the old and new schemas.
    """
    warehouse = restore_warehouse(spark, data_dir)
    for mode, loaded_at, extra_fields in [
        (Mode.FULL, run_time - timedelta(hours=1), StructType.fromDDL(fields)),
        (Mode.INCREMENTAL, run_time, None),
    ]:
        pull = snapshot.pull(
            spark, data_dir, get_pull_window(mode, get_run_date(run_time))
        )
        with validated_batch(warehouse, pull, loaded_at, extra_fields) as batch:
            warehouse.chats.append(batch.rows)
    return warehouse.chats.read().select(
        "id", "visitorId", "chat_date", "ingestion_timestamp", "messages"
    )


def overwrite_keeping_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create the table on first write, then overwrite it with a batch that has a different schema.

    The schemas are merged, so queries written against either one still run.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.chats.append(snapshot.stored(spark, data_dir))
    warehouse.chats.overwrite(
        normalize(read_dataset(spark, data_dir, "drifted_chats"), run_time)
    )
    return _select_merged_columns(warehouse)


def _select_merged_columns(warehouse: Warehouse) -> DataFrame:
    legacy_columns = ("ip", "visitorPhone")
    added_columns = ("department", "rating", "tags")
    return warehouse.chats.read().select(
        "id",
        "appId",
        "accountId",
        *legacy_columns,
        *added_columns,
        *DERIVED_COLUMNS,
        "ingestion_timestamp",
    )


def chat_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the latest version of each source chat into the table, keyed by id.

    Unlike a date-based load, this also removes the stale row when a corrected start time moves a
    chat to another partition.
    """
    warehouse = restore_warehouse(spark, data_dir)
    upsert_chats(warehouse, snapshot.records(spark, data_dir), run_time)
    return list_stored_chats(warehouse)


def dedupe_chat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and superseded rows accumulated from manual pulls and undated chats.

    These rows inflate counts. Only the affected date partitions are rewritten.
    """
    warehouse = restore_warehouse(spark, data_dir)
    cleanup.remove_copies(warehouse)
    return list_stored_chats(warehouse)


def compact_chat_table(
    spark: SparkSession,
    data_dir: str,
    loads_per_day: int = 3,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Simulate several loads per day from the source records, then compact the table.

    Too many small files slow down reads. Returns each date's chat volume and its file count before
    and after compaction.
    """
    table = Warehouse.scratch(spark).create_chat_table()
    chats = normalize(snapshot.records(spark, data_dir), run_time)
    second_of_day = pmod(unix_seconds("fetched_at"), DAY_SECONDS)
    for load_index in range(loads_per_day):
        is_in_batch = floor(second_of_day * loads_per_day / DAY_SECONDS) == load_index
        table.append(chats.filter(is_in_batch).drop(*DELIVERY_ORDER))
    file_stats = materialize(file_statistics(table), "file-statistics")
    compact(table, file_stats)
    before_df = file_stats.select(col("chat_date").alias("date"), "files")
    after_df = (
        table.read()
        .groupBy("chat_date")
        .agg(
            *volume_measures(),
            count_distinct("_metadata.file_name").alias("files_after"),
        )
    )
    return after_df.join(before_df, col("chat_date").eqNullSafe(col("date"))).select(
        *after_df.columns[:-1], col("files").alias("files_before"), "files_after"
    )


def delete_date_range(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[DateRange] = (_EXPIRED_RANGE, _BAD_LOAD_RANGE),
) -> DataFrame:
    """Delete date ranges or single days to enforce retention or undo a load.

    Whole partitions are dropped, so no other rows are read or written. Undated chats never match.
    """
    warehouse = restore_warehouse(spark, data_dir)
    for date_range in ranges:
        cleanup.delete_range(warehouse, date_range)
    return list_stored_chats(warehouse)


def undated_chat_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move chats with 12-hour start times to the correct partition and flag them as ``repaired``.

    Undated chats are excluded from daily reports and are never replaced by a reload.
    """
    warehouse = restore_warehouse(spark, data_dir)
    cleanup.repair_undated(warehouse)
    is_repaired = col(START_COLUMN).isNotNull() & parse_start(col("startDate")).isNull()
    return warehouse.chats.read().select(
        "id",
        "startDate",
        "ingestion_timestamp",
        START_COLUMN,
        "chat_date",
        is_repaired.alias("repaired"),
    )


def legacy_messages_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate flat legacy messages into chats with no nested messages, then drop the legacy table.

    Early loads stored messages only in that table. Orphaned messages with no matching chat are
    quarantined.
    """
    warehouse = restore_warehouse(spark, data_dir)
    snapshot.restore_legacy_messages(warehouse, data_dir)
    fold_in_messages(warehouse)
    return warehouse.chats.read().select(
        "id", "ingestion_timestamp", "message_count", "messages"
    )


def visitor_erasure(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete the chats of visitors who requested erasure.

    Rows are physically removed from the table's files, and an audit log with no personal data
    records what each request matched.
    """
    warehouse = restore_warehouse(spark, data_dir)
    erase_visitors(
        warehouse, read_dataset(spark, data_dir, "erasure_requests"), run_time
    )
    return warehouse.chats.read().select(
        "id", "visitorId", "visitorEmail", "chat_date", "ingestion_timestamp"
    )


def landed_response_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses, apply erasure requests and return each resulting body and action taken.

    Otherwise, erased chats would remain in the raw files and reappear on the next reload.
    """
    landing_dir = new_staging_path(spark, "landing")
    landing.land(snapshot.responses(spark, data_dir), landing_dir)
    changes = erase_landed(
        read_dataset(spark, data_dir, "erasure_requests"), landing_dir
    )
    responses = landing.read_responses(spark, landing_dir).join(
        changes, "response_id", "left"
    )
    return responses.fillna({"action": "kept", "removed_chats": 0}).select(
        "response_id",
        "http_status",
        "action",
        "removed_chats",
        extract_chat_identifiers(col("body"))["id"].alias("chat_ids"),
        "body",
    )


def card_number_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask payment card numbers shared in violation of the chat terms.

    The rest of each message is unchanged, so transcripts remain readable.
    """
    warehouse = restore_warehouse(spark, data_dir)
    privacy.mask_stored_card_numbers(warehouse)
    return warehouse.chats.read().select(
        "id", "chat_date", "ingestion_timestamp", "messages"
    )


def contact_detail_expiry(
    spark: SparkSession,
    data_dir: str,
    keep_days: int = 365,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Clear name, email, phone and IP address from chats older than ``keep_days`` days.

    The chats still count in every report; only the visitor's contact details are removed.
    """
    warehouse = restore_warehouse(spark, data_dir)
    privacy.clear_contact_details(
        warehouse, get_run_date(run_time) - timedelta(days=keep_days)
    )
    nicknames = array_join("messages.nickname", "|", "").alias("nicknames")
    return warehouse.chats.read().select(
        "id",
        "visitorId",
        *privacy.CONTACT_FIELDS,
        "chat_date",
        "ingestion_timestamp",
        nicknames,
    )
