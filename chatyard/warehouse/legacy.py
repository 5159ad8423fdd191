"""Migrate and drop the legacy flat messages table, preserving messages stored only there."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from chatyard.functions.messages import message_count
from chatyard.operators.messages import FLAT_COLUMN_NAMES, nest_messages
from chatyard.staging import Staging
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import FILE_SALT, Table, with_file_salt

log = logging.getLogger(__name__)


def orphan_messages(warehouse: Warehouse) -> Table:
    """Return the quarantine table of deduplicated legacy messages with no matching chat."""
    return warehouse.table("orphan_messages")


def fold_in_messages(warehouse: Warehouse) -> None:
    """Backfill chats that have no messages from the flat table, then drop that table.

    Chats that already have messages are unchanged. The table is dropped last, so the job is safe
    to rerun after a failure.
    """
    table = warehouse.chats
    legacy_table = warehouse.messages
    if not legacy_table.exists():
        return
    flat_messages = _deduplicate_messages(legacy_table.read())
    lacks_messages = coalesce("message_count", lit(0)) == 0
    with Staging(warehouse.spark) as staging:
        keys = with_file_salt(table.read()).select(
            "id", "chat_date", FILE_SALT, lacks_messages
        )
        chat_keys = staging.keep(
            keys.toDF("chat_id", "chat_date", FILE_SALT, "is_bare").distinct()
        )
        orphan_count = orphan_messages(warehouse).rebuild(
            flat_messages.join(chat_keys, "chat_id", "left_anti")
        )

        empty_chats = chat_keys.filter("is_bare")
        nested = staging.keep(
            empty_chats.join(
                nest_messages(flat_messages.join(empty_chats, "chat_id", "left_semi")),
                "chat_id",
            )
        )
        updates = nested.select("chat_id", FILE_SALT, "messages").toDF(
            "id", FILE_SALT, "recovered"
        )

        def backfill_messages(chats: DataFrame) -> DataFrame:
            recovered = when(lacks_messages, col("recovered"))
            return (
                with_file_salt(chats)
                .join(updates, ["id", FILE_SALT], "left")
                .withColumn("messages", coalesce(recovered, "messages"))
                .withColumn("message_count", message_count())
                .select(*chats.columns)
            )

        dates = table.dates_of(nested)
        table.rewrite(dates, backfill_messages)
    legacy_table.drop()
    log.info(
        "completed chats on %d dates; quarantined %d orphan messages",
        len(dates),
        orphan_count,
    )


def _deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate flat messages. In the old schema, ``message_timestamp`` holds milliseconds."""
    if FLAT_COLUMN_NAMES["timestamp"] not in df.columns:
        df = df.withColumnRenamed("message_timestamp", FLAT_COLUMN_NAMES["timestamp"])
    return df.select("chat_id", *FLAT_COLUMN_NAMES.values()).distinct()
