"""Upsert incoming records into the chat table by chat id."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from chatyard import schemas
from chatyard.operators.chats import current_chats, normalize
from chatyard.staging import Staging
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.quarantine import quarantine_records_without_id
from chatyard.warehouse.tables import FILE_SALT, with_file_salt

log = logging.getLogger(__name__)


class UpsertCounts(NamedTuple):
    """The number of chats inserted and replaced by an upsert."""

    inserted: int
    replaced: int


def upsert_chats(
    warehouse: Warehouse, records: DataFrame, run_time: datetime
) -> UpsertCounts:
    """Upsert the latest record for each chat, replacing all rows with its id in any partition.

    The whole row is replaced, so nulls overwrite existing values. Records without an id are
    quarantined. Existing rows are located by scanning ids only, and only their partitions are
    rewritten. The operation is idempotent.
    """
    table = warehouse.create_chat_table()
    quarantine_records_without_id(warehouse, records)
    latest_df = current_chats(
        records, *(field for field in schemas.CHAT_FIELDS if field != "id")
    )
    with Staging(warehouse.spark) as staging:
        chats, metrics = staging.keep_and_measure(
            normalize(latest_df, run_time), ids=count("*")
        )
        existing_keys = (
            with_file_salt(table.read()).select("id", "chat_date", FILE_SALT).distinct()
        )
        matched_keys = staging.keep(
            existing_keys.join(chats.select("id"), "id", "left_semi")
        )
        replaced_count = matched_keys.select("id").distinct().count()
        table.merge(remove=matched_keys, add=chats, key=["id", FILE_SALT])
    counts = UpsertCounts(metrics["ids"] - replaced_count, replaced_count)
    log.info("inserted %d and replaced %d chats in %s", *counts, table.name)
    return counts
