"""Load the chat table from a stream of landed API responses.

Stored chats keep their ``response_id`` and ``position``. Chats with the same response and date are
written atomically to one file, so a retried micro-batch deduplicates on those two columns alone.
Positions are not stable keys, because erasure from the landing zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, trunc
from pyspark.sql.streaming import DataStreamWriter

from chatyard import schemas
from chatyard.operators.pulls import date_owners, pull_key_struct, with_owning_pull
from chatyard.staging import Staging
from chatyard.warehouse.batch import validated_batch
from chatyard.warehouse.compaction import compact_fragmented_partitions
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.quarantine import quarantine_out_of_window_chats
from chatyard.warehouse.tables import DatedTable

_SOURCE_KEY = ("response_id", "position")
_WRITE_GROUP_KEY = ("response_id", "chat_date")


def append_responses(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Append the chats of each accepted response exactly once and quarantine rejected responses."""

    def process_batch(raw_responses: DataFrame, _batch_id: int) -> None:
        with validated_batch(warehouse, raw_responses, loaded_at=None) as batch:
            rows = batch.chats.select(*schemas.CHAT_TABLE.names, *_SOURCE_KEY)
            write_result = warehouse.chats.append_unseen(rows, _WRITE_GROUP_KEY)
        compact_fragmented_partitions(warehouse.chats, write_result.dates)

    return responses.writeStream.foreachBatch(process_batch)


def mirror_latest_pulls(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Sync each date partition of the chat table with the latest non-empty pull that covers it.

    Pages may arrive in any order. Ownership of a date only moves to a later pull, so chats from a
    pull that does not own their date can be discarded. When the owner changes, the partition is
    dropped and reloaded page by page; nothing is rewritten. Out-of-window chats and rejected
    responses are quarantined.
    """
    owners = warehouse.dated_table("date_owners", "chat_year")
    in_window = (
        col("chat_date").between(col("date_from"), col("date_to")).eqNullSafe(True)
    )

    def process_batch(raw_responses: DataFrame, _batch_id: int) -> None:
        with validated_batch(warehouse, raw_responses, loaded_at=None) as batch:
            quarantine_out_of_window_chats(warehouse, batch.chats.filter(~in_window))
            candidate_owners = date_owners(
                batch.responses.filter(col("chat_count") > 0)
            )
            _reassign_date_owners(warehouse.chats, owners, candidate_owners)
            latest_pull_chats = with_owning_pull(batch.chats, owners.read()).filter(
                pull_key_struct() == col("owner")
            )
            rows = latest_pull_chats.select(
                *schemas.CHAT_TABLE.names, *_SOURCE_KEY, "pulled_at"
            )
            warehouse.chats.append_unseen(rows, _WRITE_GROUP_KEY)

    return responses.writeStream.foreachBatch(process_batch)


def _reassign_date_owners(
    chats: DatedTable, owners: DatedTable, candidate_owners: DataFrame
) -> None:
    """Drop the partitions superseded by a later pull, and only then record their new owner."""
    candidate_owners = candidate_owners.withColumn(
        "chat_year", trunc("chat_date", "year")
    )
    owners.create(candidate_owners.schema)
    current_owners = owners.read().select("chat_date", col("owner").alias("holder"))
    is_new_owner = col("holder").isNull() | (col("owner") > col("holder"))
    with Staging(chats.spark) as staging:
        new_owners, metrics = staging.keep_and_measure(
            candidate_owners.join(current_owners, "chat_date", "left")
            .filter(is_new_owner)
            .drop("holder"),
            dates=collect_set("chat_date"),
        )
        if metrics["dates"]:
            chats.drop_dates(metrics["dates"])
            owners.merge(remove=new_owners, add=new_owners, key=["chat_date"])
