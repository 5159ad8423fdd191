"""Quarantine tables for rejected input, so that no records are silently dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chatyard.functions.times import utc_month
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import DatedTable


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected rows, deduplicated by ``key`` and partitioned by arrival month."""

    name: str
    key: tuple[str, ...]
    arrival_column: str

    def table(self, warehouse: Warehouse) -> DatedTable:
        """Return this quarantine's table, which exists once a row has been rejected."""
        return warehouse.dated_table(self.name, "arrival_month")

    def add(self, warehouse: Warehouse, rows: DataFrame) -> int:
        """Append the ``rows`` whose key is not yet quarantined, and return the number added."""
        with_month = rows.withColumn(
            "arrival_month", utc_month(col(self.arrival_column))
        )
        deduplicated = with_month.dropDuplicates(list(self.key))
        return self.table(warehouse).append_unseen(deduplicated, self.key).rows


#: Responses that yielded no chats, with their ``verdict`` and original body.
REJECTED_RESPONSES = Quarantine("rejected_responses", ("response_id",), "pulled_at")

#: Chats that fall outside their pull window, with a ``reason``.
OUT_OF_WINDOW_CHATS = Quarantine(
    "stray_chats", ("response_id", "position"), "pulled_at"
)

#: Records that cannot be merged because they have no chat id.
RECORDS_WITHOUT_ID = Quarantine("records_without_id", ("record_id",), "fetched_at")


def quarantine_out_of_window_chats(warehouse: Warehouse, chats: DataFrame) -> int:
    """Quarantine pulled chats as ``undated`` or ``outside_window``."""
    reason = when(col("chat_date").isNull(), "undated").otherwise("outside_window")
    return OUT_OF_WINDOW_CHATS.add(warehouse, chats.withColumn("reason", reason))


def quarantine_records_without_id(warehouse: Warehouse, records: DataFrame) -> int:
    """Quarantine the records whose ``id`` is null."""
    return RECORDS_WITHOUT_ID.add(warehouse, records.filter(col("id").isNull()))
