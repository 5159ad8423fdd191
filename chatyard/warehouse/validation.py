"""Validate incoming chat records and split them into valid and invalid sets."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    sort_array,
    when,
)

from chatyard.functions.text import non_empty
from chatyard.operators.chats import START_COLUMN, with_derived_columns
from chatyard.operators.columns import with_column_once
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import Table

log = logging.getLogger(__name__)


class ValidatedRecords(NamedTuple):
    """The valid records, and the quarantined invalid records with their ``broken_rules``."""

    sound: Table
    faulty: Table


def _rule_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A null result is not a violation."""
    non_null_timestamps = array_compact("messages.timestamp")
    return {
        "no_id": ~non_empty(col("id")),
        "no_start": col(START_COLUMN).isNull(),
        "start_after_fetch": col(START_COLUMN) > col("fetched_at"),
        "negative_duration": col("duration") < 0,
        "negative_visits": col("visits") < 0,
        "no_messages": coalesce("message_count", lit(0)) == 0,
        "untimed_message": array_size(non_null_timestamps) < col("message_count"),
        "messages_out_of_order": non_null_timestamps != sort_array(non_null_timestamps),
    }


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array of violated rule names, which is empty for valid records."""
    names = array(
        *(when(cond, name) for name, cond in _rule_violation_conditions().items())
    )
    return with_column_once(
        with_derived_columns(records), "broken_rules", array_compact(names)
    )


def validate_and_store_records(
    warehouse: Warehouse, records: DataFrame
) -> ValidatedRecords:
    """Deduplicate by ``record_id`` and store each record as either valid or invalid.

    Both sets are written in a single pass as two partitions of one table, each exposed as a view.
    """
    checked_table = warehouse.table("checked_records", split_by="verdict")
    verdict = when(array_size("broken_rules") == 0, "sound").otherwise("faulty")
    # Rows with the same record_id are exact duplicates, so it does not matter which is kept.
    df = with_rule_violations(records.dropDuplicates(["record_id"])).withColumn(
        "verdict", verdict
    )
    total_count = checked_table.rebuild(df)

    tables = ValidatedRecords(
        warehouse.table("sound_records"), warehouse.table("faulty_records")
    )
    for name, table in tables._asdict().items():
        excluded_cols = "verdict" if table is tables.faulty else "verdict, broken_rules"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {table.name} AS"
            f" SELECT * EXCEPT ({excluded_cols}) FROM {checked_table.name} WHERE verdict = '{name}'"
        )
    log.info("%d of %d records are faulty", tables.faulty.read().count(), total_count)
    return tables
