"""Process visitors' requests to erase their chat history."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from chatyard.dates import get_run_date
from chatyard.operators.chats import START_COLUMN
from chatyard.operators.erasure import (
    identifier_columns,
    get_requested_identifiers,
    filter_by_identifiers,
)
from chatyard.sources.erasure import plan_body_edits, with_edits
from chatyard.staging import Staging
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import (
    FILE_SALT,
    DatedTable,
    Table,
    null_safe_join,
    with_file_salt,
)

log = logging.getLogger(__name__)

# Library-managed tables containing full chats, raw response bodies or derived chat/visitor data.
_CHAT_TABLES = (
    "chats",
    "stray_chats",
    "records_without_id",
    "checked_records",
    "load_*_*_*",
)
_BODY_TABLES = ("rejected_responses", "response_verdicts")
_DERIVED_TABLES = (
    "chat_messages",
    "orphan_messages",
    "message_feed",
    "volume_changes",
    "waiting_chats",
    "visitor_sessions",
    "session_changes",
    "abandoned_attempts",
    "chat_starts",
)

#: The keys that identify a chat, mapped to their column names across tables.
_IDENTIFIER_COLUMNS = {
    "chat": ("id", "chat_id"),
    "owner": ("visitorId", "visitor_id"),
    "start": (START_COLUMN,),
    "load": ("ingestion_timestamp",),
}


def erasure_log(warehouse: Warehouse) -> DatedTable:
    """Return the PII-free audit log of chat table ``rows_matched`` per ``request_id`` and run."""
    return warehouse.dated_table("erasure_log", "erased_on")


def erase_visitors(
    warehouse: Warehouse, requests: DataFrame, run_time: datetime
) -> int:
    """Apply erasure requests to the library's tables; return the chat table's deleted row count.

    A request matches chats by exact ``visitorId`` (unless empty) or by ``visitorEmail``, ignoring
    case and surrounding whitespace (unless it is a placeholder). Matching is not transitive.
    Tables and partitions without a match are not rewritten.

    In derived tables, such as messages and button presses, rows are deleted for the requested
    visitor ids and the matched chats. Quarantined response bodies are redacted like those in the
    landing zone. Tables in the same database that the library does not manage are unchanged.
    """
    chats = warehouse.create_chat_table()
    chat_tables = warehouse.tables(*_CHAT_TABLES)
    with Staging(warehouse.spark) as staging:
        identifiers = staging.keep(get_requested_identifiers(requests))
        matches_by_table = {
            t.name: staging.keep(filter_by_identifiers(_distinct_keys(t), identifiers))
            for t in chat_tables
        }
        matched_chats = reduce(_union_by_name, matches_by_table.values())
        for table in warehouse.tables(*_DERIVED_TABLES):
            _delete_matches(
                table,
                staging.keep(_find_derived_matches(table, identifiers, matched_chats)),
            )
        for table in warehouse.tables(*_BODY_TABLES):
            edits = staging.keep(plan_body_edits(table.read(), identifiers, staging))
            affected = table.read().join(edits, "response_id", "semi")
            _rewrite(table, affected, partial(with_edits, edits=edits))
        # Delete full chats last, because they are needed to find the related rows in other tables.
        for table in chat_tables:
            _delete_matches(table, matches_by_table[table.name])

        audit_columns = {
            "erased_at": lit(run_time),
            "erased_on": lit(get_run_date(run_time)),
        }
        normalized_requests = requests.withColumns(identifier_columns())
        request_counts = _count_rows_per_request(
            normalized_requests, matches_by_table[chats.name], staging
        )
        erasure_log(warehouse).append(request_counts.withColumns(audit_columns))
        erased_count = matches_by_table[chats.name].agg(F.sum("rows")).first()[0] or 0
    log.info("erased %d rows from %s", erased_count, chats.name)
    return erased_count


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)


def _with_identity_keys(df: DataFrame) -> DataFrame:
    """Return each record as a ``row`` struct with its file salt and available identity keys."""
    columns = set(df.columns)
    keys = {
        key: col(name)
        for key, names in _IDENTIFIER_COLUMNS.items()
        for name in columns & set(names)
    }
    if "load" in keys:
        # Ignore ingestion time for chats with an id, so they still match after a reload.
        keys["load"] = when(keys["chat"].isNull(), keys["load"])
    if "visitorEmail" in columns:
        keys |= identifier_columns()
    key_columns = (value.alias(key) for key, value in keys.items())
    return with_file_salt(df).select(
        struct(*df.columns).alias("row"), FILE_SALT, *key_columns
    )


def _distinct_keys(table: Table) -> DataFrame:
    """Count ``rows`` per file salt and identity key, including the partition date if any."""
    keyed = _with_identity_keys(table.read())
    partition_columns = (
        [f"row.{table.date_column}"] if isinstance(table, DatedTable) else []
    )
    return keyed.groupBy(*keyed.columns[1:], *partition_columns).agg(
        count("*").alias("rows")
    )


def _find_derived_matches(
    table: Table, identifiers: DataFrame, matched_chats: DataFrame
) -> DataFrame:
    """Return keys that belong to a requested visitor or equal a matched chat's shared keys."""
    keys, matches = _distinct_keys(table), []
    if "owner" in keys.columns:
        matches.append(keys.join(identifiers, col("owner") == col("visitor"), "semi"))
    if "chat" in keys.columns:
        join_keys = [key for key in _IDENTIFIER_COLUMNS if key in keys.columns]
        candidates = keys if "load" in join_keys else keys.dropna(subset="chat")
        matches.append(null_safe_join(candidates, matched_chats, join_keys, "semi"))
    return reduce(_union_by_name, matches)


def _delete_matches(table: Table, matches: DataFrame) -> None:
    def exclude_matches(df: DataFrame) -> DataFrame:
        keyed = _with_identity_keys(df)
        return null_safe_join(keyed, matches, keyed.columns[1:], "anti").select("row.*")

    _rewrite(table, matches, exclude_matches)


def _rewrite(
    table: Table, affected: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    if isinstance(table, DatedTable):
        table.rewrite(table.dates_of(affected), transform)
    elif not affected.isEmpty():
        table.rebuild(transform(table.read()))


def _count_rows_per_request(
    requests: DataFrame, matches: DataFrame, staging: Staging
) -> DataFrame:
    """Count rows per request by inclusion-exclusion: id matches + email matches - both.

    This avoids a many-to-many join between a visitor's requests and chats.
    """
    terms = array(
        struct("visitor", lit("").alias("email"), lit(1).alias("sign")),
        struct(lit("").alias("visitor"), "email", lit(1).alias("sign")),
        struct("visitor", "email", lit(-1).alias("sign")),
    )
    join_keys = ["visitor", "email"]
    signed_count = F.sum(col("rows") * col("sign")).alias("rows")
    counts = (
        matches.select("rows", inline(terms))
        .dropna()
        .groupBy(*join_keys)
        .agg(signed_count)
    )
    joined = requests.select("request_id", inline(terms)).join(
        staging.keep(counts), join_keys
    )
    return (
        joined.select("request_id", "rows")
        .union(requests.select("request_id", lit(0)))
        .groupBy("request_id")
        .agg(F.sum("rows").alias("rows_matched"))
    )
