"""Load a backlog of overlapping pulls in a single pass."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, when, xxhash64

from chatyard import schemas
from chatyard.functions.times import utc_month
from chatyard.operators.pulls import date_owners, pull_key_struct, with_owning_pull
from chatyard.staging import Staging
from chatyard.warehouse.batch import validated_batch
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.journal import FINISHED, Journal
from chatyard.warehouse.tables import WriteResult, DatedTable

log = logging.getLogger(__name__)

_PULL_KEY_COLUMNS = list(schemas.PULL_KEY)
_PAGE_KEY_COLUMNS = [*_PULL_KEY_COLUMNS, "response_id"]


def pull_log(warehouse: Warehouse) -> DatedTable:
    """Return the log of each processed page's pull, ``chats`` and ``outcome`` (applied/skipped)."""
    return warehouse.dated_table("pull_log", "pull_month")


def replay_backlog(warehouse: Warehouse, responses: DataFrame) -> WriteResult:
    """Apply all pages that are not yet in the pull log.

    The result is equivalent to loading each pull in order, at its ``pulled_at``, with
    :func:`~chatyard.warehouse.loads.reload_window`. That would retain a chat if and only if no
    later non-empty pull covers its date, so only those chats are written, and each partition is
    written at most once.

    This also holds for late-arriving data. A late page of an applied pull is appended without
    clearing the window again, and a late pull never removes rows loaded by a newer one.
    """
    warehouse.create_chat_table()
    log_table = pull_log(warehouse)
    if not log_table.exists():
        return _apply_responses(warehouse, responses)
    with Staging(warehouse.spark) as staging:
        # Anti-join only the keys to avoid shuffling the bodies of already applied pages.
        file_id = _source_file_id(responses)
        page_keys = responses.select(*_PAGE_KEY_COLUMNS, file_id.alias("file"))
        unprocessed_keys = page_keys.join(
            log_table.read(), _PAGE_KEY_COLUMNS, "left_anti"
        )
        pending_keys, metrics = staging.keep_and_measure(
            unprocessed_keys, files=collect_set("file")
        )
        if not metrics["files"]:
            return WriteResult()
        # Spark pushes this filter down to the file listing, so the other files are not read again.
        candidate_responses = responses.filter(file_id.isin(metrics["files"]))
        return _apply_responses(
            warehouse,
            candidate_responses.join(pending_keys, _PAGE_KEY_COLUMNS, "left_semi"),
        )


def _source_file_id(responses: DataFrame) -> Column:
    """Return a hash of each response's source file path, or 0 if file metadata is unavailable."""
    try:
        return xxhash64(responses.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return lit(0)


def _apply_responses(warehouse: Warehouse, responses: DataFrame) -> WriteResult:
    journal = Journal(warehouse, "backlog")
    write_result = WriteResult()
    with validated_batch(warehouse, responses, col("pulled_at")) as batch:
        pages = batch.responses.select(
            *_PAGE_KEY_COLUMNS, col("chat_count").cast("long").alias("chats")
        )
        if batch.chat_count:
            write_result = _write_surviving_chats(
                warehouse, batch.chats, pages, journal
            )
        outcome = when(col("chats") > 0, "applied").otherwise("skipped")
        log_columns = {"outcome": outcome, "pull_month": utc_month(col("pulled_at"))}
        page_count = pull_log(warehouse).append(pages.withColumns(log_columns)).rows
    journal.record(FINISHED)
    log.info(
        "replayed %d pages, wrote %d rows to %s",
        page_count,
        write_result.rows,
        warehouse.chats.name,
    )
    return write_result


def _write_surviving_chats(
    warehouse: Warehouse, chats: DataFrame, pages: DataFrame, journal: Journal
) -> WriteResult:
    table = warehouse.chats
    log_table = pull_log(warehouse)
    logged_pages = log_table.read() if log_table.exists() else pages.limit(0)
    incoming_pulls = pages.filter("chats > 0").select(*_PULL_KEY_COLUMNS)
    applied_pulls = (
        logged_pages.filter("chats > 0").select(*_PULL_KEY_COLUMNS).distinct()
    )
    owner = col("owner")
    with Staging(warehouse.spark) as staging:
        owners = staging.keep(date_owners(incoming_pulls.union(applied_pulls)))
        reassigned_dates = table.dates_of(
            owners.join(applied_pulls, owner == pull_key_struct(), "left_anti")
        )
        retained_chats = with_owning_pull(chats, owners).filter(
            owner.isNull() | (pull_key_struct() >= owner)
        )
        rows = retained_chats.select(*schemas.CHAT_TABLE.names)

        def rebuild_partitions(stored: DataFrame) -> DataFrame:
            is_source_pull = col("ingestion_timestamp") == col("pulled_at")
            stored = with_owning_pull(stored, owners)
            out_of_window_chats = stored.join(
                applied_pulls, is_source_pull & (pull_key_struct() > owner), "left_semi"
            )
            replacement_rows = rows.filter(table.on(reassigned_dates))
            return replacement_rows.unionByName(
                out_of_window_chats.drop("owner"), allowMissingColumns=True
            )

        rewrite_result = table.rewrite(reassigned_dates, rebuild_partitions)
        return rewrite_result + journal.append_once(
            table, rows.filter(~table.on(reassigned_dates))
        )
