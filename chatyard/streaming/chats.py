"""Streaming jobs that maintain tables from chat deliveries.

A new version may move a chat to another date, and the id does not identify the old partition.
Looking it up would require a full table scan in every micro-batch. Instead, Spark's state store
tracks the dates in a small entry per chat that contains no messages.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_json,
    trunc,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from chatyard.functions.messages import first_exchange
from chatyard.functions.times import plausible_millis, utc_week
from chatyard.operators.chats import (
    DELIVERY_ORDER,
    START_COLUMN,
    current_chats,
    normalize,
    with_derived_columns,
)
from chatyard.operators.messages import flatten_message_fields
from chatyard.reports.replies import REPLY_SLA_MS
from chatyard.session import fits_broadcast
from chatyard.staging import Staging
from chatyard.streaming.runner import for_each_staged_batch
from chatyard.warehouse.compaction import compact_fragmented_partitions
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.quarantine import quarantine_records_without_id
from chatyard.warehouse.summaries import store_daily_summary
from chatyard.warehouse.tables import (
    FILE_SALT,
    DatedTable,
    collect_dates_agg,
    parse_partition_dates,
    create_single_row_df,
    partition_name,
    with_file_salt,
)

#: Message timestamps before 2000 are placeholders, or in seconds instead of milliseconds.
_MIN_VALID_TIMESTAMP_MS = 946_684_800_000


def upsert_deliveries(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Upsert the latest version of each chat and quarantine records without an id.

    New chats are appended, stale and duplicate deliveries are ignored, and only partitions with an
    outdated version are rewritten. A delivery replaces any batch-loaded rows with the same id.
    """
    table = warehouse.chats
    delivery_order = struct(*DELIVERY_ORDER)
    is_outdated = delivery_order < col("arrived")
    is_missing_id = ~col("is_chat") & isnotnull("record_id")

    def collect_dates_if(condition: Column) -> Column:
        return collect_set(when(condition, partition_name("chat_date")))

    def process_batch(
        batch: DataFrame, dates: list[str], own_dates: list[str], nameless: int
    ) -> None:
        if nameless:
            quarantine_records_without_id(
                warehouse, batch.filter(is_missing_id).select(*records.columns)
            )
        latest_chats = batch.filter("is_chat").drop("is_chat", "held_on")
        table.widen(latest_chats.schema)
        with Staging(warehouse.spark) as staging:
            stored_versions, metrics = staging.keep_and_measure(
                with_file_salt(
                    table.read_dates(parse_partition_dates(dates + own_dates))
                )
                .select("id", "chat_date", FILE_SALT, *DELIVERY_ORDER)
                .join(latest_chats.select("id", delivery_order.alias("arrived")), "id"),
                losing=collect_dates_if(is_outdated),
            )
            rewrite_dates = parse_partition_dates(metrics["losing"])
            needs_rewrite = {
                day: day in rewrite_dates
                for day in rewrite_dates | parse_partition_dates(own_dates)
            }
            upserts = latest_chats.join(
                stored_versions.filter(~is_outdated), "id", "anti"
            )
            outdated = stored_versions.filter(is_outdated)
            table.merge(
                outdated,
                upserts,
                key=["id", FILE_SALT, "record_id"],
                loses=needs_rewrite,
            )

    chat_dates = (
        _prepare_records_with_id(records)
        .select("id", "chat_date")
        .unionByName(_stream_loaded_dates(warehouse))
    )
    dates_by_chat = chat_dates.groupBy("id").agg(
        collect_dates_agg("chat_date").alias("dates")
    )
    # A chat whose date has never changed can be located by the date on the incoming record.
    moved_chats = dates_by_chat.filter(size("dates") > 1)
    return _for_each_batch_with_state(
        records,
        moved_chats,
        process_batch,
        condense=_deduplicate_batch,
        split_by="is_chat",
        own_dates=collect_dates_if(col("is_chat")),
        nameless=count_if(is_missing_id),
    )


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Return the latest version of each chat in a micro-batch, normalized and flagged ``is_chat``.

    Records without an id and state rows pass through, using keys that cannot collide with a chat's.
    """
    record_key = coalesce(concat("id", lit(" chat")), col("record_id").cast("string"))
    dedup_key = when(isnotnull("record_id"), record_key).otherwise(col("held_on"))
    keyed = batch.withColumn("own_id", col("id")).withColumn("id", dedup_key)
    latest = current_chats(keyed, *keyed.drop("id").columns).withColumn(
        "id", col("own_id")
    )
    return normalize(latest.select(*batch.columns)).withColumn(
        "is_chat", isnotnull("id")
    )


def _stream_loaded_dates(warehouse: Warehouse) -> DataFrame:
    """Return a stream of batch-loaded chat ids and dates, used to seed the state store."""
    spark = warehouse.spark
    seed_table = warehouse.table("loaded_chat_dates")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {seed_table.name} (id string, chat_date date) USING parquet"
    )
    if warehouse.chats.exists():
        stored = warehouse.chats.read().dropna(subset=["id"])
        batch_loaded = (
            stored.filter(isnull("record_id"))
            if "record_id" in stored.columns
            else stored
        )
        batch_loaded.select("id", "chat_date").subtract(
            seed_table.read()
        ).write.insertInto(seed_table.name)
    return spark.readStream.table(seed_table.name)


def _for_each_batch_with_state(
    stream: DataFrame,
    state: DataFrame,
    process_batch: Callable[..., None],
    **options: Any,
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and all ``dates`` in the state for its chats.

    Input rows are unioned with the state output, which keeps them out of the state store.
    ``options`` are forwarded to :func:`for_each_staged_batch`.
    """
    state_rows = state.select(explode("dates").alias("held_on"))
    combined = stream.unionByName(state_rows, allowMissingColumns=True)
    return for_each_staged_batch(
        combined, process_batch, dates=collect_set("held_on"), **options
    )


def summarise_days(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Incrementally maintain the daily summary of the current chats.

    Each micro-batch appends signed deltas: its chats' current contributions minus their previous
    ones. This retracts older versions and is a no-op if the micro-batch is retried. Distinct counts
    cannot be decremented, so the deltas for the affected dates are then aggregated per visitor.
    """
    changes = warehouse.dated_table("volume_changes", "chat_week")
    key_columns = ["id", "day", "visitorId", "chat_week"]
    measures = ["chats", "lists", "messages"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    week = trunc("chat_date", "week")

    def process_batch(versions: DataFrame, days: list[str], weeks: list[str]) -> None:
        def read_changes() -> DataFrame:
            return changes.read_dates(parse_partition_dates(weeks)).filter(
                col("day").isin(days)
            )

        latest_chats = versions.select("id", "newest.*").dropna(subset=["chat_date"])
        contributions = latest_chats.withColumns(
            {
                "day": partition_name("chat_date"),
                "chat_week": week,
                "chats": lit(1).cast("long"),
                "lists": isnotnull("message_count").cast("long"),
                "messages": zeroifnull("message_count").cast("long"),
            }
        ).select(*key_columns, *measures)
        changes.create(contributions.schema)
        previous_changes = read_changes().join(versions, "id", "semi")
        retractions = previous_changes.select(
            *key_columns, *(-col(name) for name in measures)
        )
        deltas = contributions.union(retractions).groupBy(*key_columns).agg(*sum_exprs)
        write_result = changes.append(
            deltas.filter(greatest(*map(F.abs, measures)) > 0)
        )

        per_visitor = (
            read_changes()
            .groupBy("day", "visitorId")
            .agg(*sum_exprs)
            .filter("chats > 0")
        )
        daily_volume = per_visitor.groupBy(
            col("day").cast("date").alias("chat_date")
        ).agg(
            F.sum("chats").alias("chat_count"),
            when(F.sum("lists") > 0, F.sum("messages")).alias("total_messages"),
            count("visitorId").alias("unique_visitors"),
        )
        store_daily_summary(warehouse, daily_volume, parse_partition_dates(days))
        compact_fragmented_partitions(changes, write_result.dates)

    versions = _track_versions(
        _prepare_records_with_id(records), "chat_date", "visitorId", "message_count"
    )
    return for_each_staged_batch(
        versions,
        process_batch,
        days=collect_dates_agg("chat_date"),
        weeks=collect_dates_agg(week),
    )


def message_feed_table(warehouse: Warehouse) -> DatedTable:
    """Return the table of all distinct messages and their ``digest``, partitioned by ``week``."""
    return warehouse.dated_table("message_feed", "week")


def feed_messages(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Append each message to a flat table exactly once, even if its chat is redelivered.

    Messages are partitioned by the week they were sent, so deduplication scans only that week's
    digests. Messages without a valid timestamp use their arrival week, which the state store tracks
    per chat. As a result, no partition grows with the length of the history.
    """
    table = message_feed_table(warehouse)

    def process_batch(
        batch: DataFrame, dates: list[str], sent_weeks: list[str]
    ) -> None:
        incoming = batch.dropna(subset=["digest"]).select(*messages.columns)
        table.create(incoming.schema)
        stored_digests = table.read_dates(
            parse_partition_dates(dates + sent_weeks)
        ).select("digest")
        # Broadcast a small batch's digests to avoid shuffling the stored ones. With a large batch
        # they are shuffled anyway, and this join would only add another batch scan and shuffle.
        if fits_broadcast(batch_digests := incoming.select("digest")):
            stored_digests = stored_digests.join(batch_digests, "digest", "semi")
        write_result = table.append(
            incoming.join(stored_digests, "digest", "anti").dropDuplicates(["digest"])
        )
        compact_fragmented_partitions(table, write_result.dates)

    def is_valid_timestamp(millis: Column) -> Column:
        return (plausible_millis(millis) >= _MIN_VALID_TIMESTAMP_MS).eqNullSafe(True)

    def get_partition_week(millis: Column) -> Column:
        sent_at = when(is_valid_timestamp(millis), timestamp_millis(millis))
        return utc_week(sent_at.otherwise(col("fetched_at")))

    records_with_id = records.filter(col("id").isNotNull()).withColumn(
        "chat_id", col("id")
    )
    messages = records_with_id.withColumn(
        "message", explode(array_compact("messages"))
    ).select(
        "chat_id",
        col("visitorId").alias("visitor_id"),
        *flatten_message_fields(col("message")),
        unhex(sha2(to_json(struct("id", "message")), 256)).alias("digest"),
        get_partition_week(col("message.timestamp")).alias("week"),
    )
    # The stateful branch scans the source separately. Explode only timestamps to prune the bodies.
    sent_ms = col("sent")
    invalid_timestamps = records_with_id.withColumn(
        "sent", explode("messages.timestamp")
    ).filter(~is_valid_timestamp(sent_ms))
    weeks_by_chat = invalid_timestamps.groupBy("chat_id").agg(
        collect_dates_agg(get_partition_week(sent_ms)).alias("dates")
    )
    return _for_each_batch_with_state(
        messages, weeks_by_chat, process_batch, sent_weeks=collect_dates_agg("week")
    )


def overdue_replies(warehouse: Warehouse) -> DataFrame:
    """Return the stored chats whose question has gone unanswered for more than 24 hours."""
    waiting_chats = _waiting_table(warehouse).read()
    return waiting_chats.filter("overdue").select(
        "id", "appId", "visitorId", "asked_at"
    )


def watch_replies(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Maintain a table of unanswered chats, flagging those that are ``overdue``.

    The latest ``fetched_at`` seen is used as the current time, so a chat can become overdue without
    being redelivered. A version with a reply removes it from the table. Each micro-batch rewrites
    the weekly partitions of its own chats and those that the overdue cutoff has advanced through.
    """
    waiting_table = _waiting_table(warehouse)
    cutoff_table = warehouse.dated_table("reply_deadline", "asked_week")

    def process_batch(versions: DataFrame, weeks: list[str]) -> None:
        unanswered = versions.select("id", "newest.*").dropna(subset=["id", "asked_at"])
        cutoff_us, cutoff_week = _get_overdue_cutoff(versions, cutoff_table)
        is_overdue = unix_micros("asked_at") < lit(cutoff_us)
        waiting_table.create(unanswered.withColumn("overdue", is_overdue).schema)
        if cutoff_us is None:
            return

        def merge_unanswered(stored: DataFrame) -> DataFrame:
            unmatched = stored.drop("overdue").join(versions, "id", "left_anti")
            return unmatched.unionByName(unanswered).withColumn("overdue", is_overdue)

        previous_week = min(cutoff_table.dates(), default=date.min)
        elapsed_weeks = {
            week
            for week in waiting_table.dates()
            if previous_week <= week <= cutoff_week
        }
        waiting_table.rewrite(
            elapsed_weeks | parse_partition_dates(weeks), merge_unanswered
        )
        cutoff_table.overwrite(
            create_single_row_df(
                warehouse.spark, micros=cutoff_us, asked_week=cutoff_week
            )
        )

    exchange = col("exchange")
    is_unanswered = col("id").isNotNull() & exchange["replied_ms"].isNull()
    asked_at = when(
        is_unanswered, timestamp_millis(plausible_millis(exchange["asked_ms"]))
    )
    # Records without an id are tracked too, as one group, because they advance the current time.
    questions = (
        with_derived_columns(records)
        .withColumn("exchange", first_exchange(col(START_COLUMN)))
        .withColumn("asked_at", asked_at)
        .withColumn("asked_week", utc_week(col("asked_at")))
    )
    versions = _track_versions(
        questions, "asked_week", "appId", "visitorId", "asked_at"
    )
    return for_each_staged_batch(
        versions, process_batch, weeks=collect_dates_agg("asked_week")
    )


def _prepare_records_with_id(records: DataFrame) -> DataFrame:
    return with_derived_columns(records.filter(col("id").isNotNull()))


def _track_versions(records: DataFrame, date_column: str, *columns: str) -> DataFrame:
    """For each id in a micro-batch, emit one row per distinct date across all its versions.

    ``newest`` holds the latest version's ``columns`` on that version's date and is null otherwise.
    """
    projected = records.select("id", date_column, *DELIVERY_ORDER, *columns)
    state = projected.groupBy("id").agg(
        F.max(struct(*DELIVERY_ORDER, date_column, *columns)).alias("newest"),
        # Wrap the date in a struct so that collect_set keeps nulls.
        collect_set(struct(date_column)).alias("dates"),
    )
    matches_latest_version = col("newest")[date_column].eqNullSafe(col(date_column))
    per_date = state.select("id", "newest", inline("dates"))
    return per_date.withColumn("newest", when(matches_latest_version, col("newest")))


def _get_overdue_cutoff(versions: DataFrame, cutoff_table: DatedTable) -> Row:
    """Return the cutoff in epoch microseconds and its week. Earlier questions are overdue."""
    fetched_us = unix_micros("newest.fetched_at")
    candidates = versions.select((fetched_us - REPLY_SLA_MS * 1_000).alias("micros"))
    if cutoff_table.exists():
        candidates = candidates.union(cutoff_table.read().select("micros"))
    cutoff_us = F.max("micros")
    return candidates.agg(cutoff_us, utc_week(timestamp_micros(cutoff_us))).first()


def _waiting_table(warehouse: Warehouse) -> DatedTable:
    return warehouse.dated_table("waiting_chats", "asked_week")
