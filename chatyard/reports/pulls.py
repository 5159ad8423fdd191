"""Reports on source pulls: health, retry ranges, schema drift and load dry runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    transform,
    when,
)

from chatyard import schemas
from chatyard.dates import DateRange, Mode, get_pull_window
from chatyard.functions.hours import DESK_TIMEZONE
from chatyard.functions.times import local_date
from chatyard.operators.chats import START_COLUMN, get_dated_chats, with_derived_columns
from chatyard.operators.pulls import date_owners, pull_key_struct, with_owning_pull
from chatyard.operators.runs import group_consecutive_dates
from chatyard.sources.responses import (
    UNLIMITED_JSON_OPTIONS,
    is_accepted,
    validate_responses,
)

_OBJECT_ARRAY_SCHEMA = "array<map<string, string>>"


def pull_health(responses: DataFrame) -> DataFrame:
    """Count each pull's rejected pages, total chats, and chats that a rerun would duplicate.

    The ``outcome`` is ``failed`` if every page was rejected, ``partial`` if some were, ``empty``
    if there are no chats, and otherwise ``complete``.
    """
    pull_key = list(schemas.PULL_KEY)
    exploded = validate_responses(responses).select(
        *pull_key, "verdict", posexplode_outer("chats").alias("index", "chat")
    )
    chats = with_derived_columns(
        exploded.select(*pull_key, "verdict", "index", "chat.*")
    )
    # A page without chats explodes to one row with a null index, so every page has one first row.
    is_chat = col("index").isNotNull()
    is_first_row = coalesce("index", lit(0)) == 0
    chat_date = col("chat_date")
    pull_stats = chats.groupBy(*pull_key).agg(
        count_if(is_first_row).alias("responses"),
        count_if(is_first_row & ~is_accepted()).alias("rejected"),
        count_if(is_chat).alias("chats"),
        count_if(is_chat & chat_date.isNull()).alias("undated"),
        count_if(~chat_date.between(col("date_from"), col("date_to"))).alias(
            "outside_window"
        ),
        (count("id") - count_distinct("id")).alias("surplus_copies"),
    )
    outcome = (
        when(col("rejected") == col("responses"), "failed")
        .when(col("rejected") > 0, "partial")
        .when(col("chats") == 0, "empty")
        .otherwise("complete")
    )
    return pull_stats.withColumn("outcome", outcome)


def ranges_to_retry(responses: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the date ranges that no pull covers, or whose latest pull has rejected pages.

    The ``reason`` is ``never_pulled``, ``failed`` or ``partial``. Each range belongs to at most one
    pull and includes that pull's ``pulled_at`` and ``rejected`` page count.
    """
    pulls = (
        validate_responses(responses)
        .groupBy(*schemas.PULL_KEY)
        .agg(count("*").alias("responses"), count_if(~is_accepted()).alias("rejected"))
    )
    reason = (
        when(col("owner").isNull(), "never_pulled")
        .when(col("rejected") == col("responses"), "failed")
        .when(col("rejected") > 0, "partial")
    )
    dates = with_owning_pull(
        date_range.calendar(responses.sparkSession, "chat_date"), date_owners(responses)
    )
    retry_dates = (
        dates.join(pulls, col("owner") == pull_key_struct(), "left")
        .select("chat_date", reason.alias("reason"), "pulled_at", "rejected")
        .dropna(subset=["reason"])
    )
    return group_consecutive_dates(
        retry_dates, alike=["reason", "pulled_at", "rejected"]
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Return undeclared fields in accepted chats and messages, with first and last seen times."""

    def find_undeclared_fields(
        level: str, objects: Column, declared_fields: Sequence[str]
    ) -> Column:
        known_keys = lit([*declared_fields])
        keys = transform(
            array_compact(objects), lambda obj: array_except(map_keys(obj), known_keys)
        )
        return transform(
            flatten(keys),
            lambda key: struct(lit(level).alias("level"), key.alias("field")),
        )

    # Parse objects as string maps to preserve all keys; nested values remain JSON strings.
    chats = from_json("body", f"chats {_OBJECT_ARRAY_SCHEMA}", UNLIMITED_JSON_OPTIONS)[
        "chats"
    ]
    accepted = validate_responses(responses).filter(is_accepted())
    accepted = accepted.select("response_id", "pulled_at", explode(chats).alias("chat"))
    messages = coalesce(
        from_json(
            col("chat")["messages"], _OBJECT_ARRAY_SCHEMA, UNLIMITED_JSON_OPTIONS
        ),
        array(),
    )
    undeclared_fields = concat(
        find_undeclared_fields("chat", array("chat"), schemas.CHAT_FIELDS),
        find_undeclared_fields("message", messages, schemas.MESSAGE_FIELDS),
    )
    return (
        accepted.select("response_id", "pulled_at", inline(undeclared_fields))
        .groupBy("level", "field")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("response_id").alias("responses"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )


def dry_run(
    records: DataFrame, stored_chats: DataFrame, today: date, zone: str = DESK_TIMEZONE
) -> DataFrame:
    """Return each load mode's date window and how many chats it would pull, delete and lose.

    The source interprets the window in ``zone`` while stored rows are deleted by UTC date, and
    ``outside_window`` counts the pulled chats whose UTC date is outside it. An id is lost if all
    its stored rows would be deleted and the pull would not reinsert it. A mode that would pull
    nothing deletes nothing.
    """
    source = get_dated_chats(records).select(
        "id", "chat_date", local_date(col(START_COLUMN), zone).alias("source_date")
    )
    target = with_derived_columns(stored_chats).select("id", "chat_date")
    combined = source.unionByName(target, allowMissingColumns=True)
    is_stored = col("source_date").isNull()

    id_aggs, mode_aggs = [], []
    for mode in Mode:
        window = get_pull_window(mode, today)
        is_pulled = window.covers(col("source_date"))
        in_delete_range = window.covers(col("chat_date"))
        counts = struct(
            count_if(is_pulled).alias("pulled"),
            count_if(is_pulled & ~in_delete_range).alias("outside"),
            count_if(is_stored & in_delete_range).alias("deleted"),
            count_if(is_pulled | (is_stored & ~in_delete_range)).alias("left"),
        )
        id_aggs.append(counts.alias(mode.value))

        id_counts = col(mode.value)
        is_lost = (
            col("id").isNotNull()
            & (id_counts["deleted"] > 0)
            & (id_counts["left"] == 0)
        )
        would_run = F.sum(id_counts["pulled"]) > 0
        totals = {
            "chats_to_pull": F.sum(id_counts["pulled"]),
            "outside_window": F.sum(id_counts["outside"]),
            "rows_to_delete": F.sum(id_counts["deleted"]),
            "ids_lost": count_if(is_lost),
        }
        mode_aggs.append(
            struct(
                lit(mode.value).alias("mode"),
                lit(window.first).alias("window_start"),
                lit(window.last).alias("window_end"),
                *(
                    when(would_run, total).otherwise(0).alias(name)
                    for name, total in totals.items()
                ),
            )
        )
    summary = combined.groupBy("id").agg(*id_aggs).agg(array(*mode_aggs).alias("modes"))
    return summary.select(inline("modes"))
