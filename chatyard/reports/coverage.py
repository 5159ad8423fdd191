"""Reconciliation and completeness reports for the warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    weekday,
    when,
)

from chatyard.dates import DateRange
from chatyard.operators.chats import (
    content_digest,
    current_chats,
    get_dated_chats,
    with_derived_columns,
)
from chatyard.operators.runs import group_consecutive_dates

_BASELINE_WEEKS = 4


def reconcile(records: DataFrame, stored_chats: DataFrame) -> DataFrame:
    """Return the ids that differ between source and warehouse, with the first applicable ``status``.

    An id is ``missing`` if absent from the warehouse, ``extra`` if absent from the source, ``stale``
    if no stored row matches the source's content, and ``duplicated`` if stored more than once.
    """
    digest = content_digest().alias("digest")
    source = current_chats(records, digest, struct("appId").alias("source"))
    target = stored_chats.filter(col("id").isNotNull()).select("id", digest)
    # Aggregate instead of joining, so that a heavily duplicated id is reduced before the shuffle.
    per_digest = (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy("id", "digest")
        .agg(F.max("source").alias("source"), count_if(isnull("source")).alias("rows"))
    )
    per_id = per_digest.groupBy("id").agg(
        F.max("source").alias("source"),
        F.sum("rows").alias("stored_rows"),
        bool_or(isnotnull("source") & (col("rows") > 0)).alias("up_to_date"),
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(isnull("source"), "extra")
        .when(~col("up_to_date"), "stale")
        .when(col("stored_rows") > 1, "duplicated")
    )
    return per_id.filter(status.isNotNull()).select(
        "id",
        status.alias("status"),
        "stored_rows",
        col("source.appId").alias("source_app"),
    )


def find_missing_ranges(
    stored_chats: DataFrame, records: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the gaps in ``date_range`` with no stored chats, each with its source chat count."""
    missing = _count_per_day(with_derived_columns(stored_chats), date_range).filter(
        col("chat_count") == 0
    )
    source_counts = get_dated_chats(records).groupBy("chat_date").count()
    source_total = coalesce(F.sum("count"), lit(0)).alias("source_chats")
    return group_consecutive_dates(
        missing.join(source_counts, "chat_date", "left"), source_total
    )


def detect_volume_anomalies(
    stored_chats: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compare each date's stored chat count with the same-weekday median of the previous four weeks.

    The ``flag`` is ``high`` above twice that ``baseline``, ``low`` below half of it, and otherwise
    ``normal``. The first four weeks of ``date_range`` are used only for the baseline.
    """
    weekday_window = Window.partitionBy(weekday("chat_date")).orderBy("chat_date")
    lagged_counts = [
        lag("chat_count", n).over(weekday_window) for n in range(1, _BASELINE_WEEKS + 1)
    ]
    sorted_counts = sort_array(array(*lagged_counts))
    count = col("chat_count")
    baseline = col("baseline")
    anomaly_flag = when(count > 2 * baseline, "high").when(count < baseline / 2, "low")
    return (
        _count_per_day(with_derived_columns(stored_chats), date_range)
        .withColumn("baseline", (sorted_counts[1] + sorted_counts[2]) / 2)
        .filter(col("chat_date") >= date_range.first + timedelta(weeks=_BASELINE_WEEKS))
        .withColumn("flag", anomaly_flag.otherwise("normal"))
    )


def _count_per_day(chats: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the ``chat_count`` for every date in ``date_range``, zero-filling dates without chats."""
    counts = chats.groupBy("chat_date").agg(F.count("*").alias("chat_count"))
    date_spine = date_range.calendar(chats.sparkSession, "chat_date")
    return date_spine.join(counts, "chat_date", "left").fillna(0, ["chat_count"])
