"""Pre-aggregated summary tables that let dashboards avoid scanning the chat table."""

from __future__ import annotations

from collections.abc import Set
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from chatyard.operators.chats import with_derived_columns
from chatyard.operators.volume import daily_volume
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import DatedTable, Table, partition_name

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored chat, message and visitor counts for each date that has chats."""
    return _summary_table(warehouse).read().drop("chat_year")


def refresh_daily_summary(
    warehouse: Warehouse, chats: DataFrame, dates: Set[date | None]
) -> None:
    """Recompute the summary rows for ``dates`` from ``chats``.

    Pass all dates of the chat table for a full build, or a load's changed dates for an incremental
    refresh. Dates that no longer have chats are removed. Undated chats are excluded.
    """
    store_daily_summary(
        warehouse, daily_volume(chats.filter(_is_in_dates(dates))), dates
    )


def store_daily_summary(
    warehouse: Warehouse, volume: DataFrame, dates: Set[date | None]
) -> None:
    """Replace the summary rows for ``dates`` with ``volume``."""
    dates = dates - {None}
    is_refreshed = _is_in_dates(dates)
    updates = volume.withColumn("chat_year", trunc("chat_date", "year"))
    summary = _summary_table(warehouse)
    summary.create(updates.schema)
    years = {day.replace(month=1, day=1) for day in dates}
    summary.replace_dates(
        years, summary.read_dates(years).filter(~is_refreshed).unionByName(updates)
    )


def _is_in_dates(dates: Set[date | None]) -> Column:
    """Match dates as strings; Parquet's date filter misses days in the 1582 Gregorian cutover."""
    return partition_name("chat_date").isin([day.isoformat() for day in dates if day])


def _summary_table(warehouse: Warehouse) -> DatedTable:
    return warehouse.dated_table("daily_summary", "chat_year")


def store_visitor_sketches(warehouse: Warehouse, chats: DataFrame) -> Table:
    """Merge the visitors in ``chats`` into the stored HyperLogLog sketches, one per date.

    Unlike distinct counts, sketches are mergeable. Callers need only pass each day's new chats,
    reprocessing is idempotent, and longer periods can be rolled up from this table alone.
    """
    valid_chats = with_derived_columns(chats).dropna(subset=["chat_date", "visitorId"])
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("visitorId"), _HLL_LG_CONFIG_K).alias("visitors")
    sketches = valid_chats.groupBy("chat_date").agg(sketch)
    table = warehouse.table("daily_visitor_sketches")
    if table.exists():
        sketches = (
            sketches.union(table.read()).groupBy("chat_date").agg(_merge_sketches())
        )
    table.rebuild(sketches)
    return table


def _merge_sketches() -> Column:
    return hll_union_agg("visitors").alias("visitors")


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors at the ``day``, ``month`` and ``all`` grains from daily sketches."""

    def estimate_at_grain(
        periods: DataFrame, grain: str, period_start: Column
    ) -> DataFrame:
        return periods.filter(period_start.isNotNull()).select(
            lit(grain).alias("grain"),
            period_start.alias("period_start"),
            hll_sketch_estimate("visitors").alias("visitors_estimate"),
        )

    merged_sketch = _merge_sketches()
    monthly = sketches.groupBy(trunc("chat_date", "month").alias("month")).agg(
        merged_sketch
    )
    overall = sketches.agg(F.min("chat_date").alias("first_date"), merged_sketch)
    return (
        estimate_at_grain(sketches, "day", col("chat_date"))
        .union(estimate_at_grain(monthly, "month", col("month")))
        .union(estimate_at_grain(overall, "all", col("first_date")))
    )
