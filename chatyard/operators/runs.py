"""Group consecutive dates into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub


def group_consecutive_dates(
    days: DataFrame, *measures: Column, alike: Sequence[str] = ()
) -> DataFrame:
    """Group consecutive dates with equal ``alike`` columns into runs and compute ``measures`` per run.

    ``days`` has at most one row per ``chat_date``, so the sort is bounded by the number of dates.
    Each run has a ``date_from``, a ``date_to`` and its length in ``days``.
    """
    # Date minus row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(Window.partitionBy(*alike).orderBy("chat_date"))
    return (
        days.withColumn("run", date_sub("chat_date", row_number))
        .groupBy("run", *alike)
        .agg(
            F.min("chat_date").alias("date_from"),
            F.max("chat_date").alias("date_to"),
            count("*").cast("int").alias("days"),
            *measures,
        )
        .drop("run")
    )
