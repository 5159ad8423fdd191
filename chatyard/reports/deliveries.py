"""Reports on raw deliveries: field profiles, duplicates and arrival lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    length,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from chatyard import schemas
from chatyard.functions.text import is_blank
from chatyard.functions.times import utc_date
from chatyard.operators.chats import (
    DELIVERY_ORDER,
    content_digest,
    with_derived_columns,
)


def find_duplicate_chats(records: DataFrame) -> DataFrame:
    """Return the ids with multiple rows, with counts of distinct deliveries, contents and dates."""
    deliveries = (
        with_derived_columns(records.filter(col("id").isNotNull()))
        .groupBy("id", content_digest().alias("content"), "chat_date", *DELIVERY_ORDER)
        .count()
    )
    per_id = deliveries.groupBy("id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("deliveries"),
        count_distinct("content").alias("contents"),
        count_distinct("chat_date").alias("chat_dates"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return per_id.filter(col("copies") > 1)


def field_profile(records: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts and the maximum length per scalar source field.

    All fields are profiled in a single scan. Every field gets a row even if the input is empty.
    """
    scalar_fields = [name for name in schemas.CHAT_FIELDS if name != "messages"]
    string_fields = [
        field.name for field in schemas.CHAT if field.dataType == StringType()
    ]
    stringified = records.select(*(col(name).cast("string") for name in scalar_fields))
    value_counts = (
        stringified.unpivot([], scalar_fields, "field", "value")
        .groupBy("field", "value")
        .count()
    )
    placeholder_rows = records.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(scalar_fields)), lit(None), lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value = col("value")
    return (
        value_counts.union(placeholder_rows)
        .groupBy("field")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank(value)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(when(col("field").isin(string_fields), length(value))).alias(
                "max_length"
            ),
        )
    )


def arrival_lags(records: DataFrame) -> DataFrame:
    """Count dated chats by the lag in days from their chat date to their first and last delivery.

    ``settled_share`` is the cumulative share of chats whose final version had arrived by that lag,
    i.e. the share that a load with that lookback window would capture correctly.
    """
    chat_date = max_by("chat_date", struct(*DELIVERY_ORDER))
    per_chat = (
        with_derived_columns(records.filter(col("id").isNotNull()))
        .groupBy("id")
        .agg(
            date_diff(utc_date(F.min("fetched_at")), chat_date).alias("first"),
            date_diff(utc_date(F.max("fetched_at")), chat_date).alias("last"),
        )
        .dropna()
    )
    per_lag = (
        per_chat.unpivot([], ["first", "last"], "arrival", "lag_days")
        .groupBy("lag_days")
        .agg(
            count_if(col("arrival") == "first").alias("first_arrivals"),
            count_if(col("arrival") == "last").alias("last_arrivals"),
        )
    )
    # A single-partition window is safe here: only one row remains per distinct lag in days.
    running_total = F.sum("last_arrivals").over(Window.orderBy("lag_days"))
    total = F.sum("last_arrivals").over(Window.partitionBy())
    return per_lag.withColumn("settled_share", running_total / total)
