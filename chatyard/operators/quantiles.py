"""Compute exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, floor, sqrt, when


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    ``percentiles`` maps output column names to percentages. Values must be non-negative integers;
    null values are ignored. Group keys must not be null.

    Spark's built-in exact percentiles buffer a whole group in one task's memory. This function
    instead counts each value and sums the counts into buckets keyed by ``floor(sqrt(value))``. The
    cumulative counts identify the bucket containing a percentile, and only that bucket is sorted.
    Both steps process about ``sqrt(max(value))`` rows per group.
    """
    group_keys = list(group_keys)
    counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*group_keys, value_column)
        .count()
    )
    counts = counts.withColumn("bucket", floor(sqrt(value_column)))

    def reaches_percentile(cumulative_count: Column, percentile: int) -> Column:
        return cumulative_count * 100 >= col("total") * percentile

    group_window = Window.partitionBy(*group_keys)
    buckets = counts.groupBy(*group_keys, "bucket").agg(F.sum("count").alias("size"))
    buckets = buckets.withColumns(
        {
            "total": F.sum("size").over(group_window),
            "below": F.sum("size").over(group_window.orderBy("bucket")) - col("size"),
        }
    )
    offset = col("below")
    contains_percentile = [
        reaches_percentile(offset + col("size"), p) & ~reaches_percentile(offset, p)
        for p in percentiles.values()
    ]
    target_buckets = buckets.filter(array_contains(array(*contains_percentile), True))

    bucket_window = Window.partitionBy(*group_keys, "bucket").orderBy(value_column)
    cumulative_counts = counts.join(target_buckets, [*group_keys, "bucket"]).withColumn(
        "up_to", offset + F.sum("count").over(bucket_window)
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        *(
            F.min(
                when(reaches_percentile(col("up_to"), percentile), col(value_column))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
