"""Mergeable quantile sketches as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch stores the ``count`` of non-negative values in each logarithmic ``bucket``. It has a few
hundred rows regardless of input size and estimates every quantile within 1% relative error.
Sketches merge by summing counts, so per-group or daily sketches can be stored and combined, and
the result does not depend on order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01
#: Values at or below this threshold are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketch(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a sketch of each group's non-null values, as ``keys``, ``bucket`` and ``count``."""
    bucket = when(
        col(column) > MIN_INDEXABLE_VALUE, ceil(log(_BUCKET_GROWTH_FACTOR, column))
    ).otherwise(_ZERO_BUCKET)
    return df.dropna(subset=column).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's ``count`` and a nearest-rank estimate for each named quantile."""
    sorted_buckets = sort_array(collect_list(struct("bucket", "count"))).alias(
        "buckets"
    )
    histograms = sketches.groupBy(*keys).agg(
        sorted_buckets, F.sum("count").alias("count")
    )
    estimates = (
        _value_at_rank(q * col("count")).alias(name) for name, q in quantiles.items()
    )
    return histograms.select(*keys, "count", *estimates)


def _value_at_rank(rank: Column) -> Column:
    """Return the estimated value of the first bucket whose cumulative count reaches ``rank``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = entry.withField("count", acc["count"] + entry["count"])
        return when(acc["count"] < rank, updated).otherwise(acc)

    initial = col("buckets")[0].withField("count", lit(0).cast("long"))
    bucket = aggregate("buckets", initial, accumulate)["bucket"]
    return when(
        bucket > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
