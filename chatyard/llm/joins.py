"""A skew-aware join that keeps hot keys from overloading a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

#: Number of most frequent keys to broadcast. Any other key has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` that has one row per ``key``.

    The most frequent keys, ranked by the table's ``frequency_col``, use a broadcast join, so only
    the remaining rows are shuffled. Both inputs are read twice and should be staged. Wrap a
    nullable join key in a struct.
    """
    hot_lookup = broadcast(table.orderBy(desc(frequency_col), key).limit(HOT_KEYS))
    cold_joined = rows.join(hot_lookup, key, "anti").join(table, key, "left")
    return rows.join(hot_lookup, key).unionByName(cold_joined)
