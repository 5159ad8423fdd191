"""Deterministic folds and bounded samples of labelled rows for training classifiers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    assigned_fold = crc32(col(id_column).cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, label_column: str, size: int, max_labels: int = 100
) -> DataFrame:
    """Sample about ``size`` distinct rows, balanced as evenly as possible across non-null labels.

    Adds ``weight``, the number of input rows each sampled row represents, and ``draw``, a
    deterministic pseudorandom number that :func:`limit_sample` uses to enforce an exact limit.
    Raises ``ValueError`` if there are more than ``max_labels`` distinct labels.
    """
    labelled = df.filter(col(label_column).isNotNull())
    label_counts = (
        labelled.groupBy(label_column)
        .count()
        .orderBy("count", label_column)
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"{label_column} has more than {max_labels} values")

    weights, remaining = {}, size
    for i, (label, available) in enumerate(label_counts):
        quota = min(available, remaining / (len(label_counts) - i))
        weights[label], remaining = available / quota, remaining - quota
    weight_by_label = create_map(*map(lit, chain(*weights.items())))
    weight = weight_by_label[col(label_column)] if weights else lit(1.0)
    draw = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    weighted = labelled.withColumns({"weight": weight, "draw": draw * weight})
    return weighted.filter(col("draw") < 1).distinct()


def limit_sample(sample: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``draw``, in ascending order."""
    return sample.orderBy("draw").limit(size)
