"""Shared helpers for model labels, train/test splits, features and results."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    max_by,
    struct,
    transform,
    when,
)

from chatyard.operators.chats import START_COLUMN

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
OTHER = "other"

#: An effectively unlimited ``maxIter``, so that fitting stops only at the convergence tolerance.
UNTIL_CONVERGED = 2**31 - 1


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions, its ``score`` on held-out chats, and a naive ``baseline`` score.

    Both scores are ``None`` if the training set or the test set is empty.
    """

    predictions: DataFrame
    metric: str
    score: float | None = None
    baseline: float | None = None

    def __post_init__(self) -> None:
        log.info("%s: %s, baseline %s", self.metric, self.score, self.baseline)


def with_label(chats: DataFrame, reviews: DataFrame, label_col: str) -> DataFrame:
    """Add ``label``: the latest non-null ``label_col`` in each chat's reviews, or null if none."""
    latest_label = max_by(label_col, struct("reviewed_at", "review_id")).alias("label")
    labels = (
        reviews.dropna(subset=[label_col])
        .groupBy(col("chat_id").alias("id"))
        .agg(latest_label)
    )
    return chats.join(labels, "id", "left")


def with_split(labelled: DataFrame, test_from: datetime) -> DataFrame:
    """Add ``split``: ``train`` or ``test`` by start time, ``other`` if label or start is null."""
    split = (
        when(col("label").isNull() | col(START_COLUMN).isNull(), OTHER)
        .when(col(START_COLUMN) < test_from, TRAIN)
        .otherwise(TEST)
    )
    return labelled.withColumn("split", split)


def in_split(name: str) -> Column:
    """Return a predicate that matches chats in the named split."""
    return col("split") == name


def categorical_tokens(**values: Column) -> Column:
    """Encode categorical values as tokens such as ``state=online``, for hashing alongside words."""
    return array(
        *(concat_ws("=", lit(name), v.cast("string")) for name, v in values.items())
    )


def prefix_tokens(prefix: Column | str, tokens: Column) -> Column:
    """Prefix each token so that it is weighted separately from the same token in other fields."""
    return transform(tokens, lambda token: concat_ws(":", lit(prefix), token))


def log2_bucket(value: Column) -> Column:
    """Return ``floor(log2(value))`` as a categorical bucket, or null for non-positive values."""
    return floor(log2(value))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and return the reloaded copy, as downstream users will see it."""
    model.save(path)
    return PipelineModel.load(path)
