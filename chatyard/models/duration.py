"""Predict chat duration from features available when the chat starts."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    regexp_extract,
    when,
)

from chatyard.functions.hours import DESK_HOURS
from chatyard.functions.messages import opening_question
from chatyard.functions.text import url_host, words
from chatyard.functions.times import DAY_SECONDS
from chatyard.models.common import (
    UNTIL_CONVERGED,
    ModelRun,
    categorical_tokens,
    log2_bucket,
)
from chatyard.operators.chats import START_COLUMN, get_dated_chats, has_valid_duration
from chatyard.staging import materialize

log = logging.getLogger(__name__)

_METRIC = "mean absolute log error of the duration model"
_NUM_FEATURES = 2**14


def predict_durations(records: DataFrame, test_from: datetime) -> ModelRun:
    """Train on chats before ``test_from`` and compute ``predicted_duration`` for the rest.

    Durations span orders of magnitude, so the model is a linear regression on log duration. The
    baseline always predicts the training median. Chats with no start time or an invalid duration
    are excluded.
    """
    chats = get_dated_chats(
        records, "duration", _feature_tokens().alias("tokens")
    ).filter(has_valid_duration())
    chats = materialize(chats, "duration-features")
    train_df = chats.filter(col(START_COLUMN) < test_from).withColumn(
        "target", ln("duration")
    )
    test_df = chats.filter(col(START_COLUMN) >= test_from)
    median = train_df.agg(percentile_approx("duration", 0.5)).first()[0]
    if median is None:
        null_prediction = lit(None).cast("double").alias("predicted_duration")
        return ModelRun(test_df.select("id", "duration", null_prediction), _METRIC)

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    regression = LinearRegression(
        labelCol="target",
        regParam=0.02,
        elasticNetParam=0.5,
        maxIter=UNTIL_CONVERGED,
        tol=1e-4,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(train_df)
    log.info(
        "duration model fitted in %d iterations",
        model.stages[1].summary.totalIterations,
    )

    clamped = least(greatest("prediction", lit(0.0)), lit(math.log(DAY_SECONDS)))
    # Round off floating-point noise that depends on the order in which task results are summed.
    predicted_duration = F.round(exp(clamped), 3).alias("predicted_duration")
    predictions = model.transform(test_df).select("id", "duration", predicted_duration)
    estimates = (col("predicted_duration"), lit(median))
    errors = (avg(F.abs(ln(estimate / col("duration")))) for estimate in estimates)
    return ModelRun(predictions, _METRIC, *predictions.agg(*errors).first())


def _feature_tokens() -> Column:
    """Build feature tokens from the data available when a chat starts.

    Topic tokens are omitted outside desk hours, since offline messages are short on any topic.
    """
    start = col(START_COLUMN)
    visit_tokens = categorical_tokens(
        state=DESK_HOURS.state(start),
        app=col("appId"),
        referrer=url_host(col("referrer")),
        mobile=col("userAgent").contains("Mobile"),
        visits=log2_bucket(col("visits")),
    )
    section_tokens = categorical_tokens(
        section=regexp_extract("page", "://[^/]*(/[^/?#]*)", 1)
    )
    topic_tokens = concat(section_tokens, array_distinct(words(opening_question())))
    return when(
        DESK_HOURS.is_online(start), concat(visit_tokens, topic_tokens)
    ).otherwise(visit_tokens)
