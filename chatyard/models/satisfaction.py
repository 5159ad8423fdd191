"""Score each chat with the probability that its visitor was satisfied."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    lit,
    size,
    try_element_at,
    try_subtract,
)

from chatyard.functions.hours import DESK_HOURS
from chatyard.functions.messages import (
    AGENT,
    VISITOR,
    first_exchange,
    message_field_by_sender,
    visitor_text,
)
from chatyard.functions.text import words
from chatyard.models.common import (
    TEST,
    TRAIN,
    UNTIL_CONVERGED,
    ModelRun,
    categorical_tokens,
    in_split,
    log2_bucket,
    save_and_reload,
    prefix_tokens,
    with_label,
    with_split,
)
from chatyard.operators.chats import START_COLUMN, current_chats, with_derived_columns
from chatyard.staging import materialize

log = logging.getLogger(__name__)

_METRIC = "test area under the ROC curve of the satisfaction model"
_NUM_FEATURES = 2**14

# Further decimals are floating-point noise that depends on the summation order across tasks.
_SCORE_DECIMALS = 5


def score_satisfaction(
    records: DataFrame, reviews: DataFrame, test_start: datetime, model_path: str
) -> ModelRun:
    """Train, save and apply a logistic regression on visitor text and service features.

    ``score`` is null only if the training set is missing one of the two classes.
    """
    chats = with_label(_build_features(records), reviews, "satisfied")
    chats = materialize(with_split(chats, test_start), "satisfaction-features")
    output_columns = ["id", "split", "label"]
    num_classes_by_split = dict(
        chats.groupBy("split").agg(size(collect_set("label"))).collect()
    )
    if num_classes_by_split.get(TRAIN) != 2:
        return ModelRun(
            chats.select(*output_columns, lit(None).cast("double").alias("score")),
            _METRIC,
        )

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    # The L1 penalty zeroes the weights of typos and other words too rare to learn from.
    classifier = LogisticRegression(
        labelCol="target",
        regParam=0.03,
        elasticNetParam=0.5,
        maxIter=UNTIL_CONVERGED,
        tol=1e-4,
    )
    chats = chats.withColumn("target", col("label").cast("double"))
    model = Pipeline(stages=[hashing_tf, classifier]).fit(chats.filter(in_split(TRAIN)))
    iterations = model.stages[1].summary.totalIterations
    log.info("satisfaction model fitted in %d iterations", iterations)
    scored_chats = _with_score(chats, save_and_reload(model, model_path))

    predictions = scored_chats.select(*output_columns, "score")
    if num_classes_by_split.get(TEST) != 2:
        return ModelRun(predictions, _METRIC)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    return ModelRun(
        predictions,
        _METRIC,
        evaluator.evaluate(scored_chats.filter(in_split(TEST))),
        0.5,
    )


def apply_satisfaction_model(records: DataFrame, model_path: str) -> DataFrame:
    """Return each chat's ``score`` using a model saved by :func:`score_satisfaction`."""
    return _with_score(_build_features(records), PipelineModel.load(model_path)).select(
        "id", "score"
    )


def _with_score(chats: DataFrame, model: PipelineModel) -> DataFrame:
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return model.transform(chats).withColumn("score", score)


def _build_features(records: DataFrame) -> DataFrame:
    enriched_records = with_derived_columns(records).withColumn(
        "exchange", first_exchange(col(START_COLUMN))
    )
    return current_chats(
        enriched_records, START_COLUMN, _feature_tokens().alias("tokens")
    )


def _feature_tokens() -> Column:
    service_tokens = categorical_tokens(
        state=DESK_HOURS.state(col(START_COLUMN)),
        wait=log2_bucket(try_subtract("exchange.replied_ms", "exchange.asked_ms")),
        agents=array_size(array_distinct(message_field_by_sender(AGENT, "nickname"))),
        duration=log2_bucket(col("duration")),
        messages=log2_bucket(col("message_count")),
    )
    last_message_tokens = prefix_tokens(
        "last", words(try_element_at(message_field_by_sender(VISITOR, "body"), lit(-1)))
    )
    return array_distinct(
        concat(service_tokens, words(visitor_text()), last_message_tokens)
    )
