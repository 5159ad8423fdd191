"""Classify chats by topic with a model trained on visitor text and supervisors' labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, avg, col, lit

from chatyard.functions.messages import visitor_text
from chatyard.functions.text import words
from chatyard.models.common import (
    TEST,
    TRAIN,
    ModelRun,
    in_split,
    save_and_reload,
    with_label,
    with_split,
)
from chatyard.operators.chats import START_COLUMN, current_chats
from chatyard.staging import materialize

_METRIC = "test accuracy of the topic model"
_NUM_FEATURES = 2**15


def classify_topics(
    records: DataFrame, reviews: DataFrame, test_start: datetime, model_path: str
) -> ModelRun:
    """Train, save and apply a topic classifier; the baseline always predicts the most frequent topic.

    The model is naive Bayes over hashed words, so it trains in one pass and has a fixed size.
    ``predicted_topic`` is always a topic seen in training, and null only if the training set is empty.
    """
    chats = current_chats(records, START_COLUMN, _tokens())
    labelled_chats = with_label(chats, reviews, "topic")
    chats = materialize(with_split(labelled_chats, test_start), "topic-features")
    output_columns = ["id", "split", "label"]
    train_chats = chats.filter(in_split(TRAIN))
    if train_chats.isEmpty():
        null_prediction = lit(None).cast("string").alias("predicted_topic")
        return ModelRun(chats.select(*output_columns, null_prediction), _METRIC)

    indexer = StringIndexer(inputCol="label", outputCol="topic_index").fit(train_chats)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    )
    classifier = NaiveBayes(labelCol="topic_index", smoothing=0.1)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
    )
    stages = [
        hashing_tf,
        classifier.fit(hashing_tf.transform(indexer.transform(train_chats))),
        label_decoder,
    ]
    model = save_and_reload(PipelineModel(stages), model_path)

    predictions = model.transform(chats).select(*output_columns, "predicted_topic")
    prediction_columns = (col("predicted_topic"), lit(indexer.labels[0]))
    accuracies = (
        avg((prediction == col("label")).cast("int"))
        for prediction in prediction_columns
    )
    test_predictions = predictions.filter(in_split(TEST))
    return ModelRun(predictions, _METRIC, *test_predictions.agg(*accuracies).first())


def apply_topic_model(records: DataFrame, model_path: str) -> DataFrame:
    """Return each chat's ``predicted_topic`` using a model saved by :func:`classify_topics`."""
    chats = current_chats(records, _tokens())
    return (
        PipelineModel.load(model_path).transform(chats).select("id", "predicted_topic")
    )


def _tokens() -> Column:
    return array_distinct(words(visitor_text())).alias("tokens")
