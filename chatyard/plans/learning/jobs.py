"""ML jobs that train on the extracts, log evaluation metrics and return predictions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chatyard.models.common import with_label
from chatyard.models.duration import predict_durations
from chatyard.models.forecast import forecast_week
from chatyard.models.satisfaction import score_satisfaction
from chatyard.models.suggestions import suggest_replies
from chatyard.models.themes import discover_themes
from chatyard.models.topics import classify_topics
from chatyard.plans.snapshot import records
from chatyard.sources.datasets import read_dataset
from chatyard.staging import new_staging_path

_TEST_SPLIT_START = datetime(2024, 1, 1, tzinfo=UTC)
_FORECAST_ORIGIN = datetime(2024, 1, 24, tzinfo=UTC)


def chat_topic_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = _TEST_SPLIT_START
) -> DataFrame:
    """Predict each chat's topic and return it with the supervisor's label, if any.

    Supervisors label fewer than half of the chats, so the model extends coverage to the rest.
    """
    reviews = read_dataset(spark, data_dir, "chat_reviews")
    model_dir = new_staging_path(spark, "model")
    return classify_topics(
        records(spark, data_dir), reviews, test_from, model_dir
    ).predictions


def chat_satisfaction_model(
    spark: SparkSession, data_dir: str, test_from: datetime = _TEST_SPLIT_START
) -> DataFrame:
    """Predict each chat's satisfaction probability so supervisors can review low scores first.

    The model is trained on reviewed chats, using the visitor's text and wait time as features.
    """
    reviews = read_dataset(spark, data_dir, "chat_reviews")
    model_dir = new_staging_path(spark, "model")
    return score_satisfaction(
        records(spark, data_dir), reviews, test_from, model_dir
    ).predictions


def chat_duration_model(
    spark: SparkSession, data_dir: str, test_from: datetime = _TEST_SPLIT_START
) -> DataFrame:
    """Return predicted and actual durations for chats from ``test_from`` onwards.

    The model uses only features available when a chat starts, so it can support routing and wait
    time estimates.
    """
    return predict_durations(records(spark, data_dir), test_from).predictions


def chat_volume_forecast(
    spark: SparkSession, data_dir: str, origin: datetime = _FORECAST_ORIGIN
) -> DataFrame:
    """Forecast one week of hourly chat volume per account.

    The forecast is used for shift planning. Actual counts are included for evaluation.
    """
    return forecast_week(records(spark, data_dir), origin).predictions


def chat_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a theme to each chat, with the supervisor's topic label for comparison only.

    Theme discovery is unsupervised, so it can reveal contact reasons missing from the topic list.
    """
    assignments = discover_themes(records(spark, data_dir)).assignments
    reviews = read_dataset(spark, data_dir, "chat_reviews")
    return with_label(assignments, reviews, "topic").select("id", "label", "theme")


def reply_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three replies for each unanswered chat.

    Suggestions are the most frequent agent replies to similar questions, and help clear the
    backlog faster.
    """
    return suggest_replies(records(spark, data_dir))
