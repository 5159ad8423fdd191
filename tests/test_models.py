"""Test that each model beats its baseline on held-out chats without data leakage."""

import re
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, isnull, when

from chatyard.functions.times import parse_start
from chatyard.models.common import with_label
from chatyard.models.duration import predict_durations
from chatyard.models.forecast import forecast_week
from chatyard.models.satisfaction import apply_satisfaction_model, score_satisfaction
from chatyard.models.suggestions import extract_opening_exchanges, suggest_replies
from chatyard.models.themes import discover_themes
from chatyard.models.topics import apply_topic_model, classify_topics
from chatyard.sources.datasets import DATASET_SCHEMAS, read_dataset
from tests.rows import NOW, at, chat, frame, message, records, values

CUT_OFF = at("2024-01-01 00:00")
ORIGIN = at("2024-01-24 00:00")


@pytest.fixture
def deliveries(spark, extracts):
    return read_dataset(spark, extracts["sample"], "chat_records")


@pytest.fixture
def reviews(spark, extracts):
    return read_dataset(spark, extracts["sample"], "chat_reviews")


def _with_altered_test_labels(reviews, run, label_col, replacement):
    test_df = run.predictions.where("split = 'test'").select(
        col("id").alias("chat_id"), "split"
    )
    altered_label = when(isnull("split"), col(label_col)).otherwise(replacement)
    return (
        reviews.join(test_df, "chat_id", "left")
        .withColumn(label_col, altered_label)
        .drop("split")
    )


def test_topics(deliveries, reviews, tmp_path):
    run = classify_topics(deliveries, reviews, CUT_OFF, f"{tmp_path}/model")
    chats = run.predictions.toPandas()
    train = chats[chats.split == "train"]
    test = chats[chats.split == "test"]

    assert run.score == pytest.approx((test.predicted_topic == test.label).mean())
    assert run.baseline == pytest.approx((test.label == train.label.mode()[0]).mean())
    assert run.score > run.baseline + 0.3
    assert set(chats.predicted_topic) <= set(train.label)

    relabelled = _with_altered_test_labels(reviews, run, "topic", "unheard of")
    rerun = classify_topics(deliveries, relabelled, CUT_OFF, f"{tmp_path}/again")
    predicted = values(run.predictions, "id", "predicted_topic")
    assert values(rerun.predictions, "id", "predicted_topic") == predicted
    assert values(apply_topic_model(deliveries, f"{tmp_path}/model")) == predicted


def test_satisfaction(deliveries, reviews, tmp_path):
    run = score_satisfaction(deliveries, reviews, CUT_OFF, f"{tmp_path}/model")
    test = run.predictions.where("split = 'test'")
    pos_scores, neg_scores = (
        np.array(values(test.where(label), "score")) for label in ("label", "not label")
    )

    assert run.score == pytest.approx(
        (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    )
    assert run.score > 0.68

    relabelled = _with_altered_test_labels(reviews, run, "satisfied", ~col("satisfied"))
    rerun = score_satisfaction(deliveries, relabelled, CUT_OFF, f"{tmp_path}/again")
    scores = values(run.predictions, "id", "score")
    assert values(rerun.predictions, "id", "score") == scores
    assert values(apply_satisfaction_model(deliveries, f"{tmp_path}/model")) == scores


def test_single_label_yields_topic_but_no_satisfaction_score(spark, tmp_path):
    chats = records(spark, chat("a", at("2023-05-05 12:00")), chat("b", None))
    review = frame(
        spark, DATASET_SCHEMAS["chat_reviews"], [(1, "a", NOW, "login", True)]
    )
    topics = classify_topics(chats, review, CUT_OFF, f"{tmp_path}/topics")
    scores = score_satisfaction(chats, review, CUT_OFF, f"{tmp_path}/satisfaction")
    assert values(topics.predictions, "predicted_topic") == ["login", "login"]
    assert values(scores.predictions, "split", "score") == [
        ("other", None),
        ("train", None),
    ]


def test_durations(deliveries):
    run = predict_durations(deliveries, CUT_OFF)
    test = run.predictions.toPandas()
    assert run.score == pytest.approx(
        np.log(test.predicted_duration / test.duration).abs().mean()
    )
    assert run.score < 0.8 * run.baseline

    altered_duration = when(col("id").isin(*test.id), 1).otherwise(col("duration"))
    rerun = predict_durations(
        deliveries.withColumn("duration", altered_duration), CUT_OFF
    )
    columns = ("id", "predicted_duration")
    assert values(rerun.predictions, *columns) == values(run.predictions, *columns)


def test_model_trained_on_single_chat_predicts_its_duration(spark):
    chats = records(
        spark, chat("a", at("2023-05-05 12:00"), duration=1), chat("b", duration=9)
    )
    assert values(predict_durations(chats, CUT_OFF).predictions) == [("b", 9, 1.0)]


def test_forecast(deliveries):
    run = forecast_week(deliveries, ORIGIN)
    predictions = run.predictions.toPandas()
    hourly_totals = predictions.groupby("hour_start").sum(numeric_only=True)
    assert set(predictions.groupby("accountId").size()) == {168}
    assert run.score == pytest.approx(
        (hourly_totals.forecast_chats - hourly_totals.actual_chats).abs().mean()
    )
    assert run.score < 0.85 * run.baseline


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    hour = ORIGIN + timedelta(hours=15)
    starts = [hour - timedelta(weeks=n) for n in (1, 2, 3)] + [ORIGIN] * 5
    chats = [chat(f"c{n}", start, accountId="old") for n, start in enumerate(starts)]
    run = forecast_week(
        records(spark, *chats, chat("x", hour, accountId="new")), ORIGIN
    )
    assert values(run.predictions.where("actual_chats + forecast_chats > 0")) == [
        ("old", ORIGIN, 5, 0),
        ("old", hour, 0, pytest.approx(1)),
    ]


def test_themes_align_with_reviewed_topic_labels(deliveries, reviews):
    result = discover_themes(deliveries)
    chats = with_label(result.assignments, reviews, "topic").toPandas()
    labelled = chats.dropna()
    majority_count = (
        labelled.groupby(["theme", "label"]).size().groupby("theme").max().sum()
    )
    assert (
        majority_count / len(labelled)
        > labelled.label.value_counts(normalize=True).max() + 0.12
    )
    assert Counter({theme.number: theme.chats for theme in result.themes}) == Counter(
        chats.theme
    )
    assert all(theme.typical_words for theme in result.themes)


def test_rare_words_determine_themes_in_large_vocabulary(spark):
    common_words = " ".join(map("".join, product("abcdefghijklm", repeat=3)))
    bodies = [common_words] * 3 + ["zebra"] * 2 + ["yak"] * 2
    chats = (
        chat(f"c{n}", messages=[message(body=body)]) for n, body in enumerate(bodies)
    )
    themes = discover_themes(records(spark, *chats), count=3).themes
    assert sorted(theme[1:] for theme in themes)[:2] == [(2, ["yak"]), (2, ["zebra"])]


def test_training_runs_until_convergence(deliveries, reviews, tmp_path, caplog):
    caplog.set_level("INFO", "chatyard")
    score_satisfaction(deliveries, reviews, CUT_OFF, f"{tmp_path}/model")
    predict_durations(deliveries, CUT_OFF)
    iterations = list(map(int, re.findall(r"fitted in (\d+) iterations", caplog.text)))
    assert len(iterations) == 2 and all(15 < count < 200 for count in iterations)


def test_suggestions_beat_popularity_baseline_on_held_out_replies(deliveries):
    is_recent = parse_start(col("startDate")) >= CUT_OFF
    reply_pos = array_position("messages.type", "agent")
    before_reply = when(
        is_recent & (reply_pos > 0), F.slice("messages", 1, reply_pos - 1)
    )
    unanswered_df = deliveries.withColumn(
        "messages", coalesce(before_reply, "messages")
    )

    held_out = set(
        values(
            extract_opening_exchanges(deliveries.where(is_recent)).dropna(),
            "id",
            "reply",
        )
    )
    hits = held_out & set(
        values(suggest_replies(unanswered_df), "id", "suggested_reply")
    )
    baseline_hits = sum(
        n for _, n in Counter(reply for _, reply in held_out).most_common(3)
    )
    assert len(hits) > 2.5 * baseline_hits


def test_suggestions_rank_by_distinctive_phrase_and_mask_personal_data(spark):
    # These chats are synthetic.
    exchanges = [
        *[
            ("Is there a cabin fee?", f"It is ${fee}.50, ask ana@mail.test")
            for fee in (12, 15)
        ],
        *[("Is there wifi?", "Yes")] * 2,
        ("is there a CABIN fee", None),
        ("zzz", None),
    ]
    chats = [
        chat(f"c{n}", messages=[message("visitor", question), message("agent", reply)])
        for n, (question, reply) in enumerate(exchanges)
    ]
    suggestions_df = suggest_replies(records(spark, *chats))
    assert values(suggestions_df, "id", "rank", "suggested_reply", "confidence") == [
        ("c4", 1, "It is $#, ask #", 2 / 7),
        ("c4", 2, "Yes", 2 / 9),
        ("c5", None, None, None),
    ]
