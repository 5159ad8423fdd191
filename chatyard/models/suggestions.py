"""Suggest replies to unanswered chats based on agent replies to similar questions.

Pairwise comparison would be quadratic for frequent questions, so agent replies are counted per
*phrase* (a word bigram of the question) instead. A discriminative phrase such as "charged twice"
has a few replies with high relative frequency. A generic one such as "is there" has many with low
relative frequency, so it rarely determines a suggestion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    lit,
    nullifzero,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
)

from chatyard.functions.messages import AGENT, VISITOR
from chatyard.functions.text import words
from chatyard.operators.chats import current_chats
from chatyard.staging import materialize

# Added to each phrase's question count so that a phrase seen once does not get full confidence.
_SMOOTHING_PSEUDOCOUNT = 5


def suggest_replies(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return up to ``top_n`` ranked replies for each chat in which no agent has answered the visitor.

    A reply's ``confidence`` is its smoothed relative frequency among replies to questions containing
    ``matched_phrase``, the chat's highest-confidence phrase for that reply. Numbers and email
    addresses from other chats are masked. A chat that has no phrase in common with an answered one
    gets a single row without a suggestion.
    """
    exchanges = materialize(extract_opening_exchanges(records), "exchanges")
    unanswered = exchanges.filter(col("reply").isNull()).select("id", "question")
    best_match = F.max(struct("confidence", "times_given", "phrase")).alias("evidence")
    candidates = (
        _explode_phrases(unanswered, "id")
        .join(
            _top_replies_per_phrase(exchanges.dropna(subset=["reply"]), top_n), "phrase"
        )
        .groupBy("id", "reply")
        .agg(best_match)
        .select("id", "reply", "evidence.*")
    )
    return unanswered.join(
        _top_n_per_group(top_n, candidates, "id", "confidence"), "id", "left"
    ).select(
        "id",
        "question",
        "rank",
        col("reply").alias("suggested_reply"),
        col("phrase").alias("matched_phrase"),
        "times_given",
        "confidence",
    )


def extract_opening_exchanges(records: DataFrame) -> DataFrame:
    """Extract each chat's ``question`` and its masked ``reply``, if any.

    The reply is the first agent message after the visitor's first message. The question is the
    concatenation of all visitor messages before the reply. Blank messages are ignored.
    """
    messages = col("said")
    question_pos = col("asked")
    reply_pos = col("replied")
    after_question = F.slice(messages["type"], question_pos + 1, size(messages))
    before_reply = F.slice(messages, 1, coalesce(reply_pos, size(messages)))
    question_parts = F.filter(before_reply, lambda message: message["type"] == VISITOR)[
        "body"
    ]
    non_blank_messages = F.filter(
        "messages", lambda message: message["body"].rlike(r"\S")
    )
    annotated_records = (
        records.withColumn("said", non_blank_messages)
        .withColumn("asked", array_position(messages["type"], VISITOR))
        .withColumn(
            "replied", question_pos + nullifzero(array_position(after_question, AGENT))
        )
    )
    chats = current_chats(
        annotated_records,
        array_join(question_parts, "\n").alias("question"),
        element_at(messages["body"], reply_pos.cast("int")).alias("reply"),
    )
    return chats.filter(col("question") != "").withColumn(
        "reply", _mask_pii(col("reply"))
    )


def _top_replies_per_phrase(answered: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent replies per ``phrase``, with ``times_given`` and ``confidence``.

    The pruning is lossless: a reply outside a phrase's ``top_n`` cannot reach a chat's ``top_n``
    through that phrase. The result is materialized so that Spark can split skewed join partitions
    when many chats share one frequent phrase.
    """
    reply_count = count("*").alias("times_given")
    reply_counts = (
        _explode_phrases(answered, "reply").groupBy("phrase", "reply").agg(reply_count)
    )
    question_counts = reply_counts.groupBy("phrase").agg(
        F.sum("times_given").alias("questions")
    )
    confidence = col("times_given") / (col("questions") + _SMOOTHING_PSEUDOCOUNT)
    top_replies = _top_n_per_group(top_n, reply_counts, "phrase", "times_given").join(
        question_counts, "phrase"
    )
    return materialize(
        top_replies.select(*reply_counts.columns, confidence.alias("confidence")),
        "replies",
    )


def _explode_phrases(exchanges: DataFrame, column: str) -> DataFrame:
    """Return ``column`` with one row per distinct question ``phrase``. A one-word question is a phrase."""
    tokens = col("words")
    leading_tokens = F.slice(tokens, 1, greatest(size(tokens) - 1, lit(1)))
    bigrams = transform(
        leading_tokens, lambda token, i: concat_ws(" ", token, get(tokens, i + 1))
    )
    tokenized = exchanges.withColumn("words", words(col("question")))
    return tokenized.select(column, explode(array_distinct(bigrams)).alias("phrase"))


def _top_n_per_group(
    top_n: int, replies: DataFrame, group_column: str, score_column: str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(group_column).orderBy(desc(score_column), "reply")
    )
    return replies.withColumn("rank", rank).filter(col("rank") <= top_n)


def _mask_pii(text: Column) -> Column:
    """Mask numbers and email addresses to avoid leaking another visitor's booking details."""
    return regexp_replace(text, r"(?<!\S)[^\s@]*+@\S+|\d(?:[.,:-]?\d)*+", "#")
