"""Reports on chat content. Messages are always read in full, without truncation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    exists,
    get,
    inline,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    transform,
    when,
)

from chatyard.functions.hours import DESK_HOURS, BusinessHours
from chatyard.functions.messages import opening_question
from chatyard.functions.text import (
    card_number_count,
    normalize_case_and_whitespace,
    has_any_word,
    non_empty,
)
from chatyard.functions.times import format_epoch_millis, plausible_millis
from chatyard.operators.chats import current_chats
from chatyard.sources.responses import UNLIMITED_JSON_OPTIONS


def timeline(records: DataFrame, hours: BusinessHours = DESK_HOURS) -> DataFrame:
    """Return each message with its timestamp, the gap since the previous one and the desk state.

    The previous message is looked up in the chat's array, avoiding a window and a second shuffle.
    """
    chats = current_chats(
        records,
        col("messages.type").alias("types"),
        col("messages.nickname").alias("senders"),
        transform("messages.timestamp", plausible_millis).alias("times"),
    )
    previous_times = transform("times", lambda _, index: get("times", index - 1)).alias(
        "previous"
    )
    exploded = chats.select(
        "id",
        posexplode(arrays_zip("types", "senders", "times", previous_times)).alias(
            "index", "of"
        ),
    )
    sent_at = timestamp_millis("of.times")
    return exploded.select(
        "id",
        (col("index") + 1).alias("position"),
        col("of.types").alias("message_type"),
        col("of.senders").alias("sender_nickname"),
        sent_at.alias("sent_at"),
        (col("of.times") - col("of.previous")).alias("gap_ms"),
        hours.state(sent_at).alias("state"),
    )


def transcripts(records: DataFrame) -> DataFrame:
    """Render each chat as text, with one ``[time] nickname: body`` entry per non-null message."""

    def format_entry(message: Column) -> Column:
        time = format_epoch_millis(message["timestamp"])
        parts = [
            lit("["),
            time,
            lit("] "),
            message["nickname"],
            lit(": "),
            message["body"],
        ]
        return concat_ws("", *parts)

    entries = coalesce(transform(array_compact("messages"), format_entry), array())
    return current_chats(
        records.withColumn("entries", entries),
        "chat_date",
        "agentName",
        array_size("entries").alias("entries"),
        array_join("entries", "\n").alias("transcript"),
    )


def export_transcripts(records: DataFrame, path: str) -> DataFrame:
    """Write transcripts as JSON Lines to a new directory and return a DataFrame that reads them back."""
    df = transcripts(records)
    df.write.json(path)
    return df.sparkSession.read.options(**UNLIMITED_JSON_OPTIONS).json(
        path, df.schema, mode="FAILFAST"
    )


def _positions_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the array elements that satisfy ``predicate``."""
    return array_compact(
        transform(values, lambda value, index: when(predicate(value), index + 1))
    )


def search(records: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return chats containing all of ``words`` as whole words, with their first matching message."""
    if isinstance(words, str) or not words or not all(words):
        raise ValueError("give a list of one or more words, none of them empty")
    bodies = col("messages.body")

    def contains_word(word: str) -> Column:
        return exists(
            "hits", lambda position: has_any_word(element_at(bodies, position), word)
        )

    first_position = get("hits", 0)
    match = struct(
        "agentId",
        array_size("hits").alias("matching_messages"),
        first_position.alias("first_position"),
        element_at(bodies, first_position).alias("first_body"),
    )
    has_all_words = array_min(array(*map(contains_word, words)))
    hits = _positions_where(bodies, lambda body: has_any_word(body, *words))
    chats = current_chats(
        records.withColumn("hits", hits), when(has_all_words, match).alias("match")
    )
    return chats.filter(col("match").isNotNull()).select("id", "match.*")


def shared_card_numbers(records: DataFrame) -> DataFrame:
    """Count the payment card numbers in each message that has any, without exposing the numbers."""
    card_counts = transform(
        "messages.body",
        lambda body, index: struct(
            (index + 1).alias("position"),
            get("messages.type", index).alias("message_type"),
            col("agentId"),
            card_number_count(body).alias("card_numbers"),
        ),
    )
    findings = F.filter(card_counts, lambda message: message["card_numbers"] > 0).alias(
        "findings"
    )
    return current_chats(records, findings).select("id", inline("findings"))


def frequent_questions(records: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return the opening questions that make up at least ``1 / one_in_n`` of chats with a question.

    Case and whitespace are normalized. Counts are exact: with map-side aggregation, they cost less
    than deduplicating the chats does.
    """
    question = normalize_case_and_whitespace(opening_question()).alias("question")
    questions = current_chats(records, question).filter(non_empty(col("question")))
    counts = questions.groupBy("question").agg(count("*").alias("chats_estimate"))
    total = counts.agg(F.sum("chats_estimate")).scalar()
    return counts.filter(col("chats_estimate") * one_in_n >= total)
