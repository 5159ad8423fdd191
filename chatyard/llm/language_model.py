"""Score how typical each text is of a corpus by its code length under a byte-level model."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, when

from chatyard.llm.context_tree import extract_byte_ngrams, compute_ngram_log_probs
from chatyard.llm.rows import unpack_row
from chatyard.llm.texts import TextBuffer
from chatyard.llm.units import UnitModel, count_units, score_units
from chatyard.session import temporary_defaults
from chatyard.staging import Staging, materialize

# Use smaller Arrow batches because each task also holds two models and its counts in memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def score_texts(
    docs: DataFrame, is_training: Column, depth: int = 4, shared_units: int = 400_000
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and replace ``text`` with score columns.

    - ``score``: the log10 probability of the text's bytes and end-of-sequence (EOS) marker under
      context-tree weighting with up to ``depth`` bytes of context. ``bits_per_byte`` is the
      corresponding code length, counting EOS as one byte.
    - ``base_score``: the baseline log10 probability under a word unigram model with add-one
      smoothing. ``train_tokens`` is the number of training tokens: each text's words plus one EOS.
      ``n_known`` of the text's ``n_tokens`` were seen in training.

    Both models use ASCII-lowercased text. A null or empty text consists of EOS only. Duplicate rows
    are counted and scored once per occurrence. Rows where ``is_training`` is null are excluded from
    training, and with no training data every byte costs eight bits. ``shared_units`` limits how
    many words and n-grams are sent to every task, and does not affect the result.
    """
    split_ngrams = partial(_split_lowercase_ngrams, depth=depth)
    spark = docs.sparkSession
    with temporary_defaults(spark, _SMALL_BATCH_CONF), Staging(spark) as staging:
        ngram_counts = count_units(docs, is_training, split_ngrams, "long")
        byte_model = UnitModel(
            split_ngrams,
            staging.keep(compute_ngram_log_probs(ngram_counts, depth, staging)),
        )

        word_counts, stats = staging.keep_and_measure(
            count_units(docs, is_training, _split_words_with_eos, "string"),
            tokens=coalesce(F.sum("trained"), lit(0)),
            distinct=count(when(col("trained") > 0, True)),
        )
        smoothed_prob = (col("trained") + 1) / (stats["tokens"] + stats["distinct"] + 1)
        word_model = UnitModel(
            _split_words_with_eos,
            word_counts.withColumn("log10p", log10(smoothed_prob)),
        )

        scored = score_units(
            docs, staging, shared_units, words=word_model, grams=byte_model
        )
        results = unpack_row(
            scored,
            n_tokens=col("words.units"),
            n_known=col("words.known"),
            train_tokens=lit(stats["tokens"]).cast("long"),
            base_score=col("words.log10p"),
            score=col("grams.log10p"),
            bits_per_byte=col("grams.log10p") / log10(lit(0.5)) / col("grams.units"),
        )
        return materialize(results, "text-scores")


def _split_lowercase_ngrams(chunk: pa.Array, depth: int) -> tuple[np.ndarray, pa.Array]:
    return extract_byte_ngrams(pc.ascii_lower(chunk), depth)


def _split_words_with_eos(chunk: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split each text into words and append an empty string as the EOS token."""
    texts = TextBuffer(pc.ascii_lower(chunk))
    words = texts.words()
    eos_positions = texts.bounds[1:] - 1
    starts, ends = (
        np.insert(x, words.bounds[1:], eos_positions)
        for x in (words.starts, words.ends)
    )
    tokens = texts.spans(starts, ends)
    return tokens.bounds, tokens.strings().cast(pa.string())
