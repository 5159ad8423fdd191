"""Tests comparing text scores to textbook context-tree weighting computed with exact fractions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatyard.llm.context_tree import compute_ngram_log_probs
from chatyard.llm.language_model import score_texts
from chatyard.staging import Staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
    words_of,
)
from tests.rows import frame, values


class ReferenceNode:
    """Reference context-tree node, updated one bit at a time as in a compressor."""

    def __init__(self):
        self.counts = [0, 0]
        self.estimate = Fraction(1)
        self.weighted = Fraction(1)
        self.children = defaultdict(ReferenceNode)

    def after(self, context, bit, learn):
        estimate = self.estimate * Fraction(
            2 * self.counts[bit] + 1, 2 * sum(self.counts) + 2
        )
        weighted = estimate
        if context:
            child_prob = self.children[context[0]].after(context[1:], bit, learn)
            sibling_probs = (
                c.weighted for byte, c in self.children.items() if byte != context[0]
            )
            weighted = (estimate + math.prod(sibling_probs, start=child_prob)) / 2
        if learn:
            self.counts[bit] += 1
            self.estimate, self.weighted = estimate, weighted
        return weighted


def iter_bit_contexts(text, depth):
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


TEXTS = [*EDGE_CASE_TEXTS[:-1], "again " * 6, *(prose(n, 6) for n in range(4))]
TRAINING_TEXTS = [text for n, text in enumerate(TEXTS) if n % 3 != 2]


@pytest.mark.parametrize(("depth", "shared_units"), [(2, 0), (4, 20), (6, 10_000)])
def test_scores_match_reference_implementation(spark, depth, shared_units):
    roots = defaultdict(ReferenceNode)
    for prefix, context, bit in (
        step for text in TRAINING_TEXTS for step in iter_bit_contexts(text, depth)
    ):
        roots[prefix].after(context, bit, learn=True)
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*words_of(ascii_lower(text)), None]
    )

    scored = score_texts(
        documents(spark, TEXTS), col("doc_id") % 3 != 2, depth, shared_units
    )
    for text, row in zip(TEXTS, collect_sorted(scored), strict=True):
        steps = list(iter_bit_contexts(text, depth))
        score = sum(
            math.log10(roots[p].after(c, b, False) / roots[p].weighted)
            for p, c, b in steps
        )
        token_counts = [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert row == {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_counts),
            "n_known": sum(n > 0 for n in token_counts),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(base_score),
            "score": pytest.approx(score),
            "bits_per_byte": pytest.approx(-8 * score / math.log10(2) / len(steps)),
        }


def test_byte_probabilities_sum_to_one_per_context(spark):
    ngrams = [
        (byte << 24 | context, byte % 7 * context)
        for byte in range(256)
        for context in (0, 9)
    ]
    with Staging(spark) as staging:
        log_probs = compute_ngram_log_probs(
            frame(spark, "unit long, trained long", ngrams), 3, staging
        )
        totals = log_probs.groupBy(col("unit") % 256).agg(
            F.sum(F.pow(10.0, "log10p")).alias("p")
        )
        assert values(totals, "p") == pytest.approx([1, 1])


def test_foreign_text_has_higher_bits_per_byte_than_held_out_text(spark):
    texts = [
        prose("unseen"),
        prose("foreign", syllables="zy qx wf jh"),
        prose("long", 500_000),
    ]
    held_out_row, foreign_row, train_row = collect_sorted(
        score_texts(documents(spark, texts), col("doc_id") == 2)
    )
    assert held_out_row["bits_per_byte"] < 2 and foreign_row["bits_per_byte"] > 6
    assert (
        train_row["n_tokens"]
        == train_row["n_known"]
        == train_row["train_tokens"]
        == 500_001
    )


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = frame(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, "a c")]
    )
    docs = with_extra_columns(docs, "score", "unit", "words", "known", "training")
    scored = score_texts(docs, col("doc_id") > 0, shared_units=0)
    assert values(
        scored, "doc_id", "n_known", "train_tokens", "unit", col("score") < 0
    ) == [
        (1, 3, 6, "extra", True),
        (1, 3, 6, "extra", True),
        (None, 2, 6, "extra", True),
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = collect_sorted(score_texts(documents(spark, ["abc"]), lit(False)))
    assert (
        row["bits_per_byte"],
        row["base_score"],
        row["train_tokens"],
    ) == pytest.approx((8, 0, 0))
    assert values(score_texts(documents(spark, []), lit(True))) == []
