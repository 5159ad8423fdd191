"""Tests for quality counts, quantile sketch accuracy and adaptive outlier thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from chatyard.llm.quality import drop_low_quality, evaluate_quality
from chatyard.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    prose,
    with_extra_columns,
    words_of,
)
from tests.rows import frame, values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        n + k
        for n, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_reference_implementation(any_session):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "A ", "b\n", "\n", "#<é "], k=n)) for n in range(80)
    ]
    at_repeat_threshold = f"1 2 3 4 5 {prose(0, 40)} 1 2 3 4 5"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        at_repeat_threshold,
        at_repeat_threshold,
        prose(1, 300_000),
    ]
    docs = frame(any_session, DOCUMENT_SCHEMA, enumerate(texts))
    for text, row in zip(texts, collect_sorted(evaluate_quality(docs)), strict=True):
        assert reference_quality_counts(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_merged_sketches_match_single_sketch_and_approximate_exact_quantiles(spark):
    samples = np.append(
        np.random.default_rng(0).lognormal(0, 3, 3_000), np.zeros(1_000)
    )
    df = frame(
        spark,
        "part long, x double",
        [(0, None), *((n % 7, x) for n, x in enumerate(samples))],
    )
    merged = merge(build_sketch(df, ["part"], "x"), [])
    assert values(merged) == values(build_sketch(df, [], "x"))
    exact_quantiles = np.quantile(samples, [0.25, 0.5, 0.99], method="inverted_cdf")
    (actual,) = values(estimate_quantiles(merged, [], low=0.25, middle=0.5, high=0.99))
    assert actual == pytest.approx((4_000, *exact_quantiles), rel=RELATIVE_ERROR)


def test_quality_thresholds_adapt_per_group(spark):
    def make_asterisk_text(seed):
        return prose(seed).replace(" ", "* ")

    def make_long_word_text(seed):
        return prose(seed, syllables="schaft keitlich ungsver heitsch")

    baseline_rows = [(0, prose(n), "en", "news") for n in range(300)]
    baseline_rows += [(0, make_asterisk_text(n), "en", "forum") for n in range(60)]
    baseline_rows += [(0, make_long_word_text(n), "de", None) for n in range(60)]
    cases = [
        (make_asterisk_text("x"), "en", "forum"),
        (make_asterisk_text("x"), "en", "news"),
        (make_asterisk_text("x"), "en", "tiny"),
        (make_long_word_text("x"), "de", "tiny"),
        (make_long_word_text("x"), None, None),
        (prose("x"), "de", None),
        (prose("x").upper(), "en", "news"),
        (re.sub(r"(\w+)", r"\1 \1", prose("x")), "en", "news"),
    ]
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        baseline_rows + [(n, *case) for n, case in enumerate(cases, 1)],
    )
    results = collect_sorted(evaluate_quality(docs))
    assert all(row["kept"] for row in results[: len(baseline_rows)])
    assert [
        (row["kept"], row["broken_rules"]) for row in results[len(baseline_rows) :]
    ] == [
        (True, []),
        (False, ["symbols", "punctuation"]),
        (False, ["symbols", "punctuation"]),
        (True, []),
        (False, ["word_length"]),
        (False, ["word_length"]),
        (False, ["capitals"]),
        (False, ["echoes"]),
    ]


def test_filter_preserves_duplicate_rows_and_columns_with_conflicting_names(spark):
    docs = frame(
        spark, DOCUMENT_SCHEMA, [(None, prose(0))] * 2 + [(1, "short"), (2, None)]
    )
    docs = with_extra_columns(docs, "kept", "group", "counts", "n_words", "doc")
    assert values(drop_low_quality(docs)) == values(docs.filter(isnull("doc_id")))
    assert values(evaluate_quality(docs), "n_words", "group") == [
        (n, "extra") for n in (0, 1, 60, 60)
    ]


def test_uses_single_group_without_grouping_columns(spark):
    docs = frame(spark, "text string", [(prose(0),), ("short",)])
    assert values(evaluate_quality(docs, groups=[]), "n_words", "kept") == [
        (1, False),
        (60, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(evaluate_quality(frame(spark, DOCUMENT_SCHEMA, []))) == []
