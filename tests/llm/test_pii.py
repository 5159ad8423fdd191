"""Tests for PII patterns, the CRF and redaction. All names, numbers and secrets are synthetic."""

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatyard.llm.crf import LinearChainCrf
from chatyard.llm.pii import detect_pii, fit_tagger, redact_pii
from chatyard.llm.pii_examples import generate_synthetic_examples
from chatyard.llm.pii_patterns import pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
)
from tests.rows import frame, values


def _extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def _luhn_checksum(digits):
    return sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d] if n % 2 else d
        for n, d in enumerate(digits[::-1])
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda s: max(map(int, s.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 14 <= len(_extract_digits(s)) <= 19
        and _luhn_checksum(_extract_digits(s)) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda s: 10 <= len(_extract_digits(s)) <= 15,
    ),
}
FRAGMENTS = (
    "a|@|b.c|a@b.c|_|.|-| |+1|(555) |0|0255|256|1.2.3|1.2.3.4|4111 1111|55501|é".split(
        "|"
    )
)

SEQUENCE_OFFSETS = np.array([0, 3, 3, 4, 9])
FEATURES = np.random.default_rng(0).integers(0, 6, (9, 2))


def _make_random_crf(seed):
    rng = np.random.default_rng(seed)
    return LinearChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))


def _score_all_paths(crf, features):
    emissions = crf.weights[features].sum(axis=1)
    return {
        path: sum(e[s] for e, s in zip(emissions, path))
        + sum(crf.transitions[p] for p in pairwise(path))
        for path in product(range(3), repeat=len(features))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        ". ".join(prose((n, k), 6).capitalize() for k in range(9)) for n in range(200)
    ]
    return fit_tagger(
        generate_synthetic_examples(documents(spark, [*EDGE_CASE_TEXTS, *texts]))
    )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111-1111-1111-1111"]), max_size=14).map(
        "".join
    )
)
def test_pattern_spans_match_reference_rules(text):
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_patterns_scan_long_character_runs_in_linear_time():
    assert (
        pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + " + " + "1" * 10**6 + ".1.1.1"
        )
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_brute_force(seed):
    crf = _make_random_crf(seed)
    states = np.arange(9) % 3
    scores = [
        _score_all_paths(crf, FEATURES[a:b]) for a, b in pairwise(SEQUENCE_OFFSETS)
    ]
    assert crf.decode(FEATURES, SEQUENCE_OFFSETS).tolist() == [
        s for x in scores for s in max(x, key=x.get)
    ]
    gold_scores = [
        x[tuple(states[a:b])] for x, (a, b) in zip(scores, pairwise(SEQUENCE_OFFSETS))
    ]
    loss = sum(
        np.logaddexp.reduce(list(x.values()), dtype=float) for x in scores
    ) - sum(gold_scores)
    assert crf.slopes(FEATURES, SEQUENCE_OFFSETS, states)[0] == pytest.approx(loss)


def test_gradients_match_finite_differences():
    crf = _make_random_crf(0)
    batch = (FEATURES, SEQUENCE_OFFSETS, np.arange(9) % 3)
    loss, *gradients = crf.slopes(*batch)
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (crf.slopes(*batch)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_detects_spans_in_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(
        documents(spark, map(prose, range(100))), count=800
    )
    rows = detect_pii(held_out.withColumnRenamed("spans", "planted"), tagger).collect()
    expected = {(row.text, *span) for row in rows for span in row.planted}
    detected = {
        (row.text, *span[:3]): span.by_pattern for row in rows for span in row.spans
    }
    assert len(expected & detected.keys()) > 0.93 * len(expected)
    assert sum(not detected[span] for span in detected.keys() - expected) < 0.05 * len(
        detected
    )


def test_crf_supplements_patterns_without_false_positives(spark, tagger):
    expected_redactions = {
        "😀 é write to ana.7@mail.example.com or call (555) 010-2233 soon": (
            "😀 é write to [EMAIL] or call [PHONE] soon"
        ),
        "so my name is Zorba Quill and she lives at 12 Tane Street now": (
            "so my name is [NAME] and she lives at [ADDRESS] now"
        ),
        'ta token = "0123456789abcdef0123456789abcdef"\nSSN 078-05-1120': (
            'ta token = "[SECRET]"\nSSN [ID]'
        ),
        "at 10.0.0.1@host.test pay 4111 1111 1111 1111.": "at [EMAIL] pay [CARD].",
    }
    clean_texts = [
        "order 4111 1111 1111 1112 at 999.1.22.333",
        "Tane " * 50,
        "version 1.22.3",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(
        redact_pii(documents(spark, [*expected_redactions, *clean_texts]), tagger)
    )
    assert [row["text"] for row in rows] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_redacts_unseen_pii_using_german_french_and_spanish_context(spark, tagger):
    expected_redactions = {
        "also ich heiße Zorba Quill und bleibe": "also ich heiße [NAME] und bleibe",
        "alors je m'appelle Zorba Quill et reste": "alors je m'appelle [NAME] et reste",
        "pues me llamo Zorba Quill y sigo": "pues me llamo [NAME] y sigo",
        "sie wurde geboren am 14.03.1971 und blieb": "sie wurde geboren am [BIRTH] und blieb",
        "alors appelez le 01 99 00 12 34 demain": "alors appelez le [PHONE] demain",
        "su número de pasaporte X00000001 caduca": "su número de pasaporte [ID] caduca",
    }
    rows = collect_sorted(redact_pii(documents(spark, expected_redactions), tagger))
    assert [row["text"] for row in rows] == list(expected_redactions.values())


def test_keeps_overlapping_pattern_spans_at_end_of_very_long_line(spark, tagger):
    prefix = prose(0, 100_000) + " é "
    docs = with_extra_columns(
        documents(spark, [prefix + "10.0.0.1@host.test"] * 2 + [None]), "spans"
    )
    start = len(prefix)
    spans = [("email", start, start + 18, True), ("ip", start, start + 8, True)]
    rows = collect_sorted(detect_pii(docs, tagger))
    assert [[tuple(span.values()) for span in row["spans"]] for row in rows] == [
        spans,
        spans,
        [],
    ]


def test_falls_back_to_patterns_without_labelled_spans(spark):
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    null_spans_df = frame(
        spark,
        schema,
        [(None, None), ("a", [None, {"kind": None, "start": 0, "end": 1}])],
    )
    docs = documents(spark, ["Mr. Zorba a@b.test"])
    for train_df in (null_spans_df, generate_synthetic_examples(docs.limit(0))):
        tagger = fit_tagger(train_df)
        assert values(redact_pii(docs, tagger), "text") == ["Mr. Zorba [EMAIL]"]
        assert values(detect_pii(docs.limit(0), tagger)) == []
