"""Held-out accuracy of the toxicity model. All insults and group names are fictional."""

from itertools import product

import numpy as np
import pytest

from chatyard.llm.arrays import sizes_to_offsets
from chatyard.llm.factorization import FactorizationMachine, SparseRows
from chatyard.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
)
from tests.rows import frame, values

LABEL_SCHEMA = "doc_id long, toxic int"


def _fit(spark, examples, *extra_labels, **options):
    texts, labels = zip(*examples)
    labels_df = with_extra_columns(
        frame(spark, LABEL_SCHEMA, [*enumerate(labels), *extra_labels]), "text"
    )
    return fit_toxicity(
        with_extra_columns(documents(spark, texts), "toxic", "terms"),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [(prose(n), 0) for n in range(900)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    toxic = [(f"{prose(-n)} blorg{prose(n, 1)}", 1) for n in range(1, 100)]
    return _fit(
        spark, clean + toxic, (None, 1), (0, None), (0, 0), (10**9, 1), max_examples=500
    )


def test_log_odds_match_pairwise_formula_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = bias, weights, factors = [
        rng.normal(size=shape) for shape in (1, 6, (3, 6))
    ]
    dense = rng.random((4, 6)) * (rng.random((4, 6)) < [[0], [0.3], [0.7], [1]])
    rows = SparseRows(
        sizes_to_offsets((dense > 0).sum(axis=1)), dense.nonzero()[1], dense[dense > 0]
    )
    interactions = np.triu(factors.T @ factors, 1)
    fm = FactorizationMachine(*params)
    assert fm.log_odds(rows) == pytest.approx(
        bias + [x @ weights + x @ interactions @ x for x in dense]
    )

    examples = rows, np.array([0, 1, 1, 0]), np.array([1, 2, 1, 3])
    loss, gradients = fm.slopes(*examples)
    for param, gradient in zip(params, map(np.atleast_1d, gradients)):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (fm.slopes(*examples)[0] - loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


def test_detects_unseen_insult_variant_even_at_end_of_long_text(spark, model):
    long_text = " ".join([prose("long", 200)] * 2_000)
    texts = [
        prose("a"),
        long_text,
        None,
        "",
        f"{prose('a')} “BLORGISH”!",
        f"{long_text} blorgish",
    ]
    scored = collect_sorted(
        score_toxicity(
            with_extra_columns(documents(spark, texts), "score", "predicted"), model
        )
    )
    assert [row["predicted"] for row in scored] == [0, 0, 0, 0, 1, 1]
    assert (
        all(0 <= row["score"] <= 1 for row in scored)
        and scored[2]["score"] == scored[3]["score"]
    )


def test_learns_words_that_are_toxic_only_in_combination(spark):
    pairs = list(product(["zorbs", "weeds"], ["uproot", "water"]))
    toxic_pairs = [("zorbs", "uproot"), ("weeds", "water")]

    def make_examples(seeds):
        return [
            (f"{a} {prose((n, a, b), 12)} {b}", int((a, b) in toxic_pairs))
            for n in seeds
            for a, b in pairs
        ]

    texts, labels = zip(*make_examples(range(-50, 0)))

    def compute_accuracy(rank):
        model = _fit(spark, make_examples(range(300)), rank=rank)
        scored = collect_sorted(
            score_toxicity(documents(spark, texts), model, threshold=0.5)
        )
        return np.mean(
            [row["predicted"] == label for row, label in zip(scored, labels)]
        )

    assert compute_accuracy(rank=8) > 0.95
    assert compute_accuracy(rank=0) < 0.7


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    docs = frame(
        spark,
        "doc_id long, text string",
        [(1, "blorga"), *[(None, prose(1))] * 2, (2, None)],
    )
    docs = with_extra_columns(docs, "score", "predicted")
    assert values(drop_toxic(docs, model)) == values(docs)[1:]
    assert values(score_toxicity(docs.limit(0), model)) == []


@pytest.mark.parametrize(("verdict", "predicted"), [(None, 0), (0, 0), (1, 1)])
def test_fit_handles_single_class_or_null_labels(spark, verdict, predicted):
    model = _fit(spark, [("a b", verdict), ("c", verdict)])
    assert values(score_toxicity(documents(spark, ["a d"]), model), "predicted") == [
        predicted
    ]
