"""Tests for language identification on synthetic languages; two pairs differ by one syllable."""

import numpy as np
import pytest

from chatyard.llm.language_id import fit_language_classifier, identify_language
from chatyard.llm.linear_svm import OneVersusOne, fit_svm
from tests.llm.corpus import collect_sorted, documents, prose, with_extra_columns
from tests.rows import frame, values

SYLLABLES = {
    "da": "og det hav sk en lig ø",
    "no": "og det hav sk en lig kj",
    "es": "la de que os ar es ción",
    "pt": "la de que os ar es ção",
    "ru": "на не то ов ско ли",
    "xx": "中 文 字 的",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose((lang, n), 25, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(80)
    ]
    edge_cases = [
        (None, "da"),
        ("123", "zz"),
        ("no label", None),
        rows[0],
        (rows[0][0], "no"),
    ]
    return fit_language_classifier(
        with_extra_columns(frame(spark, LABELLED_SCHEMA, rows + edge_cases)),
        max_examples=400,
    )


def test_distinguishes_similar_languages_within_a_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["da", "no"],
        "romance": ["es", "pt"],
        "slavic": ["ru"],
        "like xx": ["xx"],
    }
    held_out = [
        (prose(n, 25, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    predictions = values(
        identify_language(frame(spark, LABELLED_SCHEMA, held_out), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert np.mean([lang == predicted for lang, predicted, _ in predictions]) > 0.98
    assert all(0 < score <= 1 for *_, score in predictions)


def test_groups_unlisted_languages_by_text_similarity(spark):
    scripts = [SYLLABLES["da"], SYLLABLES["ru"]]
    rows = [(prose(n, 50, scripts[n % 2]), f"x{n:02}") for n in range(16)] + [
        ("oi", "PT-br")
    ]
    classifiers = fit_language_classifier(frame(spark, LABELLED_SCHEMA, rows)).languages
    assert {
        family: classifier.classes for family, classifier in classifiers.items()
    } == {
        "romance": ["PT-br"],
        "like x00": [lang for _, lang in rows[0:16:2]],
        "like x01": [lang for _, lang in rows[1:16:2]],
    }


def test_prediction_depends_only_on_full_text(spark, model):
    mostly_russian = (
        prose(0, 2_000, SYLLABLES["es"]) + " " + prose(0, 200_000, SYLLABLES["ru"])
    )
    texts = [None, "", " 12 + 3 = 😀 ", "ли", "中", "ли", mostly_russian]
    docs = with_extra_columns(
        documents(spark, texts, partitions=1), "lang", "lang_pred", "score"
    )
    predictions = [
        (row["lang_pred"], row["score"])
        for row in collect_sorted(identify_language(docs, model))
    ]
    assert predictions[:3] == [("und", 0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["ru", "xx", "ru", "ru"]
    assert predictions[3] == predictions[5]


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, ["word"])
    for rows, expected in [([("a", "en")], ("en", 1)), ([], ("und", 0))]:
        model = fit_language_classifier(frame(spark, LABELLED_SCHEMA, rows))
        assert values(identify_language(docs, model), "lang_pred", "score") == [
            expected
        ]
        assert values(identify_language(docs.limit(0), model)) == []


def test_svm_converges_to_near_minimum_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 3))
    labels = np.where(points @ [1, -2, 0] + rng.normal(size=200) > 0, 1, -1)

    def loss(weights):
        return weights @ weights / 2 + np.sum(
            np.maximum(1 - labels * (points @ weights), 0) ** 2
        )

    fitted_weights = fit_svm(
        [(np.arange(3), point) for point in points], labels, 3, cost=1
    )
    assert all(
        loss(fitted_weights) < 1.001 * loss(fitted_weights + step)
        for step in rng.normal(0, 0.05, (200, 3))
    )


def test_ties_resolve_to_first_class():
    classifier = OneVersusOne(["a", "b", "c"], np.zeros((1, 3)))
    assert [x.tolist() for x in classifier.predict(np.ones((1, 1)))] == [["a"], [0.5]]
