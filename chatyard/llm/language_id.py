"""Two-stage language identification: predict the family, then the language within that family.

Both stages use linear SVMs over hashed byte n-grams. Each second-stage SVM is trained on only two
related languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatyard.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    parent_indices,
    to_list_array,
)
from chatyard.llm.batches import sections, text_column, with_kernel_columns
from chatyard.llm.linear_svm import OneVersusOne, SparseVector
from chatyard.llm.sampling import limit_sample, balanced_sample
from chatyard.llm.texts import TextBuffer, byte_class, normalize_texts

UNDETERMINED = "und"
#: ISO 639-1 codes grouped by language family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si ur",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

#: Unlisted languages are clustered by text similarity into families of this size.
FOUND_FAMILY_SIZE = 8
#: Limits the model, which is sent to every task, to about 2,000 SVMs of 64 KB each.
MAX_LANGUAGES = 300

GRAM_BYTES = 4
HASH_BITS = 14
DIMENSIONS = 1 << HASH_BITS
#: Kept small because feature vectors are dense within a chunk.
CHUNK_ROWS = 32

_LETTER = byte_class(rb"[a-z\x80-\xFF]")
_GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageClassifier:
    """A classifier over ``families``, plus one classifier over the ``languages`` of each family."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted family, language and confidence for each text."""
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            vectors = _vectorize(texts)
            valid_rows = np.flatnonzero(_has_letter(texts))
            family[valid_rows], score[valid_rows] = self.families.predict(
                vectors[valid_rows]
            )
            for family_name, classifier in self.languages.items():
                family_rows = valid_rows[family[valid_rows] == family_name]
                language[family_rows], confidence = classifier.predict(
                    vectors[family_rows]
                )
                score[family_rows] *= confidence
        return [family, language, score]


def fit_language_classifier(
    labelled: DataFrame,
    max_examples: int = 4_000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 1.0,
) -> LanguageClassifier:
    """Train on at most ``max_examples`` rows of ``text`` and ``lang``, balanced across languages.

    Rows with a null language or no letters are skipped, and duplicate rows count once.
    """
    docs = labelled.select(text_column().alias("text"), col("lang").cast("string"))
    featurized = with_kernel_columns(
        balanced_sample(docs, "lang", max_examples, MAX_LANGUAGES),
        col("text"),
        _vectorize_sparse,
        "features array<short>, values array<float>",
        max_rows=CHUNK_ROWS,
    )
    sample = limit_sample(featurized.drop("text"), max_examples).toArrow()
    (offsets, features), (_, values) = from_list_array(
        sample["features"]
    ), from_list_array(sample["values"])
    examples: dict[str, list[SparseVector]] = {}
    for lang, (start, end) in zip(sample["lang"].to_pylist(), pairwise(offsets)):
        if start < end:
            examples.setdefault(lang, []).append(
                (features[start:end], values[start:end])
            )

    family_examples, language_classifiers = {}, {}
    for family, languages in _group_by_family(examples, families).items():
        family_examples[family] = [
            vector for lang in languages for vector in examples[lang]
        ]
        language_examples = {lang: examples[lang] for lang in languages}
        language_classifiers[family] = OneVersusOne.fit(
            language_examples, DIMENSIONS, cost
        )
    return LanguageClassifier(
        OneVersusOne.fit(family_examples, DIMENSIONS, cost), language_classifiers
    )


def _group_by_family(
    examples: Mapping[str, list[SparseVector]], known_families: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group languages by family. A tag like ``pt-BR`` is matched on its primary subtag."""
    family_by_code = {
        code: family
        for family, codes in known_families.items()
        for code in codes.split()
    }
    families: dict[str, list[str]] = {}
    centroids = {}
    for lang in sorted(examples):
        if family := family_by_code.get(re.split("[-_]", lang.lower())[0]):
            families.setdefault(family, []).append(lang)
        else:
            vector_sum = np.bincount(
                *map(np.concatenate, zip(*examples[lang])), DIMENSIONS
            )
            centroids[lang] = vector_sum / np.linalg.norm(vector_sum)
    while centroids:
        seed_lang = min(centroids)
        nearest = sorted(
            centroids, key=lambda lang: -centroids[lang] @ centroids[seed_lang]
        )
        families[f"like {seed_lang}"] = nearest[:FOUND_FAMILY_SIZE]
        centroids = {lang: centroids[lang] for lang in nearest[FOUND_FAMILY_SIZE:]}
    return families


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` from 0 to 1, based only on ``text``.

    Texts that are null or have no letters get ``und`` with a score of zero, as do all texts if the
    model had no training data. Ties between languages are broken alphabetically.
    """
    schema = "family_pred string, lang_pred string, score double"
    return with_kernel_columns(
        docs, text_column(), model.predict, schema, max_rows=CHUNK_ROWS
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])


def _vectorize(chunk: pa.Array) -> np.ndarray:
    """Return a unit vector for each text: the square roots of its relative n-gram frequencies."""
    counts = reduce(np.add, map(_count_ngrams, sections(chunk)))
    return np.sqrt(
        np.divide(counts, counts.sum(axis=1, keepdims=True), dtype=np.float32)
    )


def _count_ngrams(chunk: pa.Array) -> np.ndarray:
    """Count the hashed n-grams starting at each byte of a section, padding its end with spaces."""
    words = TextBuffer(normalize_texts(chunk)).words(_LETTER)
    cleaned = pc.binary_join(
        to_list_array(words.bounds, words.strings().cast(pa.string())), " "
    )
    offsets, windows = TextBuffer(
        cleaned, before=b" ", after=b" " * (GRAM_BYTES - 1)
    ).windows(GRAM_BYTES)
    windows = windows.astype(np.uint32)
    row_starts = parent_indices(offsets).astype(np.uint32) << HASH_BITS
    counts = np.zeros((len(chunk), DIMENSIONS), np.int64)
    for length in range(1, GRAM_BYTES + 1):
        flat_indices = (
            row_starts
            | (windows & 256**length - 1) * _GOLDEN_RATIO_HASH >> 32 - HASH_BITS
        )
        np.add.at(counts.ravel(), flat_indices, 1)
    return counts


def _vectorize_sparse(chunk: pa.Array) -> list[pa.Array]:
    vectors = _vectorize(chunk) * _has_letter(chunk)[:, None]
    rows, features = np.nonzero(vectors)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
    return [
        to_list_array(offsets, features),
        to_list_array(offsets, vectors[rows, features]),
    ]
