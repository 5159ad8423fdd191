"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its words and their prefixes, so rare inflections share signal with other forms
of the same word. Pairwise interactions capture words that are harmless alone but toxic together,
such as a word for vermin and the name of a group.

All terms are encoded by presence, not frequency. Each *informative* term gets a dedicated feature
with a fixed value, so a single insult is neither diluted in a long text nor subject to bucket
collisions. All other terms share hashed features, scaled down by how many the text has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    sqrt,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from chatyard.llm.arrays import (
    group_distinct_values,
    from_list_array,
    parent_indices,
    to_list_array,
)
from chatyard.llm.batches import (
    apply_kernel,
    sections,
    text_column,
    with_kernel_columns,
)
from chatyard.llm.factorization import FactorizationMachine, SparseRows, probability
from chatyard.llm.sampling import limit_sample, balanced_sample
from chatyard.llm.texts import ALPHANUMERIC, TextBuffer, normalize_texts
from chatyard.staging import Staging

THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6)
HASH_BITS = 31
SHARED_FEATURES = 1 << 14
#: Added to a text's shared feature count when normalizing, so that a few features cannot dominate.
DAMPING = 50
#: The score a term must exceed to count as informative.
MIN_TERM_SCORE = 0.1


@dataclass(frozen=True)
class TermFeatures:
    """Informative terms (``telling``) and their values, indexed after the shared features."""

    telling: pa.Array
    values: np.ndarray

    def present(
        self, offsets: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each list of term hashes to its distinct feature indices."""
        term_indices = (
            pc.index_in(hashes, value_set=self.telling).fill_null(-1).to_numpy()
        )
        features = np.where(
            term_indices < 0, hashes % SHARED_FEATURES, SHARED_FEATURES + term_indices
        )
        return group_distinct_values(
            parent_indices(offsets), features, len(offsets) - 1
        )

    def valued(self, offsets: np.ndarray, features: np.ndarray) -> SparseRows:
        """Build sparse rows from feature lists. Shared features have an L2 norm of at most 1."""
        dedicated = np.flatnonzero(features >= SHARED_FEATURES)
        shared_counts = np.diff(offsets - dedicated.searchsorted(offsets))
        values = ((shared_counts + DAMPING).astype(np.float32) ** -0.5).repeat(
            np.diff(offsets)
        )
        values[dedicated] = self.values[features[dedicated] - SHARED_FEATURES]
        return SparseRows(offsets, features, values)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its feature encoder."""

    features: TermFeatures
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is toxic."""
        rows = self.features.valued(*self.features.present(*_hash_terms(texts)))
        return [probability(self.machine.log_odds(rows))]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_informative_terms: int = 8_000,
    rank: int = 8,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` using ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Samples at most ``max_examples`` labels, balanced by class where possible and reweighted to the
    original class distribution. Up to ``max_informative_terms`` terms get a dedicated feature.

    Null labels, null ids and labels with no matching document are skipped. Identical texts are
    deduplicated and treated as toxic if any of their labels is. If there are no toxic examples,
    every text scores zero.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = limit_sample(
        balanced_sample(doc_labels, "toxic", max_examples), max_examples
    )
    labelled = docs.select("doc_id", text_column().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(
        F.max(struct("toxic", "weight")).alias("label")
    )
    examples = with_kernel_columns(
        deduplicated, col("text"), _distinct_term_lists, "terms array<int>"
    ).select("label.*", "terms", xxhash64("text").alias("draw"))

    with Staging(docs.sparkSession) as staging:
        examples, counts = staging.keep_and_measure(
            examples, all=count("*"), toxic=count(when(col("toxic"), True))
        )
        term_scores = _select_informative_terms(
            examples, counts["all"], counts["toxic"]
        )
        top_terms = (
            term_scores.orderBy(desc("value"), "term")
            .limit(max_informative_terms)
            .toArrow()
        )
        features = TermFeatures(
            top_terms["term"].combine_chunks(), top_terms["value"].to_numpy()
        )
        shape = rank, SHARED_FEATURES + len(top_terms)
        if not counts["toxic"]:
            always_negative = FactorizationMachine(
                np.array([-np.inf]), np.zeros(shape[1]), np.zeros(shape)
            )
            return ToxicityModel(features, always_negative)

        def encode_terms(term_lists: pa.Array) -> list[pa.Array]:
            return [to_list_array(*features.present(*from_list_array(term_lists)))]

        index_type = "short" if shape[1] <= 1 << 15 else "int"
        featurized = with_kernel_columns(
            examples, col("terms"), encode_terms, f"features array<{index_type}>"
        )
        sample = limit_sample(featurized.drop("terms"), max_examples).toArrow()

    rows = features.valued(*from_list_array(sample["features"]))
    targets = sample["toxic"].to_numpy().astype(float)
    sample_weights = sample["weight"].to_numpy()
    return ToxicityModel(
        features,
        FactorizationMachine.fit(rows, targets, sample_weights, shape, penalty),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on ``text``) and ``predicted`` (1 if >= ``threshold``).

    A null or empty text has no terms, so its score depends only on the model's bias.
    """
    score = _toxicity_score(model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts to be toxic, without adding columns."""
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return apply_kernel(text_column(), model.score, "score double")["score"]


def _select_informative_terms(
    examples: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Return each informative ``term`` with its toxicity score, from 0 to 1, as ``value``.

    The score measures how far the toxic rate of texts containing the term exceeds the overall rate.
    It uses the lower bound of the Wilson interval so that rare terms do not qualify by chance.
    """
    occurrences = examples.select("toxic", explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        count("*").alias("texts"), count_if("toxic").alias("toxic")
    )
    n = col("texts")
    positives = col("toxic")
    z = 2.0
    lower_bound = (
        positives + z**2 / 2 - z * sqrt(positives * (n - positives) / n + z**2 / 4)
    ) / (n + z**2)
    prior = num_toxic / (num_examples + 1)
    score = (lower_bound - prior) / (1 - prior)
    return counts.filter((n > 1) & (score > MIN_TERM_SCORE)).select(
        "term", score.alias("value")
    )


def _hash_terms(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's term hashes as ``(offsets, hashes)``, possibly with duplicates."""
    offsets, hashes = zip(*map(_hash_section_terms, sections(chunk)))
    return sum(offsets), np.concatenate(hashes)


def _hash_section_terms(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer(normalize_texts(chunk)).words(ALPHANUMERIC)
    word_ids, vocab = words.numbered()
    forms = [
        vocab,
        *(pc.utf8_slice_codeunits(vocab, 0, length) for length in STEM_LENGTHS),
    ]
    hashes = np.column_stack(
        [_hash_strings(form, seed) for seed, form in enumerate(forms)]
    )
    offsets, distinct_ids = group_distinct_values(
        parent_indices(words.bounds), word_ids, len(chunk)
    )
    return offsets * len(forms), hashes[distinct_ids].ravel()


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = np.array(
        [xxh3_64_intdigest(x, seed) for x in encoded.dictionary.to_pylist()], np.uint64
    )
    return (hashes >> 64 - HASH_BITS).astype(np.int32)[encoded.indices.to_numpy()]


def _distinct_term_lists(chunk: pa.Array) -> list[pa.Array]:
    offsets, hashes = _hash_terms(chunk)
    return [
        to_list_array(
            *group_distinct_values(parent_indices(offsets), hashes, len(chunk))
        )
    ]
