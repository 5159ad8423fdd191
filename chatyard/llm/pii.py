"""Detect and redact PII using pattern matching and a conditional random field (CRF).

Patterns with validation checks detect fixed-format values. The CRF uses the word shapes on each
line to add entities that can only be identified from context: names, addresses, local phone
numbers, ID numbers, dates of birth and secrets, or whichever kinds its training data contains.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from chatyard.llm.batches import (
    apply_kernel,
    sections,
    text_column,
    with_kernel_columns,
)
from chatyard.llm.crf import LinearChainCrf
from chatyard.llm.pii_patterns import Span, pattern_spans
from chatyard.llm.sampling import limit_sample
from chatyard.llm.word_shapes import ShapedTokens, feature_count, form_features

#: Minimum number of occurrences in the training data for a word to get its own feature.
MIN_WORD_COUNT = 5
CHUNK_BYTES = 1 << 19
OUTSIDE = 0


@dataclass(frozen=True)
class PiiTagger:
    """A BIO tagger: CRF state ``2k + 1`` begins a ``kinds[k]`` span and ``2k + 2`` continues it."""

    kinds: list[str]
    lexicon: pa.Array
    field: LinearChainCrf

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, dropping any that do not start with a begin tag."""
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        offset = 0
        for section in sections(texts, seam=rb"(?<=\n)"):
            for kind_index, text_index, start, end in self._decoded(section).tolist():
                spans[text_index].append(
                    Span(self.kinds[kind_index], offset + start, offset + end)
                )
            offset += pc.utf8_length(section[0]).as_py()
        return spans

    def _decoded(self, texts: pa.Array) -> np.ndarray:
        """Return one row per span: kind index, text index, start and end."""
        tokens = ShapedTokens(texts)
        states = self.field.decode(tokens.features(self.lexicon), tokens.lines)
        kind_indices = (states - 1) // 2
        is_continuation = np.zeros(len(states) + 1, bool)
        is_continuation[1:-1] = (states[1:] % 2 == 0) & (
            kind_indices[1:] == kind_indices[:-1]
        )
        is_continuation[tokens.lines] = False
        first_tokens = np.flatnonzero((states != OUTSIDE) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((states != OUTSIDE) & ~is_continuation[1:])
        spans = np.column_stack(
            [kind_indices[first_tokens], *tokens.code_points(first_tokens, last_tokens)]
        )
        return spans[states[first_tokens] % 2 == 1]


def fit_tagger(
    labelled: DataFrame, max_examples: int = 20_000, penalty: float = 0.1
) -> PiiTagger:
    """Train on at most ``max_examples`` distinct sentences or short texts.

    Each row has ``text`` and ``spans``, a list of ``kind``, ``start`` and ``end`` in code points. A
    null list is treated as empty, and spans with a null field are skipped. A tagger trained without
    any spans never tags anything.
    """
    examples = labelled.select(text_column().alias("text"), "spans").distinct()
    sample = limit_sample(
        examples.withColumn("draw", xxhash64("text", "spans")), max_examples
    ).toArrow()
    annotations = [
        (text_index, Span(span["kind"], span["start"], span["end"]))
        for text_index, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]
    kinds = sorted({span.kind for _, span in annotations})

    tokens = ShapedTokens(sample["text"].combine_chunks())
    states = np.full(len(tokens.numbers), OUTSIDE)
    token_indices = np.arange(len(tokens.numbers))
    _, starts, ends = tokens.code_points(token_indices, token_indices)
    for text_index, span in annotations:
        text_tokens = token_indices[
            tokens.spans.bounds[text_index] : tokens.spans.bounds[text_index + 1]
        ]
        span_tokens = text_tokens[
            (starts[text_tokens] < span.end) & (ends[text_tokens] > span.start)
        ]
        states[span_tokens] = 2 * kinds.index(span.kind) + 2
        states[span_tokens[:1]] -= 1

    words, counts = pc.value_counts(
        pc.utf8_lower(tokens.distinct).take(tokens.numbers)
    ).flatten()
    is_word = pc.invert(pc.ascii_is_decimal(words))
    lexicon = words.filter(pc.and_(is_word, pc.greater_equal(counts, MIN_WORD_COUNT)))
    features = tokens.features(lexicon)
    shape = (feature_count(lexicon), 2 * len(kinds) + 1)
    crf = LinearChainCrf.fit(features, tokens.lines, states, shape, penalty)
    # Restrict each token form to OUTSIDE and the states it had in training, regardless of context.
    # For example, a word cannot be part of a phone number if no training word was.
    for form in form_features(lexicon):
        allowed_states = np.append(states[np.isin(features, form).any(axis=1)], OUTSIDE)
        crf.weights[np.ix_(form, np.setdiff1d(np.arange(shape[1]), allowed_states))] = (
            -np.inf
        )
    return PiiTagger(kinds, lexicon, crf)


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``.

    All pattern matches are kept, and tagger spans are added only if they overlap none of them.
    Spans are sorted by start, with ties ordered email, ip, card, phone. No span crosses a line
    feed. A null or empty text yields an empty list.
    """
    schema = (
        "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
    )
    return with_kernel_columns(
        docs, text_column(), partial(_spans, tagger), schema, max_size=CHUNK_BYTES
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span :func:`detect_pii` finds in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    redacted = apply_kernel(
        text_column(),
        partial(_redact_batch, tagger),
        "text string",
        max_size=CHUNK_BYTES,
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted["text"]))


def _spans(tagger: PiiTagger, chunk: pa.Array) -> list[list[list[tuple]]]:
    return [
        list(
            map(_merge_spans, map(pattern_spans, chunk.to_pylist()), tagger.tag(chunk))
        )
    ]


def _merge_spans(
    sure: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    sure = sorted(sure, key=lambda span: span.start)
    starts = [span.start for span in sure]
    max_ends = list(accumulate((span.end for span in sure), max, initial=0))
    non_overlapping = [
        span for span in tagged if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    spans = [(*span, True) for span in sure] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: span[1])


def _redact_batch(tagger: PiiTagger, chunk: pa.Array) -> list[list[str]]:
    texts = []
    for text, spans in zip(chunk.to_pylist(), *_spans(tagger, chunk)):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        texts.append("".join([*parts, text[cursor:]]))
    return [texts]
