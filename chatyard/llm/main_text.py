"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores, with weights learned from labelled pages.
A single linear scan then finds the contiguous token range with the maximum sum.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatyard.llm.batches import text_column, with_kernel_columns
from chatyard.llm.html_tokens import TAG_KINDS, WORD_KINDS, ZONES, Token, tokenize
from chatyard.llm.sampling import limit_sample, balanced_sample

#: Maps each (zone, token kind) pair to the index of its weight.
FEATURES = {
    feature: index
    for index, feature in enumerate(product(ZONES, WORD_KINDS + TAG_KINDS))
}
SIGNS = np.array([1.0 if kind in WORD_KINDS else -1.0 for _, kind in FEATURES])
#: Weights are non-zero multiples of this, so sums are exact and rounding cannot affect ties.
MIN_WEIGHT = 2.0**-10


def fit_weights(
    labelled: DataFrame, max_pages: int = 1_200, epochs: int = 12
) -> np.ndarray:
    """Fit the weights on pages with ``html``, ``content_start``, ``content_end`` and ``origin``.

    Uses at most ``max_pages`` distinct pages, balanced across origins where possible. Rows with
    nulls are skipped. If no rows remain, words get weight 1 and tags get weight -1.

    Whenever another token range scores within the loss-scaled margin of the labelled range, the
    weights of the features that differ get a multiplicative update, as in Winnow. This preserves
    their signs and converges quickly even when weights must differ by a factor of a hundred. Step
    sizes decay as in AdaGrad.
    """
    valid_pages = labelled.select(
        "html", "content_start", "content_end", "origin"
    ).dropna()
    featurized = with_kernel_columns(
        balanced_sample(valid_pages, "origin", max_pages),
        text_column("html"),
        _featurize_pages,
        "features array<short>, sizes array<int>, offsets array<int>",
    )
    examples = []
    for page in limit_sample(featurized.drop("html"), max_pages).toArrow().to_pylist():
        features, sizes = np.array(page["features"], int), np.array(page["sizes"], int)
        offsets = np.array(page["offsets"], int)
        word_counts = np.where(SIGNS[features] > 0, sizes, 0)
        in_content = (offsets >= page["content_start"]) & (
            offsets < page["content_end"]
        )
        if len(content_indices := np.flatnonzero(in_content & (word_counts > 0))):
            losses = np.where(in_content, -1, 1) * np.sqrt(word_counts) / 2
            examples.append(
                (
                    features,
                    sizes,
                    slice(content_indices[0], content_indices[-1] + 1),
                    losses,
                )
            )

    magnitudes = np.ones(len(SIGNS))
    abs_update_sum = np.ones(len(SIGNS))
    for features, sizes, target, losses in examples * epochs:
        predicted = find_max_subarray((SIGNS * magnitudes)[features] * sizes + losses)
        target_counts, predicted_counts = (
            np.bincount(features[r], sizes[r], len(SIGNS)) for r in (target, predicted)
        )
        update = SIGNS * (target_counts - predicted_counts)
        abs_update_sum += np.abs(update)
        magnitudes *= np.exp(np.sign(update) * np.sqrt(np.abs(update) / abs_update_sum))
        magnitudes = magnitudes.clip(MIN_WEIGHT, 1 / MIN_WEIGHT)
    return SIGNS * np.round(magnitudes / MIN_WEIGHT) * MIN_WEIGHT


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text``, the top-scoring region of ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Scripts, styles and elements marked as menus, ads or similar
    boilerplate are removed even inside the region. A page that is null or has no words yields an
    empty string. Ties go to the first region.
    """
    kernel = partial(_extract_main_text_batch, weights)
    return with_kernel_columns(
        pages, text_column("html"), kernel, "text string, n_chars long"
    )


def find_max_subarray(scores: np.ndarray) -> slice:
    """Return the first maximum-sum subarray as a slice, which is empty if no score is positive."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    end = np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums))
    return slice(np.argmin(prefix_sums[: end + 1]), end)


def _extract_features(tokens: list[Token]) -> tuple[list[int], list[int]]:
    """Return each token's feature index and count (its number of words, or 1 for a tag)."""
    features = [FEATURES[token.zone, token.kind] for token in tokens]
    return features, [
        token.words if token.kind in WORD_KINDS else 1 for token in tokens
    ]


def _featurize_pages(chunk: pa.Array) -> list[tuple]:
    pages = map(tokenize, chunk.to_pylist())
    return list(
        zip(
            *(
                (*_extract_features(tokens), [t.offset for t in tokens])
                for tokens in pages
            )
        )
    )


def _extract_main_text_batch(weights: np.ndarray, chunk: pa.Array) -> list[list]:
    texts = []
    for tokens in map(tokenize, chunk.to_pylist()):
        features, sizes = _extract_features(tokens)
        texts.append(
            "\n\n".join(
                _extract_text_blocks(
                    tokens, find_max_subarray(weights[features] * sizes)
                )
            )
        )
    return [texts, list(map(len, texts))]


def _extract_text_blocks(tokens: list[Token], region: slice) -> list[str]:
    """Return the full text of each block that has a word in the region.

    Two consecutive line breaks also end a block.
    """
    blocks = []
    parts = []
    overlaps_region = False
    after_break = False
    for index, token in enumerate([*tokens, Token("frame", 0, ends_block=True)]):
        is_break = token.kind == "break"
        if token.ends_block or (is_break and after_break):
            if overlaps_region:
                blocks.append(" ".join("".join(parts).split()))
            parts, overlaps_region = [], False
        parts.append(" " if is_break else token.text)
        overlaps_region = overlaps_region or (
            token.words > 0 and region.start <= index < region.stop
        )
        after_break = is_break or (after_break and not token.words)
    return blocks
