"""Extract word shape features of tokens and their context windows for sequence tagging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatyard.llm.arrays import parent_indices, run_offsets, run_starts
from chatyard.llm.texts import ALPHANUMERIC, CONTINUATION, TextBuffer, byte_class

#: The number of context tokens on each side of a token, within the same line.
CONTEXT_RADIUS = 3
#: Inclusive lower bounds of the token length buckets, in characters.
LENGTH_CLASSES = (2, 3, 4, 5, 6, 9, 12, 16, 20, 22, 28)

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_DIGIT = byte_class(rb"[0-9]")
_NOT_HEXADECIMAL = byte_class(rb"[^0-9A-Fa-f]")
#: UTF-8 lead byte to byte length, for Latin-1 punctuation and U+2000+ dashes, quotes and symbols.
_WIDE_PUNCTUATION = {0xC2: 2, 0xE2: 3}
_NUM_FORMS = 8
_NUM_SHAPES = _NUM_FORMS * (len(LENGTH_CLASSES) + 1) * 2


class ShapedTokens:
    """A chunk tokenized into alphanumeric runs and punctuation marks, one sequence per line."""

    def __init__(self, chunk: pa.Array) -> None:
        self.texts = texts = TextBuffer(chunk)
        in_word = texts.matches(ALPHANUMERIC).copy()
        is_punct = texts.matches(_PUNCTUATION).copy()
        for lead_byte, size in _WIDE_PUNCTUATION.items():
            byte_indices = np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(
                size
            )
            in_word[byte_indices], is_punct[byte_indices] = False, True
        continues_token = (in_word[1:] & in_word[:-1]) | texts.matches(CONTINUATION)[1:]
        starts = np.flatnonzero(
            (in_word | is_punct) & ~np.append(False, continues_token)
        )
        ends = (
            np.flatnonzero((in_word | is_punct) & ~np.append(continues_token, False))
            + 1
        )

        self.spans = texts.spans(starts, ends)
        self.numbers, self.distinct = self.spans.numbered()
        line_ends = starts.searchsorted(np.flatnonzero(texts.data == ord("\n")))
        #: Token offsets of each line, skipping lines with no tokens.
        self.lines = run_offsets(parent_indices(np.append(0, line_ends)))

    def code_points(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return the text index and start and end code point offsets of inclusive token ranges."""
        text_indices = self.spans.bounds.searchsorted(first, "right") - 1
        byte_offsets = self.spans.starts[first], self.spans.ends[last]
        return [
            text_indices,
            *(
                self.texts.code_points(text_indices, offsets)
                for offsets in byte_offsets
            ),
        ]

    def features(self, lexicon: pa.Array) -> np.ndarray:
        """Return one row per token, with a shape and a word feature for each window position.

        All feature indices are less than :func:`feature_count`.
        """
        adjacent_to_prev = np.append(
            False, self.spans.starts[1:] == self.spans.ends[:-1]
        )[: len(self.numbers)]
        shape_ids = 2 * _compute_shapes(self.distinct)[self.numbers] + adjacent_to_prev
        lexicon_indices = pc.index_in(pc.utf8_lower(self.distinct), value_set=lexicon)
        word_ids = (
            _NUM_SHAPES
            + lexicon_indices.fill_null(len(lexicon)).to_numpy()[self.numbers]
        )
        line_ids = parent_indices(self.lines)
        word_ids[~(run_starts(self.numbers) | run_starts(line_ids))] = (
            _NUM_SHAPES + len(lexicon) + 1
        )

        features_per_position = feature_count(lexicon) // (2 * CONTEXT_RADIUS + 1)
        padded_indices = np.arange(len(shape_ids)) + CONTEXT_RADIUS * (line_ids + 1)
        # Pad between lines with a sentinel value that marks the line boundary.
        padded = np.full(
            (len(shape_ids) + CONTEXT_RADIUS * (len(self.lines) + 2), 2),
            features_per_position - 1,
            np.int32,
        )
        padded[padded_indices, 0], padded[padded_indices, 1] = shape_ids, word_ids
        windows = np.lib.stride_tricks.sliding_window_view(
            padded.ravel(), 2 * (2 * CONTEXT_RADIUS + 1)
        )
        features = windows[2 * (padded_indices - CONTEXT_RADIUS)]
        features += (
            np.arange(2 * CONTEXT_RADIUS + 1, dtype=np.int32).repeat(2)
            * features_per_position
        )
        return features


def feature_count(lexicon: pa.Array) -> int:
    """Return the size of the feature space.

    Each window position has one feature per shape and per lexicon word, plus one each for an
    out-of-vocabulary word, a repeated token and padding.
    """
    return (2 * CONTEXT_RADIUS + 1) * (_NUM_SHAPES + len(lexicon) + 3)


def form_features(lexicon: pa.Array) -> np.ndarray:
    """Return the centre token's shape feature indices, one row per form (such as all digits)."""
    features_per_position = feature_count(lexicon) // (2 * CONTEXT_RADIUS + 1)
    return CONTEXT_RADIUS * features_per_position + np.arange(_NUM_SHAPES).reshape(
        _NUM_FORMS, -1
    )


def _compute_shapes(tokens: pa.Array) -> np.ndarray:
    """Encode each token's form (such as all digits or title case) and length bucket as one id."""
    buffer = TextBuffer(tokens, after=b"")

    def contains_any(byte_table: bytes) -> np.ndarray:
        return np.logical_or.reduceat(buffer.matches(byte_table), buffer.bounds[:-1])

    def to_numpy(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)

    has_digit = contains_any(_DIGIT)
    form_masks = [
        to_numpy(pc.ascii_is_decimal(tokens)),
        has_digit & ~contains_any(_NOT_HEXADECIMAL),
        has_digit,
        to_numpy(pc.utf8_is_lower(tokens)),
        to_numpy(pc.utf8_is_title(tokens)),
        to_numpy(pc.utf8_is_upper(tokens)),
        to_numpy(pc.utf8_is_alpha(tokens)),
    ]
    length_buckets = np.searchsorted(
        LENGTH_CLASSES, pc.utf8_length(tokens).to_numpy(), "right"
    )
    return (
        np.select(form_masks, range(1, _NUM_FORMS)) * (len(LENGTH_CLASSES) + 1)
        + length_buckets
    )
