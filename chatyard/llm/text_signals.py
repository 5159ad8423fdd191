"""Text quality signals that distinguish prose from lists, spam and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chatyard.llm.arrays import (
    span_coverage_mask,
    group_distinct_values,
    parent_indices,
    ranges,
    run_starts,
    segment_sums,
)
from chatyard.llm.batches import apply_kernel
from chatyard.llm.texts import (
    CONTINUATION,
    NOT_SPACE,
    ByteSpans,
    TextBuffer,
    byte_class,
)

REPEAT_WINDOW = 5
WINDOWS_AT_ONCE = 1 << 18
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_upper_words",
    "n_letterless_words",
    "n_echo_words",
)


def text_counts(text: Column) -> Column:
    """Return a struct of :data:`COUNT_FIELDS` for a text. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words.
    - ``n_symbols``: the characters ``#*$%&|<>``. ``n_punctuation``: all ASCII punctuation.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_upper_words``: uppercase words. ``n_letterless_words``: words with no letters.
    - ``n_echo_words``: words identical to the previous word.
    """
    return apply_kernel(
        text, _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def _compute_counts(chunk: pa.Array) -> list[np.ndarray]:
    texts = TextBuffer(chunk)
    words = texts.words()
    word_ids, vocabulary = words.numbered()

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, texts.bounds)

    def count_words(mask: pa.Array) -> np.ndarray:
        return segment_sums(mask.to_numpy(zero_copy_only=False)[word_ids], words.bounds)

    n_lines, n_distinct_lines = _count_lines(texts, words)
    repeats_previous = ~run_starts(word_ids) & ~run_starts(parent_indices(words.bounds))
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": count_bytes(
            texts.matches(NOT_SPACE) & ~texts.matches(CONTINUATION)
        ),
        "n_symbols": count_bytes(texts.matches(_SYMBOL)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _repeated_window_mask(word_ids, words.bounds), words.bounds
        ),
        "n_lines": n_lines,
        "n_punctuation": count_bytes(texts.matches(_PUNCTUATION)),
        "n_upper_words": count_words(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": count_words(
            pc.match_substring_regex(vocabulary, r"^\PL*$")
        ),
        "n_echo_words": segment_sums(repeats_previous, words.bounds),
    }
    return [counts[name] for name in COUNT_FIELDS]


def _count_lines(texts: TextBuffer, words: ByteSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = texts.lines()
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    text_ids = parent_indices(lines.bounds)[has_word]
    line_ids = lines.numbered()[0][has_word]
    distinct_bounds, _ = group_distinct_values(
        text_ids, line_ids, len(lines.bounds) - 1
    )
    return segment_sums(has_word, lines.bounds), np.diff(distinct_bounds)


def _repeated_window_mask(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Long texts take several passes. Windows are partitioned by the sum of their word ids, so equal
    windows are always processed in the same pass.
    """
    starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - REPEAT_WINDOW + 1, 0))
    text_ids = parent_indices(bounds)
    n_passes = len(starts) // WINDOWS_AT_ONCE + 1
    pass_ids = sum(words[starts + n] for n in range(REPEAT_WINDOW)) % n_passes
    repeated = np.concatenate(
        [
            _find_repeated_windows(words, text_ids, starts[pass_ids == n])
            for n in range(n_passes)
        ]
    )
    return span_coverage_mask(repeated, repeated + REPEAT_WINDOW, len(words))


def _find_repeated_windows(
    words: np.ndarray, text_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the starts of repeated windows, keyed on text and word ids to avoid collisions."""
    key_parts = [text_ids[starts], *(words[starts + n] for n in range(REPEAT_WINDOW))]
    keys = np.stack(key_parts, axis=1, dtype=np.int32)
    key_type = pa.binary(keys.itemsize * len(key_parts))
    windows = pa.Array.from_buffers(key_type, len(keys), [None, pa.py_buffer(keys)])
    window_ids = windows.dictionary_encode().indices.to_numpy()
    return starts[np.bincount(window_ids)[window_ids] > 1]
