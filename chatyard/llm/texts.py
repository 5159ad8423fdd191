"""Vectorized tokenization of a chunk of texts stored in a single UTF-8 byte buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatyard.llm.arrays import sizes_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of which byte values match a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
#: ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
#: UTF-8 continuation bytes.
CONTINUATION = byte_class(rb"[\x80-\xBF]")


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each run of non-ASCII punctuation or symbols with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )


class TextBuffer:
    """Concatenated texts, each padded with ``before`` and ``after`` to preserve word boundaries."""

    def __init__(
        self, texts: pa.Array, before: bytes = b"", after: bytes = b"\n"
    ) -> None:
        prefix, suffix, separator = (
            pa.scalar(x, pa.large_binary()) for x in (before, after, b"")
        )
        padded = pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
        self.bounds = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        self.raw = padded.buffers()[2][: self.bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def matches(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a :func:`byte_class` lookup table."""
        return np.frombuffer(self.raw.translate(table), bool)

    def words(self, table: bytes = NOT_SPACE) -> ByteSpans:
        """Tokenize into maximal runs of bytes that match ``table``."""
        boundaries = np.flatnonzero(
            np.diff(self.matches(table), prepend=False, append=False)
        )
        return self.spans(boundaries[::2], boundaries[1::2])

    def lines(self) -> ByteSpans:
        """Return the span of each line, excluding its line feed."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends[:-1] + 1), ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> ByteSpans:
        """Build spans from byte ranges, which must be sorted and non-overlapping."""
        return ByteSpans(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and all ``width``-byte n-grams, as little-endian integers.

        N-grams include the padding, which must be at least ``width - 1`` bytes long. ``width``
        must be at most 7.
        """
        int64_windows = np.ndarray(
            len(self.raw), "<i8", self.raw + bytes(8), strides=(1,)
        )
        in_bounds = np.ones(len(self.raw), bool)
        in_bounds[self.bounds[1:, None] - np.arange(1, width)] = False
        values = int64_windows[in_bounds]
        values &= (1 << 8 * width) - 1
        return sizes_to_offsets(np.diff(self.bounds) - (width - 1)), values

    def code_points(self, text_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their respective texts."""
        continuations = (
            np.flatnonzero(self.matches(CONTINUATION)) if len(text_ids) else offsets
        )
        starts = self.bounds[text_ids]
        return (
            offsets
            - starts
            - continuations.searchsorted(offsets)
            + continuations.searchsorted(starts)
        )


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges within a chunk. ``bounds`` holds the offsets that group the spans by text."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the text of each span."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        gaps_and_spans = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return gaps_and_spans.take(np.arange(1, len(offsets), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans, returning each span's index and the distinct strings."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
