"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is encoded as the piece sequence with the highest total log score, found by Viterbi over a
double-array trie. Out-of-vocabulary characters fall back to one token per byte. Texts are not
normalised, so the round trip is lossless, even for texts that contain the space marker itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from chatyard.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    segment_sums,
    to_list_array,
)
from chatyard.llm.batches import text_column, with_kernel_columns
from chatyard.llm.double_array import NO_VALUE, DoubleArrayTrie
from chatyard.llm.texts import CONTINUATION, TextBuffer

SPACE_MARKER = "▁"
UNKNOWN_TEXT = "�"
#: Penalty for a byte-fallback character, relative to the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
#: Duplicate words within a chunk are encoded once, so larger chunks save work.
CHUNK_BYTES = 4 << 20
#: Number of positions per batched trie lookup.
LATTICE_ROWS = 1 << 14


class Vocabulary:
    """A model's ``pieces``, ordered by id, with their log ``scores``.

    The pieces must include ``<0x00>`` to ``<0xFF>``. Pieces whose ids are in ``control``, such as
    ``<s>``, are never emitted by the encoder and decode to an empty string.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        control: Sequence[int] = (),
    ) -> None:
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in control
        }
        try:
            self.byte_ids = np.array(
                [piece_to_id.pop(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            )
        except KeyError as missing:
            raise ValueError(f"byte fallback needs the piece {missing}") from None
        surface_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): i
            for piece, i in piece_to_id.items()
        }
        self.trie = DoubleArrayTrie.build(surface_to_id)

        # Append a sentinel score for NO_VALUE.
        self.scores = np.append(scores, -np.inf)
        fallback_score = (
            self.scores[list(piece_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        is_continuation = np.frombuffer(CONTINUATION, bool)
        self.scores[self.byte_ids] = np.where(is_continuation, 0, fallback_score)

        id_to_surface = {piece_id: text for text, piece_id in surface_to_id.items()}
        id_to_surface |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        ordered_surfaces = [
            id_to_surface.get(piece_id, b"") for piece_id in range(len(pieces))
        ]
        self.surfaces = pa.array(
            [*ordered_surfaces, UNKNOWN_TEXT.encode()], pa.binary()
        )

        #: Whether a byte pair, indexed as a big-endian uint16, can occur in one piece or character.
        self.joins = np.tile(is_continuation, 256)
        self.joins[
            [a << 8 | b for text in surface_to_id for a, b in pairwise(text)]
        ] = True

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model with byte fallback. Only the submitting machine needs it.

        A BPE model stores merge ranks in place of log probabilities. They are turned into such by
        Zipf's law, so its texts are split into the same vocabulary but not always as BPE would.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        control = [i for i in ids if model.is_control(i) or model.is_unknown(i)]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            ranks = np.maximum(np.cumsum(scores != 0), 1)
            scores = -np.log(ranks) - np.log(np.sum(1 / np.unique(ranks)))
        return cls(model.id_to_piece(ids), scores, control)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the top-scoring segmentation of ``text`` with a space marker prepended.

    A null or empty text has no tokens. Ties go to the segmentation with the shorter first piece.
    """
    kernel = partial(_encode_batch, vocabulary)
    return with_kernel_columns(
        docs, text_column(), kernel, "token_ids array<int>", max_size=CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text`` by decoding ``token_ids`` and removing the leading space.

    A null or empty list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes
    decode to U+FFFD.
    """
    ids = coalesce(col("token_ids").cast("array<long>"), array())
    return with_kernel_columns(df, ids, partial(_decoded, vocabulary), "text string")


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode as in :func:`encode` and verify the round trip in the same pass.

    Also adds ``n_tokens``, ``n_byte_tokens`` (the number of byte-fallback tokens) and
    ``round_trip`` (whether the decoded text matches the input). A null text decodes to an empty
    string, which counts as a match.
    """
    schema = (
        "token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    )
    kernel = partial(_round_trip_batch, vocabulary)
    return with_kernel_columns(
        docs, text_column(), kernel, schema, max_size=CHUNK_BYTES
    )


def _round_trip_batch(vocabulary: Vocabulary, chunk: pa.Array) -> list:
    (ids,) = _encode_batch(vocabulary, chunk)
    (decoded,) = _decoded(vocabulary, ids)
    offsets = ids.offsets.to_numpy()
    is_byte = np.isin(ids.values.to_numpy(), vocabulary.byte_ids, kind="table")
    return [
        ids,
        np.diff(offsets),
        segment_sums(is_byte, offsets),
        pc.equal(decoded, chunk),
    ]


def _encode_batch(vocabulary: Vocabulary, chunk: pa.Array) -> list[pa.Array]:
    """Split the texts at boundaries no piece can span, and encode each distinct segment once."""
    prefixed = pc.binary_replace_slice(chunk, 0, 0, " ")
    texts = TextBuffer(pc.if_else(pc.equal(chunk, ""), chunk, prefixed), after=b"")
    joins_previous = np.zeros(len(texts.data) + 1, bool)
    joins_previous[1:-1] = vocabulary.joins[
        texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    ]
    joins_previous[texts.bounds] = False
    split_points = np.flatnonzero(~joins_previous)
    segments = texts.spans(split_points[:-1], split_points[1:])
    segment_ids, distinct_segments = segments.numbered()
    tokens = _viterbi(vocabulary, TextBuffer(distinct_segments, after=b"")).take(
        segment_ids
    )
    return [to_list_array(tokens.offsets.to_numpy()[segments.bounds], tokens.values)]


def _viterbi(vocabulary: Vocabulary, segments: TextBuffer) -> pa.ListArray:
    """Return each segment's top-scoring pieces, using one backward pass across all segments."""
    data, ends = segments.data, segments.bounds[1:]
    remaining = np.repeat(ends, np.diff(segments.bounds)) - np.arange(len(data))
    order = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max(initial=0))), kind="stable"
    )
    # For each position, track the best score of the segment's suffix and that path's first piece.
    best_scores = np.zeros(len(data) + 1)
    piece_ids = np.zeros(len(data), np.int32)
    piece_lengths = np.zeros(len(data), np.int32)

    for batch_start in range(0, len(order), LATTICE_ROWS):
        positions = order[batch_start : batch_start + LATTICE_ROWS]
        lattice = vocabulary.trie.prefixes(data, positions, remaining[positions])
        needs_fallback = lattice[:, 0] == NO_VALUE
        lattice[needs_fallback, 0] = vocabulary.byte_ids[
            data[positions[needs_fallback]]
        ]
        scores = vocabulary.scores[lattice]
        lengths = np.arange(1, lattice.shape[1] + 1)
        next_positions = np.where(
            lengths < remaining[positions, None],
            positions[:, None] + lengths,
            len(data),
        )
        for start, end in pairwise(run_offsets(remaining[positions]).tolist()):
            scores[start:end] += best_scores[next_positions[start:end]]
            best_scores[positions[start:end]] = scores[start:end].max(axis=1)
        best_edges = scores.argmax(axis=1)
        piece_ids[positions], piece_lengths[positions] = (
            lattice[np.arange(len(best_edges)), best_edges],
            best_edges + 1,
        )

    on_best_path = np.zeros(len(data), bool)
    positions = segments.bounds[:-1]
    while len(positions):
        on_best_path[positions] = True
        positions = (positions + piece_lengths[positions])[
            piece_lengths[positions] < remaining[positions]
        ]
    return to_list_array(
        sizes_to_offsets(segment_sums(on_best_path, segments.bounds)),
        piece_ids[on_best_path],
    )


def _decoded(vocabulary: Vocabulary, lists: pa.Array) -> list[pa.Array]:
    unknown_id = len(vocabulary.surfaces) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    surfaces = vocabulary.surfaces.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    byte_strings = pc.binary_join(
        to_list_array(sizes_to_offsets(lists.value_lengths().to_numpy()), surfaces), b""
    )
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in byte_strings.to_pylist()
    ]
    return [pa.array(texts, pa.string())]
