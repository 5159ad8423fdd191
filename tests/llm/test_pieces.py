"""Tests for unigram encoding against a reference search, and for lossless round trips."""

import math
import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from chatyard.llm import pieces
from chatyard.llm.double_array import NO_VALUE, DoubleArrayTrie
from chatyard.llm.jobs import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
)
from tests.rows import frame, values

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "ab": -6,
    "▁a": -4,
    "▁ab": -9,
    "bb": -1,
    "b▁a": -1,
    "é": -5,
}
PIECES = ["<s>", *BYTE_PIECES, *SCORES]
TINY_VOCABULARY = pieces.Vocabulary(
    PIECES, [0] * 257 + list(SCORES.values()), control=[0]
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@given(
    st.sets(st.binary(min_size=1, max_size=3) | st.sampled_from([b"a", b"ab", b"abc"])),
    st.data(),
)
def test_trie_finds_all_prefix_matches_at_each_position(keys, data):
    entries = {key: index for index, key in enumerate(keys)}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([*keys, b"\0", b"\xff"]), min_size=1))
    )
    starts = np.arange(len(text))
    matches = DoubleArrayTrie.build(entries).prefixes(
        np.frombuffer(text, "u1"), starts, len(text) - starts
    )
    spans = [
        (a, b)
        for a in starts
        for b in range(a, len(text))
        if text[a : b + 1] in entries
    ]
    assert {(a, a + n): matches[a, n] for a, n in np.argwhere(matches != NO_VALUE)} == {
        (a, b): entries[text[a : b + 1]] for a, b in spans
    }


def test_segmentation_tie_breaking_and_byte_fallback(spark):
    texts = ["abb", "ab ab", "bab", "é€", "▁", "<s>", "", None]
    encoded = collect_sorted(
        pieces.encode(documents(spark, texts, partitions=1), TINY_VOCABULARY)
    )
    assert [" ".join(PIECES[n] for n in row["token_ids"]) for row in encoded] == [
        "▁a bb",
        "▁a b▁a b",
        "▁ b a b",
        "▁ é <0xE2> <0x82> <0xAC>",
        "▁ <0xE2> <0x96> <0x81>",
        "▁ <0x3C> <0x73> <0x3E>",
        "",
        "",
    ]


def test_selects_highest_scoring_segmentation(spark, vocabulary):
    surfaces = vocabulary.surfaces.to_pylist()[:-1]
    piece_scores = {
        text: vocabulary.scores[n] for n, text in enumerate(surfaces) if text
    }

    @cache
    def compute_best_score(suffix):
        match_lengths = [
            n for n in range(1, len(suffix) + 1) if suffix[:n] in piece_scores
        ]
        return max(
            (
                piece_scores[suffix[:n]] + compute_best_score(suffix[n:])
                for n in match_lengths
            ),
            default=0,
        )

    texts = [
        "The unbelievably   quick fox, 1984!",
        *EDGE_CASE_TEXTS[2:],
        *(prose(n, 20) for n in range(9)),
    ]
    for row in collect_sorted(pieces.encode(documents(spark, texts), vocabulary)):
        assert vocabulary.scores[row["token_ids"]].sum() == pytest.approx(
            compute_best_score(f" {row['text']}".encode())
        )


def test_segmentation_matches_sentencepiece_unigram_model(spark, vocabulary, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(
        Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces[259:], vocabulary.scores[259:]):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    texts = [
        "Unbelievably, 1984 was\n\ta naïve 年 🦩!",
        *(prose(n, 40) for n in range(50)),
    ]
    unigram_vocabulary = load_vocabulary(f"{tmp_path}/unigram.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tmp_path}/unigram.model"
    )
    for row in collect_sorted(
        pieces.encode(documents(spark, texts), unigram_vocabulary)
    ):
        # Ignore order: permutations of the same pieces tie, and rounding decides in SentencePiece.
        assert sorted(row["token_ids"]) == sorted(
            reference_tokenizer.encode(row["text"])
        )
        assert reference_tokenizer.decode(row["token_ids"]) == row["text"]


def test_merge_ranks_convert_to_probabilities_that_favour_whole_words(
    spark, vocabulary
):
    assert math.isclose(np.exp(vocabulary.scores[259:]).sum(), 1)
    (row,) = collect_sorted(
        pieces.encode(documents(spark, ["the government said"]), vocabulary)
    )
    assert vocabulary.surfaces.take(row["token_ids"]).to_pylist() == [
        b" the",
        b" government",
        b" said",
    ]


def test_round_trip_is_lossless(any_session, vocabulary):
    unicode_sample = "".join(
        chr(code) for code in range(0, 0x11000, 7) if not 0xD800 <= code < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unicode_sample,
        "a" * 40_000,
        " " * 999,
        prose(0, 900_000),
    ]
    docs = with_extra_columns(documents(any_session, texts), "token_ids", "round_trip")
    encoded = pieces.encode_and_verify(docs, vocabulary)
    decoded = collect_sorted(
        pieces.decode(encoded.drop("text"), vocabulary).drop("token_ids")
    )
    assert [row["text"] for row in decoded] == [text or "" for text in texts]
    assert all(row["round_trip"] is True and row["row"] == "extra" for row in decoded)


def test_decode_handles_null_control_and_invalid_ids(spark):
    a_id = PIECES.index("a")
    lead_byte_id = PIECES.index("<0xC3>")
    token_id_lists = [
        None,
        [],
        [0, a_id],
        [a_id, None, -1, 9_999],
        [lead_byte_id, a_id],
    ]
    decoded = pieces.decode(
        frame(spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)),
        TINY_VOCABULARY,
    )
    assert [row["text"] for row in collect_sorted(decoded)] == [
        "",
        "",
        "a",
        "a���",
        "�a",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            pieces.decode(
                pieces.encode(documents(spark, []), TINY_VOCABULARY), TINY_VOCABULARY
            )
        )
        == []
    )


def test_rejects_vocabulary_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.Vocabulary(["a"], [-1])
