"""Tests that chunked and unchunked processing of long texts agree. All texts are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatyard.llm import batches, language_id, simhash, text_signals, toxicity
from chatyard.llm.crf import LinearChainCrf
from chatyard.llm.pii import PiiTagger
from chatyard.llm.word_shapes import feature_count
from tests.llm.corpus import prose

TEXT_FRAGMENTS = [
    "a",
    "Bc",
    "é",
    "😀",
    "7",
    "-",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)
CHUNK_SIZES = st.integers(1, 12)


def _run_chunked_and_unchunked(kernel, text, chunk_size):
    with patch.object(batches, "SECTION_BYTES", chunk_size):
        chunked = kernel(pa.array([text]))
    return chunked, kernel(pa.array([text]))


@settings(deadline=None)
@given(TEXTS, CHUNK_SIZES)
def test_chunks_cover_text_and_end_at_first_boundary_after_chunk_size(text, chunk_size):
    def chunk_at_newlines(batch):
        return [chunk[0].as_py() for chunk in batches.sections(batch, rb"(?<=\n)")]

    chunked, unchunked = _run_chunked_and_unchunked(chunk_at_newlines, text, chunk_size)
    assert ["".join(chunked)] == unchunked == [text]
    assert all(b"\n" not in chunk.encode()[chunk_size:-1] for chunk in chunked)


@settings(max_examples=500, deadline=None)
@given(TEXTS, CHUNK_SIZES, st.integers(1, 5))
def test_chunked_simhash_hashes_each_shingle_once(text, chunk_size, shingle_words):
    def get_hash_calls_and_fingerprints(batch):
        with patch.object(
            simhash, "xxh64_intdigest", wraps=simhash.xxh64_intdigest
        ) as hash_spy:
            (fingerprints,) = simhash._compute_fingerprints(batch, shingle_words)
        return hash_spy.call_args_list, fingerprints.tolist()

    chunked, unchunked = _run_chunked_and_unchunked(
        get_hash_calls_and_fingerprints, text, chunk_size
    )
    assert chunked == unchunked


@settings(deadline=None)
@given(TEXTS, CHUNK_SIZES)
def test_chunking_preserves_toxicity_terms(text, chunk_size):
    chunked, unchunked = _run_chunked_and_unchunked(
        toxicity._distinct_term_lists, text, chunk_size
    )
    assert chunked == unchunked


@settings(deadline=None)
@given(TEXTS, CHUNK_SIZES)
def test_chunking_preserves_pii_span_offsets(text, chunk_size):
    rng = np.random.default_rng(0)
    lexicon = pa.array(["a"], pa.large_string())
    weights, transitions = (
        rng.normal(size=(n, 5)) for n in (feature_count(lexicon), 5)
    )
    tagger = PiiTagger(
        ["name", "secret"], lexicon, LinearChainCrf(weights, transitions)
    )
    chunked, unchunked = _run_chunked_and_unchunked(tagger.tag, text, chunk_size)
    assert chunked == unchunked


def test_language_vector_differs_only_by_ngrams_at_chunk_boundaries():
    text = f"{prose(0, 5_000)} {prose(1, 5_000, 'на не то ов')}"
    (chunked,), (unchunked,) = _run_chunked_and_unchunked(
        language_id._vectorize, text, 10_000
    )
    assert chunked @ unchunked > 0.9999


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=30).map(" ".join), min_size=1),
    CHUNK_SIZES,
)
def test_repeated_window_counts_are_independent_of_pass_count(texts, windows_per_pass):
    with patch.object(text_signals, "WINDOWS_AT_ONCE", windows_per_pass):
        multi_pass_counts = text_signals._compute_counts(pa.array(texts))
    assert np.array_equal(
        multi_pass_counts, text_signals._compute_counts(pa.array(texts))
    )
