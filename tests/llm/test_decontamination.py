"""Test benchmark contamination detection against a brute-force reference search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatyard.llm.decontamination import drop_contaminated, find_contamination
from chatyard.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    documents,
    prose,
    with_extra_columns,
)
from tests.rows import frame, values

ITEM_SCHEMA = "item_id long, text string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination_search(text, items, window):
    words = _words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in ((item_id, _words(item)) for item_id, item in items):
        for start, offset in np.ndindex(len(words), len(item)):
            is_equal = [a == b for a, b in zip(words[start:], item[offset:])]
            if (length := [*is_equal, False].index(False)) >= min(window, len(item)):
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
                longest_match = max(longest_match, length)
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "longest_match": longest_match,
        "contaminated": bool(hit_positions),
    }


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).positions.tolist() == expected


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (200, 150)]
)
def test_results_match_brute_force_search(spark, shard_bytes, block_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choices(["a ", "A, ", "b_", "b\n", "É-"], [4, 4, 4, 4, 1], k=n_words)
        )

    items = [(n, make_text(rng.randint(4, 14))) for n in range(12)]
    items += [
        items[0],
        (1, make_text(8)),
        (None, "padded lines"),
        (20, None),
        (21, "..."),
        (22, "ONE"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_text(n) for n in range(40))]
    docs = documents(spark, texts)
    benchmark = frame(spark, ITEM_SCHEMA, items)
    rows = collect_sorted(
        find_contamination(docs, benchmark, 6, shard_bytes, block_bytes)
    )
    for text, row in zip(texts, rows, strict=True):
        assert reference_contamination_search(text, items, 6).items() <= row.items()


def test_match_reports_document_and_item_offsets(spark):
    item = prose("item", 30, "xa yo zu").split()
    passage = ", ".join(item[7:22]).upper()
    prefix = f"😀 {prose(0, 800_000)} "
    fragments = [" ".join(item[:9]), " ".join(item[9:18])]
    docs = documents(spark, [f"{prefix}{passage}!", *fragments], partitions=1)
    contaminated_row, *fragment_rows = collect_sorted(
        find_contamination(docs, frame(spark, ITEM_SCHEMA, [(4, " ".join(item))])).drop(
            "text"
        )
    )
    span = {
        "word": 800_001,
        "words": 15,
        "start": len(prefix),
        "end": len(prefix + passage),
    }
    assert contaminated_row["matches"] == [{**span, "item_id": "4", "item_word": 7}]
    assert [row["matches"] for row in fragment_rows] == [[], []]


def test_fully_leaked_long_item_yields_single_match(spark):
    text = prose("book", 30_000)
    result = find_contamination(
        documents(spark, [text]), frame(spark, ITEM_SCHEMA, [(1, text)])
    )
    assert values(result, "n_hit", "matches.words") == [(30_000, [30_000])]


def test_repetitive_item_covers_entire_repetitive_document(spark):
    result = find_contamination(
        documents(spark, ["a " * 20_000]), frame(spark, ITEM_SCHEMA, [(1, "a " * 200)])
    )
    assert values(result, "n_hit", "longest_match", "item_ids") == [
        (20_000, 200, ["1"])
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = frame(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (None, "b"), (None, "b"), (2, None)],
    )
    docs = with_extra_columns(docs, "found", "matches", "contaminated", "item_id")
    benchmark = with_extra_columns(frame(spark, ITEM_SCHEMA, [(1, "a")]), "doc_id")
    assert values(drop_contaminated(docs, benchmark)) == values(docs)[1:]
    assert values(drop_contaminated(docs, benchmark.limit(0))) == values(docs)
    assert values(find_contamination(docs, benchmark), "contaminated") == [
        False
    ] * 3 + [True]
    assert values(find_contamination(docs.limit(0), benchmark)) == []
