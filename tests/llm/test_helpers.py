"""Test the chunking, word splitting, sampling and skew-aware join helpers."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when

from chatyard.llm import joins
from chatyard.llm.arrays import to_list_array
from chatyard.llm.batches import (
    iter_chunks,
    text_column,
    rebatch_by_key,
    with_kernel_columns,
)
from chatyard.llm.sampling import limit_sample, balanced_sample, in_fold
from chatyard.llm.texts import TextBuffer
from tests.llm.corpus import words_of
from tests.rows import frame, values

TEXTS = st.lists(st.text("ab é😀\n\t ", max_size=12), min_size=1, max_size=8)


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    words = TextBuffer(pa.array(["skipped", *texts]).slice(1)).words()
    assert to_list_array(words.bounds, words.strings()).to_pylist() == list(
        map(words_of, texts)
    )


@given(TEXTS, st.integers(1, 20))
def test_chunks_preserve_texts_and_exceed_limit_only_for_single_text(texts, size):
    chunks = [
        chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), size, max_rows=3)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(c) == 1 or (len(c) <= 3 and len("".join(c).encode()) <= size)
        for c in chunks
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        t["key"].to_pylist() for t in rebatch_by_key(table.to_batches(size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_kernel_columns_use_one_udf_call_and_replace_existing_columns(spark, capsys):
    def kernel(chunk):
        return [np.ones(len(chunk), int), chunk]

    # Synthetic input containing an invalid UTF-8 byte.
    df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"), "id")
    result = with_kernel_columns(df, text_column(), kernel, "id long, text string")
    assert values(result) == [("a�", 1)]
    result.explain()
    assert capsys.readouterr().out.count("of_batch(") == 1


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [*range(-3, 40), None]
    df = frame(spark, "doc_id long", zip(ids))
    expected = [n for n in ids[:-1] if zlib.crc32(str(n).encode()) % 4 == 2]
    assert values(df.filter(in_fold(2, 4))) == expected
    assert len(values(df.filter(~in_fold(2, 4)))) == len(ids) - len(expected)


def test_balanced_sample_keeps_rare_label_and_ignores_partitioning(spark):
    label = when(col("id") < 20, "rare").when(col("id") > 50, "common")
    df = spark.range(5_051).withColumn("label", label)
    sample = values(
        limit_sample(balanced_sample(df, "label", 220), 220), "label", "weight", "id"
    )
    assert 170 < len(sample) <= 220
    assert sum(row[:2] == ("rare", 1) for row in sample) >= 17
    assert {row[:2] for row in sample} == {("rare", 1), ("common", 25)}
    resampled_df = limit_sample(balanced_sample(df.repartition(5), "label", 220), 220)
    assert values(resampled_df, "label", "weight", "id") == sample


def test_balanced_sample_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="more than"):
        balanced_sample(spark.range(2_000), "id", 10)


def test_skew_aware_join_matches_left_join_for_hot_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    df = frame(spark, "key long", zip([1, 1, 1, 2, 2, 3, 4, 9, None]))
    lookup_df = frame(
        spark, "key long, size long", [(1, 3), (2, 2), (3, 2), (4, 1), (5, 1)]
    )
    assert values(joins.skew_aware_join(df, lookup_df, "key", "size")) == values(
        df.join(lookup_df, "key", "left")
    )
