"""Predefined jobs that run each operator on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from chatyard.llm.decontamination import find_contamination
from chatyard.llm.html_examples import (
    generate_layout_examples,
    select_self_labelled_pages,
)
from chatyard.llm.language_id import fit_language_classifier, identify_language
from chatyard.llm.language_model import score_texts
from chatyard.llm.main_text import extract_main_text, fit_weights
from chatyard.llm.pieces import Vocabulary, encode_and_verify
from chatyard.llm.pii import detect_pii, fit_tagger
from chatyard.llm.pii_examples import generate_synthetic_examples
from chatyard.llm.pii_patterns import PATTERN_KINDS
from chatyard.llm.quality import evaluate_quality
from chatyard.llm.sampling import in_fold
from chatyard.llm.simhash import find_near_duplicate_groups
from chatyard.llm.toxicity import fit_toxicity, score_toxicity
from chatyard.llm.warc import archive_pages, extract_archived_pages
from chatyard.llm.warc_reader import read_records
from chatyard.staging import new_staging_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it has fewer partitions than there are cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def load_vocabulary(model_file: str = "") -> Vocabulary:
    """Load a SentencePiece model, defaulting to the one in ``TOKENIZER_DIR``."""
    return Vocabulary.load(
        model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus(spark, data_dir)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def context_tree_scores(
    spark: SparkSession, data_dir: str, depth: int = 4
) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    split_docs = docs.select("doc_id", in_fold(2, 7).alias("held_out"), "text")
    return score_texts(split_docs, ~col("held_out"), depth)


def piece_tokens(spark: SparkSession, data_dir: str, model_file: str = "") -> DataFrame:
    """Encode every document as token ids and verify that they decode to the original text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return encode_and_verify(docs, load_vocabulary(model_file)).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    pages = read_corpus(spark, data_dir, "pages")
    archives = archive_pages(pages, new_staging_path(spark, "warc"), datetime.now(UTC))
    return extract_archived_pages(read_records(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, ads and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    self_labelled = select_self_labelled_pages(pages).withColumn(
        "origin", lit("corpus")
    )
    generated = generate_layout_examples(spark).withColumn("origin", lit("generated"))
    weights = fit_weights(self_labelled.unionByName(generated))
    return extract_main_text(pages, weights).select("page_id", "url", "text", "n_chars")


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality relative to others with the same language and source."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang", "source")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on three of four folds."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = identify_language(
        docs, fit_language_classifier(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family_pred")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Find benchmark passages in every document to prevent test set leakage."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs.select("doc_id", "text"), benchmark, window)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        to_json("matches").alias("matches"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, data_dir)
    detections = detect_pii(docs, fit_tagger(generate_synthetic_examples(docs)))
    detections = detections.select(
        "doc_id", "spans", F.filter("spans", lambda s: s.by_pattern).alias("sure")
    )

    def count_pattern_matches(kind: str) -> Column:
        return size(F.filter("sure", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_pattern_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans("sure"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three of four label folds."""
    docs = read_corpus(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~in_fold(2, 4))))
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


JOBS = {
    job.__name__: job
    for job in (
        simhash_groups,
        context_tree_scores,
        piece_tokens,
        warc_round_trip,
        page_main_text,
        adaptive_quality,
        language_predictions,
        benchmark_overlap,
        personal_data_spans,
        toxicity_scores,
    )
}
