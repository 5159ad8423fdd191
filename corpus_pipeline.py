"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the output of the previous one, and all but the last preserve the columns.
Handling of null, empty and duplicate rows is defined by each stage's operator. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chatyard.llm.decontamination import drop_contaminated
from chatyard.llm.jobs import load_vocabulary, read_corpus, read_table
from chatyard.llm.pieces import encode_and_verify
from chatyard.llm.pii import fit_tagger, redact_pii
from chatyard.llm.pii_examples import generate_synthetic_examples
from chatyard.llm.simhash import drop_near_duplicates
from chatyard.llm.toxicity import drop_toxic, fit_toxicity
from chatyard.staging import Staging, materialize, temporary_results


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    If there are no toxic labels, all documents are kept.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return drop_toxic(docs, fit_toxicity(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    redacted = redact_pii(docs, fit_tagger(generate_synthetic_examples(docs)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids (none for empty documents) and a flag for whether they decode to the text."""
    return encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in cleaning_stages:
            with temporary_results():
                docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
