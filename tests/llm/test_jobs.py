"""Tests for the built-in jobs and the corpus pipeline, using sample and synthetic tables."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, repeat

import corpus_pipeline
from chatyard.llm import jobs
from chatyard.llm.__main__ import main
from chatyard.llm.pieces import decode
from chatyard.plans.expected import expected_sql
from tests.comparing import assert_same_rows, query_duckdb
from tests.llm.corpus import collect_sorted, prose, with_extra_columns
from tests.rows import make_arrow_table, values

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
CLEAN_TEXTS = [prose(n, 300) for n in range(120)]
BENCHMARK_ITEM = prose("item", 30, "xa yo zu")
INJECTED_TEXTS = {
    200: f"{prose('toxic')} blorg",
    201: CLEAN_TEXTS[0],
    202: CLEAN_TEXTS[1].upper() + " ta",
    203: f"{prose('leak')} {BENCHMARK_ITEM}",
    204: "é mail ana@mail.test from 10.0.0.1",
    205: None,
    206: "",
}


def _write(directory, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    toxic_texts = {n: f"{prose(n)} blorg" for n in range(120, 160)}
    return _write(
        tmp_path_factory.mktemp("planted"),
        documents=[
            *enumerate(CLEAN_TEXTS),
            (5, CLEAN_TEXTS[5]),
            *toxic_texts.items(),
            *INJECTED_TEXTS.items(),
        ],
        labels=[(n, int(n in toxic_texts)) for n in range(20, 160)],
        benchmark=[(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)],
    )


@pytest.fixture
def run(spark, extracts):
    """Return a helper that runs a job on the sample data and joins its output to a sample table."""

    def run_and_join(job, table_name):
        result = job(spark, extracts["sample"]).toPandas()
        return result.merge(
            pq.read_table(f"{extracts['sample']}/{table_name}.parquet").to_pandas()
        )

    return run_and_join


def test_pipeline_removes_only_injected_bad_data(spark, planted):
    result = corpus_pipeline.run(spark, planted)
    expected = [*enumerate(CLEAN_TEXTS), (204, "é mail [EMAIL] from [IP]"), (205, None)]
    assert values(result, "doc_id", "text") == expected
    assert values(result.where(~length("text").eqNullSafe(col("n_chars")))) == []
    decoded = decode(result, jobs.load_vocabulary())
    assert values(decoded, "doc_id", "text") == [
        (n, text or "") for n, text in expected
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, planted, name, stage
):
    docs = jobs.read_table(spark, planted, "documents")
    null_id_df = docs.where("doc_id = 204").withColumn("doc_id", lit(None))
    long_text_df = null_id_df.withColumn(
        "text", repeat(lit(prose("long") + "\n"), 4_000)
    )
    docs = with_extra_columns(
        docs.union(null_id_df).union(long_text_df),
        "score",
        "spans",
        "fingerprint",
        "matches",
    )
    result = stage(spark, docs, planted).toArrow()
    expected_removed = {"toxicity": 41, "near_duplicates": 5, "decontamination": 1}.get(
        name, 0
    )
    assert result.num_rows == docs.count() - expected_removed
    assert result.column_names[: None if name != "tokenization" else -4] == docs.columns
    assert set(result["score"].to_pylist()) == {"extra"}


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert values(corpus_pipeline.run(spark, _write(tmp_path))) == []


def test_digests_match_detection_results(spark, planted):
    (contaminated_row,) = collect_sorted(
        jobs.benchmark_overlap(spark, planted).where("contaminated")
    )
    assert (
        contaminated_row["doc_id"],
        contaminated_row["n_hit"],
        contaminated_row["n_items"],
    ) == (203, 30, 2)
    assert contaminated_row["items_sha256"] == hashlib.sha256(b"10,9").hexdigest()

    (pii_row,) = collect_sorted(
        jobs.personal_data_spans(spark, planted).where("spans <> ''")
    )
    assert pii_row["spans"] == "email:7:20,ip:26:34"
    assert [pii_row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
        1,
        1,
        0,
        0,
    ]
    assert (
        pii_row["base_sha256"] == hashlib.sha256(pii_row["spans"].encode()).hexdigest()
    )

    blank_df = jobs.simhash_groups(spark, planted).where("doc_id > 204")
    assert values(blank_df) == [(205, "0" * 16, 205), (206, "0" * 16, 205)]


def test_warc_round_trip_matches_reference_sql(spark, extracts):
    expected = query_duckdb(extracts["sample"], expected_sql(jobs.warc_round_trip))
    assert_same_rows(
        jobs.warc_round_trip(spark, extracts["sample"]).toArrow(), expected
    )


def test_extracts_sample_articles_exactly(run):
    for page in run(jobs.page_main_text, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        normalized_blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n\n".join(filter(None, normalized_blocks))


def test_language_accuracy_on_held_out_data(run):
    held_out = run(jobs.language_predictions, "documents").query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99


def test_toxicity_false_positive_rate_and_recall_on_held_out_data(run):
    positive_rates = (
        run(jobs.toxicity_scores, "labels")
        .query("held_out")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_quality_filter_agrees_with_unseen_labels(run):
    retention_rates = (
        run(jobs.adaptive_quality, "labels").groupby("quality").kept.mean()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.95


def test_training_texts_have_lower_bits_per_byte_than_held_out_texts(run):
    scores = (
        run(jobs.context_tree_scores, "documents")
        .groupby("held_out")
        .bits_per_byte.median()
    )
    assert scores[False] < scores[True] < 3


def test_tokenization_round_trips_all_sample_documents(run):
    encoded = run(jobs.piece_tokens, "documents")
    assert (
        encoded.round_trip.all() and encoded.n_tokens.sum() < encoded.n_chars.sum() / 2
    )


def test_cli_runs_job_with_parameter_overrides(spark, planted, tmp_path):
    main(
        ["simhash_groups", planted, "shingle_words=1", "--output", f"{tmp_path}/result"]
    )
    expected = jobs.simhash_groups(spark, planted, shingle_words=1)
    assert values(spark.read.parquet(f"{tmp_path}/result")) == values(expected)
