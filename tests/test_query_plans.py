"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chatyard.operators.volume import recent_volume
from chatyard.plans.catalogue import all_jobs
from chatyard.sources import landing
from chatyard.sources.request import ChatRequest
from chatyard.sources.responses import get_latest_pull
from chatyard.warehouse.database import Warehouse
from tests.rows import chat, days, january, response, responses, append_chats

JOBS_NOT_READING_BODIES = [
    "agent_daily_workload",
    "agent_directory",
    "agent_handovers",
    "agent_peak_concurrency",
    "app_local_day_summary",
    "attempt_conversion",
    "availability_daily",
    "chat_normalize",
    "column_profile",
    "first_reply_times",
    "late_arrival_report",
    "load_dry_run",
    "message_timeline",
    "missing_day_ranges",
    "offline_reply_promise",
    "open_hours_wait",
    "referrer_summary",
    "repeat_contact_rate",
    "rolling_visitors",
    "staffing_needs",
    "traffic_rollup",
    "visitor_cohorts",
    "visitor_profiles",
    "weekly_demand_profile",
]
JOBS_READING_BODIES = [
    "card_number_audit",
    "frequent_questions_approx",
    "transcript_search",
]
JOBS_BROADCASTING_AFTER_COUNT = ["app_local_day_summary"]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


@pytest.fixture
def plan_of(session, extracts, capsys):
    def explain_job(name):
        all_jobs()[name](session, extracts["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", JOBS_NOT_READING_BODIES + JOBS_READING_BODIES)
def test_report_avoids_python_udfs_and_prunes_unused_message_bodies(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert ("Broadcast" in plan) == (name in JOBS_BROADCASTING_AFTER_COUNT)
    assert bool(re.search("ReadSchema: .*body", plan)) == (name in JOBS_READING_BODIES)


@pytest.mark.parametrize("name", ["top_pages", "review_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_apps_are_not_broadcast_above_threshold(plan_of, monkeypatch):
    monkeypatch.setattr("chatyard.reports.traffic._MAX_BROADCAST_APPS", 3)
    assert "Broadcast" not in plan_of("app_local_day_summary")


def test_request_filters_are_pushed_down(plan_of):
    assert "EqualTo(appId,w-101)" in plan_of("app_range_extract")
    assert "EqualTo(visitorId," in plan_of("visitor_history_extract")


@pytest.mark.parametrize("name", ["pull_health", "landed_json_read"])
def test_response_body_is_parsed_once_with_one_fallback(plan_of, name):
    assert plan_of(name).count("from_json(") == 2


@pytest.fixture
def plans_run_by(session, extracts, monkeypatch, capsys):
    """Return a function that captures the plans of a job's writes, show() calls and result."""

    def wrap_with_explain(method, get_df):
        def wrapper(self, *args, **kwargs):
            get_df(self).explain()
            return method(self, *args, **kwargs)

        return wrapper

    for name in ("parquet", "insertInto", "saveAsTable"):
        spy = wrap_with_explain(
            getattr(DataFrameWriter, name), lambda writer: writer._df
        )
        monkeypatch.setattr(DataFrameWriter, name, spy)
    df_class = type(session.range(0))
    monkeypatch.setattr(
        df_class, "show", wrap_with_explain(df_class.show, lambda df: df)
    )

    def capture_plans(name):
        all_jobs()[name](session, extracts["awkward"]).explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return capture_plans


@pytest.mark.parametrize("name", ["full_reload", "manual_range_pull"])
def test_load_parses_responses_in_single_pass(plans_run_by, name):
    assert sum("from_json(" in plan for plan in plans_run_by(name)) == 1


def test_validation_shuffles_once_by_record_id(plans_run_by):
    write_plan, _ = plans_run_by("chat_validation")
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", write_plan) == [
        "record_id"
    ]
    assert write_plan.count("Exchange") == write_plan.count("FileScan") == 1


def test_dedupe_shuffles_full_rows_at_most_once(plans_run_by):
    *_, rewrite_plan, _ = plans_run_by("dedupe_chat_table")
    assert re.findall(r"Exchange \w+\((\w+)", rewrite_plan) == ["file", "file"]


def test_erasure_reads_messages_only_when_rewriting_partitions(plans_run_by):
    _, *plans = plans_run_by("visitor_erasure")
    assert (
        sum(bool(re.search(r"FileScan [^\]]*messages#", plan)) for plan in plans) == 1
    )


def _get_scanned_partitions(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_date_filters_prune_partitions(session):
    warehouse = Warehouse.scratch(session)
    append_chats(warehouse, *(chat("c", day) for day in (1, 11, 30, None)))
    chats = warehouse.chats.read()
    requested_df = ChatRequest(january(10), january(10)).select(chats)
    assert _get_scanned_partitions(recent_volume(chats, january(31))) == {
        "chat_date=2024-01-30"
    }
    assert _get_scanned_partitions(requested_df) == {"chat_date=2024-01-11"}


def test_load_prunes_landing_zone_partitions(session, tmp_path):
    pages = responses(session, response([], days(1, 1)), response([], days(2, 2)))
    landing.land(pages, str(tmp_path))
    # Add a corrupt file so that any read of this partition fails.
    (tmp_path / "date_to=2024-01-01" / "damaged.json").write_text("{")
    pull = get_latest_pull(landing.read_responses(session, str(tmp_path)), days(2, 2))
    assert len(pull.collect()) == 1
