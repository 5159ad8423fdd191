"""End-to-end CLI tests, from landing directory ingestion to table maintenance."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    day,
    format_string,
    lit,
    when,
    xxhash64,
)

from chatyard import cli
from chatyard.dates import HISTORY_START, DateRange
from chatyard.plans.catalogue import all_jobs
from chatyard.plans.parameters import parse_parameters
from chatyard.sources.datasets import DATASET_SCHEMAS
from chatyard.sources.landing import land
from chatyard.warehouse.database import Warehouse
from tests.rows import (
    NOW,
    chat,
    days,
    frame,
    january,
    response,
    responses,
    append_chats,
    values,
)


@pytest.fixture
def database():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def command(spark, database):
    """Run a CLI command against the test database and return the chat IDs stored afterwards."""

    def run(command_line):
        cli.main(
            [
                *command_line.split(),
                "--database",
                database,
                "--run-time",
                "2024-01-31T18:00",
            ]
        )
        return values(spark.table(f"{database}.chats"), "id")

    return run


@pytest.fixture
def landed(spark, tmp_path):
    pages = responses(
        spark,
        response([chat("a", 2), chat("b", 30)], DateRange(HISTORY_START, january(30))),
        response([chat("c", 30, visitorId="v")], days(30, 30)),
        response([chat("d", 2)], days(2, 3)),
    )
    land(pages, f"{tmp_path}/landing")
    return f"--landing {tmp_path}/landing"


def test_load_and_maintenance_commands(spark, command, landed, tmp_path, capsys):
    frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "v")]).write.parquet(
        f"{tmp_path}/asked"
    )

    assert command(f"run {landed}") == ["a", "b"]
    assert command(f"run --mode incremental {landed}") == ["a", "c"]
    assert command(f"backfill 2024-01-02 2024-01-03 {landed}") == ["c", "d"]
    assert command(f"append 2024-01-02 2024-01-03 {landed}") == ["c", "d", "d"]
    assert command("upkeep compact dedupe drop-messages") == ["c", "d"]
    assert command("delete 2024-01-01 2024-01-02") == ["c"]
    command("report")
    assert capsys.readouterr().out.endswith(
        "stored\n2024-01-30: 1 chats, 0 messages, 1 visitors\n"
    )
    assert command(f"erase {tmp_path}/asked {landed}") == []
    assert command(f"run --mode incremental {landed}") == []


def test_catch_up(command, landed):
    assert command(f"catch-up {landed}") == ["c", "d"]


def test_stream_resumes_from_checkpoint(spark, command, landed, tmp_path):
    stream_cmd = f"stream {landed} --checkpoint {tmp_path}/checkpoint"
    assert command(stream_cmd) == ["a", "b", "c", "d"]
    land(responses(spark, response([chat("e")])), f"{tmp_path}/landing")
    assert command(stream_cmd) == ["a", "b", "c", "d", "e"]


def test_stream_does_not_duplicate_chats_after_erasure_rewrites_response(
    spark, command, tmp_path
):
    page = response([chat("erased", visitorId="v"), chat("kept")])
    land(responses(spark, page), f"{tmp_path}/landing")
    frame(spark, DATASET_SCHEMAS["erasure_requests"], [(1, NOW, "v")]).write.parquet(
        f"{tmp_path}/asked"
    )
    stream_cmd = (
        f"stream --landing {tmp_path}/landing --checkpoint {tmp_path}/checkpoint"
    )
    assert command(stream_cmd) == ["erased", "kept"]
    assert command(f"erase {tmp_path}/asked --landing {tmp_path}/landing") == ["kept"]
    assert command(stream_cmd) == ["kept"]


def test_http_pull_is_loaded_only_if_every_daily_request_succeeds(
    spark, command, database, tmp_path, monkeypatch
):
    def fail_on_third_day(requests):
        status = when(col("date_from") == january(3), 500).otherwise(200)
        body = when(
            col("date_from") == january(1), response([chat("fresh", 1)])["body"]
        )
        response_cols = {
            "http_status": status,
            "body": body.otherwise(response([])["body"]),
        }
        return requests.withColumns(
            {"response_id": xxhash64("date_from"), **response_cols}
        )

    monkeypatch.setattr(cli, "HttpSource", lambda url, headers: fail_on_third_day)
    warehouse = Warehouse(spark, database)
    append_chats(warehouse, chat("stale", 2), chat("kept", 3))
    source_args = f"--url https://chat.test --landing {tmp_path}"

    with pytest.raises(SystemExit, match="nothing was loaded"):
        command(f"backfill 2024-01-01 2024-01-03 {source_args}")
    assert values(warehouse.chats.read(), "id") == ["kept", "stale"]
    assert command(f"backfill 2024-01-01 2024-01-02 {source_args}") == ["fresh", "kept"]


def _mock_evening_chats(requests):
    """Return one response per requested day, with an evening chat on the next UTC date."""
    start = concat(date_add("date_from", 1).cast("string"), lit(" 02:00:00 AM"))
    chat_id = concat_ws(" ", "app_id", "visitor_id", day("date_from"))
    body = format_string(response([chat("%s", startDate="%s")])["body"], chat_id, start)
    response_cols = {
        "response_id": xxhash64(chat_id, "pulled_at"),
        "http_status": lit(200),
        "body": body,
    }
    return requests.withColumns(response_cols)


def test_later_loads_treat_daily_requests_as_a_single_pull(
    command, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "HttpSource", lambda url, headers: _mock_evening_chats)
    backfill_cmd = f"backfill 2024-01-01 2024-01-03 --source-days --landing {tmp_path}"
    for cmd in (
        f"{backfill_cmd} --url https://chat.test",
        backfill_cmd,
        f"catch-up --landing {tmp_path}",
    ):
        assert command(cmd) == ["1", "2", "3"]
        assert command("delete 2024-01-01 2024-01-04") == []
    assert command(f"catch-up --landing {tmp_path}") == []


def test_filtered_pull_is_appended_and_never_replaces_a_window(
    spark, command, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "HttpSource", lambda url, headers: _mock_evening_chats)
    append_chats(Warehouse(spark, database), chat("stored", 2))
    window_args = f"2024-01-01 2024-01-02 --landing {tmp_path}"
    append_cmd = f"append {window_args} --url https://chat.test --app w --visitor v --timezone UTC"
    for cmd in (
        append_cmd,
        f"backfill {window_args}",
        f"catch-up --landing {tmp_path}",
    ):
        assert command(cmd) == ["stored", "w v 1", "w v 2"]
    with pytest.raises(SystemExit, match="need --url"):
        command(f"append {window_args} --app w")


def test_built_in_jobs_can_be_listed_and_run(spark, extracts, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    output_path = f"{tmp_path}/result"
    cli.main(
        ["job", "top_pages", extracts["awkward"], "count=2", "--output", output_path]
    )
    assert set(values(spark.read.parquet(output_path), "page_rank")) == {1, 2}


def test_parameter_types_are_inferred_from_defaults():
    jobs = all_jobs()
    ranges_arg = "ranges=2024-01-01..2024-01-03,2024-01-09"
    assert parse_parameters(jobs["delete_date_range"], [ranges_arg]) == {
        "ranges": (days(1, 3), days(9, 9))
    }
    expiry_args = ["keep_days=30", "run_time=2024-01-31T13:00-05:00"]
    assert parse_parameters(jobs["contact_detail_expiry"], expiry_args) == {
        "keep_days": 30,
        "run_time": NOW,
    }
    with pytest.raises(ValueError, match="its parameters are"):
        parse_parameters(jobs["top_pages"], ["limit=3"])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"\*\*`(\w+)`\*\*", jobs_doc)) == set(all_jobs())
