"""Compare each job's output with its reference SQL, if it has any, run in DuckDB."""

import pytest

from chatyard.plans.catalogue import all_jobs
from chatyard.plans.expected import expected_sql, has_expected_sql
from tests.comparing import assert_same_rows, query_duckdb

JOBS_WITH_EXPECTED_SQL = {
    name: job for name, job in all_jobs().items() if has_expected_sql(job)
}


@pytest.fixture(scope="module")
def result_of(spark, extracts, run_ahead):
    def run(name, kind):
        session = spark.newSession()
        if kind == "awkward":
            # Disable auto-broadcast to get large-table join plans; use a non-UTC zone to expose time zone bugs.
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        return JOBS_WITH_EXPECTED_SQL[name](session, extracts[kind]).toArrow()

    return run_ahead(run)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_job_output_matches_expected_sql(result_of, extracts, name, kind):
    expected = query_duckdb(extracts[kind], expected_sql(JOBS_WITH_EXPECTED_SQL[name]))
    assert_same_rows(result_of(name=name, kind=kind), expected)
    assert kind == "empty" or expected.num_rows, "the extracts do not exercise this job"
