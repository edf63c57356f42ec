"""Test that each batch job with a SQL definition returns the same rows as that definition."""

import pytest

from adreport.definitions import list_sql_definitions
from adreport.jobs import BATCH_JOBS
from tests.support.tables import assert_same_rows, run_sql_definition

DEFINED_BATCH_RESULTS = [
    name
    for name, path in list_sql_definitions().items()
    if path.parent.parent.name != "streaming"
]
ORDERED_GROUP_RESULTS = [
    "ad_set_history",
    "batched_report_requests",
    "competing_ad_sets",
    "report_restatements",
]


@pytest.fixture(scope="module")
def results(start_jobs, data_dir):
    return start_jobs(data_dir)


@pytest.mark.parametrize("job", DEFINED_BATCH_RESULTS)
def test_job_matches_sql_definition(results, data_dir, job):
    expected = run_sql_definition(data_dir, job)
    assert expected
    assert_same_rows(results[job].result(), expected)


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("name", ORDERED_GROUP_RESULTS)
def test_job_matches_sql_definition_when_groups_span_tasks(spark, odd_dir, name):
    assert_same_rows(
        BATCH_JOBS[name](spark, odd_dir), run_sql_definition(odd_dir, name)
    )
