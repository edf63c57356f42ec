"""Test that every job handles empty input tables, as on a new deployment."""

import pytest

from adreport.jobs import BATCH_JOBS, STREAMING_JOBS
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streaming.runner import read_file_stream
from tests.support.tables import write_rows, write_tables


@pytest.fixture(scope="module")
def results(start_jobs, tmp_path_factory):
    return start_jobs(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_handles_empty_input(results, job):
    field_counts_by_job = {"approx_field_profile": 38, "sync_selected_catalog": 11}
    assert [row["row_count"] for row in results[job].result()] == [
        0
    ] * field_counts_by_job.get(job, 0)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_handles_empty_input(spark, tmp_path, output_dir, name):
    job = STREAMING_JOBS[name]
    tables = Tables(spark, write_tables(tmp_path))
    write_rows(tmp_path / "inbox" / "empty.parquet", "landed_pages", [])
    stream_df = read_file_stream(spark, tmp_path / "inbox", job.schema, "parquet")
    job.start(
        stream_df, *map(tables.current, job.entities), output_dir
    ).awaitTermination()
    assert job.result(Warehouse(spark, output_dir)).isEmpty()
