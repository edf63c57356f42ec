from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from adreport.jobs import BATCH_JOBS
from adreport.operators.ordering import MAX_GROUP_ROWS
from adreport.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import collect_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of generated edge-case tables. Set ODD_TABLES_SEED to vary the data."""
    seed = int(os.environ.get("ODD_TABLES_SEED", "1"))
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed)
    )


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Yield a function that submits the batch jobs for a module's selected tests and returns their futures.

    Jobs run concurrently: on small tables they mostly plan and wait, so serial runs would leave most cores idle.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = {
        test.callspec.params["job"]: None
        for test in tests
        if "job" in test.fixturenames
    }

    def run_job(name: str, data_dir: str) -> list[dict]:
        return collect_rows(BATCH_JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda data_dir: {
            name: pool.submit(run_job, name, data_dir) for name in job_names
        }


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_groups(settings):
    """Treat groups of more than three rows as too large for a single task."""
    settings(
        {MAX_GROUP_ROWS: 3, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
