"""Compare each job with its reference SQL on sample data, messy and skewed data, and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    NO_AUTO_BROADCAST_CONF,
    SQL_PACKAGES,
    InputTables,
    assert_same_rows,
    run_reference_query,
)
from wayline.cli import find_jobs
from wayline.session import session_settings

JOBS = find_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & SQL_PACKAGES.keys())


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def runs(request, spark, data_root, messy_dir, tmp_path_factory):
    """Yield the data directory and a future per selected job, run concurrently as small jobs leave most cores idle."""
    data_dir = {
        "sample": str(data_root / "sf0.01"),
        "messy": messy_dir,
        "empty": InputTables(tmp_path_factory.mktemp("empty") / "data").dir,
    }[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run(job: str):
        return JOBS[job](spark, data_dir).toArrow()

    with session_settings(
        spark, NO_AUTO_BROADCAST_CONF if request.param == "messy" else {}
    ):
        pool = ThreadPoolExecutor(6)
        yield data_dir, {
            case["job"]: pool.submit(run, case["job"])
            for case in cases
            if case["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    assert_same_rows(futures[job].result(), run_reference_query(job, data_dir))
