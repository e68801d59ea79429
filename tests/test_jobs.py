"""Validate every registered job against an independent reference result on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.jobs import assert_expected_result, get_selected_jobs
from transitlake.plans.catalog import JOBS

# Maps each dataset fixture to the SparkSession fixture it runs with.
SESSION_FIXTURES = {
    "sample_dir": "spark",
    "awkward_dir": "strained",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURES)
def outcomes(request):
    """Run the selected jobs in a thread pool and yield the data directory and their futures."""
    data_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_FIXTURES[request.param])

    def run_job(name):
        return JOBS[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_job, name)
        for name in get_selected_jobs(request, "outcomes")
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_result(outcomes, name):
    data_dir, futures = outcomes
    assert_expected_result(name, futures[name].result(), data_dir)


@pytest.mark.parametrize(
    "job",
    ["route_hourly_delay", "observed_arrivals", "trip_upsert_merge", "trip_change_log"],
)
def test_rerun_overwrites_previous_output(spark, awkward_dir, tmp_path, job):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    assert_expected_result(
        job, JOBS[job](spark, awkward_dir, str(tmp_path)).toArrow(), awkward_dir
    )
