"""Validate a job's result against its reference SQL, Python reference or error bounds."""

import importlib
import importlib.util
import json

import pyarrow as pa
import pytest

from tests.support import estimate_checks, feed_results
from tests.support.compare import assert_same_as_sql, assert_same_rows, to_tuples
from transitlake.plans.catalog import JOBS


def assert_expected_result(job_name: str, result: pa.Table, data_dir: str) -> None:
    sql = _get_reference_sql(job_name)
    reference_impl = getattr(feed_results, job_name, None)
    check_estimate = getattr(estimate_checks, job_name, None)
    assert (
        sql or reference_impl or check_estimate
    ), f"nothing states the result of {job_name}"
    if sql:
        assert_same_as_sql(result, sql, data_dir)
    if reference_impl:
        rows = to_tuples(
            result.select(
                [n for n in result.column_names if n != "processing_timestamp"]
            )
        )
        if "payload" in result.column_names:
            rows = [(*row[:-1], json.loads(row[-1])) for row in rows]
        assert_same_rows(rows, list(reference_impl(data_dir)))
    if check_estimate:
        check_estimate(result, data_dir)
    if "processing_timestamp" in result.column_names:
        assert result["processing_timestamp"].null_count == 0


def get_selected_jobs(request: pytest.FixtureRequest, fixture_name: str) -> list[str]:
    """Return the jobs that the selected tests need from a fixture, so it can start them early."""
    test_items = [
        item for item in request.session.items if fixture_name in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in test_items))


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)
