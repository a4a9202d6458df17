"""Test that each job with reference SQL returns the same columns, types and rows as that query in DuckDB."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

import headworks
from headworks.jobs import JOBS
from tests.support import SMALL, assert_matches_sql, run_concurrently

SQL_FILES = {
    path.stem: path for path in sorted(Path(headworks.__file__).parent.rglob("*.sql"))
}


@pytest.fixture(scope="module", params=["sample", "skewed_input"])
def input_dir(request) -> str:
    return (
        SMALL if request.param == "sample" else request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def results(request, spark, input_dir):
    def run_job(job: str):
        return JOBS[job](spark, input_dir).toArrow()

    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    return run_concurrently(
        {job: partial(run_job, job) for job in sorted(selected_jobs)}
    )


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(job, input_dir, results):
    assert_matches_sql(
        results[job].result(), SQL_FILES[job].read_text(encoding="utf-8"), input_dir
    )
