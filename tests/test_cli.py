"""Running jobs by name from the command line."""

import os
import tempfile

import pytest

from churnlake.__main__ import job_parameters, parse_args
from churnlake.jobs import JOBS, run


def test_every_job_takes_a_session_and_a_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "folder"], name


def test_unknown_job_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        run(spark, "no_such_job", sf001)


def test_parameters_follow_the_job_signature(spark, sf001):
    args = parse_args(["batch_slice", "--folder", sf001, "--as-of", "2024-12-01", "--run-date", "2024-12-01"])
    assert job_parameters("batch_slice", args, spark) == {"as_of": "2024-12-01", "run_date": "2024-12-01"}
    args = parse_args(["late_arrivals", "--folder", sf001, "--as-of", "2024-12-01"])
    assert job_parameters("late_arrivals", args, spark) == {}
