"""Every job runs to completion on the small odd tables (nulls, repeated rows, repeated keys)."""

import inspect

import pytest

from wardbook import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "location"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
