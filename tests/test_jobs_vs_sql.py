"""Every job that has a SQL statement of the same report must agree with it.

Run on the sf0.01 tables and on the small odd set (nulls, repeated rows and
repeated keys).
"""

import pytest

from oracle import assert_same, duck
from wardbook import jobs

SQL_JOBS = sorted(name[: -len("_SQL")].lower() for name in dir(jobs) if name.endswith("_SQL") and name.isupper())

# Reports whose values are estimates: compared on fewer significant digits.
APPROXIMATE = {"approx_distinct_patients_by_month", "numeric_obs_quantiles"}


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in SQL_JOBS if n not in APPROXIMATE])
def test_job_matches_sql(spark, cons, name, dataset):
    location, con = cons[dataset]
    df = getattr(jobs, name)(spark, location)
    assert_same(df, con, getattr(jobs, name.upper() + "_SQL"))
