"""Each job equals its reference SQL (DuckDB over the raw tables) as a bag of rows."""

from __future__ import annotations

import pytest

from sitelabels.plans import jobs
from sitelabels.plans.sql import available, reference_sql
from tests.compare import diff, duck

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


@pytest.fixture(scope="module")
def con(source):
    return duck(source)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, source, con, name):
    df = getattr(jobs, name)(spark, source)
    problem = diff(df, con, reference_sql(name))
    assert problem is None, problem
