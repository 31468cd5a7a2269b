"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from salesdock import jobs
from salesdock.plans.reference_sql import REFERENCE_SQL
from tests.comparison import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

ORDERED = {"latest_daily_revenue", "top_products", "top_segments", "top_customers"}


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def folder(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(con, REFERENCE_SQL[name])
    problem = diff(got, want, ordered=name in ORDERED)
    assert problem is None, problem
