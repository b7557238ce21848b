"""Every job that has a SQL definition returns exactly what the definition says."""

import pytest

from tests.support import assert_matches_sql_definition
from tillhouse.catalog import discover_jobs
from tillhouse.definitions import get_sql_definition
from tillhouse.session import map_concurrently

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_sql_definition(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_on_odd_rows_and_on_a_year_of_trade(spark, odd_feed, data_root, job):
    def check(folder: str) -> None:
        # Every product among the odd rows has a recent review.
        may_be_empty = (job.__name__, folder) == ("wide_spec_semi_anti", odd_feed)
        assert_matches_sql_definition(job(spark, folder), job, folder, may_be_empty)

    map_concurrently(spark, check, [odd_feed, str(data_root / "sf0.001")])
