"""Every job that has oracle SQL beside it must return exactly the SQL's rows."""

import pytest

from lodgeflow import jobs
from tests.oracle import SQL_DIR, compare, sql_for

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"free_rooms", "recently_departed", "available_rooms_now"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, request, name, which):
    tables = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, tables)
    compare(result, sql_for(name), tables, ordered=name in ORDERED)
