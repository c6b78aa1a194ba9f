"""Each report with reference SQL must return the same rows as the SQL run by DuckDB."""

import pytest

from tests.conftest import duck_for
from trailmark.compare import diff
from trailmark.plans.catalog import REPORTS
from trailmark.plans.oracles import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    ours = REPORTS[name](spark, sf001)
    expected = duck_sf001.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in ours.collect()]
    assert len(ours.columns) == len(duck_sf001.execute(ORACLE_SQL[name]).description)
    problem = diff(got, expected)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    ours = REPORTS[name](spark, odd_dir)
    expected = duck_odd.execute(ORACLE_SQL[name]).fetchall()
    problem = diff([tuple(r) for r in ours.collect()], expected)
    assert not problem, problem
