"""Every report with a SQL statement equals it, on the regular and the odd tables."""

import pytest

from tessera import jobs
from tessera.statements import all_statements
from tests.compare import assert_same

STATEMENTS = all_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, STATEMENTS[name])
