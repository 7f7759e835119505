"""Reports and checks against reference SQL, on regular and on deliberately dirty tables."""

from __future__ import annotations

import pytest

from strata.jobs import analytics, analytics_sql
from tests.support import assert_same

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(analytics_sql)
    if n.endswith("_SQL") and hasattr(analytics, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_same(getattr(analytics, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, small_dir, name):
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_same(getattr(analytics, name)(spark, small_dir), small_dir, sql)
