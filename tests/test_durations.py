"""How long branches keep a main code: reference SQL and a worked example."""

from __future__ import annotations

import pytest

from strata.jobs import analytics
from strata.plans import durations
from tests.support import assert_same

FEED = "company_id string, branch_id string, mutation_year int, mutation_week int, main_code string, side_code_1 string, side_code_2 string"


def test_equals_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(analytics.code_retention(spark, folder), folder, durations.CODE_RETENTION_SQL)


def test_codes_in_use_count_as_long_as_they_were_seen(spark):
    rows = [
        ("a", "1", 2020, 1, "4711"), ("a", "1", 2020, 11, "4712"),  # changed after 10 weeks, then kept for 20
        ("a", "2", 2020, 1, "4711"), ("a", "2", 2020, 21, None),  # lost after 20 weeks
        ("b", "3", 2020, 26, "4711"), ("b", "3", 2020, 27, "4711"),  # in use for 5 weeks so far
        ("b", "4", 2020, 31, "0111"), (None, "4", 2020, 40, "0112"), ("b", None, 2020, 40, "0112"),
    ]
    raw = spark.createDataFrame([(*r, None, None) for r in rows], FEED)
    found = {(r.division, r.weeks): (r.at_risk, r.changed, r.share_kept) for r in durations.code_retention(raw).collect()}
    assert found == {
        ("47", 10): (3, 1, pytest.approx(2 / 3)),
        ("47", 20): (2, 1, pytest.approx(1 / 3)),
    }
    gone = spark.createDataFrame([("a", "1", 2020, w, c, None, None) for w, c in ((1, "01"), (3, "02"))], FEED)
    assert [tuple(r) for r in durations.code_retention(gone).collect()] == [("01", 2, 1, 1, 0.0)]
