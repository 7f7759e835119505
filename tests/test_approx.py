"""Approximate profiles against exact answers from DuckDB, within their stated error."""

from __future__ import annotations

import math

import pytest

from strata.jobs import analytics
from tests.support import duck

FEEDS = ("code_definitions", "registry_mutations", "code_predictions", "manual_annotations")


@pytest.fixture(params=["odd", "small"])
def data_dir(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_distinct_companies_per_code(spark, data_dir):
    got = {r[0]: r[1] for r in analytics.approx_distinct_companies_per_code(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute(
            "SELECT sector_code, count(DISTINCT dossier_id) FROM code_predictions"
            " WHERE sector_code IS NOT NULL AND dossier_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n, (code, got[code], n)


def test_probability_quantiles(spark, data_dir):
    got = {r[0]: r[1:] for r in analytics.approx_probability_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    versions = [
        v
        for (v,) in con.execute(
            "SELECT DISTINCT predictor_id FROM code_predictions"
            " WHERE predictor_id IS NOT NULL AND probability IS NOT NULL"
        ).fetchall()
    ]
    assert set(got) == set(versions)
    for v in versions:
        values = sorted(
            float(p)
            for (p,) in con.execute(
                "SELECT probability FROM code_predictions WHERE predictor_id = ?"
                " AND probability IS NOT NULL",
                [v],
            ).fetchall()
        )
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[v]):
            exact = values[math.ceil(q * n) - 1]
            assert est in values
            lo = values.index(est)
            hi = len(values) - 1 - values[::-1].index(est)
            pos = math.ceil(q * n) - 1
            assert lo - 0.01 * n <= pos <= hi + 0.01 * n
            assert abs(est - exact) <= 0.02 * abs(exact)


def test_top_codes(spark, data_dir):
    got = {r[0]: r[1] for r in analytics.approx_top_codes(spark, data_dir).collect()}
    con = duck(data_dir)
    counts = dict(
        con.execute(
            "SELECT sector_code, count(*) FROM code_predictions"
            " WHERE probability >= 0.8 AND sector_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.005 * n


def test_feed_profile(spark, data_dir):
    rows = analytics.approx_feed_profile(spark, data_dir).collect()
    con = duck(data_dir)
    seen = set()
    for feed, column, total, nulls, empties, distinct in rows:
        seen.add((feed, column))
        exact_rows, exact_nulls, exact_distinct = con.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {feed}"
        ).fetchone()
        assert (total, nulls) == (exact_rows, exact_nulls)
        kind = con.execute(f"SELECT typeof({column}) FROM {feed} LIMIT 1").fetchone()
        if kind and kind[0] == "VARCHAR":
            (exact_empty,) = con.execute(
                f"SELECT count(*) FROM {feed} WHERE {column} = ''"
            ).fetchone()
            assert empties == exact_empty
        else:
            assert empties == 0
        assert abs(distinct - exact_distinct) <= 0.05 * exact_distinct
    for feed in FEEDS:
        cols = [r[0] for r in con.execute(f"DESCRIBE {feed}").fetchall()]
        assert {(feed, c) for c in cols} <= seen
