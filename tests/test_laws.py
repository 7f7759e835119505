"""Queries whose result is not fixed row for row, checked by the laws they must obey.

Key deduplication may keep any row of a key, so it is checked against a brute-force listing of
keys and input rows. The review sample is random, so it is checked for its rate per stratum,
for equality with the profile it samples, and for not depending on partitioning. Code
co-occurrence, which counts pairs of large companies without listing them, is checked against
a brute-force pair count.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from strata.jobs import analytics, core
from strata.plans import reports
from tests.support import duck, normalize

FEEDS = {
    "code_predictions": (
        "dossier_id",
        "CAST(predictor_id AS VARCHAR)",
        "sector_code",
        "CAST(probability AS VARCHAR)",
    ),
    "manual_annotations": (
        "company_id",
        "CAST(last_modified_date AS VARCHAR)",
        "code_list",
        "CAST(NULL AS VARCHAR)",
    ),
}


def _brute_force(data_dir: str):
    """Per feed, the distinct keys and the set of (key, value) rows, straight from the input."""
    con = duck(data_dir)
    try:
        keys, rows = {}, {}
        for feed, (k1, k2, v1, v2) in FEEDS.items():
            keys[feed] = normalize(con.execute(f"SELECT DISTINCT {k1}, {k2} FROM {feed}").fetchall())
            rows[feed] = set(
                con.execute(f"SELECT {k1}, {k2}, {v1}, {v2} FROM {feed}").fetchall()
            )
        return keys, rows
    finally:
        con.close()


def _check_dedup(spark, data_dir):
    got = analytics.dedup_feed_by_key(spark, data_dir)
    assert got.columns == ["feed", "key_1", "key_2", "value_1", "value_2"]
    keys, rows = _brute_force(data_dir)
    out = [tuple(r) for r in got.collect()]
    for feed in FEEDS:
        mine = [r[1:] for r in out if r[0] == feed]
        # exactly one row per distinct key, NULL counting as a key value
        assert normalize([r[:2] for r in mine]) == keys[feed]
        # each kept row is one of its key's input rows
        assert all(r in rows[feed] for r in mine), feed


def test_dedup_feed_by_key_on_odd_tables(spark, odd_dir):
    _check_dedup(spark, odd_dir)


def test_dedup_feed_by_key(spark, small_dir):
    _check_dedup(spark, small_dir)


def test_dedup_probability_text_has_six_decimals(spark, odd_dir):
    got = analytics.dedup_feed_by_key(spark, odd_dir).where(
        (F.col("feed") == "code_predictions") & F.col("value_2").isNotNull()
    )
    texts = [r[0] for r in got.select("value_2").collect()]
    assert texts and all(len(t.split(".")[1]) == 6 for t in texts)


def test_review_sample_rate_and_values(spark, small_dir):
    profile = reports.company_code_profile(core.next_assignments(spark, small_dir)).cache()
    sample = analytics.sample_companies_for_review(spark, small_dir)
    assert sample.columns == profile.columns

    population = Counter(r[0] for r in profile.select("sources").collect())
    drawn = Counter(r[0] for r in sample.select("sources").collect())
    for stratum, n in population.items():
        expected = 0.01 * n
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(drawn.get(stratum, 0) - expected) <= 4 * sd, (stratum, n, drawn)
        if n >= 1000:
            assert drawn.get(stratum, 0) >= 1

    # every sampled row equals its profile row
    assert sample.exceptAll(profile).isEmpty()
    profile.unpersist()


def test_review_sample_does_not_depend_on_partitioning(spark, small_dir):
    profile = reports.company_code_profile(core.next_assignments(spark, small_dir))
    one = reports.sample_companies(profile.repartition(3), 0.01, 17)
    other = reports.sample_companies(profile.coalesce(1), 0.01, 17)
    assert normalize(one.collect()) == normalize(other.collect())
    # another seed draws another sample
    third = reports.sample_companies(profile, 0.01, 18)
    assert normalize(one.collect()) != normalize(third.collect())


def _brute_force_pairs(rows, min_companies):
    sets = {}
    for code, company, active in rows:
        if active and code is not None and company is not None:
            sets.setdefault(company, set()).add(code)
    counts = Counter()
    for codes in sets.values():
        ordered = sorted(codes)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                counts[(a, b)] += 1
    return sorted((a, b, n) for (a, b), n in counts.items() if n >= min_companies)


def test_cooccurrence_matches_brute_force_with_large_companies(spark):
    import random

    from strata.sources import schemas as S

    # Made-up assignments: many small companies and several companies above the block size,
    # some pairs held only by large companies, some only by one company, NULL codes and
    # inactive rows.
    rnd = random.Random(11)
    codes = [f"{i:02d}" for i in range(12)]
    rows = []
    for c in range(40):
        size = rnd.choice([1, 2, 3, 3, 4, 6, 9, 12])
        for code in rnd.sample(codes, size):
            rows.append((code, f"c{c}", rnd.random() > 0.1))
    rows += [(None, "c1", True), ("05", None, True)]
    ts = datetime(2025, 1, 1)
    df = spark.createDataFrame(
        [(code, comp, None, "registry", "primary", act, ts, ts) for code, comp, act in rows],
        S.ASSIGNMENTS,
    )
    for block in (2, 3, 5, 512):
        got = sorted(tuple(r) for r in reports.code_cooccurrence_pairs(df, block=block).collect())
        assert got == _brute_force_pairs(rows, 2), block
    got3 = sorted(tuple(r) for r in reports.code_cooccurrence_pairs(df, 3, block=3).collect())
    assert got3 == _brute_force_pairs(rows, 3)
