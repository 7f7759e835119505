"""The likeliest code per company against planted error rates and a plain computation."""

from __future__ import annotations

import random

import pytest

from strata.jobs import analytics
from strata.plans import reliability

COLUMNS = "company_id string, manual_primary string, registry_primary string, predicted_top string"
PLANTED = {"manual": 0.95, "registry": 0.8, "predicted": 0.6}


def made_up_profile(n: int, n_codes: int = 40):
    """Invented companies whose sources err at the planted rates; a third of all codes is missing."""
    draw = random.Random(5)
    codes, truth, rows = [f"{c:03}" for c in range(n_codes)], {}, []
    for i in range(n):
        truth[f"c{i}"] = right = draw.choice(codes)
        wrong = lambda: draw.choice([c for c in codes if c != right])
        named = [right if draw.random() < rate else wrong() for rate in PLANTED.values()]
        rows.append((f"c{i}", *[draw.choice([None, ""]) if draw.random() < 1 / 3 else c for c in named]))
    return truth, rows


def test_planted_rates_are_recovered(spark):
    truth, rows = made_up_profile(20_000)
    profile = spark.createDataFrame(rows, COLUMNS).repartition(4).cache()
    found = {r.source: r for r in reliability.source_reliability(profile).collect()}
    for i, (source, rate) in enumerate(PLANTED.items(), start=1):
        assert found[source].right_share == pytest.approx(rate, abs=0.02)
        assert found[source].companies == sum(1 for r in rows if r[i])
    codes = reliability.likeliest_codes(profile).collect()
    assert {r.company_id for r in codes} == {r[0] for r in rows if any(r[1:])}
    # the stated probabilities hold: on average as many codes are right as they say
    right = [truth[r.company_id] == r.code for r in codes]
    assert sum(right) / len(right) == pytest.approx(sum(r.probability for r in codes) / len(codes), abs=0.01)


def test_equals_steps_over_single_companies(spark):
    _, rows = made_up_profile(300, n_codes=6)
    companies = {r[0]: [c or None for c in r[1:]] for r in rows if any(r[1:])}
    codes = sorted({c for named in companies.values() for c in named if c})
    rates = [0.7, 0.7, 0.7]

    def chances(named):
        weights = {}
        for true in codes:
            weights[true] = 1.0
            for code, rate in zip(named, rates):
                if code:
                    weights[true] *= rate if code == true else (1 - rate) / (len(codes) - 1)
        return {c: w / sum(weights.values()) for c, w in weights.items()}

    for _ in range(400):
        right = [[chances(n)[n[i]] for n in companies.values() if n[i] and sum(map(bool, n)) > 1] for i in range(3)]
        rates = [sum(r) / len(r) for r in right]
    found = reliability.likeliest_codes(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == len(companies)
    for r in found:
        named = companies[r.company_id]
        expected = {c: p for c, p in chances(named).items() if c in named}
        assert r.probability == pytest.approx(max(expected.values()), abs=1e-5)
        assert expected[r.code] == pytest.approx(r.probability, abs=1e-5)
        assert r.named_by.split(",") == [s for s, c in zip(PLANTED, named) if c == r.code]


def test_no_companies_and_single_sources(spark):
    assert reliability.likeliest_codes(spark.createDataFrame([], COLUMNS)).collect() == []
    alone = spark.createDataFrame([("a", None, "01", ""), ("b", None, "02", None), ("c", "", None, None)], COLUMNS)
    found = {r.company_id: (r.code, round(r.probability, 9), r.named_by) for r in reliability.likeliest_codes(alone).collect()}
    assert found == {"a": ("01", 0.8, "registry"), "b": ("02", 0.8, "registry")}


def test_runs_over_whole_tables(spark, odd_dir):
    found = analytics.likeliest_company_code(spark, odd_dir)
    profile = analytics.company_code_profile(spark, odd_dir)
    with_code = profile.where("coalesce(nullif(manual_primary, ''), nullif(registry_primary, ''), nullif(predicted_top, '')) is not null")
    assert found.count() == with_code.count() > 0
    assert found.where("code is null or probability is null or probability > 1").count() == 0
