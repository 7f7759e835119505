"""Calibration against a brute-force isotonic fit; suggestions against held-out annotations."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from strata.jobs import analytics
from strata.jobs.core import DEFAULT_RUN_TS
from strata.plans import learning
from strata.sources import schemas as S
from strata.sources.catalog import read_feed
from tests.conftest import data_root
from tests.support import duck
from tests.test_plans import plan_text


def brute_isotonic(values, weights):
    """max over j <= i of min over k >= i of the weighted mean of j..k."""
    n = len(values)
    s = np.concatenate([[0.0], np.cumsum(values * weights)])
    w = np.concatenate([[0.0], np.cumsum(weights)])
    j = np.arange(n)[:, None]
    k = np.arange(n)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = (s[k + 1] - s[j]) / (w[k + 1] - w[j])
    mean = np.where(k >= j, mean, np.inf)
    suffix_min = np.minimum.accumulate(mean[:, ::-1], axis=1)[:, ::-1]
    suffix_min = np.where(k >= j, suffix_min, -np.inf)
    return suffix_min.max(axis=0)


def test_isotonic_fit_matches_brute_force():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 40, 200):
        values = rng.integers(0, 2, n).astype(float)
        weights = rng.integers(1, 5, n).astype(float)
        assert np.allclose(learning.isotonic_fit(values, weights), brute_isotonic(values, weights))


def test_calibration_matches_brute_force(spark, odd_dir):
    got = analytics.calibrate_predictor_probabilities(spark, odd_dir).collect()
    con = duck(odd_dir)
    points = con.execute(
        """
        WITH r AS (SELECT company_id, last_modified_date AS ms, code_list,
                          DATE '1970-01-01' + CAST(floor(last_modified_date / 86400000) AS INTEGER) AS day,
                          string_split(code_list, ';')[1] AS p
                   FROM manual_annotations WHERE last_modified_date IS NOT NULL),
             l AS (SELECT *, max(day) OVER (PARTITION BY company_id) AS md FROM r),
             t AS (SELECT company_id, p FROM (
                     SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY ms DESC, code_list) AS rn
                     FROM l WHERE day = md AND length(p) >= 1) WHERE rn = 1)
        SELECT c.predictor_id, c.probability, count(*), sum(CASE WHEN c.sector_code = t.p THEN 1 ELSE 0 END)
        FROM code_predictions c JOIN t ON c.dossier_id = t.company_id
        WHERE c.predictor_id IS NOT NULL AND c.sector_code IS NOT NULL
          AND c.probability BETWEEN 0 AND 1
        GROUP BY 1, 2 ORDER BY 1, 2
        """
    ).fetchall()
    by_version = defaultdict(list)
    for v, p, n, hits in points:
        by_version[v].append((p, n, hits))
    expected = {}
    for v, pts in by_version.items():
        n = np.array([x[1] for x in pts], dtype=float)
        h = np.array([x[2] for x in pts], dtype=float)
        for (p, rows, _), fit in zip(pts, brute_isotonic(h / n, n)):
            expected[(v, p)] = (fit, rows)
    assert len(got) == len(expected)
    for r in got:
        fit, rows = expected[(r.predictor_id, r.probability)]
        assert r.rows == rows
        assert abs(r.calibrated - fit) < 1e-9
        assert 0.0 <= r.calibrated <= 1.0


def test_candidate_features_deal_out_companies_once(spark):
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    reg = spark.createDataFrame(
        [(2020, 1, "c", "1", "10", "20", None, at), (2020, 1, "c", "2", None, "", None, at)], S.RAW_REGISTRY
    )
    pred = spark.createDataFrame(
        [
            ("c", "10", Decimal("0.900000"), 1), ("c", "30", Decimal("0.700000"), 1), ("c", "30", Decimal("0.850000"), 2),
            ("c", "40", Decimal("1.500000"), 2), ("c", None, Decimal("0.990000"), 2), ("d", "", Decimal("0.100000"), 1),
        ],
        S.RAW_PREDICTIONS,
    )
    feats = learning.candidate_features(reg, pred, DEFAULT_RUN_TS)
    # one shuffle for each branch's latest row, one for each feed's codes, one to deal out the companies
    assert plan_text(feats).count("Arguments: hashpartitioning") == 4
    assert {tuple(r) for r in feats.select("company_id", "code", *learning.FEATURES).collect()} == {
        ("c", "10", 1.0, 0.0, 0.0, 0.5, 0.9, 1.0, 0.0, 1.0),
        ("c", "20", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("c", "30", 0.0, 0.0, 0.0, 0.0, 0.85, 1.0, 1.0, 2.0),
        ("d", "", 0.0, 0.0, 0.0, 0.0, 0.1, 1.0, 0.0, 1.0),
    }


def test_suggestions_beat_single_sources_on_held_out_companies(spark):
    data_dir = os.path.join(data_root(), "sf0.1")  # over a thousand held-out companies
    reg = read_feed(spark, data_dir, "registry_mutations")
    pred = read_feed(spark, data_dir, "code_predictions")
    ann = read_feed(spark, data_dir, "manual_annotations")
    cands = learning.candidate_features(reg, pred, DEFAULT_RUN_TS).cache()
    labelled = learning.labelled_candidates(cands, ann)
    held_out = F.pmod(F.xxhash64("company_id"), F.lit(5)) == 0
    model = learning.fit_suggester(labelled.where(~held_out))
    test_companies = labelled.where(held_out).select("company_id", "truth").distinct()
    picks = learning.top_suggestion(model, labelled.where(held_out).drop("truth", "label"))
    scored = test_companies.join(picks, "company_id", "left")
    total = scored.count()
    hits = scored.where(F.col("suggested_code") == F.col("truth")).count()

    def baseline(feature):
        best = (
            labelled.where(held_out & (F.col(feature) > 0))
            .groupBy("company_id")
            .agg(F.min("code").alias("pick"))
        )
        j = test_companies.join(best, "company_id", "left")
        return j.where(F.col("pick") == F.col("truth")).count()

    assert total > 0
    assert hits > max(baseline("reg_primary"), baseline("pred_rank_1"))
    cands.unpersist()
