"""Guarded refreshes, evidence of assignments and statistics over years, on the data folders."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.jobs import analytics, core
from strata.plans import evidence, guarded, periods
from strata.sources import catalog
from strata.sources.io import new_run_dir
from tests.support import assert_same, normalize, spark_rows


def test_a_cut_off_delivery_is_held_back(spark, tiny_dir):
    feeds, previous = catalog.read_feeds(spark, tiny_dir), catalog.read_previous(spark, tiny_dir)
    whole = core.run_refresh(spark, tiny_dir)
    # the annotation file is cut off for the test
    feeds["raw_annotations"] = feeds["raw_annotations"].limit(1)
    run = guarded.guarded_refresh(spark, feeds, previous, core.DEFAULT_RUN_TS, new_run_dir(spark, "guarded"))
    report = {r.source: r for r in spark.read.parquet(f"{run.out_dir}/source_report").collect()}
    assert report["manual"].held_back and report["manual"].loss > 0.5
    for source, row in report.items():
        expected = previous["assignments"] if row.held_back else whole["assignments"]
        is_source = F.col("source") == source
        assert spark_rows(run["assignments"].where(is_source)) == spark_rows(expected.where(is_source).select(run["assignments"].columns))
    assert run["stage_annotations"].isEmpty()
    if not report["registry"].held_back:
        assert spark_rows(run["branches"]) == spark_rows(whole["branches"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_active_assignment_has_its_evidence(spark, folder, request):
    run = core.run_refresh(spark, request.getfixturevalue(folder))
    found = evidence.assignment_evidence(run["assignments"], run)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("assignments", "stage_registry", "stage_predictions", "stage_annotations"):
        path = run[name].inputFiles()[0].removeprefix("file://")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.dirname(path)}/*.parquet')")
    assert spark_rows(found) == normalize(con.execute(evidence.ASSIGNMENT_EVIDENCE_SQL).fetchall())
    assert found.where("branches is null and version is null and evidence_date is null").isEmpty()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_branch_flows(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = analytics.branch_flows_between_divisions(spark, folder)
    assert_same(found, folder, periods.BRANCH_FLOWS_SQL)
    arrived, left = defaultdict(int), defaultdict(int)
    for r in found.collect():
        arrived[r.year, r.to_division] += r.branches
        if r.from_division is not None:
            left[r.year - 1, r.from_division] += r.branches
    assert all(left[year, division] == n for (year, division), n in arrived.items() if year < 2024)


def test_companies_in_any_period(spark, small_dir):
    raw = catalog.read_feed(spark, small_dir, "registry_mutations")
    rows = raw.select("mutation_year", "mutation_week", "company_id").dropna().distinct().collect()
    found = analytics.companies_in_any_period(spark, small_dir).collect()
    years = sorted({r.mutation_year for r in rows})
    assert {(r.from_year, r.to_year) for r in found} == {(a, b) for a in years for b in years if a <= b}
    for r in found:
        exact = len({x.company_id for x in rows if r.from_year <= x.mutation_year <= r.to_year})
        assert abs(r.companies_estimate - exact) <= 0.05 * exact
    sketches = periods.weekly_company_sketches(raw)
    exact = len({x.company_id for x in rows if (2018, 40) <= (x.mutation_year, x.mutation_week) <= (2019, 3)})
    assert periods.companies_between(sketches, (2018, 40), (2019, 3)) == pytest.approx(exact, rel=0.05)
    assert periods.companies_between(sketches, (1900, 1), (1901, 1)) == 0
