"""Recomputing changed companies only, against full refreshes; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from strata.plans import incremental, refresh
from strata.sources import schemas as S
from strata.sources.io import new_run_dir
from tests.support import spark_rows

EARLIER, LATER = datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc)
DAY = 86_400_000


def feeds_of(spark, registry, predictions, annotations):
    rows = {
        "raw_definitions": [("10", "tien", "ten", 0), ("20", "twintig", None, 1)],
        "raw_registry": [(*r, EARLIER) for r in registry],
        "raw_predictions": [(c, code, Decimal(p), v) for c, code, p, v in predictions],
        "raw_annotations": annotations,
    }
    return {name: spark.createDataFrame(r, S.RAW_TABLES[name]) for name, r in rows.items()}


REGISTRY = [(2023, w, c, f"{c}1", "10", "20", None) for w, c in enumerate("abcdef", start=1)] + [(2023, 9, None, "x", "10", None, None)]
PREDICTIONS = [(c, "10", "0.9", 1) for c in "abcg"] + [(None, "20", "0.9", 1)]
ANNOTATIONS = [("a", 5 * DAY, "10;20"), ("b", 5 * DAY, "20"), ("h", None, "10")]


@pytest.fixture(scope="module")
def runs(spark):
    """A first run, a second one after a few changes, and a full refresh in its place."""
    empty = {name: spark.createDataFrame([], S.ALL_TABLES[name]) for name in S.ALL_TABLES if name not in S.RAW_TABLES}
    first = incremental.first_run(
        spark, feeds_of(spark, REGISTRY, PREDICTIONS, ANNOTATIONS), empty, EARLIER, new_run_dir(spark, "inc-first"), buckets=16
    )
    registry = [r for r in REGISTRY if r[2] != "b"] + [(2023, 8, "a", "a1", "20", None, None), REGISTRY[2], REGISTRY[2]]
    later = feeds_of(
        spark, registry, [p for p in PREDICTIONS if p[0] != "g"] + [("d", "20", "0.95", 2)], [*ANNOTATIONS, ("i", 6 * DAY, "10")]
    )
    second = incremental.refresh_changed(spark, later, first, LATER, new_run_dir(spark, "inc-second"))
    before = {name: first.table(spark, name) for name in empty}
    full = refresh.refresh(spark, later, before, LATER, new_run_dir(spark, "inc-full"))
    return first, second, full


def test_finds_the_companies_that_changed(spark, runs):
    # b left the registry, a moved, d and i are new in a feed, g lost its prediction; repeated rows of c change nothing
    found = spark.read.parquet(f"{runs[1].out_dir}/changed_companies").collect()
    assert {r.company_id: r.feeds for r in found} == {
        "a": ["raw_registry"], "b": ["raw_registry"], "d": ["raw_predictions"], "g": ["raw_predictions"], "i": ["raw_annotations"]
    }


@pytest.mark.parametrize("name", [*incremental.COMPANY_TABLES, *incremental.SHARED_TABLES])
def test_equals_a_full_refresh_but_for_times(spark, runs, name):
    first, second, full = runs
    plain = lambda df: spark_rows(df.select([c for c in df.columns if c != "modify_date"]))
    assert plain(second.table(spark, name)) == plain(full[name])
    if name in incremental.COMPANY_TABLES:
        changed = "company_id in ('a', 'b', 'd', 'g', 'i')"
        assert spark_rows(second.table(spark, name).where(changed)) == spark_rows(full[name].where(changed))
        others = f"company_id is null or not {changed}"
        assert spark_rows(second.table(spark, name).where(others)) == spark_rows(first.table(spark, name).where(others))


def test_folders_without_changes_stay(spark, runs):
    first, second, _ = runs
    kept = {b for b, f in second.companies.folders["assignments"].items() if first.companies.folders["assignments"].get(b) == f}
    moved = set(second.companies.folders["assignments"]) - kept
    assert kept and moved
    again = incremental.open_run(spark, second.out_dir)
    assert spark_rows(again.table(spark, "assignments")) == spark_rows(second.table(spark, "assignments"))


def test_no_change_writes_no_company_table(spark, runs):
    first = runs[0]
    same = feeds_of(spark, REGISTRY, PREDICTIONS, ANNOTATIONS)
    second = incremental.refresh_changed(spark, same, first, LATER, new_run_dir(spark, "inc-same"))
    assert second.companies == first.companies
