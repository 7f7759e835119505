"""Physical plan checks: no Python in the hot path, no Cartesian products, pushed filters and
map-side reduction before per-key shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.jobs import analytics
from strata.plans import stage
from strata.sources import catalog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "company_code_profile",
        "code_cooccurrence_pairs",
        "registry_code_history",
        "threshold_sweep",
        "unknown_codes_in_feeds",
        "branches_per_company",
        "approx_feed_profile",
    ],
)
def test_no_python_or_cartesian_products(spark, odd_dir, name):
    text = plan_text(getattr(analytics, name)(spark, odd_dir))
    for bad in FORBIDDEN:
        assert bad not in text, (name, bad)


def test_threshold_filter_reaches_the_scan(spark, odd_dir):
    raw = catalog.read_feed(spark, odd_dir, "code_predictions")
    text = plan_text(stage.select_predictions(raw, "2025-01-01"))
    assert "GreaterThanOrEqual(probability,0.800000)" in text


def test_latest_registry_limits_rows_before_the_shuffle(spark, odd_dir):
    raw = catalog.read_feed(spark, odd_dir, "registry_mutations")
    text = plan_text(stage.latest_registry(raw))
    head = text.split("Exchange")[-1]
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "WindowGroupLimit" in head


def test_scan_reads_only_needed_columns(spark, odd_dir):
    raw = catalog.read_feed(spark, odd_dir, "registry_mutations")
    text = plan_text(raw.groupBy("company_id").count())
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("main_code" not in line for line in read_schema)
