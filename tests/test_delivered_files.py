"""Files as suppliers write them, and exports as readers find them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs.core import publish_active_assignments
from strata.plans import approx, ods
from strata.sources import schemas as S
from strata.sources.io import scan_csv, scan_jsonl


def test_quoted_csv_fields(spark, tmp_path):
    # made-up rows: doubled quotes, separators, a backslash before the closing quote, a bad number
    lines = ["code,text,status,share", '01,"say ""hi"", now",1,0.5', '02,"ends in \\",2,0.25', "03,plain,x,123456789.5", ",,,"]
    (tmp_path / "feed.csv").write_text("\n".join(lines) + "\n")
    found = scan_csv(spark, str(tmp_path / "feed.csv"), "code string, text string, status int, share decimal(7,6)")
    rows = {r.code: (r.text, r.status, r.share and float(r.share)) for r in found.collect()}
    assert rows["01"] == ('say "hi", now', 1, 0.5)
    assert rows["02"] == ("ends in \\", 2, 0.25)
    assert rows["03"] == ("plain", None, None)
    assert rows[None] == (None, None, None)


def test_invalid_json_line_is_a_row_of_nulls(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text('{"a": "1", "b": 2}\n{"a": \n{"b": 3}\n')
    rows = scan_jsonl(spark, str(tmp_path / "feed.jsonl"), "a string, b int").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("1", 2), (None, None), (None, 3)], key=str)


@pytest.fixture
def assignments(spark):
    rows = [("01", "x", None, s, "primary", True, None, None) for s in ("registry", "manual")]
    return spark.createDataFrame(rows, S.ASSIGNMENTS)


def test_second_export_replaces_the_first(spark, tmp_path, assignments):
    path = str(tmp_path / "export")
    assert publish_active_assignments(assignments, path).count() == 2
    publish_active_assignments(assignments.where("source = 'manual'"), path)
    assert [r.source for r in spark.read.parquet(path).collect()] == ["manual"]


def test_assignment_of_another_source_is_an_error(assignments, run_ts):
    with pytest.raises(Exception, match="outside this merge"):
        ods.merge_assignments(assignments, assignments, run_ts, ["registry"]).collect()


def test_own_source_tag(spark, assignments, run_ts):
    staged = spark.createDataFrame([("y", "b", "07", None, None, None)], S.STAGE_REGISTRY)
    found = ods.assign_registry(staged, assignments, run_ts, source="chamber").collect()
    assert sorted((r.source, r.code, r.active) for r in found) == [
        ("chamber", "07", True), ("manual", "01", True), ("registry", "01", True)
    ]


def test_distinct_estimate_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "c string")
    assert df.agg(approx.distinct_estimate(F.col("c"), df.schema["c"].dataType)).first()[0] == 3


def test_all_codes_above_a_small_share_are_reported(spark):
    rows = spark.range(3000).select((F.col("id") % 300).cast("string").alias("sector_code"), F.lit(0.9).cast("decimal(7,6)").alias("probability"))
    assert approx.approx_top_codes(rows, share=0.002).count() == 300


@pytest.fixture
def run_ts():
    from datetime import datetime, timezone

    return datetime(2025, 1, 1, tzinfo=timezone.utc)
