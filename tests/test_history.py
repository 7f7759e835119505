"""The assignment history against refreshes of single days on deliberately dirty tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import epoch_millis_to_date
from strata.jobs.backfill import assignment_history_all_sources
from strata.plans import ods, stage
from strata.plans.history import _join_intervals
from strata.sources import schemas as S
from strata.sources.catalog import read_feed, read_input
from strata.sources.io import empty_table, write_and_read
from tests.support import spark_rows

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def history(spark, odd_dir, tmp_path_factory):
    return write_and_read(assignment_history_all_sources(spark, odd_dir), str(tmp_path_factory.mktemp("history") / "all"))


@pytest.mark.parametrize("day", [date(2019, 12, 31), date(2022, 5, 17), date(2024, 12, 31)])
def test_each_day_equals_a_refresh_of_that_day(spark, odd_dir, history, day):
    registry = stage.registry_dated(read_feed(spark, odd_dir, "registry_mutations")).where(F.col("mutation_date") <= day)
    manual = read_feed(spark, odd_dir, "manual_annotations").where(epoch_millis_to_date("last_modified_date") <= day)
    predicted = read_input(spark, odd_dir, "prediction_deliveries").where(F.col("delivered_on") <= day)
    empty = lambda name: empty_table(spark, S.ALL_TABLES[name])
    parts = [
        ods.registry_assignments(stage.stage_registry(registry, empty("stage_registry")), RUN),
        ods.predicted_assignments(stage.stage_predictions(predicted, empty("stage_predictions"), RUN), RUN),
        ods.manual_assignments(stage.stage_manual(manual, empty("stage_annotations")), RUN),
    ]
    columns = ["source", "company_id", "code", "level"]
    expected = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(columns)
    held = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    assert spark_rows(held.select(columns)) == spark_rows(expected)


def test_adjoining_intervals_differ_in_level(history):
    a, b = history.alias("a"), history.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("source", "company_id", "code", "level")]
    assert a.join(b, [*same, F.col("a.valid_to") == F.col("b.valid_from")]).isEmpty()


def test_joining_intervals_sorts_once(spark):
    """Rows of a (company, code) are joined where days and levels meet, with one sort of the input."""
    rows = [("a", "1", "x", 1, 2), ("a", "1", "x", 2, 3), ("a", "1", "y", 3, 5), ("a", "1", "y", 6, 7), ("a", "1", "y", 7, None)]
    states = spark.createDataFrame(rows, "company_id string, code string, level string, valid_from int, valid_to int")
    joined = _join_intervals(states)
    found = {tuple(r) for r in joined.select("level", "valid_from", "valid_to").collect()}
    assert found == {("x", 1, 3), ("y", 3, 5), ("y", 6, None)}
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan
