"""Trusted codes and moves off expired codes on small made-up tables, and tables known by name."""

from __future__ import annotations

from datetime import datetime, timezone

from strata.jobs import core
from strata.plans import recoding
from strata.sources import schemas as S
from strata.sources.feeds import FeedFile, read_feed_file
from strata.sources.io import ensure_table, overwrite_table

OLD = datetime(2020, 1, 1, tzinfo=timezone.utc)
NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_the_more_reliable_source_wins_a_disagreement(spark):
    rows = [("a", "1", "2", "2"), ("b", "1", "3", "3"), ("c", "1", "4", "1"), ("d", "5", "6", None), ("e", "7", "", None)]
    profile = spark.createDataFrame(rows, "company_id string, registry_primary string, predicted_top string, manual_primary string")
    found = {r.company_id: (r.code, r.basis, r.confidence) for r in recoding.trusted_codes(profile).collect()}
    assert found["a"] == ("2", "manual", 1.0)
    assert found["d"] == ("6", "disagree", 2 / 3)
    assert found["e"] == ("7", "registry", None)


def test_successor_is_the_commonest_current_code(spark):
    listed = spark.createDataFrame([("old", 2), ("x", 1), ("y", 0), ("back", 2), ("back", 1)], "code string, status int")
    moves = [("a", "1", "old", "y"), ("a", "2", "old", "x"), ("a", "2", "old", "x"), ("a", "3", "old", "gone"), ("a", "3", "back", "x")]
    changes = spark.createDataFrame(moves, "company_id string, branch_id string, previous_code string, new_code string")
    assert [tuple(r) for r in recoding.code_successors(listed, changes).collect()] == [("old", "x")]


def test_moved_assignments(spark):
    def row(code, company, level, active=True, source="predicted"):
        return (code, company, None, source, level, active, OLD, OLD)

    before = [
        row("old", "a", "10"), row("older", "a", "2"), row("new", "a", "3"),  # meets its successor
        row("old", None, "primary", source=None), row("new", "b", "1", False), row("old", "b", "4"),
        row("old", "c", "1", False),
    ]
    successors = spark.createDataFrame([("old", "new"), ("older", "new")], "expired_code string, successor string")
    after = recoding.migrate_assignments(spark.createDataFrame(before, S.ASSIGNMENTS), successors, NOW)
    found = {(r.code, r.company_id): (r.level, r.active, r.create_date == r.modify_date) for r in after.collect()}
    assert after.count() == 8
    assert found["new", "a"] == ("2", True, False)
    assert found["new", "b"] == ("4", True, False)
    assert found["new", None] == ("primary", True, True)
    assert found["old", "a"] == ("10", False, False)
    assert found["old", "c"] == ("1", False, True)


def test_separator_and_header_change_no_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code;nl;en;status\n01;"a;b";c;1\n')
    (tmp_path / "b.csv").write_text("01\ta;b\tc\t1\n")
    files = [FeedFile(str(tmp_path / "a.csv"), sep=";"), FeedFile(str(tmp_path / "b.csv"), header=False, sep="\t")]
    assert [[tuple(r) for r in read_feed_file(spark, f, "raw_definitions").collect()] for f in files] == [[("01", "a;b", "c", 1)]] * 2


def test_a_name_shows_the_newest_table(spark, tmp_path):
    ensure_table(spark, str(tmp_path / "one"), S.LANGUAGES, name="known_table")
    assert spark.table("known_table").count() == 0
    overwrite_table(spark.range(3), str(tmp_path / "two"), name="known_table")
    assert spark.sql("SELECT sum(id) AS n FROM known_table").first().n == 3


def test_tables_by_name(spark, odd_dir):
    first = {r.table_name: r for r in core.query_tables_by_name(spark, odd_dir).collect()}
    again = {r.table_name: r for r in core.query_tables_by_name(spark, odd_dir).collect()}
    assert first == again and len(first) == 13
    assert first["ods_languages"].row_count == 3 and first["stage_manual"].layer == "stage"
    assert first["raw_annotations"].column_names == "company_id,last_modified_date,code_list"
