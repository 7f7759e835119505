"""Every outcome of the keyed merges, over successive runs, and properties of the refresh.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.jobs import core
from strata.operators import merge as M
from strata.operators.transforms import duplicate_keys
from strata.plans import ods, refresh as rf
from strata.sources import catalog
from strata.sources import schemas as S
from strata.sources.io import new_run_dir, overwrite_table
from tests.support import spark_rows

R1, R2, R3, R4 = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 2, 3, 4))
T0 = datetime(2023, 1, 1, tzinfo=timezone.utc)
KV = "k string, v string"


def test_upsert_source_null_overwrites_target(spark):
    target = spark.createDataFrame([("a", "x"), ("b", "y")], KV)
    source = spark.createDataFrame([("a", None), ("c", "z")], KV)
    assert sorted(tuple(r) for r in M.merge_upsert(target, source, ["k"]).collect()) == [
        ("a", None),
        ("b", "y"),
        ("c", "z"),
    ]


def test_upsert_null_key_is_matched(spark):
    target = spark.createDataFrame([(None, "x")], KV)
    source = spark.createDataFrame([(None, "y")], KV)
    assert [tuple(r) for r in M.merge_upsert(target, source, ["k"]).collect()] == [(None, "y")]


def test_sync_with_empty_source_empties_target(spark):
    target = spark.createDataFrame([("a", "x")], KV)
    source = spark.createDataFrame([], KV)
    assert M.merge_sync(target, source, ["k"]).count() == 0


def _orgs(spark, rows):
    return spark.createDataFrame(rows, S.ORGANIZATIONS)


def _org_source(spark, keys, run_ts):
    return spark.createDataFrame(
        [(k, True, T0, run_ts) for k in keys], S.ORGANIZATIONS
    )


def test_insert_deactivate_never_reactivates(spark):
    state = _orgs(spark, [])
    history = []
    for run_ts, keys in ((R1, ["a"]), (R2, []), (R3, ["a"])):
        state = spark.createDataFrame(
            M.merge_insert_deactivate(state, _org_source(spark, keys, run_ts), ["company_id"], run_ts).collect(),
            S.ORGANIZATIONS,
        )
        history.append(state.collect()[0])
    assert [h.active for h in history] == [True, False, False]
    assert history[1].modify_date == history[2].modify_date


def _desc_source(spark, present, run_ts):
    rows = [("10", 0, "text", True, run_ts, run_ts)] if present else []
    return spark.createDataFrame(rows, S.DESCRIPTIONS)


def test_upsert_deactivate_stamps_once_and_reactivates_with_first_create(spark):
    state = spark.createDataFrame([], S.DESCRIPTIONS)
    seen = []
    for run_ts, present in ((R1, True), (R2, False), (R3, False), (R4, True)):
        state = spark.createDataFrame(
            M.merge_upsert_deactivate(
                state, _desc_source(spark, present, run_ts), ["code", "language_id"], run_ts
            ).collect(),
            S.DESCRIPTIONS,
        )
        seen.append(state.collect()[0])
    assert [s.active for s in seen] == [True, False, False, True]
    utc = [s.modify_date.replace(tzinfo=None) for s in seen]
    assert utc[1] == utc[2]
    assert seen[3].create_date == seen[0].create_date


def test_scope_leaves_other_sources_untouched(spark):
    target = spark.createDataFrame(
        [
            ("10", "c", None, "registry", "primary", True, T0, T0),
            ("10", "c", None, "manual", "primary", True, T0, T0),
        ],
        S.ASSIGNMENTS,
    )
    source = spark.createDataFrame([], S.ASSIGNMENTS)
    out = ods.merge_assignments(target, source, R1, ["registry"]).collect()
    by_source = {r.source: r.active for r in out}
    assert by_source == {"registry": False, "manual": True}


def test_in_join_scope_equals_split_scope(spark):
    # made-up rows: a source outside the known three, a NULL source, and known sources
    target = spark.createDataFrame(
        [
            ("10", "c", None, "registry", "primary", True, T0, T0),
            ("11", "c", None, "manual", "primary", True, T0, T0),
            ("12", "c", None, "legacy", "primary", True, T0, T0),
            ("13", "c", None, None, "primary", True, T0, T0),
            ("14", "c", None, "predicted", "1", False, T0, T0),
        ],
        S.ASSIGNMENTS,
    )
    source = spark.createDataFrame(
        [("14", "c", None, "predicted", "2", True, R1, R1), ("15", "d", None, "manual", "primary", True, R1, R1)],
        S.ASSIGNMENTS,
    )
    keys = ["code", "company_id", "source"]
    joined = ods.merge_assignments(target, source, R1, list(S.SOURCES))
    inside = F.coalesce(F.col("source").isin(list(S.SOURCES)), F.lit(False))
    split = M.merge_upsert_deactivate(target.where(inside), source, keys, R1).unionByName(
        target.where(~inside)
    )
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    by_code = {r.code: (r.active, r.modify_date) for r in joined.collect()}
    t0 = T0.replace(tzinfo=None)
    assert by_code["12"] == (True, t0) and by_code["13"] == (True, t0)
    assert by_code["10"][0] is False and by_code["14"][0] is True


def test_duplicate_keys_in_a_merge_source(spark):
    source = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], KV)
    assert [tuple(r) for r in duplicate_keys(source, ["k"]).collect()] == [("a", 2)]


def test_merge_outcome_counts(spark):
    target = spark.createDataFrame([("a", "x"), ("b", "y"), ("d", "w")], KV)
    source = spark.createDataFrame([("a", "x"), ("b", "changed"), ("c", "new")], KV)
    got = sorted((r.k, r.outcome, r.changed) for r in M.merge_outcome(target, source, ["k"]).collect())
    assert got == [
        ("a", "update", False),
        ("b", "update", True),
        ("c", "insert", False),
        ("d", "untouched", False),
    ]


def test_known_company_gains_a_branch(spark):
    staged = spark.createDataFrame(
        [("c", "1", "10", None, None, date(2020, 1, 1)), ("c", "2", "10", None, None, date(2020, 2, 1))],
        S.STAGE_REGISTRY,
    )
    target = spark.createDataFrame([("1", "c", True, T0, T0)], S.BRANCHES)
    assert ods.ods_branches(staged, target, R1).count() == 2


def test_two_languages_loaded_twice(spark):
    staged = spark.createDataFrame([("10", "nl", "en", 1, date(2025, 1, 1))], S.STAGE_DEFINITIONS)
    first = spark.createDataFrame(
        ods.ods_descriptions(staged, spark.createDataFrame([], S.DESCRIPTIONS), R1).collect(), S.DESCRIPTIONS
    )
    assert ods.ods_descriptions(staged, first, R2).count() == 2


def test_language_seed_only_into_empty_table(spark):
    empty = spark.createDataFrame([], S.LANGUAGES)
    seeded = ods.ods_language(spark, empty, R1)
    assert sorted((r.language_id, r.active) for r in seeded.collect()) == [(0, True), (1, True), (2, False)]
    one = spark.createDataFrame([(5, "Frisian", True, T0, T0)], S.LANGUAGES)
    assert [r.language_id for r in ods.ods_language(spark, one, R1).collect()] == [5]


def test_one_code_from_three_sources_stays_active(spark):
    reg = spark.createDataFrame([("c", "1", "10", None, None, date(2020, 1, 1))], S.STAGE_REGISTRY)
    pred = spark.createDataFrame([("c", "10", 3, None, date(2025, 1, 1))], S.STAGE_PREDICTIONS)
    man = spark.createDataFrame([("c", date(2020, 1, 1), "10", None, None)], S.STAGE_ANNOTATIONS)
    target = spark.createDataFrame([], S.ASSIGNMENTS)
    out = ods.assign_all(reg, pred, man, target, R1).collect()
    assert sorted((r.source, r.active) for r in out) == [("manual", True), ("predicted", True), ("registry", True)]


def test_refresh_rerun_changes_nothing(spark, odd_dir):
    first = core.run_refresh(spark, odd_dir, label="test-rerun-a")
    feeds = catalog.read_feeds(spark, odd_dir)
    second = rf.refresh(spark, feeds, rf.previous_from_run(first), core.DEFAULT_RUN_TS, new_run_dir(spark, "test-rerun-b"))
    for name in S.ALL_TABLES:
        assert spark_rows(first[name]) == spark_rows(second[name]), name


def test_refresh_keys_unique_and_partitioning_irrelevant(spark, odd_dir):
    run = core.run_refresh(spark, odd_dir, label="test-keys")
    for name, keys in S.KEYS.items():
        assert duplicate_keys(run[name], list(keys)).count() == 0, name
    feeds = {k: v.repartition(7) for k, v in catalog.read_feeds(spark, odd_dir).items()}
    prev = {k: v.repartition(3) for k, v in catalog.read_previous(spark, odd_dir).items()}
    again = rf.refresh(spark, feeds, prev, core.DEFAULT_RUN_TS, new_run_dir(spark, "test-parts"))
    assert spark_rows(again["assignments"]) == spark_rows(run["assignments"])


def test_failed_run_leaves_previous_tables_intact(spark, odd_dir):
    previous = catalog.read_previous(spark, odd_dir)
    before = spark_rows(previous["assignments"])
    feeds = catalog.read_feeds(spark, odd_dir)
    broken = dict(feeds)
    broken["raw_registry"] = feeds["raw_registry"].withColumn(
        "mutation_year", F.assert_true(F.lit(False)).cast("int")
    )
    with pytest.raises(Exception):
        rf.refresh(spark, broken, previous, core.DEFAULT_RUN_TS, new_run_dir(spark, "test-broken"))
    assert spark_rows(catalog.read_previous(spark, odd_dir)["assignments"]) == before


def test_ensure_table_creates_once_and_keeps_rows(spark, tmp_path):
    from strata.sources.io import ensure_table, ensure_tables, overwrite_table

    path = str(tmp_path / "t")
    first = ensure_table(spark, path, S.LANGUAGES)
    assert first.count() == 0 and first.schema == S.LANGUAGES
    rows = spark.createDataFrame([(0, "Dutch", True, None, None)], S.LANGUAGES)
    overwrite_table(rows, path)
    assert ensure_table(spark, path, S.LANGUAGES).count() == 1
    many = ensure_tables(spark, {"x": (path, S.LANGUAGES), "y": (str(tmp_path / "u"), S.BRANCHES)})
    assert many["x"].count() == 1 and many["y"].count() == 0


def test_tables_are_stored_with_zstd(spark, tmp_path):
    overwrite_table(spark.range(100).coalesce(1), str(tmp_path / "t"))
    file = next((tmp_path / "t").glob("*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
