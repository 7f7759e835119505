"""Hand-written edge cases for column helpers, filters, per-key selection and stage jobs.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators import transforms as T
from strata.plans import ods, stage
from strata.sources import schemas as S

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_split_slots(spark):
    df = spark.createDataFrame([("011",), ("1;2;3;4",), ("",), ("1;;3",), (None,), ("a;",)], "v string")
    got = [tuple(r) for r in df.select(*C.split_slots("v")).collect()]
    assert got == [
        ("011", None, None),
        ("1", "2", "3"),
        ("", None, None),
        ("1", "", "3"),
        (None, None, None),
        ("a", "", None),
    ]


def test_year_week_to_date(spark):
    df = spark.createDataFrame(
        [(2021, 1), (2021, 53), (2020, 53), (2021, 0), (2021, 54), (None, 3), (2021, None), (0, 1)],
        "y int, w int",
    )
    got = [r[0] for r in df.select(C.year_week_to_date("y", "w")).collect()]
    assert got == [
        date(2021, 1, 1),
        date(2021, 12, 31),
        date(2020, 12, 30),
        date(2020, 12, 25),
        date(2022, 1, 7),
        None,
        None,
        None,
    ]


def test_epoch_millis_to_date_is_utc_floor(spark):
    df = spark.createDataFrame([(86399999,), (86400000,), (-1,), (None,)], "ms bigint")
    got = [r[0] for r in df.select(C.epoch_millis_to_date("ms")).collect()]
    assert got == [date(1970, 1, 1), date(1970, 1, 2), date(1969, 12, 31), None]


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(
            C.utc_date("ts"), F.unix_micros(C.midnight_utc(F.lit(date(2024, 3, 1))))
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == date(2024, 3, 1)
    assert got[1] == 1_709_251_200_000_000


def test_trim_text_keeps_tabs(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), ("   ",), (None,)], "v string")
    assert [r[0] for r in df.select(C.trim_text("v")).collect()] == ["a b", "\ta\t", "", None]


def test_code_pattern(spark):
    df = spark.createDataFrame([("01",), ("123456",), ("1",), ("1234567",), (" 6201",), ("62a1",), ("12\n",)], "v string")
    assert [r[0] for r in df.select(C.is_code("v")).collect()] == [True, True, False, False, False, False, False]


def test_filter_threshold_inclusive(spark):
    df = spark.createDataFrame(
        [(Decimal("0.799999"),), (Decimal("0.800000"),), (None,)], "p decimal(7,6)"
    )
    assert [r[0] for r in T.filter_threshold(df, "p", Decimal("0.8")).collect()] == [Decimal("0.800000")]


def test_filter_valid(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None), (None, 0), ("d", -3)], "k string, s int")
    assert sorted(r[0] for r in T.filter_valid(df, "k", "s").collect()) == ["a", "d"]


def test_keep_latest_keeps_ties_and_drops_null_groups(spark):
    df = spark.createDataFrame(
        [("g", 2, "x"), ("g", 2, "y"), ("g", 1, "z"), ("g", None, "w"), ("h", None, "v")],
        "k string, o int, v string",
    )
    got = sorted(r.v for r in T.keep_latest(df, ["k"], "o").collect())
    assert got == ["x", "y"]


def test_rank_dense(spark):
    df = spark.createDataFrame([("c", 0.95), ("c", 0.95), ("c", 0.90)], "k string, p double")
    got = sorted(r.r for r in T.rank_dense(df, ["k"], "p", "r").collect())
    assert got == [1, 1, 2]


def test_keep_unique_keys_drops_identical_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 4), ("c", 5)], "k string, v int")
    assert sorted((r.k, r.v) for r in T.keep_unique_keys(df, ["k"]).collect()) == [("b", 2), ("c", 5)]


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = sorted((r.k or "", r.rows) for r in T.duplicate_keys(df, ["k"]).collect())
    assert got == [("", 2), ("a", 2)]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("x", "a", None)], "id string, p string, q string")
    got = sorted(
        (r.label, r.value) for r in T.unpivot_columns(df, ["id"], {"p": 1, "q": 2}, "label", "value").collect()
    )
    assert got == [(1, "a"), (2, None)]


def _defs(spark, rows):
    return spark.createDataFrame(rows, S.RAW_DEFINITIONS)


def test_stage_definitions_invalid_twin_does_not_disqualify(spark):
    raw = _defs(
        spark,
        [
            ("A", "x", "y", 1),
            ("A", "x", "y", 1),
            ("B", " b ", "\tb", 1),
            ("B", "b2", "b2", 2),
            ("C", "c", "c", None),
        ],
    )
    target = spark.createDataFrame([("Z", "z", "z", 0, date(2024, 6, 1))], S.STAGE_DEFINITIONS)
    got = sorted(tuple(r) for r in stage.stage_definitions(raw, target, RUN).collect())
    assert got == [("B", "b", "\tb", 1, date(2025, 1, 1)), ("Z", "z", "z", 0, date(2024, 6, 1))]


def _registry(spark, rows):
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(*r, ts) for r in rows], S.RAW_REGISTRY)


def test_stage_registry_breaks_ties_by_codes(spark):
    raw = _registry(spark, [(2020, 5, "c", "1", "20", None, None), (2020, 5, "c", "1", "10", None, None)])
    target = spark.createDataFrame([], S.STAGE_REGISTRY)
    got = [tuple(r) for r in stage.stage_registry(raw, target).collect()]
    assert got == [("c", "1", "10", None, None, date(2020, 1, 29))]


def test_stage_registry_null_key_loaded_twice_gives_one_row(spark):
    raw = _registry(spark, [(2020, 1, None, None, "10", None, None)])
    once = stage.stage_registry(raw, spark.createDataFrame([], S.STAGE_REGISTRY))
    twice = stage.stage_registry(raw, spark.createDataFrame(once.collect(), S.STAGE_REGISTRY))
    assert twice.count() == 1


def _predictions(spark, rows):
    return spark.createDataFrame(
        [(c, code, Decimal(p) if p is not None else None, v) for c, code, p, v in rows],
        S.RAW_PREDICTIONS,
    )


def test_stage_predictions_falls_back_to_older_model(spark):
    raw = _predictions(spark, [("c", "10", "0.900000", 1), ("c", "20", "0.700000", 2), ("d", "30", "0.950000", None)])
    got = [
        (r.company_id, r.code, r.version)
        for r in stage.stage_predictions(raw, spark.createDataFrame([], S.STAGE_PREDICTIONS), RUN).collect()
    ]
    assert got == [("c", "10", 1)]


def _annotations(spark, rows):
    return spark.createDataFrame(rows, S.RAW_ANNOTATIONS)


DAY1_9H = int(datetime(2020, 1, 1, 9, tzinfo=timezone.utc).timestamp() * 1000)
DAY1_10H = int(datetime(2020, 1, 1, 10, tzinfo=timezone.utc).timestamp() * 1000)
DAY2 = int(datetime(2020, 1, 2, 9, tzinfo=timezone.utc).timestamp() * 1000)


def test_stage_manual_empty_latest_day_removes_company(spark):
    raw = _annotations(spark, [("c", DAY1_9H, "10"), ("c", DAY2, "")])
    assert stage.latest_annotations(raw).count() == 0


def test_stage_manual_recency_is_by_day(spark):
    raw = _annotations(spark, [("c", DAY1_9H, "10"), ("c", DAY1_10H, "")])
    got = [tuple(r) for r in stage.latest_annotations(raw).collect()]
    assert got == [("c", date(2020, 1, 1), "10", None, None)]


def test_stage_manual_case_and_space_make_distinct_companies(spark):
    raw = _annotations(spark, [("abc", DAY1_9H, "10"), ("ABC", DAY1_9H, "20"), ("abc ", DAY1_9H, "30")])
    assert stage.latest_annotations(raw).count() == 3


def test_registry_assignments_keep_best_level_and_drop_branch(spark):
    staged = spark.createDataFrame(
        [("c", "1", "10", None, None, date(2020, 1, 1)), ("c", "2", "20", "10", None, date(2020, 1, 1))],
        S.STAGE_REGISTRY,
    )
    got = sorted((r.code, r.level, r.branch_id) for r in ods.registry_assignments(staged, RUN).collect())
    assert got == [("10", "primary", None), ("20", "primary", None)]


def test_text_length_counts_characters(spark):
    df = spark.createDataFrame([("",), (" ",), ("\tä",), (None,)], "t string")
    got = [r[0] for r in df.select(C.text_length("t")).collect()]
    assert got == [0, 1, 2, None]


def test_filter_nonempty_keeps_a_lone_space(spark):
    df = spark.createDataFrame([("",), (" ",), ("01",), (None,)], "t string")
    assert sorted(r[0] for r in T.filter_nonempty(df, "t").collect()) == [" ", "01"]


def test_project_columns_derives_renames_and_selects(spark):
    df = spark.createDataFrame([("a", 2, "x")], "k string, n int, drop_me string")
    out = T.project_columns(df, {"key": "k", "twice": F.col("n") * 2})
    assert out.columns == ["key", "twice"]
    assert tuple(out.first()) == ("a", 4)


def test_stamp_audit_adds_constants(spark):
    df = spark.createDataFrame([("a", date(2020, 1, 6))], "k string, d date")
    out = T.stamp_audit(df, RUN, source="registry", create=C.midnight_utc("d"))
    row = out.first()
    assert out.columns == ["k", "d", "active", "create_date", "modify_date", "source"]
    assert row.active is True and row.source == "registry"
    assert row.create_date.replace(tzinfo=None) == datetime(2020, 1, 6)
    assert row.modify_date.replace(tzinfo=None) == datetime(2025, 1, 1)


def test_labelled_pairs_keep_label_types_and_nulls(spark):
    df = spark.createDataFrame([("c", "nl", None)], "code string, a string, b string")
    out = df.select("code", F.inline(T.labelled_pairs({0: "a", 1: "b"}, "lang", "text")))
    assert [tuple(r) for r in out.collect()] == [("c", 0, "nl"), ("c", 1, None)]
    assert dict(out.dtypes)["lang"] == "int"


def test_group_max_per_key(spark):
    df = spark.createDataFrame(
        [("a", date(2020, 1, 1)), ("a", date(2021, 1, 1)), (None, date(2019, 1, 1)), ("b", None)],
        "k string, d date",
    )
    got = {r[0]: r[1] for r in T.group_max(df, ["k"], "d", "latest").collect()}
    assert got == {"a": date(2021, 1, 1), None: date(2019, 1, 1), "b": None}


def test_dedup_by_key_variants(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), (None, 1, "z"), (None, 1, "w")],
        "k string, v int, t string",
    )
    assert T.dedup_by_key(df).count() == 4
    by_key = T.dedup_by_key(df, ["k"])
    assert sorted((r.k or "") for r in by_key.collect()) == ["", "a"]
    first = T.dedup_by_key(df, ["k"], [F.col("v").desc(), F.col("t").asc()])
    assert {(r.k, r.t) for r in first.collect()} == {("a", "y"), (None, "w")}


def test_row_count(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    assert T.row_count(df).first()[0] == 3
