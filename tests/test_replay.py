"""Backfills against a literal run-per-date replay, and batch replays against single runs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from strata.plans import ods, replay, stage
from strata.sources import schemas as S
from strata.sources.catalog import read_feed, read_previous
from tests.support import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _mutations(spark):
    # Made-up registry rows: two companies, branches gaining, losing and swapping codes,
    # a NULL branch, a NULL company, a repeated row, a tie on one date and a NULL date.
    rows = [
        (2020, 1, "a", "1", "10", "20", None),
        (2020, 1, "a", "1", "10", "20", None),
        (2020, 1, "a", "2", "20", None, None),
        (2020, 2, "a", "1", "30", None, None),
        (2020, 2, "b", None, "10", "11", "12"),
        (2020, 3, "a", "2", "10", None, None),
        (2020, 3, "a", "2", "05", None, None),
        (2020, 4, None, "9", "10", None, None),
        (2020, 4, "b", None, "11", None, None),
        (2020, 5, "a", "1", "10", "20", None),
        (None, 5, "a", "1", "99", None, None),
    ]
    ts = datetime(2021, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(*r, ts) for r in rows], S.RAW_REGISTRY)


def _literal_replay(spark, raw):
    dated = stage.registry_dated(raw).where(F.col("mutation_date").isNotNull())
    dates = sorted(r[0] for r in dated.select("mutation_date").distinct().collect())
    stage_t = spark.createDataFrame([], S.STAGE_REGISTRY)
    orgs = spark.createDataFrame([], S.ORGANIZATIONS)
    assign = spark.createDataFrame([], S.ASSIGNMENTS)
    snapshots = []
    states = []
    previous = {}
    for d in dates:
        run_ts = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=7)
        batch = dated.where(F.col("mutation_date") == F.lit(d)).drop("mutation_date")
        stage_t = spark.createDataFrame(stage.stage_registry(batch, stage_t).collect(), S.STAGE_REGISTRY)
        orgs = spark.createDataFrame(ods.ods_organizations(stage_t, orgs, run_ts).collect(), S.ORGANIZATIONS)
        assign = spark.createDataFrame(ods.assign_registry(stage_t, assign, run_ts).collect(), S.ASSIGNMENTS)
        now = {(r.code, r.company_id): (r.active, r.level) for r in assign.collect()}
        changed = sum(1 for k, v in now.items() if previous.get(k) != v)
        active = sum(1 for v in now.values() if v[0])
        snapshots.append((d + timedelta(days=7), active, len(now) - active, changed))
        states.append((d, now))
        previous = now
    return orgs, snapshots, states


def test_backfills_match_literal_replay(spark):
    raw = _mutations(spark)
    orgs, snapshots, _ = _literal_replay(spark, raw)
    assert _rows(replay.backfill_organizations(raw)) == _rows(orgs)
    got = [tuple(r) for r in replay.backfill_assignment_snapshots(raw).orderBy("run_date").collect()]
    assert got == snapshots


def _intervals(states):
    """Active intervals per (code, company) and level from the states after each run."""
    out, open_ = [], {}
    for d, now in states:
        for key in set(open_) | {k for k, v in now.items() if v[0]}:
            active, level = now.get(key, (False, None))
            if key in open_ and (not active or open_[key][0] != level):
                out.append((*key, open_[key][0], open_[key][1], d))
                del open_[key]
            if active and key not in open_:
                open_[key] = (level, d)
    out += [(*key, level, start, None) for key, (level, start) in open_.items()]
    return normalize(out)


def test_assignment_history_matches_literal_replay(spark):
    raw = _mutations(spark)
    _, _, states = _literal_replay(spark, raw)
    assert _rows(replay.registry_assignment_history(raw)) == _intervals(states)


def test_backfill_laws(spark, odd_dir):
    raw = read_feed(spark, odd_dir, "registry_mutations")
    orgs = replay.backfill_organizations(raw).collect()
    assert all(r.active for r in orgs)
    assert len({r.company_id for r in orgs}) == len(orgs)
    for r in orgs:
        assert (r.modify_date - r.create_date) == timedelta(days=7)
    snaps = replay.backfill_assignment_snapshots(raw).orderBy("run_date").collect()
    dates = [r.run_date for r in snaps]
    assert dates == sorted(set(dates))
    assert all(r.active >= 0 and r.inactive >= 0 for r in snaps)
    # the history's open intervals are the active assignments after the last run
    history = replay.registry_assignment_history(raw)
    assert history.where("valid_to IS NULL").count() == snaps[-1].active
    assert history.where("valid_to <= valid_from").isEmpty()


def test_batch_replay_of_one_batch_equals_one_run(spark, odd_dir, tmp_path):
    raw = read_feed(spark, odd_dir, "registry_mutations")
    prev = read_previous(spark, odd_dir)
    run_ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    replayed = replay.replay_registry_batches(
        [(raw, run_ts)], prev["stage_registry"], prev["assignments"], str(tmp_path / "replay")
    )
    direct = ods.assign_registry(stage.stage_registry(raw, prev["stage_registry"]), prev["assignments"], run_ts)
    assert _rows(replayed) == _rows(direct)


def test_replaying_the_same_batch_changes_nothing(spark, odd_dir, tmp_path):
    raw = read_feed(spark, odd_dir, "registry_mutations")
    prev = read_previous(spark, odd_dir)
    run_ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    once = replay.replay_registry_batches(
        [(raw, run_ts)], prev["stage_registry"], prev["assignments"], str(tmp_path / "once")
    )
    twice = replay.replay_registry_batches(
        [(raw, run_ts), (raw, run_ts)], prev["stage_registry"], prev["assignments"], str(tmp_path / "twice")
    )
    assert _rows(once) == _rows(twice)


def test_an_old_batch_delivered_again_wins(spark, tmp_path):
    """Early, late and early batch again: the last delivery decides, whatever its date.

    Branches it lacks stay staged, so their assignments are confirmed at its run time.
    """
    early = spark.createDataFrame([(2020, 1, "a", "1", "01", None, None, None)], S.RAW_REGISTRY)
    late = spark.createDataFrame(
        [(2021, 1, "a", "1", "02", None, None, None), (2021, 1, "b", "2", "03", None, None, None)], S.RAW_REGISTRY
    )
    runs = [datetime(2025, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    after = replay.replay_registry_batches(
        list(zip((early, late, early), runs)),
        spark.createDataFrame([], S.STAGE_REGISTRY), spark.createDataFrame([], S.ASSIGNMENTS), str(tmp_path / "runs"),
    )
    found = after.select("code", "company_id", "active", F.day("create_date"), F.day("modify_date"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("01", "a", True, 1, 3), ("02", "a", False, 2, 3), ("03", "b", True, 2, 3)
    ]
