"""The streaming change-log table against a plain dictionary replaying the same batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.streaming.tables import ChangeLogTable

SCHEMA = "k string, val string"


def _rows(state: dict) -> list:
    return sorted(state.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))


def _read(table, spark, **kw) -> list:
    return sorted(
        [tuple(r) for r in table.read(spark, **kw).collect()],
        key=lambda kv: (kv[0] is None, kv[0] or ""),
    )


@pytest.mark.parametrize("bucket_key", [None, "k"])
def test_change_log_matches_dictionary_model(spark, tmp_path, bucket_key):
    rnd = random.Random(7)
    keys = [None, "a", "b", "c", "d", "e"]
    initial = {None: "n0", "a": "a0", "b": "b0"}
    table = ChangeLogTable(
        str(tmp_path / "t"),
        ["k"],
        lambda: spark.createDataFrame(list(initial.items()), SCHEMA),
        snapshot_every=3,
        bucket_key=bucket_key,
        buckets=4,
    )
    model = dict(initial)
    history = []
    for version in range(8):
        batch = {}
        for k in rnd.sample(keys, 3):
            batch[k] = None if rnd.random() < 0.3 else f"{k}{version}"
        df = spark.createDataFrame(list(batch.items()), SCHEMA)
        table.append_changes(df, version, deleted=F.col("val").isNull())
        if version == 4:
            # a replayed micro-batch rewrites its own version and changes nothing
            table.append_changes(df, version, deleted=F.col("val").isNull())
        for k, v in batch.items():
            if v is None:
                model.pop(k, None)
            else:
                model[k] = v
        history.append(dict(model))
        assert _read(table, spark) == _rows(model), version

    # snapshots were taken every three batches and reads start from them
    assert table.versions(spark, "snapshots") == [2, 5]
    # a restarted stream opens the table afresh and finds the same state from the files
    reopened = ChangeLogTable(
        str(tmp_path / "t"), ["k"], table.initial, snapshot_every=3, bucket_key=bucket_key, buckets=4
    )
    assert reopened.versions(spark, "changes") == list(range(8))
    assert _read(reopened, spark) == _rows(model)
    # any earlier state can still be read
    for version, state in enumerate(history):
        assert _read(table, spark, before=version + 1) == _rows(state), version
    # reading a few keys gives their rows only, NULL key included
    only = spark.createDataFrame([(None,), ("a",)], "k string")
    assert _read(table, spark, only=only) == [kv for kv in _rows(model) if kv[0] in (None, "a")]


def test_change_log_writes_only_changed_rows(spark, tmp_path):
    table = ChangeLogTable(
        str(tmp_path / "t"),
        ["k"],
        lambda: spark.createDataFrame([(str(i), "x") for i in range(100)], SCHEMA),
    )
    table.append_changes(spark.createDataFrame([("7", "y")], SCHEMA), 0)
    written = spark.read.parquet(table.location("changes", 0))
    assert written.count() == 1
    assert table.read(spark).where("k = '7'").select("val").first()[0] == "y"
    assert table.read(spark).count() == 100
