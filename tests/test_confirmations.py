"""Which classifier results the registry confirms: limits of the period, and a stream that forgets."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from strata.sources import schemas as S
from strata.sources.io import cast_to_schema
from strata.streaming import jobs
from tests.support import spark_rows

# Made-up results of one company.
RESULTS = [(date(2020, 1, day), "a", "62", 1) for day in range(1, 32)]


def _mutations(spark, moments):
    rows = [("a", "62", m) for m in moments]
    return spark.createDataFrame(rows, "company_id string, main_code string, confirmed_at timestamp")


def test_confirmed_from_the_day_of_delivery_until_28_days_later(spark):
    results = spark.createDataFrame(RESULTS, "delivered_on date, dossier_id string, sector_code string, predictor_id int")
    for moment in (datetime(2020, 1, 28), datetime(2020, 1, 31, 23, 59, 59), datetime(2020, 2, 10, 12)):
        found = jobs.confirmations(results, _mutations(spark, [moment.replace(tzinfo=timezone.utc)]))
        expected = [r[0] for r in RESULTS if 0 <= (moment.date() - r[0]).days < 28]
        assert [r.delivered_on for r in found.orderBy("delivered_on").collect()] == expected


def test_rows_in_order_need_no_endless_state(spark, tmp_path):
    base = str(tmp_path)
    found = {}
    for month in range(1, 7):
        results = spark.createDataFrame(
            [(date(2020, month, 1), "a", "62", 0.9, 1)] * 2,
            "delivered_on date, dossier_id string, sector_code string, probability double, predictor_id int",
        )
        cast_to_schema(results, S.PREDICTION_DELIVERIES).write.parquet(f"{base}/results/{month}")
        # Confirmed in odd months only: the others see their mutation at midnight 28 days later, too late.
        day = 5 if month % 2 else 29
        moment = datetime(2020, month, day, tzinfo=timezone.utc)
        mutation = _mutations(spark, [moment]).withColumnRenamed("confirmed_at", "delivered_at")
        empty = {f.name: F.lit(None).cast(f.dataType) for f in S.RAW_REGISTRY if f.name not in mutation.columns}
        cast_to_schema(mutation.withColumns(empty), S.RAW_REGISTRY).write.parquet(f"{base}/mutations/{month}")
        table = jobs.stream_confirmed_predictions(
            spark, f"{base}/results/*", f"{base}/mutations/*", f"{base}/work", lateness="40 days"
        )
        found[date(2020, month, 1)] = moment if month % 2 else None
    rows = {r[0]: r[4] for r in spark_rows(table)}
    assert {d: m and m.day for d, m in rows.items()} == {d: m and m.day for d, m in found.items()}


def test_counterparts_of_any_age_meet_without_state_in_memory(spark, tmp_path):
    base = str(tmp_path)
    days = [date(2015, 3, 1), date(2020, 3, 1)]
    delivered = [[(days[0], "a", "62", 0.9, 1)], [(days[1], "a", "62", 0.9, 1)]]
    # Each run brings the mutation that belongs to the other run's result.
    for run, rows in enumerate(delivered):
        results = spark.createDataFrame(
            rows, "delivered_on date, dossier_id string, sector_code string, probability double, predictor_id int"
        )
        cast_to_schema(results, S.PREDICTION_DELIVERIES).write.parquet(f"{base}/results/{run}")
        moment = datetime(days[1 - run].year, 3, 9, tzinfo=timezone.utc)
        mutation = _mutations(spark, [moment]).withColumnRenamed("confirmed_at", "delivered_at")
        cast_to_schema(mutation, S.RAW_REGISTRY).write.parquet(f"{base}/mutations/{run}")
        table = jobs.stream_confirmed_predictions(spark, f"{base}/results/*", f"{base}/mutations/*", f"{base}/work")
        assert [r[4] is not None for r in sorted(spark_rows(table))] == [bool(run)] * (run + 1)
    assert not list(tmp_path.glob("work/**/state"))
