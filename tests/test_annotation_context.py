"""Codes known at the moment of an annotation, against SQL and with later deliveries removed."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.jobs import analytics
from strata.plans.annotation_context import CODES_KNOWN_AT_ANNOTATION_SQL, codes_known_at_annotation
from strata.sources.catalog import read_feed, read_input
from tests.support import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(analytics.codes_known_at_annotation(spark, path), path, CODES_KNOWN_AT_ANNOTATION_SQL)


def test_later_deliveries_change_no_row(spark, small_dir):
    cut = datetime(2021, 6, 1, tzinfo=timezone.utc)
    annotations = read_feed(spark, small_dir, "manual_annotations")
    registry = read_feed(spark, small_dir, "registry_mutations")
    deliveries = read_input(spark, small_dir, "prediction_deliveries")
    whole = codes_known_at_annotation(annotations, registry, deliveries)
    early = codes_known_at_annotation(
        annotations, registry.where(F.col("delivered_at") < cut), deliveries.where(F.col("delivered_on") < cut.date())
    )
    before = F.col("annotated_at") < cut
    rows = spark_rows(whole.where(before))
    assert rows == spark_rows(early.where(before))
    assert any(r[3] is not None for r in rows) and any(r[4] is not None for r in rows)
