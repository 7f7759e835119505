"""Runnable backfills: rebuild tables by replaying the registry history date by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import history, replay
from strata.sources import catalog


def weekly_replay_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organization table a date-by-date replay of the registry feed builds from empty."""
    return replay.backfill_organizations(catalog.read_feed(spark, data_dir, "registry_mutations"))


def weekly_active_assignment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, inactive and changed registry assignments after each run of a date-by-date
    replay of the registry feed from empty tables."""
    return replay.backfill_assignment_snapshots(
        catalog.read_feed(spark, data_dir, "registry_mutations")
    )


def registry_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every registry assignment (code, company and level) over a
    date-by-date replay of the registry feed from empty tables."""
    return replay.registry_assignment_history(
        catalog.read_feed(spark, data_dir, "registry_mutations")
    )


def assignment_history_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which codes each company had, by registry, classifier and annotators, and for how long.

    ``prediction_deliveries`` of the data folder holds the classifier's results by delivery day.
    """
    return history.assignment_history(
        catalog.read_feed(spark, data_dir, "registry_mutations"),
        catalog.read_input(spark, data_dir, "prediction_deliveries"),
        catalog.read_feed(spark, data_dir, "manual_annotations"),
    )
