"""Where the input tables live and how they map onto the layers.

A data folder holds the four feeds and the tables a previous run left behind, one Parquet table
per name (``<data_dir>/<name>.parquet``). The previous tables become the merge targets of the
next run; tables the folder lacks start empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources import schemas as S
from strata.sources.io import cast_to_schema, empty_table

# Feed table names and the raw table each lands in.
FEEDS = {
    "code_definitions": "raw_definitions",
    "registry_mutations": "raw_registry",
    "code_predictions": "raw_predictions",
    "manual_annotations": "raw_annotations",
}

# Tables a previous run left behind and the table each one is the previous state of.
PREVIOUS = {
    "prior_definition_state": "stage_definitions",
    "prior_registry_state": "stage_registry",
    "prior_organizations": "organizations",
    "prior_branches": "branches",
    "prior_assignments": "assignments",
    "prior_descriptions": "descriptions",
}

INPUT_TABLES = tuple(FEEDS) + tuple(PREVIOUS)


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed under its raw layer's declared schema."""
    return cast_to_schema(read_input(spark, data_dir, name), S.RAW_TABLES[FEEDS[name]])


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four feeds keyed by the raw table they land in."""
    return {raw: read_feed(spark, data_dir, name) for name, raw in FEEDS.items()}


def read_previous(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The previous state of all nine maintained tables, keyed by our table names.

    Tables without a previous copy (the language list, the two fully replaced stage tables)
    start empty.
    """
    prev = {
        ours: cast_to_schema(read_input(spark, data_dir, name), S.ALL_TABLES[ours])
        for name, ours in PREVIOUS.items()
    }
    for name in ("stage_predictions", "stage_annotations", "languages"):
        prev[name] = empty_table(spark, S.ALL_TABLES[name])
    return prev
