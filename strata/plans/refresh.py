"""The refresh: four feeds and the previous tables through raw, stage and operational layers.

One run time is used by every step. The raw tables are the feeds cast to their declared
schemas, so the stage tables are computed from those same typed feeds and written in the same
round of concurrent Spark jobs as the raw copies; the five operational tables follow once the
stage layer is on disk. Each round is read back from its files before the next one starts,
which cuts lineage (a lost executor only repeats the current round) and lets the three
readers of the stage registry table share one copy.

A run reads the previous tables where they are and writes every table to a new output folder,
so a failed run leaves the previous tables intact. Rerunning into the same folder replaces
whatever a stopped run left there; nothing is appended twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.plans import ods, stage
from strata.sources import schemas as S
from strata.sources.io import cast_to_schema, name_table, write_tables


@dataclass(frozen=True)
class RunOutput:
    """Where a run wrote its tables, and the tables read back."""

    out_dir: str
    tables: Mapping[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def table_location(out_dir: str, name: str) -> str:
    """Folder of one table in a run's output: ``<out_dir>/<layer>/<table>``."""
    return f"{out_dir.rstrip('/')}/{S.LAYER_OF[name]}/{name}"



def raw_frames(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four raw tables: the feeds as delivered (every row, repeats included), typed."""
    return {name: cast_to_schema(feeds[name], schema) for name, schema in S.RAW_TABLES.items()}


def land_raw(feeds: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Replace the four raw tables with the feeds as delivered."""
    return write_tables(
        {name: (df, table_location(out_dir, name)) for name, df in raw_frames(feeds).items()}
    )


def build_stage(
    raw: Mapping[str, DataFrame], previous: Mapping[str, DataFrame], run_ts: datetime
) -> dict[str, DataFrame]:
    """The next state of the four stage tables (not yet written)."""
    return {
        "stage_definitions": stage.stage_definitions(
            raw["raw_definitions"], previous["stage_definitions"], run_ts
        ),
        "stage_registry": stage.stage_registry(raw["raw_registry"], previous["stage_registry"]),
        "stage_predictions": stage.stage_predictions(
            raw["raw_predictions"], previous["stage_predictions"], run_ts
        ),
        "stage_annotations": stage.stage_manual(
            raw["raw_annotations"], previous["stage_annotations"]
        ),
    }


def build_ods(
    spark: SparkSession,
    staged: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame],
    run_ts: datetime,
    scoped: bool = True,
) -> dict[str, DataFrame]:
    """The next state of the five operational tables (not yet written).

    With ``scoped`` (the default) the three assignment sources are merged at once, each one
    deactivating only its own rows. Without it the sources run one after another, registry,
    predicted, manual, each deactivating every absent row whatever its source -- the original
    order, which leaves only manual rows active.
    """
    reg, pred, man = (
        staged["stage_registry"],
        staged["stage_predictions"],
        staged["stage_annotations"],
    )
    if scoped:
        assignments = ods.assign_all(reg, pred, man, previous["assignments"], run_ts)
    else:
        assignments = unscoped_assignments(reg, pred, man, previous["assignments"], run_ts)
    return {
        "languages": ods.ods_language(spark, previous["languages"], run_ts),
        "organizations": ods.ods_organizations(reg, previous["organizations"], run_ts),
        "branches": ods.ods_branches(reg, previous["branches"], run_ts),
        "descriptions": ods.ods_descriptions(
            staged["stage_definitions"], previous["descriptions"], run_ts
        ),
        "assignments": assignments,
    }


def unscoped_assignments(
    stage_registry: DataFrame,
    stage_predictions: DataFrame,
    stage_annotations: DataFrame,
    target: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Registry, then predicted, then manual, each merge deactivating every absent row."""
    out = ods.merge_assignments(target, ods.registry_assignments(stage_registry, run_ts), run_ts, None)
    out = ods.merge_assignments(out, ods.predicted_assignments(stage_predictions, run_ts), run_ts, None)
    return ods.merge_assignments(out, ods.manual_assignments(stage_annotations, run_ts), run_ts, None)


def refresh(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame],
    run_ts: datetime,
    out_dir: str,
    stop_after: str | None = None,
    scoped: bool = True,
) -> RunOutput:
    """Run the refresh and write all thirteen tables under ``out_dir``.

    ``feeds`` is keyed by raw table name, ``previous`` by the nine maintained table names.
    ``stop_after`` ('raw' or 'stage') ends the run after that layer is written, for staged
    deployments; running again into the same ``out_dir`` completes it.
    """
    written: dict[str, DataFrame] = {}
    raw = raw_frames(feeds)
    if stop_after == "raw":
        written.update(land_raw(feeds, out_dir))
        return RunOutput(out_dir, written)
    layer = {name: (df, table_location(out_dir, name)) for name, df in raw.items()}
    stage_frames = build_stage(raw, previous, run_ts)
    layer.update({name: (df, table_location(out_dir, name)) for name, df in stage_frames.items()})
    written.update(write_tables(layer))
    staged = {name: written[name] for name in stage_frames}
    if stop_after == "stage":
        return RunOutput(out_dir, written)
    ods_tables = build_ods(spark, staged, previous, run_ts, scoped)
    written.update(
        write_tables({name: (df, table_location(out_dir, name)) for name, df in ods_tables.items()})
    )
    return RunOutput(out_dir, written)


def refresh_landed(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    previous: Mapping[str, DataFrame],
    run_ts: datetime,
    out_dir: str,
) -> RunOutput:
    """The stage and operational layers of a run whose four raw tables are stored already."""
    written = dict(raw)
    for build in (
        lambda: build_stage(raw, previous, run_ts),
        lambda: build_ods(spark, written, previous, run_ts),
    ):
        written.update(write_tables({name: (df, table_location(out_dir, name)) for name, df in build().items()}))
    return RunOutput(out_dir, written)


def table_name(table: str) -> str:
    """The name under which SQL finds a run's table: its layer first, e.g. ``ods_assignments``."""
    if table == "stage_annotations":
        return "stage_manual"
    layer = S.LAYER_OF[table]
    return table if table.startswith(f"{layer}_") else f"{layer}_{table}"


def name_tables(spark: SparkSession, run: RunOutput) -> list[str]:
    """Register a run's tables for SQL; names of an earlier run then show this one. Returns them."""
    for table in run.tables:
        name_table(spark, table_name(table), table_location(run.out_dir, table))
    return [table_name(table) for table in run.tables]


def previous_from_run(run: RunOutput) -> dict[str, DataFrame]:
    """A finished run's maintained tables, as the previous state of the next run."""
    return {name: run[name] for name in S.ALL_TABLES if name not in S.RAW_TABLES}
