"""Runnable layer jobs: each reads a data folder and returns its table's next state.

A data folder holds the four feeds and the previous tables (see ``strata.sources.catalog``).
Jobs that maintain a table write it to a fresh folder under the session's work folder
(``spark.checkpoint.dir``) and return the table read back from there.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import midnight_utc, year_week_to_date
from strata.operators.merge import merge_insert_deactivate
from strata.plans import guarded, ods, refresh as rf, stage
from strata.plans.evidence import assignment_evidence as evidence_of
from strata.plans.recoding import code_successors, migrate_assignments
from strata.plans.registry import registry_code_changes
from strata.sources import catalog
from strata.sources import schemas as S
from strata.sources.feeds import FeedFile, ingest_raw
from strata.sources.io import cast_to_schema, ensure_tables, new_run_dir, write_and_read, write_tables

# The run time the maintained tables are stamped with unless a caller passes another.
DEFAULT_RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _write(spark: SparkSession, df: DataFrame, name: str, label: str) -> DataFrame:
    return write_and_read(df, rf.table_location(new_run_dir(spark, label), name))


def _staged_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog.read_feed(spark, data_dir, "registry_mutations")
    prev = catalog.read_previous(spark, data_dir)["stage_registry"]
    return stage.stage_registry(raw, prev)


def _staged_definitions(spark: SparkSession, data_dir: str, run_ts: datetime) -> DataFrame:
    raw = catalog.read_feed(spark, data_dir, "code_definitions")
    prev = catalog.read_previous(spark, data_dir)["stage_definitions"]
    return stage.stage_definitions(raw, prev, run_ts)


def stage_definitions(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean the code list feed and upsert it into the stage definitions by code."""
    return _write(spark, _staged_definitions(spark, data_dir, run_ts), "stage_definitions", "stage-definitions")


def stage_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each branch's latest registry mutation into the stage registry table."""
    return _write(spark, _staged_registry(spark, data_dir), "stage_registry", "stage-registry")


def stage_predictions(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace the stage predictions with each company's confident newest-model codes."""
    raw = catalog.read_feed(spark, data_dir, "code_predictions")
    prev = catalog.read_previous(spark, data_dir)["stage_predictions"]
    return _write(spark, stage.stage_predictions(raw, prev, run_ts), "stage_predictions", "stage-predictions")


def stage_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stage annotations with each company's latest-day annotation."""
    raw = catalog.read_feed(spark, data_dir, "manual_annotations")
    prev = catalog.read_previous(spark, data_dir)["stage_annotations"]
    return _write(spark, stage.stage_manual(raw, prev), "stage_annotations", "stage-manual")


def _ods_from_stage_registry(spark, data_dir, name, job, run_ts):
    label = name.replace("_", "-")
    run_dir = new_run_dir(spark, label)
    staged = write_and_read(
        _staged_registry(spark, data_dir), rf.table_location(run_dir, "stage_registry")
    )
    prev = catalog.read_previous(spark, data_dir)[name]
    return write_and_read(job(staged, prev, run_ts), rf.table_location(run_dir, name))


def ods_organizations(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Maintain one operational row per registry company (insert new, soft-delete vanished)."""
    return _ods_from_stage_registry(spark, data_dir, "organizations", ods.ods_organizations, run_ts)


def ods_branches(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Maintain one operational row per registry branch (insert new, soft-delete vanished)."""
    return _ods_from_stage_registry(spark, data_dir, "branches", ods.ods_branches, run_ts)


def ods_descriptions(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Maintain one text per code and language from the stage definitions."""
    run_dir = new_run_dir(spark, "ods-descriptions")
    staged = write_and_read(
        _staged_definitions(spark, data_dir, run_ts),
        rf.table_location(run_dir, "stage_definitions"),
    )
    prev = catalog.read_previous(spark, data_dir)["descriptions"]
    return write_and_read(
        ods.ods_descriptions(staged, prev, run_ts), rf.table_location(run_dir, "descriptions")
    )


def assign_registry_codes(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge each branch's registry code slots into the assignments, tagged registry."""
    return _ods_from_stage_registry(
        spark, data_dir, "assignments", ods.assign_registry, run_ts
    )


def assign_predicted_codes(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Rank each company's staged predictions and merge them into the assignments."""
    run_dir = new_run_dir(spark, "assign-predicted")
    raw = catalog.read_feed(spark, data_dir, "code_predictions")
    prev = catalog.read_previous(spark, data_dir)
    staged = write_and_read(
        stage.stage_predictions(raw, prev["stage_predictions"], run_ts),
        rf.table_location(run_dir, "stage_predictions"),
    )
    return write_and_read(
        ods.assign_predicted(staged, prev["assignments"], run_ts),
        rf.table_location(run_dir, "assignments"),
    )


def assign_manual_codes(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Merge each company's staged annotation into the assignments, tagged manual."""
    run_dir = new_run_dir(spark, "assign-manual")
    raw = catalog.read_feed(spark, data_dir, "manual_annotations")
    prev = catalog.read_previous(spark, data_dir)
    staged = write_and_read(
        stage.stage_manual(raw, prev["stage_annotations"]),
        rf.table_location(run_dir, "stage_annotations"),
    )
    return write_and_read(
        ods.assign_manual(staged, prev["assignments"], run_ts),
        rf.table_location(run_dir, "assignments"),
    )


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
    scoped: bool = True,
    label: str = "refresh",
) -> rf.RunOutput:
    """Run the whole refresh over a data folder into a fresh output folder."""
    feeds = catalog.read_feeds(spark, data_dir)
    previous = catalog.read_previous(spark, data_dir)
    return rf.refresh(spark, feeds, previous, run_ts, new_run_dir(spark, label), scoped=scoped)


def next_assignments(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The assignment table the refresh produces, computed without landing the other layers.

    Assignments depend only on the three company stage tables and the previous assignments.
    Reports that read nothing else skip the raw copies, the definitions, descriptions,
    organizations and branches, and Spark plans the stage and merge steps as one job: each
    stage table has a single reader here, so nothing is computed twice, and the shuffle
    files of each step are what a lost executor recomputes from.
    """
    feeds = catalog.read_feeds(spark, data_dir)
    previous = catalog.read_previous(spark, data_dir)
    staged = rf.build_stage(feeds, previous, run_ts)
    return ods.assign_all(
        staged["stage_registry"],
        staged["stage_predictions"],
        staged["stage_annotations"],
        previous["assignments"],
        run_ts,
    )


def refresh_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main refresh; returns the next assignment table, all three sources active."""
    return run_refresh(spark, data_dir)["assignments"]


def refresh_from_files(
    spark: SparkSession,
    files: Mapping[str, FeedFile],
    previous: Mapping[str, DataFrame],
    out_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> rf.RunOutput:
    """The whole run from delivered files: each is parsed once, into its raw table, and the stage
    tables are built from the raw tables so written. ``files`` is keyed by raw table name."""
    return rf.refresh_landed(spark, ingest_raw(spark, files, out_dir), previous, run_ts, out_dir)


def query_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, register all thirteen tables for SQL, and describe them as found by name."""
    names = rf.name_tables(spark, run_refresh(spark, data_dir, label="named"))
    found = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(name.split("_")[0]).alias("layer"),
            F.lit(",".join(spark.table(name).columns)).alias("column_names"),
            "row_count",
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, found)


def migrate_expired_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the assignments, then move companies from expired codes to their successors.

    The list of successors is stored beside the new assignment table, for review.
    """
    run_dir = new_run_dir(spark, "migrate-codes")
    changes = registry_code_changes(catalog.read_feed(spark, data_dir, "registry_mutations"))
    successors = code_successors(catalog.read_feed(spark, data_dir, "code_definitions"), changes)
    stored = write_tables(
        {
            "successors": (successors, f"{run_dir}/code_successors"),
            "refreshed": (next_assignments(spark, data_dir), f"{run_dir}/refreshed_assignments"),
        }
    )
    migrated = migrate_assignments(stored["refreshed"], stored["successors"], DEFAULT_RUN_TS)
    return write_and_read(migrated, rf.table_location(run_dir, "assignments"))


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, but hold back a source that would lose more than half of its active assignments."""
    feeds, previous = catalog.read_feeds(spark, data_dir), catalog.read_previous(spark, data_dir)
    out_dir = new_run_dir(spark, "guarded")
    return guarded.guarded_refresh(spark, feeds, previous, DEFAULT_RUN_TS, out_dir)["assignments"]


def assignment_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then list each active assignment with the stage rows it rests on."""
    run = run_refresh(spark, data_dir, label="evidence")
    return evidence_of(run["assignments"], run)


def assign_codes_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original assignment order, each source's merge deactivating every absent row."""
    run_dir = new_run_dir(spark, "assign-unscoped")
    feeds = catalog.read_feeds(spark, data_dir)
    previous = catalog.read_previous(spark, data_dir)
    staged = write_tables(
        {
            name: (df, rf.table_location(run_dir, name))
            for name, df in rf.build_stage(feeds, previous, DEFAULT_RUN_TS).items()
            if name in ("stage_registry", "stage_predictions", "stage_annotations")
        }
    )
    out = rf.unscoped_assignments(
        staged["stage_registry"],
        staged["stage_predictions"],
        staged["stage_annotations"],
        previous["assignments"],
        DEFAULT_RUN_TS,
    )
    return write_and_read(out, rf.table_location(run_dir, "assignments"))


def initial_load_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: all thirteen tables are created empty, then the refresh fills them from the
    feeds; returns the first assignment table."""
    run_dir = new_run_dir(spark, "initial-load")
    created = ensure_tables(
        spark,
        {
            name: (rf.table_location(f"{run_dir}/empty", name), schema)
            for name, schema in S.ALL_TABLES.items()
        },
    )
    empty = {name: df for name, df in created.items() if name not in S.RAW_TABLES}
    feeds = catalog.read_feeds(spark, data_dir)
    return rf.refresh(spark, feeds, empty, DEFAULT_RUN_TS, f"{run_dir}/first")["assignments"]


def rerun_same_run_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh twice with the same feeds and run time, the second on the first's
    output; returns the second run's assignment table (equal to the first's)."""
    first = run_refresh(spark, data_dir, label="rerun-first")
    feeds = catalog.read_feeds(spark, data_dir)
    second = rf.refresh(
        spark, feeds, rf.previous_from_run(first), DEFAULT_RUN_TS, new_run_dir(spark, "rerun-second")
    )
    return second["assignments"]


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped after its stage layer, then run again into the same output folder."""
    out_dir = new_run_dir(spark, "restart")
    feeds = catalog.read_feeds(spark, data_dir)
    previous = catalog.read_previous(spark, data_dir)
    rf.refresh(spark, feeds, previous, DEFAULT_RUN_TS, out_dir, stop_after="stage")
    return rf.refresh(spark, feeds, previous, DEFAULT_RUN_TS, out_dir)["assignments"]


def organizations_from_feed(raw_registry: DataFrame, target: DataFrame, run_ts: datetime) -> DataFrame:
    """Organizations straight from the registry feed: one row per distinct non-NULL company,
    created at midnight of its latest mutation date; vanished companies soft-deleted once."""
    source = (
        raw_registry.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.max(year_week_to_date("mutation_year", "mutation_week")).alias("first_seen"))
        .select(
            "company_id",
            F.lit(True).alias("active"),
            midnight_utc("first_seen").alias("create_date"),
            F.lit(run_ts).cast("timestamp").alias("modify_date"),
        )
    )
    return merge_insert_deactivate(cast_to_schema(target, S.ORGANIZATIONS), source, ["company_id"], run_ts)


def organizations_absent_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete organizations missing from the current registry feed and insert new ones."""
    raw = catalog.read_feed(spark, data_dir, "registry_mutations")
    prev = catalog.read_previous(spark, data_dir)["organizations"]
    return _write(spark, organizations_from_feed(raw, prev, DEFAULT_RUN_TS), "organizations", "orgs-from-feed")


def publish_active_assignments(assignments: DataFrame, path: str) -> DataFrame:
    """Replace the folder at ``path`` with the active assignments, partitioned by source.

    A source without active rows leaves no partition behind, so readers of the folder always see
    the last export only.
    """
    columns = ["code", "company_id", "level", "create_date", "modify_date", "source"]
    active = assignments.where(F.col("active")).select(columns)
    return write_and_read(active, path, partition_by=["source"]).select(columns)


def export_active_assignments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the active assignments after a refresh, at ``path`` or in the run's own folder."""
    run = run_refresh(spark, data_dir, label="export")
    return publish_active_assignments(run["assignments"], path or f"{run.out_dir}/export/active_assignments")
