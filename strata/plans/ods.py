"""Stage to operational: entities and code assignments with soft deletes.

Each job takes stage tables and the previous operational table and returns its next state.
Timestamps are written as UTC instants; dates become timestamps at midnight UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import midnight_utc
from strata.operators.merge import merge_insert_deactivate, merge_upsert_deactivate
from strata.operators.transforms import (
    drop_null_rows,
    group_max,
    project_columns,
    rank_dense,
    run_ts_lit,
    stamp_audit,
    unpivot_columns,
)
from strata.sources import schemas as S
from strata.sources.io import cast_to_schema, inline_rows, seed_if_empty

# The language list the operational layer starts with: id, name, active.
LANGUAGE_SEED = ((0, "Dutch", True), (1, "English", True), (2, "German", False))

# Language ids of the two description texts of a code.
DESCRIPTION_LANGUAGES = {"descr_short_nl": 0, "descr_short_en": 1}

# Assignment levels of the three code slots, best first.
SLOT_LEVELS = {"code_primary": "primary", "code_secondary": "secondary", "code_tertiary": "tertiary"}


def ods_language(spark: SparkSession, target: DataFrame, run_ts: datetime) -> DataFrame:
    """Seed the language list when the table is empty; never top up a partly filled table."""
    seed = inline_rows(
        spark, [(i, name, act, run_ts, run_ts) for i, name, act in LANGUAGE_SEED], S.LANGUAGES
    )
    return seed_if_empty(cast_to_schema(target, S.LANGUAGES), seed)


def ods_organizations(stage_registry: DataFrame, target: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per registry company: insert new ones, soft-delete vanished ones once.

    A new company's ``create_date`` is midnight of its latest mutation date. Known companies
    keep their row unchanged, even when inactive (they are never reactivated).
    """
    latest = group_max(stage_registry, ["company_id"], "modify_date", "first_seen")
    source = stamp_audit(latest, run_ts, create=midnight_utc("first_seen")).drop("first_seen")
    return merge_insert_deactivate(cast_to_schema(target, S.ORGANIZATIONS), source, ["company_id"], run_ts)


def ods_branches(stage_registry: DataFrame, target: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per registry branch, keyed by (company_id, branch_id), as for organizations.

    Keying on the pair means a known company's new branch is inserted.
    """
    dated = project_columns(
        stage_registry,
        {"branch_id": "branch_id", "company_id": "company_id", "_date": "modify_date"},
    )
    source = stamp_audit(dated, run_ts, create=midnight_utc("_date")).drop("_date")
    return merge_insert_deactivate(
        cast_to_schema(target, S.BRANCHES), source, ["company_id", "branch_id"], run_ts
    )


def description_rows(stage_definitions: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per code and language with a non-NULL text (empty texts stay)."""
    long = unpivot_columns(
        stage_definitions, ["code"], DESCRIPTION_LANGUAGES, "language_id", "description"
    )
    texts = project_columns(
        drop_null_rows(long),
        {
            "code": "code",
            "language_id": F.col("language_id").cast("int"),
            "description": "description",
        },
    )
    return stamp_audit(texts, run_ts)


def ods_descriptions(stage_definitions: DataFrame, target: DataFrame, run_ts: datetime) -> DataFrame:
    """Upsert texts by (code, language_id), reactivating returning keys and keeping their
    ``create_date``; soft-delete vanished keys once. Status plays no part."""
    return merge_upsert_deactivate(
        cast_to_schema(target, S.DESCRIPTIONS),
        description_rows(stage_definitions, run_ts),
        ["code", "language_id"],
        run_ts,
    )


def _best_slot(df: DataFrame, ids: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Slots to (code, level) rows, keeping the best level per (code, company_id).

    The level is carried as its slot number so the best one is a plain ``min`` in a partial
    aggregation; a company repeating a code over many branches is combined map-side.
    """
    ranks = {c: i for i, c in enumerate(SLOT_LEVELS, start=1)}
    long = unpivot_columns(df, [*ids, *extra], ranks, "slot", "code")
    long = long.where(F.col("code").isNotNull())
    agg = [F.min("slot").alias("slot")] + [F.max(c).alias(c) for c in extra]
    best = long.groupBy("code", "company_id").agg(*agg)
    level = F.element_at(F.array(*[F.lit(v) for v in SLOT_LEVELS.values()]), F.col("slot"))
    return best.withColumn("level", level).drop("slot")


def registry_assignments(stage_registry: DataFrame, run_ts: datetime, source: str = "registry") -> DataFrame:
    """Registry slots as assignments: NULL codes and NULL companies dropped, branch dropped."""
    best = _best_slot(stage_registry.where(F.col("company_id").isNotNull()), ["company_id"])
    return best.select(
        "code",
        "company_id",
        F.lit(None).cast("string").alias("branch_id"),
        F.lit(source).alias("source"),
        "level",
        F.lit(True).alias("active"),
        run_ts_lit(run_ts).alias("create_date"),
        run_ts_lit(run_ts).alias("modify_date"),
    )


def predicted_assignments(
    stage_predictions: DataFrame, run_ts: datetime, source: str = "predicted"
) -> DataFrame:
    """Predictions as assignments; the level is the dense rank by probability, as text.

    The stage table holds one row per company and code, so a company's window is bounded by
    the size of the code list, however many raw rows the company had.
    """
    ranked = rank_dense(stage_predictions, ["company_id"], "probability", "_rank")
    return ranked.select(
        "code",
        "company_id",
        F.lit(None).cast("string").alias("branch_id"),
        F.lit(source).alias("source"),
        F.col("_rank").cast("string").alias("level"),
        F.lit(True).alias("active"),
        run_ts_lit(run_ts).alias("create_date"),
        run_ts_lit(run_ts).alias("modify_date"),
    )


def manual_assignments(
    stage_annotations: DataFrame, run_ts: datetime, source: str = "manual"
) -> DataFrame:
    """Annotation slots as assignments, created at midnight UTC of the annotation day.

    NULL codes are dropped, empty codes stay. A company has one stage row, so the day carried
    through the aggregation is that row's day.
    """
    best = _best_slot(stage_annotations, ["company_id"], extra=["last_modified_date"])
    return best.select(
        "code",
        "company_id",
        F.lit(None).cast("string").alias("branch_id"),
        F.lit(source).alias("source"),
        "level",
        F.lit(True).alias("active"),
        midnight_utc("last_modified_date").alias("create_date"),
        run_ts_lit(run_ts).alias("modify_date"),
    )


def merge_assignments(
    target: DataFrame,
    source: DataFrame,
    run_ts: datetime,
    sources: Sequence[str] | None,
) -> DataFrame:
    """Merge assignment rows by (code, company_id, source).

    A matching key takes the new level, becomes active and keeps its ``create_date``; a new key
    is inserted; an absent active key is soft-deleted once -- but only among target rows whose
    source is in ``sources``. Rows of other sources pass through untouched, without a shuffle.
    ``sources=None`` deactivates absent rows of every source. A source row tagged otherwise than
    ``sources`` raises an error when the merge runs, rather than being left out.
    """
    target = cast_to_schema(target, S.ASSIGNMENTS)
    keys = list(S.KEYS["assignments"])
    if sources is None:
        return merge_upsert_deactivate(target, source, keys, run_ts)
    inside = F.coalesce(F.col("source").isin(list(sources)), F.lit(False))
    tag = F.col("source")
    stray = F.concat(F.lit("assignment of a source outside this merge: "), F.coalesce(tag, F.lit("NULL")))
    in_scope = source.withColumn(
        "source", F.when(tag.isin(list(sources)), tag).otherwise(F.raise_error(stray).cast("string"))
    )
    if set(sources) >= set(S.SOURCES):
        # Every known source is in scope, so (nearly) every target row is: one scan and one
        # join of the target, rows of any other source kept as they are.
        return merge_upsert_deactivate(target, in_scope, keys, run_ts, within=inside)
    merged = merge_upsert_deactivate(target.where(inside), in_scope, keys, run_ts)
    return merged.unionByName(target.where(~inside))


def assign_registry(
    stage_registry: DataFrame, target: DataFrame, run_ts: datetime, source: str = "registry"
) -> DataFrame:
    """Merge registry assignments, tagged ``source``, deactivating only rows with that tag."""
    return merge_assignments(target, registry_assignments(stage_registry, run_ts, source), run_ts, [source])


def assign_predicted(
    stage_predictions: DataFrame, target: DataFrame, run_ts: datetime, source: str = "predicted"
) -> DataFrame:
    """Merge predicted assignments, tagged ``source``, deactivating only rows with that tag."""
    return merge_assignments(target, predicted_assignments(stage_predictions, run_ts, source), run_ts, [source])


def assign_manual(
    stage_annotations: DataFrame, target: DataFrame, run_ts: datetime, source: str = "manual"
) -> DataFrame:
    """Merge manual assignments, tagged ``source``, deactivating only rows with that tag."""
    return merge_assignments(target, manual_assignments(stage_annotations, run_ts, source), run_ts, [source])


def assign_all(
    stage_registry: DataFrame,
    stage_predictions: DataFrame,
    stage_annotations: DataFrame,
    target: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """All three sources in one merge: the union of their assignments, each source's
    deactivation limited to its own rows, so all three stay active side by side.

    Equal to running the three scoped merges one after another, in any order, with one shuffle
    of the assignment table instead of three.
    """
    source = (
        registry_assignments(stage_registry, run_ts)
        .unionByName(predicted_assignments(stage_predictions, run_ts))
        .unionByName(manual_assignments(stage_annotations, run_ts))
    )
    return merge_assignments(target, source, run_ts, list(S.SOURCES))
