"""Raw to stage: clean each feed and bring its stage table up to date.

Each job takes the raw feed (and, for the two upserting tables, the previous stage table) and
returns the stage table's next state. Step order is part of the meaning and is noted per job.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    epoch_millis_to_date,
    split_slots,
    text_length,
    trim_text,
    year_week_to_date,
)
from strata.operators.merge import merge_sync, merge_upsert
from strata.operators.transforms import (
    filter_nonempty,
    filter_threshold,
    filter_valid,
    keep_first,
    keep_latest,
    keep_unique_keys,
    run_date_lit,
)

# Confidence a prediction needs to reach the stage layer (inclusive).
PREDICTION_THRESHOLD = Decimal("0.800000")


def clean_definitions(raw: DataFrame, run_date: date | datetime) -> DataFrame:
    """Valid, trimmed definitions whose code occurs once among the valid rows.

    Filter first, then trim, then drop repeated codes: an invalid twin does not disqualify a
    code, while two valid rows (identical copies included) drop it entirely. Codes compare
    exactly, untrimmed.
    """
    valid = filter_valid(raw, "code", "status").select(
        "code",
        trim_text("descr_short_nl").alias("descr_short_nl"),
        trim_text("descr_short_en").alias("descr_short_en"),
        "status",
    )
    return keep_unique_keys(valid, ["code"]).select(
        "code", "descr_short_nl", "descr_short_en", "status", run_date_lit(run_date).alias("modify_date")
    )


def stage_definitions(raw: DataFrame, target: DataFrame, run_date: date | datetime) -> DataFrame:
    """Upsert the cleaned definitions by code; codes the feed no longer carries stay."""
    return merge_upsert(target, clean_definitions(raw, run_date), ["code"])


def registry_dated(raw: DataFrame) -> DataFrame:
    """Registry rows with their mutation date (1 January plus ``(week - 1) * 7`` days)."""
    return raw.withColumn("mutation_date", year_week_to_date("mutation_year", "mutation_week"))


def code_triple_order() -> list:
    """Tie-break among rows of one date: the three codes ascending, NULLs last."""
    return [
        F.col("main_code").asc_nulls_last(),
        F.col("side_code_1").asc_nulls_last(),
        F.col("side_code_2").asc_nulls_last(),
    ]


def latest_registry(raw: DataFrame) -> DataFrame:
    """Each branch's latest mutation, one row per (company_id, branch_id), NULL a key value.

    Rows without a date are dropped; among rows of the latest date the least code triple wins.
    The output is fully determined by the order, so the pick is deterministic.
    """
    dated = registry_dated(raw).where(F.col("mutation_date").isNotNull())
    latest = keep_first(
        dated, ["company_id", "branch_id"], [F.col("mutation_date").desc(), *code_triple_order()]
    )
    return latest.select(
        "company_id",
        "branch_id",
        F.col("main_code").alias("code_primary"),
        F.col("side_code_1").alias("code_secondary"),
        F.col("side_code_2").alias("code_tertiary"),
        F.col("mutation_date").alias("modify_date"),
    )


def stage_registry(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert each branch's latest mutation; the feed wins even over a later target date.

    ``modify_date`` is the mutation date, not the run date. Branches absent from the feed stay.
    """
    return merge_upsert(target, latest_registry(raw), ["company_id", "branch_id"])


def select_predictions(
    raw: DataFrame, run_date: date | datetime, threshold: Decimal = PREDICTION_THRESHOLD
) -> DataFrame:
    """Each company's confident predictions from its newest model that has any.

    The threshold applies first, so an older model wins when the newest has no confident row.
    Rows are first reduced to one per (company, version, code) with the highest probability --
    a partial aggregation, so a company holding many rows is cut down map-side to at most
    versions x codes rows -- and only then ranked per company.
    """
    confident = filter_threshold(raw, "probability", threshold).where(
        F.col("predictor_id").isNotNull()
    )
    per_code = confident.groupBy("dossier_id", "predictor_id", "sector_code").agg(
        F.max("probability").alias("probability")
    )
    picked = keep_latest(per_code, ["dossier_id"], "predictor_id")
    return picked.select(
        F.col("dossier_id").alias("company_id"),
        F.col("sector_code").alias("code"),
        F.col("predictor_id").alias("version"),
        "probability",
        run_date_lit(run_date).alias("modify_date"),
    )


def stage_predictions(
    raw: DataFrame,
    target: DataFrame,
    run_date: date | datetime,
    threshold: Decimal = PREDICTION_THRESHOLD,
) -> DataFrame:
    """Replace the stage predictions with the current selection (full sync)."""
    return merge_sync(target, select_predictions(raw, run_date, threshold), ["company_id", "code"])


def dated_annotations(raw: DataFrame) -> DataFrame:
    """Annotations with their UTC day and code slots; rows without a date are dropped."""
    primary, secondary, tertiary = split_slots("code_list")
    return raw.select(
        "company_id",
        "last_modified_date",
        "code_list",
        epoch_millis_to_date("last_modified_date").alias("day"),
        primary.alias("code_primary"),
        secondary.alias("code_secondary"),
        tertiary.alias("code_tertiary"),
    ).where(F.col("day").isNotNull())


def annotation_order() -> list:
    """Which annotation of a day counts: one with a primary code, the latest, the least list."""
    empty = F.coalesce(text_length("code_primary") < 1, F.lit(True))
    return [empty.asc(), F.col("last_modified_date").desc(), F.col("code_list").asc_nulls_last()]


def latest_annotations(raw: DataFrame) -> DataFrame:
    """Each company's annotation from its latest day, split into three code slots.

    Per company (exact text, NULL a key value) only the latest UTC day counts. Among that day's
    rows, one with a non-empty primary code is preferred, then the greatest milliseconds, then
    the least code list. If even the preferred row has an empty primary, the whole day is empty
    and the company gets no row: earlier days never stand in. One ``row_number() = 1`` pass.
    """
    best = keep_first(dated_annotations(raw), ["company_id"], [F.col("day").desc(), *annotation_order()])
    return filter_nonempty(best, "code_primary").select(
        "company_id",
        F.col("day").alias("last_modified_date"),
        "code_primary",
        "code_secondary",
        "code_tertiary",
    )


def stage_manual(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Replace the stage annotations with each company's latest-day annotation (full sync)."""
    return merge_sync(target, latest_annotations(raw), ["company_id"])
