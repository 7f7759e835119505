"""Data-quality checks over the feeds: validation rules, duplicates, unknown codes, previews.

Validation tags each row with the first rule it breaks (``reason``, NULL for a clean row), so
clean and quarantined rows together are exactly the input. Checks never drop rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    PLACEHOLDER_COMPANY_ID,
    epoch_millis_to_date,
    is_code,
    is_company_id,
    split_tokens,
    trim_text,
)
from strata.operators.merge import merge_outcome
from strata.operators.transforms import dedup_by_key, duplicate_keys, filter_valid, row_count
from strata.plans.stage import clean_definitions, latest_registry

# Annotation times outside this window are implausible (epoch milliseconds, UTC).
ANNOTATION_TIME_MIN = 946_684_800_000  # 2000-01-01 00:00:00
ANNOTATION_TIME_MAX = 1_924_991_999_999  # 2030-12-31 23:59:59.999


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition holds, else NULL.

    A failure condition that evaluates to NULL counts as passing.
    """
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _bad_code(c: str) -> Column:
    return F.col(c).isNotNull() & ~is_code(c)


def registry_rules() -> list[tuple[str, Column]]:
    """Rules for registry mutations, in the order they are checked."""
    y, w, m = F.col("mutation_year"), F.col("mutation_week"), F.col("main_code")
    return [
        ("null_company", F.col("company_id").isNull()),
        ("null_branch", F.col("branch_id").isNull()),
        ("bad_year", y.isNull() | ~y.between(1900, 2100)),
        ("bad_week", w.isNull() | ~w.between(1, 53)),
        ("no_main_code", m.isNull() | (m == "")),
        ("bad_code", _bad_code("main_code") | _bad_code("side_code_1") | _bad_code("side_code_2")),
    ]


def prediction_rules() -> list[tuple[str, Column]]:
    """Rules for classifier predictions, in the order they are checked."""
    p = F.col("probability")
    return [
        ("null_company", F.col("dossier_id").isNull()),
        ("placeholder_company", F.col("dossier_id") == F.lit(PLACEHOLDER_COMPANY_ID)),
        ("null_code", F.col("sector_code").isNull()),
        ("bad_code", ~is_code("sector_code")),
        ("null_version", F.col("predictor_id").isNull()),
        ("bad_version", F.col("predictor_id") < 1),
        ("null_probability", p.isNull()),
        ("bad_probability", (p < 0) | (p > 1)),
    ]


def annotation_rules() -> list[tuple[str, Column]]:
    """Rules for human annotations, in the order they are checked."""
    ms = F.col("last_modified_date")
    tokens = split_tokens("code_list")
    return [
        ("null_company", F.col("company_id").isNull()),
        ("bad_company", ~is_company_id("company_id")),
        ("null_time", ms.isNull()),
        ("bad_time", (ms < ANNOTATION_TIME_MIN) | (ms > ANNOTATION_TIME_MAX)),
        ("empty_codes", F.col("code_list").isNull() | (F.col("code_list") == "")),
        ("bad_codes", F.exists(tokens, lambda t: ~is_code(t))),
    ]


def tag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """All input columns plus ``reason``, the first failed rule or NULL."""
    return df.withColumn("reason", first_failed_rule(rules))


def feed_duplicate_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct rows (NULL equal NULL), groups repeated and surplus rows."""
    parts = []
    for name, df in feeds.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.sum("_n").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_groups"),
            ).select(
                F.lit(name).alias("feed"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                "distinct_rows",
                "repeated_groups",
                (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows"))
                .cast("long")
                .alias("surplus_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def dedup_feed_by_key(predictions: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per declared feed key (NULL a key value), any one row per key.

    ``dropDuplicates`` is planned as a partial aggregation, so a hot key is reduced map-side.
    """
    p = dedup_by_key(predictions, ["dossier_id", "predictor_id"]).select(
        F.lit("code_predictions").alias("feed"),
        F.col("dossier_id").alias("key_1"),
        F.col("predictor_id").cast("string").alias("key_2"),
        F.col("sector_code").alias("value_1"),
        F.col("probability").cast("string").alias("value_2"),
    )
    a = dedup_by_key(annotations, ["company_id", "last_modified_date"]).select(
        F.lit("manual_annotations").alias("feed"),
        F.col("company_id").alias("key_1"),
        F.col("last_modified_date").cast("string").alias("key_2"),
        F.col("code_list").alias("value_1"),
        F.lit(None).cast("string").alias("value_2"),
    )
    return p.unionByName(a)


# Keys each stage merge matches on, per feed.
MERGE_KEYS = {
    "code_definitions": ("code",),
    "registry_mutations": ("company_id", "branch_id"),
    "code_predictions": ("dossier_id", "sector_code"),
    "manual_annotations": ("company_id",),
}


def merge_source_duplicate_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Keys that occur in two or more raw rows, per feed (NULL equal NULL)."""
    parts = []
    for name, df in feeds.items():
        keys = MERGE_KEYS[name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
        parts.append(
            duplicate_keys(df, keys).select(F.lit(name).alias("feed"), key_text.alias("key_text"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and whether it is empty, counted by Spark (no driver-side loop of rows)."""
    parts = [
        row_count(df).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("is_empty", F.col("row_count") == 0)


def feed_codes(
    raw_registry: DataFrame, raw_predictions: DataFrame, raw_annotations: DataFrame
) -> DataFrame:
    """Every code value the three company feeds carry, with its feed and company id."""
    reg = raw_registry.select(
        F.lit("registry_mutations").alias("feed"),
        "company_id",
        F.explode(F.array("main_code", "side_code_1", "side_code_2")).alias("code"),
    )
    pred = raw_predictions.select(
        F.lit("code_predictions").alias("feed"),
        F.col("dossier_id").alias("company_id"),
        F.col("sector_code").alias("code"),
    )
    ann = raw_annotations.select(
        F.lit("manual_annotations").alias("feed"),
        "company_id",
        F.explode(split_tokens("code_list")).alias("code"),
    )
    return reg.unionByName(pred).unionByName(ann)


def unknown_codes_in_feeds(
    known_codes: DataFrame,
    raw_registry: DataFrame,
    raw_predictions: DataFrame,
    raw_annotations: DataFrame,
) -> DataFrame:
    """Feed codes missing from the staged definitions, per feed, with occurrences and
    companies. NULL and empty codes are ignored; codes compare exactly."""
    codes = feed_codes(raw_registry, raw_predictions, raw_annotations).where(
        F.col("code").isNotNull() & (F.col("code") != "")
    )
    known = known_codes.select(F.col("code").alias("_known")).distinct()
    unknown = codes.join(known, codes["code"] == known["_known"], "left_anti")
    return unknown.groupBy("feed", "code").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("company_id").alias("companies"),
    )


def definitions_dropped_codes(raw: DataFrame) -> DataFrame:
    """Codes with two or more valid rows (which staging drops), with their text variety."""
    valid = filter_valid(raw, "code", "status")
    per_valid = valid.groupBy("code").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.countDistinct(
            F.struct(trim_text("descr_short_nl"), trim_text("descr_short_en"))
        ).alias("distinct_texts"),
    ).where(F.col("valid_rows") >= 2)
    per_all = raw.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).alias("all_rows")
    )
    return per_valid.join(per_all, "code").select("code", "valid_rows", "distinct_texts", "all_rows")


def stage_merge_preview(
    raw_definitions: DataFrame,
    prior_definitions: DataFrame,
    raw_registry: DataFrame,
    prior_registry: DataFrame,
    run_date: date | datetime,
) -> DataFrame:
    """Inserts, updates (changed or not) and untouched rows the two upserting stage merges
    would produce, computed without writing anything."""
    plans = {
        "definitions": merge_outcome(
            prior_definitions, clean_definitions(raw_definitions, run_date), ["code"]
        ),
        "registry": merge_outcome(
            prior_registry, latest_registry(raw_registry), ["company_id", "branch_id"]
        ),
    }
    parts = []
    for name, outcome in plans.items():
        parts.append(
            outcome.agg(
                F.count(F.when(F.col("outcome") != "untouched", 1)).alias("source_rows"),
                F.count(F.when(F.col("outcome") == "insert", 1)).alias("inserts"),
                F.count(F.when(F.col("outcome") == "update", 1)).alias("updates"),
                F.count(F.when(F.col("changed"), 1)).alias("changed"),
                F.count(F.when(F.col("outcome") == "untouched", 1)).alias("untouched"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)



def definition_text_changes(
    raw_definitions: DataFrame, prior_definitions: DataFrame, run_date: date | datetime
) -> DataFrame:
    """Codes whose cleaned feed row would change the text or status the stage table holds,
    old and new side by side, for review before the upsert overwrites them."""
    new = clean_definitions(raw_definitions, run_date).select(
        F.col("code").alias("_code"),
        F.col("descr_short_nl").alias("new_descr_short_nl"),
        F.col("descr_short_en").alias("new_descr_short_en"),
        F.col("status").alias("new_status"),
    )
    old = prior_definitions.select(
        "code",
        F.col("descr_short_nl").alias("old_descr_short_nl"),
        F.col("descr_short_en").alias("old_descr_short_en"),
        F.col("status").alias("old_status"),
    )
    j = old.join(new, old["code"] == new["_code"])
    differs = (
        ~F.col("old_descr_short_nl").eqNullSafe(F.col("new_descr_short_nl"))
        | ~F.col("old_descr_short_en").eqNullSafe(F.col("new_descr_short_en"))
        | ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )
    return j.where(differs).select(
        "code",
        "old_descr_short_nl",
        "new_descr_short_nl",
        "old_descr_short_en",
        "new_descr_short_en",
        "old_status",
        "new_status",
    )
