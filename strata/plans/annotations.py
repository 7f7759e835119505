"""Annotation feed analytics: code-list shapes, revisions, lost annotations, id variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import epoch_millis_to_date, first_token, split_tokens


def annotation_code_counts(raw: DataFrame) -> DataFrame:
    """Annotations per number of ';' pieces, with empty pieces and pieces past the third."""
    parts = split_tokens("code_list")
    shaped = raw.where(F.col("code_list").isNotNull()).select(
        F.size(parts).alias("tokens"),
        F.size(F.filter(parts, lambda x: x == F.lit(""))).alias("_empty"),
    )
    return shaped.groupBy("tokens").agg(
        F.count(F.lit(1)).alias("annotations"),
        F.sum("_empty").cast("long").alias("empty_tokens"),
        F.sum(F.greatest(F.col("tokens") - 3, F.lit(0))).cast("long").alias("lost_tokens"),
    )


def _dated(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("company_id").isNotNull() & F.col("last_modified_date").isNotNull()
    ).withColumns(
        {
            "day": epoch_millis_to_date("last_modified_date"),
            "primary": first_token("code_list"),
        }
    ).where(F.col("day").isNotNull())


def annotations_lost_to_empty_latest(raw: DataFrame) -> DataFrame:
    """Companies whose latest day has only empty first tokens while an earlier day has one.

    One partial aggregation per company: the latest day and the latest day with a non-empty
    first token; the company is listed when the second is earlier than the first.
    """
    nonempty = F.coalesce(F.length("primary") >= 1, F.lit(False))
    per = _dated(raw).groupBy("company_id").agg(
        F.max("day").alias("latest_day"),
        F.max(F.when(nonempty, F.col("day"))).alias("previous_day"),
    )
    return per.where(F.col("previous_day") < F.col("latest_day")).select(
        "company_id", "latest_day", "previous_day"
    )


def manual_annotation_revisions(raw: DataFrame) -> DataFrame:
    """Per company, the days with a usable annotation and how often the primary code changed.

    Each day's primary comes from the row the stage job would pick that day (greatest
    milliseconds, then least code list, after dropping empty primaries). A company's window
    then holds one row per day, bounded by the feed's time span.
    """
    usable = _dated(raw).where(F.length("primary") >= 1)
    w_day = Window.partitionBy("company_id", "day").orderBy(
        F.col("last_modified_date").desc(), F.col("code_list").asc_nulls_last()
    )
    per_day = (
        usable.withColumn("_rn", F.row_number().over(w_day))
        .where(F.col("_rn") == 1)
        .select("company_id", "day", "primary")
    )
    w = Window.partitionBy("company_id").orderBy("day")
    flagged = per_day.withColumn(
        "_changed",
        F.coalesce(F.lag("primary").over(w) != F.col("primary"), F.lit(False)).cast("int"),
    )
    return (
        flagged.groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("_changed").cast("long").alias("revisions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("days") >= 2)
    )


def id_variants_across_feeds(
    raw_annotations: DataFrame, raw_registry: DataFrame, raw_predictions: DataFrame
) -> DataFrame:
    """Annotation ids that match a registry or prediction id only after folding case and
    trimming white space."""
    known = (
        raw_registry.select(F.col("company_id").alias("known_id"))
        .unionByName(raw_predictions.select(F.col("dossier_id").alias("known_id")))
        .where(F.col("known_id").isNotNull())
        .distinct()
    )
    ann = (
        raw_annotations.where(F.col("company_id").isNotNull())
        .groupBy(F.col("company_id").alias("annotation_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    unknown = ann.join(known, ann["annotation_id"] == known["known_id"], "left_anti")
    normalised = unknown.withColumn(
        "_norm", F.lower(F.regexp_replace("annotation_id", r"^\s+|\s+$", ""))
    )
    return normalised.join(known, normalised["_norm"] == known["known_id"]).select(
        "annotation_id", "known_id", "rows"
    )
