"""Classifier feed analytics: coverage, histograms, accuracy against annotators, thresholds.

The annotators' truth for a company is the primary code of its stage annotation. Per-company
work first reduces raw rows to one row per (company, version, code) with a partial
aggregation, so a company holding a tenth of all rows (the placeholder dossier) costs at most
versions x codes rows in any later window.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.transforms import keep_first
from strata.plans.stage import PREDICTION_THRESHOLD, latest_annotations, select_predictions

# Thresholds tried when sweeping or tuning the staging threshold: 0.50 to 0.95 by 0.05.
THRESHOLD_GRID = tuple(Decimal(f"0.{p:02d}") for p in range(50, 100, 5))


def truth(raw_annotations: DataFrame) -> DataFrame:
    """One (company_id, truth) row per company with a staged annotation."""
    return latest_annotations(raw_annotations).select(
        "company_id", F.col("code_primary").alias("truth")
    )


def code_scores(raw: DataFrame) -> DataFrame:
    """Highest probability per (dossier, version, code), over rows with all three non-NULL."""
    return (
        raw.where(
            F.col("dossier_id").isNotNull()
            & F.col("predictor_id").isNotNull()
            & F.col("sector_code").isNotNull()
        )
        .groupBy("dossier_id", "predictor_id", "sector_code")
        .agg(F.max("probability").alias("best"))
    )


def ranked_codes(raw: DataFrame) -> DataFrame:
    """Codes per (dossier, version) ordered by highest probability, ties by least code."""
    w = Window.partitionBy("dossier_id", "predictor_id").orderBy(
        F.col("best").desc_nulls_last(), F.col("sector_code").asc()
    )
    return code_scores(raw).withColumn("pos", F.row_number().over(w))


def top_codes(raw: DataFrame) -> DataFrame:
    """The top code per (dossier, version) regardless of threshold."""
    return (
        ranked_codes(raw)
        .where(F.col("pos") == 1)
        .select("dossier_id", "predictor_id", F.col("sector_code").alias("top_code"))
    )


def predictor_version_coverage(raw: DataFrame, run_date) -> DataFrame:
    """Rows, companies, confident rows and rows exactly at the threshold per version, plus
    how many companies the stage selection takes from each version."""
    t = F.lit(PREDICTION_THRESHOLD)
    base = (
        raw.where(F.col("predictor_id").isNotNull())
        .groupBy("predictor_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("dossier_id").alias("companies"),
            F.count(F.when(F.col("probability") >= t, 1)).alias("confident_rows"),
            F.count(F.when(F.col("probability") == t, 1)).alias("at_threshold_rows"),
        )
    )
    used = (
        select_predictions(raw, run_date)
        .groupBy(F.col("version").alias("predictor_id"))
        .agg(F.countDistinct("company_id").alias("companies_used"))
    )
    return base.join(used, "predictor_id", "left").select(
        "predictor_id",
        "rows",
        "companies",
        "confident_rows",
        "at_threshold_rows",
        F.coalesce("companies_used", F.lit(0)).cast("long").alias("companies_used"),
    )


def probability_histogram(raw: DataFrame, buckets: int = 20) -> DataFrame:
    """Rows per version and equal-width probability bucket; 1.0 falls in the last bucket."""
    p = F.col("probability")
    bucket = F.least(F.floor(p * buckets).cast("int"), F.lit(buckets - 1))
    return (
        raw.where(F.col("predictor_id").isNotNull() & p.isNotNull() & p.between(0, 1))
        .groupBy("predictor_id", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "predictor_id",
            "bucket",
            (F.col("bucket").cast("decimal(5,2)") / F.lit(buckets)).cast("decimal(3,2)").alias("lower_bound"),
            "rows",
        )
    )


def predicted_vs_manual_accuracy(raw: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Per version: companies with both a top code and a truth, hits, truth in the top three."""
    top3 = (
        ranked_codes(raw)
        .where(F.col("pos") <= 3)
        .groupBy("dossier_id", "predictor_id")
        .agg(
            F.max(F.when(F.col("pos") == 1, F.col("sector_code"))).alias("top_code"),
            F.collect_list("sector_code").alias("top3"),
        )
    )
    joined = top3.join(truth(raw_annotations), top3["dossier_id"] == F.col("company_id"))
    versions = raw.where(F.col("predictor_id").isNotNull()).select("predictor_id").distinct()
    stats = joined.groupBy("predictor_id").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count(F.when(F.col("top_code") == F.col("truth"), 1)).alias("hits"),
        F.count(F.when(F.array_contains("top3", F.col("truth")), 1)).alias("in_top3"),
    )
    out = versions.join(stats, "predictor_id", "left").select(
        "predictor_id",
        F.coalesce("evaluated", F.lit(0)).cast("long").alias("evaluated"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("in_top3", F.lit(0)).cast("long").alias("in_top3"),
    )
    return out.withColumn(
        "accuracy",
        F.when(F.col("evaluated") > 0, F.col("hits") / F.col("evaluated")).cast("double"),
    )


def _code_maxima(raw: DataFrame) -> DataFrame:
    """Highest probability per (company, version, code); NULL companies and codes are values."""
    return (
        raw.where(F.col("predictor_id").isNotNull())
        .groupBy("dossier_id", "predictor_id", "sector_code")
        .agg(F.max("probability").alias("best"))
    )


def _per_threshold(measures: Callable[[Column, int], dict[str, Column]]) -> Column:
    """One row per threshold of the grid, with ``measures(threshold, its place)`` as columns."""
    rows = []
    for i, value in enumerate(THRESHOLD_GRID):
        t = F.lit(value).cast("decimal(3,2)")
        rows.append(F.struct(t.alias("threshold"), *[c.alias(n) for n, c in measures(t, i).items()]))
    return F.inline(F.array(*rows))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).cast("double")


def threshold_sweep(raw: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Coverage against precision for each threshold on the grid.

    At a threshold, staging takes a company's newest version with a row that reaches it. The
    annotators' code is among the staged ones exactly if the newest version that gives *that code*
    such a row is the same. Both are maxima per company, so one aggregation serves all thresholds.
    """
    t = truth(raw_annotations)
    maxima = _code_maxima(raw.where(F.col("dossier_id").isNotNull()))
    rows = maxima.join(t, maxima["dossier_id"] == t["company_id"], "left")
    version, right = F.col("predictor_id"), F.col("sector_code") == F.col("truth")
    newest = []
    for i, value in enumerate(THRESHOLD_GRID):
        reached = F.col("best") >= F.lit(value)
        newest.append(F.max(F.when(reached, version)).alias(f"staged_{i}"))
        newest.append(F.max(F.when(reached & right, version)).alias(f"right_{i}"))
    companies = rows.groupBy("dossier_id").agg(F.max(F.col("company_id").isNotNull()).alias("has_truth"), *newest)
    counts = []
    for i in range(len(THRESHOLD_GRID)):
        staged = F.col(f"staged_{i}")
        counts.append(F.count(staged).alias(f"companies_{i}"))
        counts.append(F.count(F.when(F.col("has_truth"), staged)).alias(f"with_truth_{i}"))
        counts.append(F.count(F.when(staged == F.col(f"right_{i}"), 1)).alias(f"hits_{i}"))
    names = ("companies", "with_truth", "hits")
    out = companies.agg(*counts).select(_per_threshold(lambda t, i: {n: F.col(f"{n}_{i}") for n in names}))
    return out.withColumn("precision", _ratio(F.col("hits"), F.col("with_truth")))


def tune_threshold_per_version(raw: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Per version, the grid threshold with the best F1 against the annotators (ties: higher).

    Suggested pairs are distinct (company, code) of the version at or above the threshold,
    over labelled companies; recall divides by the labelled companies the version scored.
    Predictions are reduced to one row per pair first and counted for all thresholds at once.
    """
    labels = truth(raw_annotations).where(F.col("company_id").isNotNull())
    maxima = _code_maxima(raw)
    rows = maxima.join(labels, maxima["dossier_id"] == labels["company_id"], "left")
    suggested = F.col("company_id").isNotNull() & F.col("sector_code").isNotNull()
    counts = []
    for i, value in enumerate(THRESHOLD_GRID):
        pair = suggested & (F.col("best") >= F.lit(value))
        counts.append(F.count(F.when(pair, 1)).alias(f"pairs_{i}"))
        counts.append(F.count(F.when(pair & (F.col("sector_code") == F.col("truth")), 1)).alias(f"tp_{i}"))
    versions = rows.groupBy("predictor_id", "company_id").agg(*counts).groupBy("predictor_id").agg(
        F.count("company_id").alias("scored"),
        *[F.sum(f"{n}_{i}").alias(f"{n}_{i}") for i in range(len(THRESHOLD_GRID)) for n in ("pairs", "tp")],
    )
    tried = versions.select(
        "predictor_id", "scored", _per_threshold(lambda t, i: {n: F.col(f"{n}_{i}") for n in ("pairs", "tp")})
    )
    p, r, zero = F.col("precision"), F.col("recall"), F.lit(0.0)
    tried = tried.withColumns(
        {
            "precision": F.coalesce(_ratio(F.col("tp"), F.col("pairs")), zero),
            "recall": F.coalesce(_ratio(F.col("tp"), F.col("scored")), zero),
        }
    ).withColumn("f1", F.when(F.col("tp") > 0, 2 * p * r / (p + r)).otherwise(zero))
    order = [F.col("f1").desc(), F.col("threshold").desc()]
    return keep_first(tried, ["predictor_id"], order).select(
        "predictor_id", F.col("threshold").alias("best_threshold"), "precision", "recall", "f1"
    )


def predictor_version_drift(raw: DataFrame) -> DataFrame:
    """For each version and the next greater one: companies with a top code in both, and how
    many of those top codes changed."""
    tops = top_codes(raw)
    versions = raw.where(F.col("predictor_id").isNotNull()).select("predictor_id").distinct()
    steps = versions.select(
        F.col("predictor_id").alias("from_version"),
        F.lead("predictor_id").over(Window.orderBy("predictor_id")).alias("to_version"),
    ).where(F.col("to_version").isNotNull())
    a = tops.select(
        "dossier_id", F.col("predictor_id").alias("from_version"), F.col("top_code").alias("a")
    )
    b = tops.select(
        "dossier_id", F.col("predictor_id").alias("to_version"), F.col("top_code").alias("b")
    )
    both = a.join(steps, "from_version").join(b, ["dossier_id", "to_version"])
    stats = both.groupBy("from_version", "to_version").agg(
        F.count(F.lit(1)).alias("both"), F.count(F.when(F.col("a") != F.col("b"), 1)).alias("changed")
    )
    out = steps.join(stats, ["from_version", "to_version"], "left").select(
        "from_version",
        "to_version",
        F.coalesce("both", F.lit(0)).cast("long").alias("both"),
        F.coalesce("changed", F.lit(0)).cast("long").alias("changed"),
    )
    return out.withColumn(
        "change_rate", F.when(F.col("both") > 0, F.col("changed") / F.col("both")).cast("double")
    )


def prediction_fallback_companies(raw: DataFrame) -> DataFrame:
    """Companies whose newest model has no confident row: staging falls back or drops them."""
    t = F.lit(PREDICTION_THRESHOLD)
    per = (
        raw.where(F.col("dossier_id").isNotNull())
        .groupBy("dossier_id")
        .agg(
            F.max("predictor_id").alias("newest_version"),
            F.max(F.when(F.col("probability") >= t, F.col("predictor_id"))).alias("used_version"),
        )
    )
    return per.where(
        F.col("used_version").isNull() | (F.col("used_version") < F.col("newest_version"))
    ).select(
        F.col("dossier_id").alias("company_id"),
        "newest_version",
        "used_version",
        F.when(F.col("used_version").isNotNull(), F.lit("fallback"))
        .otherwise(F.lit("dropped"))
        .alias("outcome"),
    )
