"""Learning from the annotators: probability calibration and code suggestions.

Labels are the annotators' primary codes from the stage annotations. Both jobs first aggregate
raw rows with Spark (to distinct probabilities per version, or to one row per company and
candidate code), so the per-group Python work and the model's training set are bounded by
those aggregates, not by the raw feeds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.predictions import truth
from strata.plans.stage import PREDICTION_THRESHOLD, latest_annotations, latest_registry

CALIBRATION_SCHEMA = "predictor_id int, probability decimal(7,6), calibrated double, rows bigint"


def _make_version_fitter():
    """The per-version isotonic fit as self-contained functions.

    They are defined inside this factory so Spark ships them to the Python workers by value:
    the workers need numpy and pandas, not this package.
    """
    import numpy as np
    import pandas as pd

    def isotonic_fit(values, weights):
        """Weighted least-squares non-decreasing fit (pool adjacent violators), in input order.

        ``values`` must already be ordered by the explanatory variable.
        """
        means: list[float] = []
        wsum: list[float] = []
        sizes: list[int] = []
        for v, w in zip(values.astype(float), weights.astype(float)):
            means.append(v)
            wsum.append(w)
            sizes.append(1)
            while len(means) > 1 and means[-2] > means[-1]:
                w_tot = wsum[-2] + wsum[-1]
                m = (means[-2] * wsum[-2] + means[-1] * wsum[-1]) / w_tot
                means[-2:] = [m]
                wsum[-2:] = [w_tot]
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return np.repeat(np.array(means), np.array(sizes))

    def fit_version(pdf):
        pdf = pdf.sort_values("probability", kind="mergesort")
        fitted = isotonic_fit((pdf["hits"] / pdf["rows"]).to_numpy(), pdf["rows"].to_numpy())
        return pd.DataFrame(
            {
                "predictor_id": pdf["predictor_id"].to_numpy(),
                "probability": pdf["probability"].to_numpy(),
                "calibrated": np.clip(fitted, 0.0, 1.0),
                "rows": pdf["rows"].to_numpy(),
            }
        )

    return isotonic_fit, fit_version


isotonic_fit, _fit_version = _make_version_fitter()


def calibration_points(raw_predictions: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Training rows per (version, distinct probability): row count and matches."""
    labels = truth(raw_annotations)
    # counted before the join, so a company with very many rows moves as few as any other
    counted = (
        raw_predictions.where(
            F.col("predictor_id").isNotNull()
            & F.col("sector_code").isNotNull()
            & F.col("probability").between(0, 1)
        )
        .groupBy("dossier_id", "predictor_id", "sector_code", "probability")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rows = counted.join(labels, counted["dossier_id"] == labels["company_id"])
    return rows.groupBy("predictor_id", "probability").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("sector_code") == F.col("truth"), F.col("rows")).otherwise(0)).alias("hits"),
    )


def calibrate_predictor_probabilities(
    raw_predictions: DataFrame, raw_annotations: DataFrame
) -> DataFrame:
    """Per version, the isotonic map from stated probability to observed match rate.

    A version's group holds one row per distinct probability -- at most 1,000,001 for a
    decimal(7,6) between 0 and 1 -- so the pool-adjacent-violators pass in each group is
    bounded whatever the feed's size, and the versions are fitted in parallel.
    """
    points = calibration_points(raw_predictions, raw_annotations)
    return points.groupBy("predictor_id").applyInPandas(_fit_version, CALIBRATION_SCHEMA)


# ---------------------------------------------------------------- code suggestions

FEATURES = (
    "reg_primary",
    "reg_secondary",
    "reg_tertiary",
    "reg_branch_share",
    "pred_probability",
    "pred_rank_1",
    "pred_in_stage",
    "pred_versions",
)


def candidate_features(
    raw_registry: DataFrame, raw_predictions: DataFrame, run_date: datetime
) -> DataFrame:
    """One row per (company, candidate code) from registry slots and classifier output.

    Registry features: the best slot holding the code over the company's branches and the
    share of branches with it as main code. Classifier features: the highest probability for
    the code over all versions, whether it is a version's top code, whether staging keeps it,
    and how many versions suggest it. The same whatever the ``run_date``.

    Both feeds are first reduced to one row per company, code and version, which bounds a company's
    rows by the code list. These are then dealt out by company once, for all later steps.
    """
    reg = latest_registry(raw_registry).where(F.col("company_id").isNotNull())
    slots = reg.select(
        "company_id",
        F.inline(
            F.array(
                F.struct(F.col("code_primary").alias("code"), F.lit(1).alias("slot")),
                F.struct(F.col("code_secondary").alias("code"), F.lit(2).alias("slot")),
                F.struct(F.col("code_tertiary").alias("code"), F.lit(3).alias("slot")),
            )
        ),
    ).withColumn("code", F.when(F.col("code") != "", F.col("code")))
    # every branch has a main slot, so those without a code are kept to count branches
    held = slots.where(F.col("code").isNotNull() | (F.col("slot") == 1)).groupBy("company_id", "code").agg(
        F.min("slot").alias("_slot"),
        F.count(F.when(F.col("slot") == 1, 1)).alias("_as_main"),
    )
    # rows without a code or with an impossible probability are no candidates, but staging counts them
    valid = F.col("sector_code").isNotNull() & F.col("probability").between(0, 1)
    scored = (
        raw_predictions.where(F.col("dossier_id").isNotNull() & F.col("predictor_id").isNotNull())
        .groupBy(F.col("dossier_id").alias("company_id"), "predictor_id", F.col("sector_code").alias("code"))
        .agg(
            F.max(F.when(valid, F.col("probability"))).alias("_best"),
            F.coalesce(F.max("probability") >= F.lit(PREDICTION_THRESHOLD), F.lit(False)).alias("_confident"),
        )
    )
    version = Window.partitionBy("company_id", "predictor_id").orderBy(F.col("_best").desc_nulls_last(), "code")
    company = Window.partitionBy("company_id")
    rows = (
        held.unionByName(scored, allowMissingColumns=True)
        .repartition("company_id")
        .withColumn("_pos", F.row_number().over(version))
        .withColumn("_branches", F.sum("_as_main").over(company))
        .withColumn("_staged", F.max(F.when(F.col("_confident"), F.col("predictor_id"))).over(company))
    )
    flag = lambda condition: F.max(condition.cast("double"))
    suggested = F.count("_best")
    feats = rows.where(F.col("code").isNotNull()).groupBy("company_id", "code").agg(
        flag(F.col("_slot") == 1).alias("reg_primary"),
        flag(F.col("_slot") == 2).alias("reg_secondary"),
        flag(F.col("_slot") == 3).alias("reg_tertiary"),
        F.max(F.col("_as_main") / F.col("_branches")).alias("reg_branch_share"),
        F.max("_best").cast("double").alias("pred_probability"),
        flag(F.col("_best").isNotNull() & (F.col("_pos") == 1)).alias("pred_rank_1"),
        F.when(suggested > 0, flag(F.col("_confident") & (F.col("predictor_id") == F.col("_staged")))).alias("pred_in_stage"),
        suggested.cast("double").alias("pred_versions"),
    ).fillna(0.0, list(FEATURES))
    # what is left has neither a registry slot nor a possible probability
    return feats.where("pred_versions > 0 or reg_primary + reg_secondary + reg_tertiary > 0")


def labelled_candidates(candidates: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Candidates of annotated companies, labelled 1.0 when the code is their primary code."""
    labels = truth(raw_annotations).where(F.col("company_id").isNotNull())
    return candidates.join(labels, "company_id").withColumn(
        "label", (F.col("code") == F.col("truth")).cast("double")
    )


def fit_suggester(train: DataFrame):
    """A logistic regression over the candidate features (trained by Spark ML)."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )
    return pipe.fit(train)


def top_suggestion(model, candidates: DataFrame) -> DataFrame:
    """Each company's highest-scoring candidate code, ties broken by the least code.

    The window per company holds its candidate codes only, bounded by the code list.
    """
    scored = model.transform(candidates).withColumn(
        "score", vector_to_array("probability")[1]
    )
    w = Window.partitionBy("company_id").orderBy(F.col("score").desc(), F.col("code").asc())
    return (
        scored.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("company_id", F.col("code").alias("suggested_code"), "score")
    )


def suggest_from_candidates(candidates: DataFrame, raw_annotations: DataFrame) -> DataFrame:
    """Train on the annotated companies' candidates and pick each unannotated company's best
    candidate, with the model's probability that it is the primary code."""
    model = fit_suggester(labelled_candidates(candidates, raw_annotations))
    annotated = latest_annotations(raw_annotations).select(F.col("company_id").alias("_a"))
    unannotated = candidates.join(annotated, candidates["company_id"] == annotated["_a"], "left_anti")
    return top_suggestion(model, unannotated)


def suggest_codes_for_unannotated(
    raw_registry: DataFrame,
    raw_predictions: DataFrame,
    raw_annotations: DataFrame,
    run_date: datetime,
) -> DataFrame:
    """Suggest a primary code for every company with candidates but no annotation."""
    return suggest_from_candidates(
        candidate_features(raw_registry, raw_predictions, run_date), raw_annotations
    )
