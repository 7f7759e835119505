"""Settling and renewing companies' codes: one trusted code each, and moves off expired codes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.transforms import run_ts_lit
from strata.plans.ods import SLOT_LEVELS
from strata.sources import schemas as S
from strata.sources.io import cast_to_schema


def _cases(profile: DataFrame) -> DataFrame:
    """Each company's codes (empty ones as NULL) and how registry and classifier relate."""

    def code(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name))

    codes = profile.select(
        "company_id",
        code("registry_primary").alias("registry"),
        code("predicted_top").alias("predicted"),
        code("manual_primary").alias("manual"),
    )
    registry, predicted = F.col("registry"), F.col("predicted")
    return codes.where(F.coalesce("manual", "registry", "predicted").isNotNull()).withColumn(
        "case",
        F.when(registry == predicted, "agree")
        .when(registry.isNotNull() & predicted.isNotNull(), "disagree")
        .when(registry.isNotNull(), "registry")
        .when(predicted.isNotNull(), "predicted"),
    )


def trusted_codes(profile: DataFrame) -> DataFrame:
    """One code per company, with its basis and how often that basis has proved right.

    The annotators' code is taken as right. Other companies fall into four cases: registry and
    classifier agree, disagree, or only one has a code. Where they disagree, the source wins that
    more often equals the annotators' code on annotated companies of that case (ties: registry).
    ``confidence`` is that share, NULL where no company of the case is annotated.

    ``profile`` is read twice, so pass a stored table.
    """
    companies = _cases(profile)
    # at most four rows, whatever the number of companies
    rates = (
        companies.where(F.col("manual").isNotNull() & F.col("case").isNotNull())
        .groupBy("case")
        .agg(*[F.avg((F.col(s) == F.col("manual")).cast("int")).alias(f"{s}_rate") for s in ("registry", "predicted")])
    )
    annotated = F.col("manual").isNotNull()
    use_predicted = F.col("registry").isNull() | (
        (F.col("case") == "disagree") & F.coalesce(F.col("predicted_rate") > F.col("registry_rate"), F.lit(False))
    )
    return companies.join(F.broadcast(rates), "case", "left").select(
        "company_id",
        F.when(annotated, F.col("manual")).when(use_predicted, F.col("predicted")).otherwise(F.col("registry")).alias("code"),
        F.when(annotated, "manual").otherwise(F.col("case")).alias("basis"),
        F.when(annotated, 1.0)
        .when(use_predicted, F.col("predicted_rate"))
        .otherwise(F.col("registry_rate"))
        .alias("confidence"),
    )


def code_successors(raw_definitions: DataFrame, code_changes: DataFrame) -> DataFrame:
    """The current code that took an expired code's place: ``expired_code``, ``successor``.

    A code is current if the code list has it with status 1 or less, and expired if it only has
    it with a higher one. The successor is the current code to which most branches changed from
    the expired one (ties: the least code); a branch that changed back and forth counts once.
    """
    status = raw_definitions.where("code is not null and status is not null").groupBy("code").agg(F.min("status").alias("status"))
    expired = status.where("status > 1").select(F.col("code").alias("previous_code"))
    current = status.where("status <= 1").select(F.col("code").alias("new_code"))
    moves = (
        code_changes.select("company_id", "branch_id", "previous_code", "new_code")
        .join(expired, "previous_code")
        .join(current, "new_code")
        .distinct()
        .groupBy("previous_code", "new_code")
        .agg(F.count(F.lit(1)).alias("branches"))
    )
    order = Window.partitionBy("previous_code").orderBy(F.col("branches").desc(), "new_code")
    return (
        moves.withColumn("_rn", F.row_number().over(order))
        .where("_rn = 1")
        .select(F.col("previous_code").alias("expired_code"), F.col("new_code").alias("successor"))
    )


def _ranked_level() -> Column:
    """A level with its order first: named levels by slot, ranks by number, unknown ones last."""
    named = F.lit(None).cast("int")
    for place, name in enumerate(SLOT_LEVELS.values(), start=1):
        named = F.when(F.col("level") == name, place).otherwise(named)
    rank = F.coalesce(named, F.col("level").try_cast("int"), F.lit(2**31 - 1))
    return F.struct(rank.alias("rank"), F.col("level").alias("level"))


def migrate_assignments(assignments: DataFrame, successors: DataFrame, run_ts: datetime) -> DataFrame:
    """Move active assignments of expired codes to their successors.

    The old row becomes inactive. The company then holds the successor for the same source,
    active, at the best level among the rows it replaces and its own row if that was active. An
    existing successor row keeps its ``create_date``. All other rows stay as they are.

    ``assignments`` is read twice, so pass a stored table.
    """
    keys = ["code", "company_id", "source"]
    now = run_ts_lit(run_ts)
    rows = cast_to_schema(assignments, S.ASSIGNMENTS)
    marked = rows.join(successors, rows["code"] == successors["expired_code"], "left")
    moving = F.col("active") & F.col("successor").isNotNull()
    arrived = (
        marked.where(moving)
        .groupBy(F.col("successor").alias("to_code"), F.col("company_id").alias("to_company"), F.col("source").alias("to_source"))
        .agg(F.min(_ranked_level()).alias("best"))
    )
    left = marked.withColumns(
        {
            "modify_date": F.when(moving, now).otherwise(F.col("modify_date")),
            "active": F.when(moving, False).otherwise(F.col("active")),
            "_present": F.lit(True),
        }
    ).drop("expired_code", "successor")
    same = (
        F.col("code").eqNullSafe(F.col("to_code"))
        & F.col("company_id").eqNullSafe(F.col("to_company"))
        & F.col("source").eqNullSafe(F.col("to_source"))
    )
    both = left.join(arrived, same, "full_outer")
    hit, new = F.col("best").isNotNull(), F.col("_present").isNull()
    own = F.when(F.col("active"), _ranked_level())
    changed = {
        **{k: F.when(new, F.col(t)).otherwise(F.col(k)) for k, t in zip(keys, ("to_code", "to_company", "to_source"))},
        "level": F.when(hit, F.least(own, F.col("best"))["level"]).otherwise(F.col("level")),
        "active": F.when(hit, True).otherwise(F.col("active")),
        "create_date": F.when(new, now).otherwise(F.col("create_date")),
        "modify_date": F.when(hit, now).otherwise(F.col("modify_date")),
    }
    return both.select(*[changed.get(c, F.col(c)).alias(c) for c in S.ASSIGNMENTS.fieldNames()])
