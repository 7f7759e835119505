"""What each active assignment rests on."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.ods import SLOT_LEVELS

_KEYS = ("code", "company_id", "source")


def _held_codes(staged: DataFrame, *others: str) -> DataFrame:
    """One row per stage row and distinct code in its slots."""
    slots = F.array_distinct(F.array(*SLOT_LEVELS))
    return staged.select("company_id", *others, F.explode(slots).alias("code"))


def assignment_evidence(assignments: DataFrame, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Active assignments with their evidence from the stage tables of the same run.

    A registry code rests on the branches that hold it and the latest of their mutation dates, a
    predicted one on a model version and its probability, a manual one on the day of the annotation.
    """
    registry = _held_codes(staged["stage_registry"], "modify_date").groupBy("company_id", "code").agg(
        F.count(F.lit(1)).alias("branches"), F.max("modify_date").alias("evidence_date")
    )
    predicted = staged["stage_predictions"].select("company_id", "code", "version", "probability")
    manual = _held_codes(staged["stage_annotations"], "last_modified_date").withColumnRenamed("last_modified_date", "evidence_date")
    found = [
        df.withColumn("source", F.lit(source))
        for source, df in (("registry", registry), ("predicted", predicted), ("manual", manual))
    ]
    evidence = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    evidence = evidence.withColumnsRenamed({k: f"its_{k}" for k in _KEYS})
    active = assignments.where("active").select(*_KEYS, "level")
    match = [active[k].eqNullSafe(evidence[f"its_{k}"]) for k in _KEYS]
    return active.join(evidence, match, "left").select(
        *_KEYS, "level", "branches", "evidence_date", "version", "probability"
    )


ASSIGNMENT_EVIDENCE_SQL = """
WITH slots AS (
    SELECT DISTINCT company_id, branch_id, modify_date, unnest([code_primary, code_secondary, code_tertiary]) AS code
    FROM stage_registry
), held AS (
    SELECT company_id, code, count(*) AS branches, max(modify_date) AS evidence_date FROM slots GROUP BY ALL
)
SELECT a.code, a.company_id, a.source, a.level,
    CASE WHEN a.source = 'registry' THEN h.branches END AS branches,
    CASE a.source WHEN 'registry' THEN h.evidence_date WHEN 'manual' THEN m.last_modified_date END AS evidence_date,
    CASE WHEN a.source = 'predicted' THEN p.version END AS version,
    CASE WHEN a.source = 'predicted' THEN p.probability END AS probability
FROM assignments a
LEFT JOIN held h ON h.company_id IS NOT DISTINCT FROM a.company_id AND h.code IS NOT DISTINCT FROM a.code
LEFT JOIN stage_predictions p ON p.company_id IS NOT DISTINCT FROM a.company_id AND p.code IS NOT DISTINCT FROM a.code
LEFT JOIN stage_annotations m ON m.company_id IS NOT DISTINCT FROM a.company_id
WHERE a.active
"""
