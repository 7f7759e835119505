"""How long branches keep their main code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.registry import registry_states
from strata.plans.stage import registry_dated


def main_code_spells(raw: DataFrame) -> DataFrame:
    """Every stretch of time in which a branch keeps one main code: ``division``, ``weeks``, ``ended``.

    A branch's last stretch has not ended; it lasts at least until the newest mutation of the feed.
    Time without a main code is no stretch, but its begin ends the one before. A division is the
    first two characters of the code.
    """
    branch = Window.partitionBy("company_id", "branch_id").orderBy("state_date")
    code = F.coalesce("main_code", F.lit(""))
    states = registry_states(raw).select("company_id", "branch_id", "state_date", code.alias("code"))
    starts = states.withColumn("before", F.lag("code").over(branch)).where("before is null or before <> code")
    dated = registry_dated(raw).where("company_id is not null and branch_id is not null")
    newest = dated.agg(F.max("mutation_date").alias("newest"))  # one row
    spells = starts.withColumn("until", F.lead("state_date").over(branch)).where("code <> ''").crossJoin(F.broadcast(newest))
    return spells.select(
        F.substring("code", 1, 2).alias("division"),
        F.floor(F.date_diff(F.coalesce("until", "newest"), "state_date") / 7).cast("int").alias("weeks"),
        F.col("until").isNotNull().alias("ended"),
    )


def code_retention(raw: DataFrame) -> DataFrame:
    """Share of branches per division that still have their main code after a number of weeks.

    This is the Kaplan-Meier estimate: a branch counts as ``at_risk`` for as long as it was observed,
    so codes that are still in use are neither left out nor taken as changed. One row per division
    and number of weeks after which a code ``changed``.
    """
    leaving = main_code_spells(raw).groupBy("division", "weeks").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("ended").alias("changed")
    )
    # Windows over one row per week: their size is bounded by the years that the feed spans.
    weeks = Window.partitionBy("division").orderBy("weeks")
    onwards = weeks.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = leaving.withColumn("at_risk", F.sum("leaving").over(onwards)).withColumn("kept", 1 - F.col("changed") / F.col("at_risk"))
    share = F.when(F.min("kept").over(so_far) > 0, F.exp(F.sum(F.ln("kept")).over(so_far))).otherwise(0.0)
    return kept.withColumn("share_kept", share).where("changed > 0").select("division", "weeks", "at_risk", "changed", "share_kept")


CODE_RETENTION_SQL = """
WITH dated AS (
    SELECT *, make_date(mutation_year, 1, 1) + (mutation_week - 1) * 7 AS day
    FROM registry_mutations
    WHERE company_id IS NOT NULL AND branch_id IS NOT NULL AND mutation_week IS NOT NULL AND mutation_year IS NOT NULL
), states AS (
    SELECT company_id, branch_id, day, coalesce(main_code, '') AS code
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY company_id, branch_id, day
                               ORDER BY main_code NULLS LAST, side_code_1 NULLS LAST, side_code_2 NULLS LAST) = 1
), numbered AS (
    SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY company_id, branch_id ORDER BY day) AS spell
    FROM (SELECT *, coalesce(code <> lag(code) OVER (PARTITION BY company_id, branch_id ORDER BY day), false) AS changed FROM states)
), begins AS (
    SELECT company_id, branch_id, spell, min(day) AS begin, any_value(code) AS code FROM numbered GROUP BY ALL
), spells AS (
    SELECT left(a.code, 2) AS division, b.begin IS NOT NULL AS ended,
        (coalesce(b.begin, (SELECT max(day) FROM states)) - a.begin) // 7 AS weeks
    FROM begins a LEFT JOIN begins b
        ON b.company_id = a.company_id AND b.branch_id = a.branch_id AND b.spell = a.spell + 1
    WHERE a.code <> ''
), changes AS (
    SELECT division, weeks, count(*) AS changed FROM spells WHERE ended GROUP BY ALL
), counted AS (
    SELECT c.division, c.weeks, count(*) AS at_risk, any_value(c.changed) AS changed
    FROM changes c JOIN spells s ON s.division = c.division AND s.weeks >= c.weeks
    GROUP BY ALL
)
SELECT division, CAST(weeks AS INT) AS weeks, at_risk, changed,
    product(1 - changed / at_risk) OVER (PARTITION BY division ORDER BY weeks) AS share_kept
FROM counted
"""
