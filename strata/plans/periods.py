"""Registry statistics over years: moves between divisions, and companies seen in any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.registry import registry_states

#: Registers of a sketch, as a power of two: about 0.8% standard error.
SKETCH_BITS = 14


def branch_flows(raw: DataFrame, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Branches per year by the division they were in a year before and the one they are in.

    A division is the first two characters of the main code, '' without one. What counts is a
    branch's latest state at the end of a year; ``from_division`` is NULL where it had none yet. A
    branch's states are reduced to one per year first, so its window is bounded by the years.
    """
    states = registry_states(raw).where(F.year("state_date") <= last_year)
    yearly = states.groupBy("company_id", "branch_id", F.year("state_date").alias("since")).agg(
        F.max_by(F.struct("main_code"), "state_date").alias("last")
    )
    branch = Window.partitionBy("company_id", "branch_id").orderBy("since")
    division = F.coalesce(F.substring("last.main_code", 1, 2), F.lit(""))
    stays = yearly.withColumn("division", division).select(
        "since", "division", F.lag("division").over(branch).alias("came_from"),
        F.coalesce(F.lead("since").over(branch), F.lit(last_year + 1)).alias("until"),
    )
    begin, end = F.greatest("since", F.lit(first_year)), F.col("until") - 1
    stays = stays.where(begin <= end).withColumn("year", F.explode(F.sequence(begin, end)))
    came_from = F.when(F.col("year") == F.col("since"), F.col("came_from")).otherwise(F.col("division"))
    return stays.groupBy("year", came_from.alias("from_division"), F.col("division").alias("to_division")).agg(
        F.count(F.lit(1)).alias("branches")
    )


BRANCH_FLOWS_SQL = """
WITH dated AS (
    SELECT *, make_date(mutation_year, 1, 1) + (mutation_week - 1) * 7 AS day
    FROM registry_mutations
    WHERE company_id IS NOT NULL AND branch_id IS NOT NULL AND mutation_week IS NOT NULL AND mutation_year IS NOT NULL
), states AS (
    SELECT company_id, branch_id, main_code, day,
        row_number() OVER (PARTITION BY company_id, branch_id, day
                           ORDER BY main_code NULLS LAST, side_code_1 NULLS LAST, side_code_2 NULLS LAST) AS n
    FROM dated
), at_year_end AS (
    SELECT y.year, s.company_id, s.branch_id,
        coalesce(left(arg_max({'code': main_code}, day).code, 2), '') AS division
    FROM generate_series(2014, 2024) AS y(year) JOIN states s ON s.n = 1 AND s.day <= make_date(CAST(y.year AS INT), 12, 31)
    GROUP BY ALL
)
SELECT CAST(now.year AS INT) AS year, before.division AS from_division, now.division AS to_division, count(*) AS branches
FROM at_year_end now LEFT JOIN at_year_end before
    ON before.year = now.year - 1 AND before.company_id = now.company_id AND before.branch_id = now.branch_id
WHERE now.year >= 2015
GROUP BY ALL
"""


def weekly_company_sketches(raw: DataFrame) -> DataFrame:
    """Per mutation year and week a sketch of the companies with a row there.

    Rows without a year, week or company are ignored. A sketch takes a few kilobytes at most,
    however many companies it has seen, and sketches of any weeks can be merged.
    """
    known = raw.where("mutation_year is not null and mutation_week is not null and company_id is not null")
    return known.groupBy("mutation_year", "mutation_week").agg(
        F.hll_sketch_agg("company_id", SKETCH_BITS).alias("companies")
    )


def companies_between(sketches: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> float:
    """Estimated distinct companies from one (year, week) to another, both included."""
    week = F.struct("mutation_year", "mutation_week")
    bound = lambda at: F.struct(F.lit(at[0]).alias("mutation_year"), F.lit(at[1]).alias("mutation_week"))
    within = sketches.where((week >= bound(first)) & (week <= bound(last)))
    found = within.agg(F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("n")).first().n
    return float(found or 0)


def companies_by_years(sketches: DataFrame) -> DataFrame:
    """Estimated distinct companies for every run of years (``from_year``, ``to_year``) present.

    Weeks are merged to years first. Then each year, one row, adds its sketch to the periods it
    lies in; there are as many as pairs of years, whatever the size of the feed.
    """
    yearly = sketches.groupBy("mutation_year").agg(F.hll_union_agg("companies").alias("companies"))
    years = F.array_sort(F.collect_set("mutation_year").over(Window.partitionBy()))
    year = F.col("mutation_year")
    periods = (
        yearly.withColumn("years", years)
        .withColumn("from_year", F.explode(F.filter("years", lambda y: y <= year)))
        .withColumn("to_year", F.explode(F.filter("years", lambda y: y >= year)))
    )
    merged = periods.groupBy("from_year", "to_year").agg(F.hll_union_agg("companies").alias("companies"))
    return merged.select(
        "from_year", "to_year", F.hll_sketch_estimate("companies").cast("double").alias("companies_estimate")
    )
