"""Registry feed analytics: code histories, changes, point-in-time states and load profiles.

A branch's *state* on a mutation date is that date's row with the least code triple (main,
side 1, side 2 ascending, NULLs last). States are built by one per-(branch, date) top-1
selection, so a branch's later windows see at most one row per distinct date -- bounded by the
feed's time span, however many raw rows a hot branch carries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import utc_date, year_week_to_date
from strata.operators.transforms import keep_first, keep_latest
from strata.plans.stage import code_triple_order, registry_dated

_TRIPLE = ("main_code", "side_code_1", "side_code_2")


def _triple_differs(prev: list[Column], cur: list[Column]) -> Column:
    out = F.lit(False)
    for p, c in zip(prev, cur):
        out = out | ~p.eqNullSafe(c)
    return out


def registry_states(raw: DataFrame) -> DataFrame:
    """One state per (company_id, branch_id, date); rows without ids or date are ignored."""
    dated = registry_dated(raw).where(
        F.col("mutation_date").isNotNull()
        & F.col("company_id").isNotNull()
        & F.col("branch_id").isNotNull()
    )
    return keep_first(
        dated, ["company_id", "branch_id", "mutation_date"], code_triple_order()
    ).select("company_id", "branch_id", F.col("mutation_date").alias("state_date"), *_TRIPLE)


def registry_code_changes(raw: DataFrame) -> DataFrame:
    """Every state whose main code differs from the branch's previous state (NULL a value)."""
    w = Window.partitionBy("company_id", "branch_id").orderBy("state_date")
    s = registry_states(raw).withColumn("_prev", F.lag("main_code").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return s.where((F.col("_n") > 1) & ~F.col("_prev").eqNullSafe(F.col("main_code"))).select(
        "company_id",
        "branch_id",
        F.col("state_date").alias("change_date"),
        F.col("_prev").alias("previous_code"),
        F.col("main_code").alias("new_code"),
    )


def registry_code_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each branch's code triple: consecutive equal states merge.

    An interval runs from its first date to the next interval's first date (open for the
    current one), so a branch's intervals neither overlap nor leave gaps.
    """
    w = Window.partitionBy("company_id", "branch_id").orderBy("state_date")
    prev = [F.lag(c).over(w) for c in _TRIPLE]
    s = registry_states(raw).withColumn("_n", F.row_number().over(w))
    starts = s.withColumn(
        "_new", (F.col("_n") == 1) | _triple_differs(prev, [F.col(c) for c in _TRIPLE])
    ).where("_new")
    return starts.select(
        "company_id",
        "branch_id",
        F.col("state_date").alias("valid_from"),
        F.lead("state_date").over(w).alias("valid_to"),
        F.col("main_code").alias("code_primary"),
        F.col("side_code_1").alias("code_secondary"),
        F.col("side_code_2").alias("code_tertiary"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def registry_state_as_of(raw: DataFrame, as_of: date) -> DataFrame:
    """Each branch's latest state dated on or before ``as_of``."""
    s = registry_states(raw).where(F.col("state_date") <= F.lit(as_of))
    latest = keep_first(s, ["company_id", "branch_id"], [F.col("state_date").desc()])
    return latest.select(
        "company_id",
        "branch_id",
        "state_date",
        F.col("main_code").alias("code_primary"),
        F.col("side_code_1").alias("code_secondary"),
        F.col("side_code_2").alias("code_tertiary"),
    )


def registry_tie_conflicts(raw: DataFrame) -> DataFrame:
    """Branches whose latest date carries two or more distinct code triples (NULL equal NULL).

    Triples are made distinct per (branch, date) by a partial aggregation first, so repeated
    rows of a hot branch are combined map-side.
    """
    dated = registry_dated(raw).where(F.col("mutation_date").isNotNull())
    triples = dated.select("company_id", "branch_id", "mutation_date", *_TRIPLE).distinct()
    latest = keep_latest(triples, ["company_id", "branch_id"], "mutation_date")
    order_key = F.struct(
        *[x for c in _TRIPLE for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]
    )
    return (
        latest.groupBy("company_id", "branch_id", "mutation_date")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min(order_key).alias("_least"))
        .where(F.col("candidates") >= 2)
        .select(
            "company_id",
            "branch_id",
            F.col("mutation_date").alias("latest_date"),
            "candidates",
            F.col("_least.main_code").alias("kept_main_code"),
        )
    )


def code_churn_companies(raw: DataFrame, min_changes: int = 3) -> DataFrame:
    """Companies with ``min_changes`` or more main-code changes over all their branches."""
    return (
        registry_code_changes(raw)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct("branch_id").alias("branches_changed"),
            F.min("change_date").alias("first_change"),
            F.max("change_date").alias("last_change"),
        )
        .where(F.col("changes") >= min_changes)
    )


def weekly_mutation_volume(raw: DataFrame) -> DataFrame:
    """Mutations per (year, week) with a running total through each year."""
    counts = (
        raw.where(F.col("mutation_year").isNotNull() & F.col("mutation_week").isNotNull())
        .groupBy("mutation_year", "mutation_week")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("branch_id").alias("branches"),
            F.countDistinct("company_id").alias("companies"),
        )
    )
    w = (
        Window.partitionBy("mutation_year")
        .orderBy("mutation_week")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("running_rows", F.sum("rows").over(w))


def late_mutations(raw: DataFrame, max_lag_days: int = 28) -> DataFrame:
    """Rows delivered more than ``max_lag_days`` after their mutation date (repeats kept)."""
    dated = registry_dated(raw).where(F.col("mutation_date").isNotNull())
    return (
        dated.withColumn("lag_days", F.datediff(utc_date("delivered_at"), F.col("mutation_date")))
        .where(F.col("lag_days") > max_lag_days)
        .select(
            "company_id",
            "branch_id",
            "mutation_date",
            "delivered_at",
            "lag_days",
            "main_code",
        )
    )


def dense_rank_desc(df: DataFrame, value: str, alias: str) -> DataFrame:
    """Dense rank of ``value`` descending over the whole table, without a global window.

    The distinct values are ranked (few: k distinct counts need at least k(k+1)/2 rows) and
    joined back, so no single task ever holds every row.
    """
    distinct = df.select(value).distinct()
    ranked = distinct.withColumn(
        alias, F.dense_rank().over(Window.orderBy(F.col(value).desc()))
    ).withColumnRenamed(value, "_v")
    return df.join(ranked, df[value].eqNullSafe(ranked["_v"]), "left").drop("_v")


def company_footprint(raw: DataFrame) -> DataFrame:
    """Each company's branches, mutations and date span."""
    return (
        raw.where(F.col("company_id").isNotNull())
        .withColumn("_d", year_week_to_date("mutation_year", "mutation_week"))
        .groupBy("company_id")
        .agg(
            F.countDistinct("branch_id").alias("branches"),
            F.count(F.lit(1)).alias("mutations"),
            F.min("_d").alias("first_date"),
            F.max("_d").alias("last_date"),
        )
    )


def rank_by_branches(footprint: DataFrame) -> DataFrame:
    """Company footprints ranked by branch count. They are read twice, so pass a stored table."""
    return dense_rank_desc(footprint, "branches", "branch_rank").select(
        "company_id", "branches", "mutations", "first_date", "last_date", "branch_rank"
    )


def branch_code_divergence(stage_registry: DataFrame) -> DataFrame:
    """Companies whose branches hold two or more distinct primary codes, with the most common.

    Counts per (company, code) come from a partial aggregation, so the window per company sees
    one row per distinct code, not one per branch.
    """
    per_code = (
        stage_registry.where(
            F.col("company_id").isNotNull()
            & F.col("branch_id").isNotNull()
            & F.col("code_primary").isNotNull()
        )
        .groupBy("company_id", "code_primary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("company_id")
    ranked = per_code.withColumns(
        {
            "branches": F.sum("n").over(w),
            "distinct_codes": F.count(F.lit(1)).over(w),
            "_rn": F.row_number().over(w.orderBy(F.col("n").desc(), F.col("code_primary").asc())),
        }
    )
    return ranked.where((F.col("_rn") == 1) & (F.col("distinct_codes") >= 2)).select(
        "company_id",
        F.col("branches").cast("long").alias("branches"),
        F.col("distinct_codes").cast("long").alias("distinct_codes"),
        F.col("code_primary").alias("top_code"),
        (F.col("n") / F.col("branches")).cast("double").alias("top_share"),
    )


def registry_branch_moves(raw: DataFrame) -> DataFrame:
    """Branch ids the registry reports under two or more companies, with the dates seen.

    A branch normally belongs to one company; one id under several companies means a move or
    a feed error, and splits the branch into several stage rows.
    """
    dated = registry_dated(raw).where(
        F.col("branch_id").isNotNull()
        & F.col("company_id").isNotNull()
        & F.col("mutation_date").isNotNull()
    )
    return (
        dated.groupBy("branch_id")
        .agg(
            F.countDistinct("company_id").alias("companies"),
            F.count(F.lit(1)).alias("rows"),
            F.min("mutation_date").alias("first_date"),
            F.max("mutation_date").alias("last_date"),
        )
        .where(F.col("companies") >= 2)
    )
