"""Reports over the operational tables: per-company profiles, per-code counts, run reports.

All reports read the assignment table a refresh produced (and, for run reports, the table
before it). Per-company and per-code work uses partial aggregations; windows are keyed by
source or code, so each window group is bounded by the size of the code list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources import schemas as S

# Levels that mark a source's main code: 'primary' for registry and manual, rank '1' for
# predicted.
PRIMARY_LEVELS = ("primary", "1")

# Source pairs compared in the agreement summary, with the profile columns they compare.
SOURCE_PAIRS = {
    "registry-manual": ("registry_primary", "manual_primary"),
    "registry-predicted": ("registry_primary", "predicted_top"),
    "manual-predicted": ("manual_primary", "predicted_top"),
}


def active_assignments(assignments: DataFrame) -> DataFrame:
    """Active rows with a code."""
    return assignments.where(F.col("active") & F.col("code").isNotNull())


def company_code_profile(assignments: DataFrame) -> DataFrame:
    """One row per company: its primary code per source, the source count and code count."""
    a = active_assignments(assignments).where(F.col("company_id").isNotNull())

    def least(source: str, level: str) -> Column:
        return F.min(F.when((F.col("source") == source) & (F.col("level") == level), F.col("code")))

    return a.groupBy("company_id").agg(
        least("registry", "primary").alias("registry_primary"),
        least("manual", "primary").alias("manual_primary"),
        least("predicted", "1").alias("predicted_top"),
        F.countDistinct("source").cast("int").alias("sources"),
        F.countDistinct("code").cast("int").alias("codes"),
    )


def source_agreement_summary(profile: DataFrame) -> DataFrame:
    """Per source pair, how many companies agree, differ, or have only one of the two codes."""

    def outcome(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        return (
            F.when(x.isNotNull() & y.isNotNull() & (x == y), F.lit("agree"))
            .when(x.isNotNull() & y.isNotNull(), F.lit("differ"))
            .when(x.isNotNull(), F.lit("only_first"))
            .when(y.isNotNull(), F.lit("only_second"))
        )

    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("pair"), outcome(a, b).alias("outcome"))
            for name, (a, b) in SOURCE_PAIRS.items()
        ]
    )
    return (
        profile.select(F.inline(pairs))
        .where(F.col("outcome").isNotNull())
        .groupBy("pair", "outcome")
        .agg(F.count(F.lit(1)).alias("companies"))
    )


def conflicting_primary_codes(profile: DataFrame) -> DataFrame:
    """Companies whose registry and manual primary codes differ, with the classifier's hint."""
    r, m, p = F.col("registry_primary"), F.col("manual_primary"), F.col("predicted_top")
    return profile.where(r.isNotNull() & m.isNotNull() & (r != m)).select(
        "company_id",
        "registry_primary",
        "manual_primary",
        "predicted_top",
        F.when(p == r, F.lit("registry")).when(p == m, F.lit("manual")).alias("predicted_sides_with"),
    )


def companies_per_code(assignments: DataFrame) -> DataFrame:
    """Companies holding each code actively, per source, ranked within the source."""
    counts = (
        active_assignments(assignments)
        .groupBy("source", "code")
        .agg(
            F.countDistinct("company_id").alias("companies"),
            F.countDistinct(
                F.when(F.col("level").isin(*PRIMARY_LEVELS), F.col("company_id"))
            ).alias("primary_companies"),
        )
    )
    w = Window.partitionBy("source").orderBy(F.col("companies").desc())
    return counts.withColumn("code_rank", F.dense_rank().over(w))


def division_rollup(assignments: DataFrame) -> DataFrame:
    """Companies and assignments per two-digit division and source, with source and grand
    totals, from one ``rollup``; a company counts once per group."""
    a = active_assignments(assignments).where(F.col("company_id").isNotNull())
    a = a.withColumn("division", F.substring("code", 1, 2))
    g = (
        a.rollup("source", "division")
        .agg(
            F.countDistinct("company_id").alias("companies"),
            F.count(F.lit(1)).alias("assignments"),
            F.grouping_id().alias("_g"),
        )
    )
    grain = (
        F.when(F.col("_g") == 0, F.lit("division"))
        .when(F.col("_g") == 1, F.lit("source"))
        .otherwise(F.lit("all"))
    )
    return g.select(grain.alias("grain"), "source", "division", "companies", "assignments")


def _pairs_within(members: DataFrame, group: Sequence[str], block: int) -> DataFrame:
    """Every pair ``code_a < code_b`` of codes in the same group, split into hash blocks.

    A group with k codes spreads them over ``s = ceil(k / block)`` buckets and the self-join
    runs per (group, bucket of the first code, bucket of the second code), so no join group
    ever holds more than about ``block`` codes per side, however large the group.
    """
    k = F.count(F.lit(1)).over(Window.partitionBy(*group))
    sized = members.withColumn("_s", F.ceil(k / F.lit(block)).cast("int")).withColumn(
        "_b", F.pmod(F.xxhash64("code"), F.col("_s")).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = sized.select(*group, F.col("code").alias("code_a"), F.col("_b").alias("_i"), every.alias("_j"))
    right = sized.select(*group, F.col("code").alias("code_b"), F.col("_b").alias("_j"), every.alias("_i"))
    return (
        left.join(right, [*group, "_i", "_j"])
        .where(F.col("code_a") < F.col("code_b"))
        .select(*group, "code_a", "code_b")
    )


def code_cooccurrence_pairs(
    assignments: DataFrame, min_companies: int = 2, block: int = 512
) -> DataFrame:
    """Companies holding each pair of distinct codes at once, across all sources, for pairs
    held by at least ``min_companies`` (two or more) companies.

    A company holding more than ``block`` codes (the placeholder id holds thousands) is never
    expanded into all of its pairs: a pair it holds reaches the output only when another
    company holds the pair too. Pairs are counted in three parts:

    * companies with at most ``block`` codes list their pairs (at most ``block**2 / 2`` each),
      counted by a partial aggregation;
    * pairs no such company holds can only reach the output through two large companies, so
      they are listed from the codes each pair of large companies shares;
    * every candidate pair then looks up how many large companies hold both of its codes.

    Listing work is thus bounded by the small companies' pairs plus the pairs large companies
    share, never by the square of one company's code set.
    """
    if min_companies < 2:
        raise ValueError("min_companies must be at least 2")
    sets = (
        active_assignments(assignments)
        .where(F.col("company_id").isNotNull())
        .select("company_id", "code")
        .distinct()
    )
    sized = sets.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("company_id")))
    small = sized.where(F.col("_k") <= block).select("company_id", "code")
    large = sized.where(F.col("_k") > block).select("company_id", "code")

    small_counts = (
        _pairs_within(small, ["company_id"], block)
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("_small"))
    )
    shared = (
        large.select(F.col("company_id").alias("_c1"), "code")
        .join(large.select(F.col("company_id").alias("_c2"), "code"), "code")
        .where(F.col("_c1") < F.col("_c2"))
    )
    shared_pairs = _pairs_within(shared, ["_c1", "_c2"], block).select("code_a", "code_b")
    # Only pairs whose two codes are both held by some large company need the lookup. Those
    # codes are a subset of the code list, so the filter is a semi join that adaptive
    # execution broadcasts when it measures the set small, without moving the pair counts.
    large_codes = large.select("code").distinct()
    looked_up = (
        small_counts.select("code_a", "code_b")
        .join(large_codes.select(F.col("code").alias("code_a")), "code_a", "left_semi")
        .join(large_codes.select(F.col("code").alias("code_b")), "code_b", "left_semi")
        .unionByName(shared_pairs)
        .distinct()
    )
    holders_a = large.select(F.col("company_id").alias("_c"), F.col("code").alias("code_a"))
    holders_b = large.select(F.col("company_id").alias("_c"), F.col("code").alias("code_b"))
    large_counts = (
        looked_up.join(holders_a, "code_a")
        .join(holders_b, ["_c", "code_b"])
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("_large"))
    )
    # Both sides are grouped by the pair, so the full outer join needs no further shuffle.
    total = F.coalesce(F.col("_small"), F.lit(0)) + F.coalesce(F.col("_large"), F.lit(0))
    return (
        small_counts.join(large_counts, ["code_a", "code_b"], "full_outer")
        .select("code_a", "code_b", total.cast("long").alias("companies"))
        .where(F.col("companies") >= min_companies)
    )


def assignment_level_distribution(assignments: DataFrame) -> DataFrame:
    """Active and inactive rows per source and level, with active companies."""
    return assignments.groupBy("source", "level").agg(
        F.count(F.when(F.col("active"), 1)).alias("active"),
        F.count(F.when(~F.col("active"), 1)).alias("inactive"),
        F.countDistinct(F.when(F.col("active"), F.col("company_id"))).alias("companies"),
    )


def _before_after(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Outer join of a table's two states by its keys (NULL equal NULL), markers per side."""
    b = before.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.col("active").alias("_b_active"),
        F.col("level").alias("_b_level") if "level" in before.columns else F.lit(None).alias("_b_level"),
        F.lit(True).alias("_in_b"),
    )
    a = after.select(
        *keys,
        F.col("active").alias("_a_active"),
        F.col("level").alias("_a_level") if "level" in after.columns else F.lit(None).alias("_a_level"),
        F.lit(True).alias("_in_a"),
    )
    cond = reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[f"_b_{k}"]) for k in keys])
    j = a.join(b, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys],
        F.col("_in_b").isNotNull().alias("in_before"),
        F.col("_in_a").isNotNull().alias("in_after"),
        F.coalesce("_b_active", F.lit(False)).alias("was_active"),
        F.coalesce("_a_active", F.lit(False)).alias("is_active"),
        "_b_level",
        "_a_level",
    )


def assignment_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh did to each assignment key: inserted, deactivated, reactivated,
    level changed, refreshed (active, same level) or unchanged (inactive both times)."""
    keys = list(S.KEYS["assignments"])
    j = _before_after(before, after, keys)
    change = (
        F.when(~F.col("in_before"), F.lit("inserted"))
        .when(F.col("was_active") & ~F.col("is_active"), F.lit("deactivated"))
        .when(~F.col("was_active") & F.col("is_active"), F.lit("reactivated"))
        .when(
            F.col("was_active") & ~F.col("_b_level").eqNullSafe(F.col("_a_level")),
            F.lit("level_changed"),
        )
        .when(F.col("was_active"), F.lit("refreshed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "code",
        "company_id",
        "source",
        change.alias("change"),
        F.col("_b_level").alias("old_level"),
        F.col("_a_level").alias("new_level"),
    )


def soft_delete_summary(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per operational table (and assignment source): inserts, soft deletes, reactivations
    and the active and inactive rows after the run."""
    parts = []
    for name, (before, after) in pairs.items():
        keys = list(S.KEYS[name])
        j = _before_after(before, after, keys)
        source = F.col("source") if name == "assignments" else F.lit(None).cast("string")
        parts.append(
            j.where(F.col("in_after"))
            .groupBy(source.alias("source"))
            .agg(
                F.count(F.when(~F.col("in_before"), 1)).alias("inserted"),
                F.count(F.when(F.col("in_before") & F.col("was_active") & ~F.col("is_active"), 1)).alias("deactivated"),
                F.count(F.when(F.col("in_before") & ~F.col("was_active") & F.col("is_active"), 1)).alias("reactivated"),
                F.count(F.when(F.col("is_active"), 1)).alias("active_after"),
                F.count(F.when(~F.col("is_active"), 1)).alias("inactive_after"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_assigned_codes(assignments: DataFrame, stage_definitions: DataFrame) -> DataFrame:
    """Active assigned codes missing from the staged definitions, per code and source.

    The definitions are the code list (bounded in size), so the anti join is broadcast when
    Spark measures it small enough and shuffled otherwise.
    """
    known = stage_definitions.select(F.col("code").alias("_known")).distinct()
    a = active_assignments(assignments)
    orphans = a.join(known, a["code"] == known["_known"], "left_anti")
    return orphans.groupBy("code", "source").agg(
        F.countDistinct("company_id").alias("companies"), F.count(F.lit(1)).alias("rows")
    )


def code_description_lookup(assignments: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each active assignment with its active English text, else its active Dutch text."""
    d = descriptions.where(F.col("active") & (F.length("description") >= 1))
    texts = d.groupBy(F.col("code").alias("_code")).agg(
        F.max(F.when(F.col("language_id") == 1, F.col("description"))).alias("_en"),
        F.max(F.when(F.col("language_id") == 0, F.col("description"))).alias("_nl"),
    )
    a = assignments.where(F.col("active"))
    j = a.join(texts, a["code"] == texts["_code"], "left")
    return j.select(
        "code",
        "company_id",
        "source",
        "level",
        F.coalesce("_en", "_nl").alias("description"),
        F.when(F.col("_en").isNotNull(), F.lit(1))
        .when(F.col("_nl").isNotNull(), F.lit(0))
        .cast("int")
        .alias("language_id"),
    )


def descriptions_missing_language(descriptions: DataFrame) -> DataFrame:
    """Codes with an active text in exactly one of Dutch (0) and English (1)."""
    per = (
        descriptions.where(F.col("active") & F.col("language_id").isin(0, 1))
        .groupBy("code")
        .agg(
            F.max(F.col("language_id") == 0).alias("_nl"),
            F.max(F.col("language_id") == 1).alias("_en"),
        )
    )
    return per.where(F.col("_nl") != F.col("_en")).select(
        "code",
        F.when(F.col("_nl"), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("present_language"),
        F.when(F.col("_nl"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("missing_language"),
    )


def registry_to_manual_code_map(profile: DataFrame) -> DataFrame:
    """For each registry primary code, the annotators' most common primary code for the same
    companies (ties: least code), with support, total and confidence."""
    both = profile.where(F.col("registry_primary").isNotNull() & F.col("manual_primary").isNotNull())
    pairs = both.groupBy("registry_primary", "manual_primary").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("registry_primary")
    ranked = pairs.withColumns(
        {
            "total": F.sum("n").over(w),
            "_rn": F.row_number().over(w.orderBy(F.col("n").desc(), F.col("manual_primary").asc())),
        }
    )
    return ranked.where(F.col("_rn") == 1).select(
        F.col("registry_primary").alias("registry_code"),
        F.col("manual_primary").alias("manual_code"),
        F.col("n").alias("support"),
        F.col("total").cast("long").alias("total"),
        (F.col("n") / F.col("total")).cast("double").alias("confidence"),
    )


def sample_companies(profile: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of companies: each is kept when a seeded hash of its id
    falls below ``fraction``. The decision depends only on the id and the seed, never on
    partitioning, so every stratum is sampled at the same rate."""
    scale = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("company_id")), F.lit(scale))
    return profile.where(u < F.lit(int(round(fraction * scale))))
