"""A refresh that recomputes only the companies whose delivered rows changed.

Feeds are delivered whole, yet few companies change between two runs. Each run keeps a fingerprint
of every company's distinct rows in each feed. The next run compares fingerprints, recomputes the
companies that differ by the same stage and operational steps as a full refresh, and rewrites only
the buckets of the stored tables that hold such a company. All other rows stay exactly as they
were, files included.

Code definitions do not belong to a company. They and their descriptions are small and are brought
up to date in every run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import refresh as rf
from strata.sources import schemas as S
from strata.sources.buckets import BucketedTables, bucket_of
from strata.sources.io import write_and_read, write_tables

#: The feeds with rows of companies: the column that names the company, and when rows arrived,
#: which says nothing about the company.
COMPANY_FEEDS = {
    "raw_registry": ("company_id", "delivered_at"),
    "raw_predictions": ("dossier_id", None),
    "raw_annotations": ("company_id", None),
}
#: Maintained tables with rows of companies, and those without.
COMPANY_TABLES = ("stage_registry", "stage_predictions", "stage_annotations", "organizations", "branches", "assignments")
SHARED_TABLES = ("stage_definitions", "languages", "descriptions")
BUCKETS = 64


@dataclass(frozen=True)
class IncrementalRun:
    """What a run left: the company tables by bucket, the shared tables and the fingerprints."""

    out_dir: str
    companies: BucketedTables
    shared: Mapping[str, DataFrame]
    fingerprints: DataFrame

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """One of the nine maintained tables."""
        return self.shared[name] if name in self.shared else self.companies.read(spark, name, S.ALL_TABLES[name])


def open_run(spark: SparkSession, out_dir: str) -> IncrementalRun:
    """A finished run, found by its output folder."""
    return IncrementalRun(
        out_dir, BucketedTables.load(spark, f"{out_dir}/layout"),
        {name: spark.read.parquet(rf.table_location(out_dir, name)) for name in SHARED_TABLES},
        spark.read.parquet(f"{out_dir}/fingerprints"),
    )


def company_fingerprints(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per company and feed the number of its distinct rows and a digest of them.

    Rows are reduced to hashes first and to distinct ones by a partial aggregation, so a company with
    many rows costs no more than others. NULL is a company like any other.
    """
    parts = []
    for feed, (company, arrival) in COMPANY_FEEDS.items():
        columns = [c for c in S.RAW_TABLES[feed].fieldNames() if c != arrival]
        # hashes skip NULLs, so the places of NULLs are hashed too
        values = [*columns, *[F.col(c).isNull() for c in columns]]
        rows = feeds[feed].select(
            F.col(company).alias("company_id"), F.lit(feed).alias("feed"),
            F.xxhash64(F.lit("a"), *values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"),
        )
        parts.append(rows.distinct())
    return reduce(DataFrame.unionByName, parts).groupBy("company_id", "feed").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )


def changed_companies(before: DataFrame, now: DataFrame) -> DataFrame:
    """``company_id`` and the ``feeds`` in which its fingerprint appeared, vanished or changed."""
    seen_once = before.unionByName(now).groupBy(*now.columns).agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    return seen_once.groupBy("company_id").agg(F.array_sort(F.collect_set("feed")).alias("feeds"))


def _among(df: DataFrame, companies: DataFrame, column: str = "company_id", how: str = "left_semi") -> DataFrame:
    ids = companies.select(F.col("company_id").alias("_among"))
    return df.join(ids, df[column].eqNullSafe(ids["_among"]), how)


def first_run(
    spark: SparkSession, feeds: Mapping[str, DataFrame], previous: Mapping[str, DataFrame], run_ts: datetime,
    out_dir: str, buckets: int = BUCKETS,
) -> IncrementalRun:
    """A full refresh, stored so that the next run can recompute changed companies only."""
    fingerprints = write_and_read(company_fingerprints(feeds), f"{out_dir}/fingerprints")
    staged = write_tables(
        {name: (df, f"{out_dir}/recomputed/{name}") for name, df in rf.build_stage(feeds, previous, run_ts).items()}
    )
    frames = {**staged, **rf.build_ods(spark, staged, previous, run_ts)}
    return _store(spark, frames, BucketedTables(buckets, {}), None, out_dir, fingerprints)


def refresh_changed(
    spark: SparkSession, feeds: Mapping[str, DataFrame], last: IncrementalRun, run_ts: datetime, out_dir: str
) -> IncrementalRun:
    """Bring the tables of the ``last`` run up to date with whole ``feeds``.

    A changed company's rows are as a full refresh at ``run_ts`` leaves them; a full refresh would
    differ elsewhere by modification times only. The changed companies are listed in
    ``<out_dir>/changed_companies``.
    """
    fingerprints = write_and_read(company_fingerprints(feeds), f"{out_dir}/fingerprints")
    changed = write_and_read(changed_companies(last.fingerprints, fingerprints), f"{out_dir}/changed_companies")
    buckets = last.companies.buckets
    touched = {r[0] for r in changed.select(bucket_of("company_id", buckets)).distinct().collect()}  # small integers
    stored = {name: last.companies.read(spark, name, S.ALL_TABLES[name], touched) for name in COMPANY_TABLES}
    previous = {**last.shared, **{name: _among(df, changed) for name, df in stored.items()}}
    delivered = {
        name: _among(df, changed, COMPANY_FEEDS[name][0]) if name in COMPANY_FEEDS else df for name, df in feeds.items()
    }
    staged = write_tables(
        {name: (df, f"{out_dir}/recomputed/{name}") for name, df in rf.build_stage(delivered, previous, run_ts).items()}
    )
    frames = {**staged, **rf.build_ods(spark, staged, previous, run_ts)}
    for name, df in stored.items():
        frames[name] = frames[name].unionByName(_among(df, changed, how="left_anti"))
    return _store(spark, frames, last.companies, touched, out_dir, fingerprints)


def _store(
    spark: SparkSession, frames: Mapping[str, DataFrame], companies: BucketedTables, touched: set[int] | None,
    out_dir: str, fingerprints: DataFrame,
) -> IncrementalRun:
    """Write the shared tables whole and the company tables' touched buckets, then the layout."""
    shared = write_tables({name: (frames[name], rf.table_location(out_dir, name)) for name in SHARED_TABLES})
    if touched is None or touched:
        for name in COMPANY_TABLES:
            companies = companies.replace(frames[name], name, rf.table_location(out_dir, name), touched)
    companies.save(spark, f"{out_dir}/layout")
    return IncrementalRun(out_dir, companies, shared, fingerprints)
