"""Approximate profiles for dashboards: one pass, bounded memory, stated error.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` with 2^14 buckets: about 0.8%
relative standard error, exact for small sets), so a 5% bound holds at six standard errors;
the sketch is one compact binary buffer per group, which keeps wide profiles and many groups
cheap. Quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``) with rank error 1/10,000; heavy hitters use a
frequent-items sketch (``approx_top_k``). All are mergeable partial aggregates, so the work
spreads over every task and no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the number of buckets of the distinct-count sketches.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile summaries: error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Items the heavy-hitter sketch tracks, at least (error about 3.5 / tracked).
TOP_CODES_TRACKED = 16_384


def distinct_estimate(c: Column, dtype: T.DataType) -> Column:
    """Estimated number of distinct non-NULL values of a column, from an HLL sketch.

    Values are fed to the sketch in a form that keeps them distinct: strings and integers as
    they are, dates and timestamps as epoch numbers, anything else as its text.
    """
    if isinstance(dtype, (T.StringType, T.IntegerType, T.LongType, T.BinaryType)):
        v = c
    elif isinstance(dtype, T.DateType):
        v = F.unix_date(c)
    elif isinstance(dtype, T.TimestampType):
        v = F.unix_micros(c)
    elif isinstance(dtype, (T.ShortType, T.ByteType)):
        v = c.cast("int")
    else:
        v = c.cast("string")
    found = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, DISTINCT_LG_K)), F.lit(0)).cast("double")
    if isinstance(dtype, T.StringType):  # sketches leave the empty string out
        found = found + F.coalesce(F.max(F.when(c == "", 1)), F.lit(0))
    return found


def approx_distinct_companies_per_code(raw: DataFrame) -> DataFrame:
    """Estimated distinct companies per suggested code (every code present is listed)."""
    return (
        raw.where(F.col("sector_code").isNotNull() & F.col("dossier_id").isNotNull())
        .groupBy("sector_code")
        .agg(distinct_estimate(F.col("dossier_id"), T.StringType()).alias("companies_estimate"))
    )


def approx_probability_quantiles(raw: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of probability per model version."""
    q = F.percentile_approx("probability", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        raw.where(F.col("predictor_id").isNotNull() & F.col("probability").isNotNull())
        .groupBy("predictor_id")
        .agg(q.alias("_q"))
        .select(
            "predictor_id",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_codes(
    raw: DataFrame, threshold: Decimal = Decimal("0.800000"), share: float = 0.0075
) -> DataFrame:
    """Codes suggested most often among confident rows, in one aggregation.

    The row count and a frequent-items sketch are computed together; codes whose estimate
    reaches ``share`` of the rows are reported. With the sketch error far below the gap
    between ``share`` and the 0.5% and 1% marks, every code above 1% is reported and none
    below 0.5%.
    """
    rows = raw.where(
        (F.col("probability") >= F.lit(threshold)) & F.col("sector_code").isNotNull()
    )
    most = ceil(1.5 / share)  # more codes than can reach the share, estimates included
    tracked = max(TOP_CODES_TRACKED, 1 << (100 * most).bit_length())
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(sector_code, {most}, {tracked})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(share))
        .select(
            F.col("t.item").alias("sector_code"),
            F.col("t.count").cast("double").alias("rows_estimate"),
        )
    )


def approx_feed_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empty strings and estimated distinct values for every feed column.

    One aggregation per feed computes every column's figures at once; the single summary row
    is then turned into one row per column.
    """
    parts = []
    for name, df in feeds.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            is_text = isinstance(f.dataType, T.StringType)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"),
                (F.count(F.when(c == "", 1)) if is_text else F.lit(0).cast("long")).alias(
                    f"{f.name}__empty"
                ),
                distinct_estimate(c, f.dataType).alias(f"{f.name}__distinct"),
            ]
        summary = df.agg(*aggs)
        per_column = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"{f.name}__nulls").alias("nulls"),
                    F.col(f"{f.name}__empty").cast("long").alias("empty_strings"),
                    F.col(f"{f.name}__distinct").cast("double").alias("distinct_estimate"),
                )
                for f in df.schema.fields
            ]
        )
        parts.append(
            summary.select(F.col("_rows").alias("rows"), F.inline(per_column)).select(
                F.lit(name).alias("feed"),
                "column_name",
                "rows",
                "nulls",
                "empty_strings",
                "distinct_estimate",
            )
        )
    return reduce(DataFrame.unionByName, parts)
