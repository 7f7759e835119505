"""Row filters, reshapes, per-key selections and small aggregates.

All operators are compositions of built-in DataFrame operations. Per-key selections are written
so a hot key (one company holding a third of all rows) never lands whole in one task: top-1
selections use ``row_number() = 1``, which Spark plans with a partial group limit before the
shuffle, and counts use partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import as_col, text_length


# ---------------------------------------------------------------- filters


def filter_valid(df: DataFrame, key: str, status: str, max_status: int = 1) -> DataFrame:
    """Keep rows with a non-NULL key and ``status <= max_status``; NULL status fails."""
    return df.where(F.col(key).isNotNull() & (F.col(status) <= F.lit(max_status)))


def filter_threshold(df: DataFrame, score: str, minimum: Decimal | float | str) -> DataFrame:
    """Keep rows whose score is at least ``minimum`` (inclusive); NULL fails.

    The bound is a decimal literal, so a decimal column is compared without a cast and the
    predicate reaches the Parquet scan.
    """
    bound = minimum if isinstance(minimum, Decimal) else Decimal(str(minimum))
    return df.where(F.col(score) >= F.lit(bound))


def filter_nonempty(df: DataFrame, col: str | Column) -> DataFrame:
    """Keep rows whose text has one or more characters; a lone space passes, NULL fails."""
    return df.where(text_length(col) >= 1)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (listed) column; empty strings survive."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


# ---------------------------------------------------------------- reshaping


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """One projection deriving, renaming and selecting columns: ``{target_name: expression}``."""
    return df.select([as_col(expr).alias(name) for name, expr in mapping.items()])


def stamp_audit(
    df: DataFrame,
    run_ts: datetime,
    source: str | None = None,
    create: Column | None = None,
) -> DataFrame:
    """Add ``active = true`` and the audit times; ``create`` overrides the creation time."""
    ts = F.lit(run_ts).cast("timestamp")
    cols = {
        "active": F.lit(True),
        "create_date": create if create is not None else ts,
        "modify_date": ts,
    }
    if source is not None:
        cols["source"] = F.lit(source)
    return df.withColumns(cols)


def run_date_lit(run_date: date | datetime) -> Column:
    """A run date as a DATE literal."""
    d = run_date.date() if isinstance(run_date, datetime) else run_date
    return F.lit(d).cast("date")


def run_ts_lit(run_ts: datetime) -> Column:
    """A run time as a TIMESTAMP literal (pass an aware datetime for an exact instant)."""
    return F.lit(run_ts).cast("timestamp")


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, object],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Wide to long: one row per listed column, labelled; NULL values are kept.

    ``labels`` maps each source column to its label value. One generator over a literal array
    of structs, planned inside the scan's code-generated stage, with no shuffle.
    """
    pairs = labelled_pairs({label: c for c, label in labels.items()}, label_col, value_col)
    return df.select(*ids, F.inline(pairs))


def labelled_pairs(
    pairs: Mapping[object, str | Column], label: str = "label", value: str = "value"
) -> Column:
    """An array of ``(label, value)`` structs, one per entry, for turning columns into rows."""
    return F.array(
        *[F.struct(F.lit(k).alias(label), as_col(v).alias(value)) for k, v in pairs.items()]
    )


# ---------------------------------------------------------------- per-key selection


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [as_col(o) for o in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (make the order total to be deterministic).

    ``row_number() = 1`` gets a partial group limit before the shuffle, so each map task sends
    at most one row per key and a hot key stays cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_latest(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """All rows tied at the group's greatest ``order`` value; NULL order values are dropped.

    Uses ``rank() = 1``, which also gets a partial limit before the shuffle; ties are kept, so
    prefer :func:`keep_first` with a total order when one row per key is wanted.
    """
    o = as_col(order)
    w = Window.partitionBy(*keys).orderBy(o.desc())
    return (
        df.where(o.isNotNull())
        .withColumn("_rk", F.rank().over(w))
        .where(F.col("_rk") == 1)
        .drop("_rk")
    )


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row of a key that occurs more than once, identical copies included.

    One aggregation, no join: each key keeps its row count and one row, and only keys counted
    once survive. The aggregation is partial (map-side), so a repeated hot key is reduced to one
    row per map task instead of being gathered whole in one task.
    """
    values = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*values)).alias("_row")
    )
    return agg.where(F.col("_n") == 1).select(*keys, *[F.col(f"_row.{c}") for c in values])


def rank_dense(
    df: DataFrame, keys: Sequence[str], score: str | Column, alias: str
) -> DataFrame:
    """Dense rank by descending score within each key: ties share a rank, no gaps, no cut-off."""
    w = Window.partitionBy(*keys).orderBy(as_col(score).desc())
    return df.withColumn(alias, F.dense_rank().over(w))


# ---------------------------------------------------------------- aggregates


def dedup_by_key(
    df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[Column | str] | None = None
) -> DataFrame:
    """One row per key (whole-row distinct without keys); ``order`` picks the survivor."""
    if not keys:
        return df.dropDuplicates()
    if order:
        return keep_first(df, keys, order)
    return df.dropDuplicates(list(keys))


def group_max(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Greatest value of ``col`` per key."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias))


def row_count(df: DataFrame) -> DataFrame:
    """A one-row table with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring in more than one row (NULL equal to NULL), with their row count.

    Run it on a merge source to catch an ambiguous merge before it multiplies rows.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
