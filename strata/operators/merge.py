"""Keyed merges of a source into a target table, as DataFrame transformations.

Each merge returns the target's next state; the caller writes it to a new location. Keys match
NULL-safely (a NULL key matches a NULL key, so reloading a row with a NULL key does not insert
it again). Sides of an outer join are told apart by literal marker columns, never by keys,
because keys may be NULL. Values are chosen with ``when``, never ``coalesce``: a NULL in the
source overwrites the target.

Outcomes per key:

===============  ==============  ==============  =========================  ==================
Key is in        upsert          sync            insert_deactivate          upsert_deactivate
===============  ==============  ==============  =========================  ==================
both             source row      source row      target row                 source row, target's
                                                                            preserved columns
source only      insert          insert          insert                     insert
target only      keep            delete          deactivate once            deactivate once
===============  ==============  ==============  =========================  ==================

"Deactivate once" sets ``active = false`` and ``modify_date = run_ts`` on an active row and
leaves an already inactive row exactly as it was, so rerunning a merge changes nothing.

A source must hold each key once (see :func:`strata.operators.transforms.duplicate_keys`);
otherwise a join multiplies the matching target row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.io import cast_to_schema

_IN_T, _IN_S = "_in_target", "_in_source"


def _src(c: str) -> str:
    return f"_src_{c}"


def _prepare(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast the source to the target's schema and tag both sides with markers."""
    src = cast_to_schema(source, target.schema)
    t = target.withColumn(_IN_T, F.lit(True))
    s = src.select(*[F.col(c).alias(_src(c)) for c in src.columns], F.lit(True).alias(_IN_S))
    return t, s


def _key_match(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [t[k].eqNullSafe(s[_src(k)]) for k in keys])


def _outer(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    t, s = _prepare(target, source)
    return t.join(s, _key_match(t, s, keys), "full_outer")


def _ts(run_ts: datetime) -> Column:
    return F.lit(run_ts).cast("timestamp")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching keys with the source row, insert new keys, keep every other target row.

    One full outer join: the source is computed and shuffled once, and each output row is the
    source row when the key is in the source, else the target row.
    """
    j = _outer(target, source, keys)
    in_s = F.col(_IN_S).isNotNull()
    return j.select(
        [F.when(in_s, F.col(_src(c))).otherwise(F.col(c)).alias(c) for c in target.columns]
    )


def merge_sync(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make the target equal the source: upsert every source row and delete absent keys.

    Every target column is assigned from the source, so the result is the source itself cast
    to the target schema and no join is needed; ``keys`` are taken for the same call shape as
    the other merges and must be unique in the source.
    """
    return cast_to_schema(source, target.schema)


def merge_insert_deactivate(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run_ts: datetime,
    active: str = "active",
    modified: str = "modify_date",
) -> DataFrame:
    """Insert new keys, soft-delete absent ones once, leave matching target rows untouched.

    A matching row keeps its target values even when inactive, so a returning key is never
    reactivated. The source supplies complete rows for inserts.
    """
    j = _outer(target, source, keys)
    in_t = F.col(_IN_T).isNotNull()
    in_s = F.col(_IN_S).isNotNull()
    was_active = F.coalesce(F.col(active), F.lit(False))
    cols = []
    for c in target.columns:
        if c == active:
            v = F.when(in_t & in_s, F.col(c)).when(in_t, F.lit(False)).otherwise(F.col(_src(c)))
        elif c == modified:
            v = (
                F.when(in_t & ~in_s & was_active, _ts(run_ts))
                .when(in_t, F.col(c))
                .otherwise(F.col(_src(c)))
            )
        else:
            v = F.when(in_t, F.col(c)).otherwise(F.col(_src(c)))
        cols.append(v.alias(c))
    return j.select(cols)


def merge_upsert_deactivate(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    run_ts: datetime,
    preserve: Sequence[str] = ("create_date",),
    active: str = "active",
    modified: str = "modify_date",
    within: Column | None = None,
) -> DataFrame:
    """Upsert the source and soft-delete absent keys once.

    A matching key takes the source row (which the caller stamps active with ``run_ts``) but
    keeps the target's ``preserve`` columns, so a reactivated row keeps its first creation time.
    Absent target rows outside ``within`` (a predicate on target rows, such as one assignment
    source) keep their values; without it any absent target row is deactivated.
    """
    j = _outer(target, source, keys)
    in_t = F.col(_IN_T).isNotNull()
    in_s = F.col(_IN_S).isNotNull()
    was_active = F.coalesce(F.col(active), F.lit(False))
    kept = F.lit(False) if within is None else in_t & ~F.coalesce(within, F.lit(False))
    cols = []
    for c in target.columns:
        if c in preserve:
            v = F.when(in_t, F.col(c)).otherwise(F.col(_src(c)))
        elif c == active:
            v = F.when(in_s, F.col(_src(c))).when(kept, F.col(c)).otherwise(F.lit(False))
        elif c == modified:
            v = (
                F.when(in_s, F.col(_src(c)))
                .when(kept, F.col(c))
                .when(was_active, _ts(run_ts))
                .otherwise(F.col(c))
            )
        else:
            v = F.when(in_s, F.col(_src(c))).otherwise(F.col(c))
        cols.append(v.alias(c))
    return j.select(cols)


def merge_outcome(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What an upsert would do, without doing it: one row per key with its outcome.

    ``outcome`` is ``insert`` (source only), ``update`` (both) or ``untouched`` (target only);
    ``changed`` tells whether an update alters any non-key value (NULL equal to NULL).
    """
    j = _outer(target, source, keys)
    in_t = F.col(_IN_T).isNotNull()
    in_s = F.col(_IN_S).isNotNull()
    values = [c for c in target.columns if c not in keys]
    differs = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.col(_src(c))) for c in values],
        F.lit(False),
    )
    return j.select(
        *[F.when(in_s, F.col(_src(k))).otherwise(F.col(k)).alias(k) for k in keys],
        F.when(in_t & in_s, F.lit("update"))
        .when(in_s, F.lit("insert"))
        .otherwise(F.lit("untouched"))
        .alias("outcome"),
        (in_t & in_s & differs).alias("changed"),
    )
