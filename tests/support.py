"""Helpers to compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from strata.sources.catalog import INPUT_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*INPUT_TABLES, "prediction_deliveries"]:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return normalize(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str):
    """Same rows (as a multiset) and same column names."""
    con = duck(data_dir)
    try:
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        expected = normalize(rel.fetchall())
    finally:
        con.close()
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
