"""Readers, writers, declared schemas and the input table catalog."""

from strata.sources.io import (
    cast_to_schema,
    empty_table,
    ensure_table,
    ensure_tables,
    inline_rows,
    new_run_dir,
    overwrite_table,
    scan_csv,
    scan_jsonl,
    seed_if_empty,
    table_exists,
    work_dir,
    write_and_read,
)

__all__ = [
    "cast_to_schema",
    "empty_table",
    "ensure_table",
    "ensure_tables",
    "inline_rows",
    "new_run_dir",
    "overwrite_table",
    "scan_csv",
    "scan_jsonl",
    "seed_if_empty",
    "table_exists",
    "work_dir",
    "write_and_read",
]
