"""Reusable DataFrame operators: filters, reshapes, per-key selections and keyed merges."""

from strata.operators.merge import (
    merge_insert_deactivate,
    merge_outcome,
    merge_sync,
    merge_upsert,
    merge_upsert_deactivate,
)
from strata.operators.transforms import (
    dedup_by_key,
    drop_null_rows,
    duplicate_keys,
    filter_nonempty,
    filter_threshold,
    filter_valid,
    group_max,
    keep_first,
    keep_latest,
    keep_unique_keys,
    labelled_pairs,
    project_columns,
    rank_dense,
    row_count,
    stamp_audit,
    unpivot_columns,
)

__all__ = [
    "dedup_by_key",
    "drop_null_rows",
    "duplicate_keys",
    "filter_nonempty",
    "filter_threshold",
    "filter_valid",
    "group_max",
    "keep_first",
    "keep_latest",
    "keep_unique_keys",
    "labelled_pairs",
    "merge_insert_deactivate",
    "merge_outcome",
    "merge_sync",
    "merge_upsert",
    "merge_upsert_deactivate",
    "project_columns",
    "rank_dense",
    "row_count",
    "stamp_audit",
    "unpivot_columns",
]
