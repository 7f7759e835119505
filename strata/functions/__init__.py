"""Column expressions: code slots, week dates, UTC days and validation patterns."""

from strata.functions.columns import (
    CODE_PATTERN,
    COMPANY_ID_PATTERN,
    PLACEHOLDER_COMPANY_ID,
    as_col,
    epoch_millis_to_date,
    first_token,
    is_code,
    is_company_id,
    midnight_utc,
    split_slots,
    split_tokens,
    text_length,
    trim_text,
    utc_date,
    year_week_to_date,
)

__all__ = [
    "CODE_PATTERN",
    "COMPANY_ID_PATTERN",
    "PLACEHOLDER_COMPANY_ID",
    "as_col",
    "epoch_millis_to_date",
    "first_token",
    "is_code",
    "is_company_id",
    "midnight_utc",
    "split_slots",
    "split_tokens",
    "text_length",
    "trim_text",
    "utc_date",
    "year_week_to_date",
]
