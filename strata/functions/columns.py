"""Column expressions shared by the jobs.

Every helper returns a built-in Spark expression, so it runs inside whole-stage code generation
and never calls Python per row. Date helpers compute on epoch values, so their results do not
depend on the session time zone: a day is always a UTC day.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000

# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31: the range a
# Spark DATE can hold. Values outside it give NULL instead of an overflow error.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999

# Week offsets beyond this many weeks cannot give a valid date; they give NULL.
_MAX_WEEK_OFFSET = 600_000

# The pattern a well-formed industry code follows: 2 to 6 ASCII digits. ``\z`` anchors at the
# very end, so a trailing line break does not pass as it would with ``$``.
CODE_PATTERN = r"^[0-9]{2,6}\z"
# A company id: 40 lower-case hexadecimal characters.
COMPANY_ID_PATTERN = r"^[0-9a-f]{40}\z"
# The registry's placeholder for an unknown company: forty zeros.
PLACEHOLDER_COMPANY_ID = "0" * 40


def as_col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay.

    A text of spaces only becomes the empty string, not NULL.
    """
    return F.trim(as_col(c))


def text_length(c: str | Column) -> Column:
    """Number of characters (not bytes); NULL for NULL. Spaces and tabs count."""
    return F.length(as_col(c))


def split_tokens(c: str | Column, sep: str = ";") -> Column:
    """Split text at every ``sep``, keeping empty pieces (``'a;'`` gives ``['a', '']``)."""
    return F.split(as_col(c), re.escape(sep), -1)


def split_slots(c: str | Column, n: int = 3, sep: str = ";") -> list[Column]:
    """The first ``n`` tokens of a separated list as columns.

    Missing slots are NULL, further tokens are dropped, tokens are not trimmed, ``''`` gives
    ``('', NULL, NULL)`` and NULL gives ``n`` NULLs.
    """
    parts = split_tokens(c, sep)
    return [F.get(parts, i) for i in range(n)]


def first_token(c: str | Column, sep: str = ";") -> Column:
    """The first token of a separated list (NULL for a NULL list)."""
    return F.get(split_tokens(c, sep), 0)


def year_week_to_date(year: str | Column, week: str | Column) -> Column:
    """1 January of ``year`` plus ``(week - 1) * 7`` days.

    Not ISO weeks and not range-checked: week 53 lands in late December, week 0 in the previous
    December and week 54 in early January of the next year. NULL year or week gives NULL, as do
    years outside 1 to 9999 and absurd week numbers, which no DATE can hold.
    """
    y, w = as_col(year), as_col(week)
    ok = y.between(1, 9999) & w.between(-_MAX_WEEK_OFFSET, _MAX_WEEK_OFFSET)
    jan1 = F.make_date(y, F.lit(1), F.lit(1))
    return F.when(ok, F.date_add(jan1, (w - 1) * 7))


def epoch_millis_to_date(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-milliseconds value (floor division, so negatives work)."""
    m = as_col(ms).cast("long")
    days = F.floor(m / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.when(m.between(_MIN_MILLIS, _MAX_MILLIS), F.date_from_unix_date(days))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    us = F.unix_micros(as_col(ts))
    whole = us - F.pmod(us, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((whole / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(d: str | Column) -> Column:
    """The timestamp of 00:00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(as_col(d)).cast("long") * F.lit(MICROS_PER_DAY))



def is_code(c: str | Column) -> Column:
    """True when the text is 2 to 6 ASCII digits (untrimmed, so ``' 6201'`` fails)."""
    return as_col(c).rlike(CODE_PATTERN)


def is_company_id(c: str | Column) -> Column:
    """True when the text is exactly 40 lower-case hexadecimal characters."""
    return as_col(c).rlike(COMPANY_ID_PATTERN)
