"""Column expressions over texts that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_array(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed, return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), "")


def word_count(text: Column) -> Column:
    """How many words :func:`word_array` would hold, without building them."""
    marks = F.regexp_replace(text, "[ \t-\r]*+[^ \t-\r]++[ \t-\r]*+", "w")
    return F.coalesce(F.when(F.startswith(marks, F.lit("w")), F.length(marks)), F.lit(0)).cast("long")


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often the result refers to it."""
    return F.transform(F.array(value), use)[0]


def count_chars(text: Column, characters: str) -> Column:
    """How many characters of a text are among ``characters`` (a regex character class body)."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
