"""Text helpers.  Blank ("" or spaces only) and null both mean "absent"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: White space that surrounds values as sent; `trim` alone removes spaces only.
WHITE_SPACE = " \t\n\x0b\f\r"


def stripped(c: str | Column) -> Column:
    """Text without white space at either end."""
    return F.trim(as_col(c), F.lit(WHITE_SPACE))


def trimmed(c: str | Column) -> Column:
    """Trimmed text with blank turned into null."""
    t = stripped(c)
    return F.when(t != "", t)


def trimmed_lower(c: str | Column) -> Column:
    return F.lower(trimmed(c))


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(trimmed(c))


def blank_null(c: str | Column) -> Column:
    """The value as given, or null when it is blank."""
    c = as_col(c)
    return F.when(stripped(c) != "", c)


def is_blank(c: str | Column) -> Column:
    c = as_col(c)
    return c.isNull() | (stripped(c) == "")


def nonblank(c: str | Column) -> Column:
    return ~is_blank(c)


def first_nonblank(*cols: str | Column) -> Column:
    """`a ?? b ?? ...`: the first non-blank value, trimmed."""
    return F.coalesce(*[trimmed(c) for c in cols])


def first_given(*cols: str | Column) -> Column:
    """`a ?? b ?? ...`: the first non-blank value, as given (untrimmed)."""
    return F.coalesce(*[blank_null(c) for c in cols])


def digits(c: str | Column) -> Column:
    """Only the digit characters of the text."""
    return F.regexp_replace(as_col(c), r"[^0-9]", "")
