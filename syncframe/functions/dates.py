"""Date helpers.  HR dates are text; they are read as written, never shifted."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncframe.functions.text import as_col

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_PREFIX_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_ZONE_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def strict_date(c: str | Column) -> Column:
    """Exactly `yyyy-MM-dd` (a real calendar day) as a date, else null."""
    c = as_col(c)
    return F.when(c.rlike(_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def date_prefix(c: str | Column) -> Column:
    """The first 10 characters read as `yyyy-MM-dd`, ignoring any time or offset after them."""
    c = as_col(c)
    head = F.substring(c, 1, 10)
    return F.when(c.rlike(_DATE_PREFIX_RE), F.try_to_date(head, "yyyy-MM-dd"))


def change_time(c: str | Column) -> Column:
    """An ISO change time (date, or date-time with optional fraction and Z/offset) as a UTC instant.

    Naive values are UTC.  Any other shape (a bare year, `N/A`, blank) gives null.
    """
    c = F.trim(as_col(c))
    as_ts = F.when(c.rlike(_ZONE_RE), c).otherwise(F.concat(c, F.lit("Z")))
    return (
        F.when(c.rlike(_DATE_RE), F.concat(c, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(c.rlike(_TS_RE), as_ts.try_cast("timestamp"))
    )


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value)))


def utc_instant_lit(value: str) -> Column:
    """A literal UTC instant from ISO text such as `2025-12-31T00:00:00`."""
    text = value if value.endswith("Z") or "+" in value[10:] else value + "Z"
    if len(text) == 11:
        text = text[:-1] + "T00:00:00Z"
    return F.lit(text).cast("timestamp")
