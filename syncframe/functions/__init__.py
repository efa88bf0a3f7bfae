"""Column-expression helpers shared by every job (all JVM-side built-ins)."""

from syncframe.functions.text import (
    as_col,
    blank_null,
    digits,
    first_given,
    first_nonblank,
    is_blank,
    nonblank,
    trimmed,
    trimmed_lower,
    trimmed_upper,
)
from syncframe.functions.dates import change_time, date_prefix, strict_date
from syncframe.functions.money import money, money_display

__all__ = [
    "as_col",
    "blank_null",
    "digits",
    "first_given",
    "first_nonblank",
    "is_blank",
    "nonblank",
    "trimmed",
    "trimmed_lower",
    "trimmed_upper",
    "change_time",
    "date_prefix",
    "strict_date",
    "money",
    "money_display",
]
