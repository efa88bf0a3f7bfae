"""Money helpers: exact decimal(18,2) arithmetic and the `$1,234.50` display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncframe.functions.text import as_col

MONEY = "decimal(18,2)"


def money(c: str | Column) -> Column:
    """Text or number as decimal(18,2); null when it does not read as a number."""
    c = as_col(c)
    return F.trim(c.cast("string")).try_cast(MONEY)


def money_display(c: str | Column) -> Column:
    """`$1,234.50`, negatives as `-$1,234.50`."""
    c = as_col(c)
    body = F.format_number(F.abs(c), 2)
    return F.when(c < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def line_sum(items: str | Column, field: str = "amount") -> Column:
    """Exact sum of one decimal field over an array of line structs; null amounts skipped, no lines give 0."""
    return F.aggregate(
        as_col(items),
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, x: (acc + F.coalesce(x[field], F.lit(0)).cast("decimal(28,2)")).cast("decimal(28,2)"),
    ).cast(MONEY)
