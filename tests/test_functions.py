"""Column helpers on small literal rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from syncframe.functions import change_time, date_prefix, money, money_display, strict_date, trimmed
from syncframe.functions.money import line_sum
from syncframe.operators.hr import dashed_phone, last10_digits


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_date_prefix_keeps_the_written_day(spark):
    rows = [("2024-01-15T23:00:00-05:00",), ("2024-01-15",), ("2024-01-15T00:00:00Z",), ("01/15/2024",), ("",), (None,), ("2024",)]
    got = _one(spark, rows, "c string", date_prefix("c"))
    day = dt.date(2024, 1, 15)
    assert got == [day, day, day, None, None, None, None]


def test_strict_date_needs_the_exact_shape(spark):
    rows = [("2024-02-29",), ("2023-02-29",), ("2024-02-29T00:00:00",), (" 2024-02-29",), (None,)]
    assert _one(spark, rows, "c string", strict_date("c")) == [dt.date(2024, 2, 29), None, None, None, None]


def test_change_time_shapes(spark):
    rows = [
        ("2025-12-01T10:00:00",),
        ("2025-12-01T10:00:00Z",),
        ("2025-12-01T10:00:00.250+02:00",),
        ("2025-12-01",),
        ("2025",),
        ("N/A",),
        ("",),
        (None,),
    ]
    got = _one(spark, rows, "c string", F.date_format(change_time("c"), "yyyy-MM-dd HH:mm:ss.SSS"))
    assert got == [
        "2025-12-01 10:00:00.000",
        "2025-12-01 10:00:00.000",
        "2025-12-01 08:00:00.250",
        "2025-12-01 00:00:00.000",
        None,
        None,
        None,
        None,
    ]


def test_trimmed_turns_blank_into_null(spark):
    assert _one(spark, [("  a ",), ("   ",), ("",), (None,)], "c string", trimmed("c")) == ["a", None, None, None]


def test_money_reads_text_exactly(spark):
    rows = [("1234.5",), (" 10 ",), ("abc",), (None,), ("-3.10",)]
    assert _one(spark, rows, "c string", money("c")) == [Decimal("1234.50"), Decimal("10.00"), None, None, Decimal("-3.10")]


def test_money_display(spark):
    rows = [(Decimal("1234.5"),), (Decimal("-1234.5"),), (Decimal("0"),), (Decimal("1000000"),)]
    got = _one(spark, rows, "c decimal(18,2)", money_display(F.col("c")))
    assert got == ["$1,234.50", "-$1,234.50", "$0.00", "$1,000,000.00"]


def test_line_sum_skips_null_amounts(spark):
    rows = [([Decimal("1.10"), None, Decimal("2.20")],), ([],), (None,)]
    df = spark.createDataFrame(rows, "a array<decimal(18,2)>").select(
        F.transform("a", lambda x: F.struct(x.alias("amount"))).alias("lines")
    )
    got = [r[0] for r in df.select(line_sum(F.coalesce("lines", F.array()))).collect()]
    assert got == [Decimal("3.30"), Decimal("0.00"), Decimal("0.00")]


def test_phone_shapes(spark):
    rows = [("(555) 123-4567",), ("1-555-123-4567",), ("555-1234",), ("  +44 20 7946 0958 ",), ("",), (None,)]
    dashed = _one(spark, rows, "c string", dashed_phone(F.col("c")))
    assert dashed == ["555-123-4567", "555-123-4567", "555-1234", "+44 20 7946 0958", "", None]
    last10 = _one(spark, rows, "c string", last10_digits(F.col("c")))
    assert last10 == ["5551234567", "5551234567", "5551234", "2079460958", None, None]


def test_phone_styles(spark):
    from syncframe.operators.hr import PHONE_STYLES

    rows = [("(555) 123-4567",), ("1-555-123-4567",), (" 555-1234 ",), (None,)]
    got = {name: _one(spark, rows, "c string", fn(F.col("c"))) for name, fn in PHONE_STYLES.items()}
    assert got["dashed"] == ["555-123-4567", "555-123-4567", "555-1234", None]
    assert got["dashed10"] == ["555-123-4567", "1-555-123-4567", "555-1234", None]
    assert got["last10"] == ["5551234567", "5551234567", "5551234", None]
