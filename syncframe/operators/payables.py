"""Payables operators: vendor and invoice normalization, totals and validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import first_nonblank, is_blank, nonblank, strict_date, trimmed, trimmed_lower, trimmed_upper
from syncframe.functions.money import MONEY, line_sum
from syncframe.operators.quality import errors_in_order

DEFAULT_COUNTRY = "US"
DEFAULT_METHOD = "ACH"
DEFAULT_TERMS = 30
DEFAULT_VENDOR_STATUS = "active"


def vendor_method(c: str | Column) -> Column:
    return F.coalesce(trimmed_upper(c), F.lit(DEFAULT_METHOD))


def vendor_status(c: str | Column) -> Column:
    return F.coalesce(trimmed_lower(c), F.lit(DEFAULT_VENDOR_STATUS))


def lines_total(items: str = "line_items") -> Column:
    """Exact sum of line amounts (quantity not multiplied in); no lines give 0.00."""
    return line_sum(F.coalesce(F.col(items), F.array()))


def effective_total(total: str = "total_amount", items: str = "line_items") -> Column:
    return F.coalesce(F.col(total).cast(MONEY), lines_total(items))


def invoice_due(invoice_date: Column, due_text: str = "due_date", terms: str = "payment_term_days") -> Column:
    """The strict due date, else invoice date plus the payment terms (30 when missing)."""
    return F.coalesce(strict_date(due_text), F.date_add(invoice_date, F.coalesce(F.col(terms), F.lit(DEFAULT_TERMS))))


def invoice_errors() -> Column:
    """Validation errors of an invoice feed row, in a fixed order."""
    inv = strict_date("invoice_date")
    due = strict_date("due_date")
    bad_line = F.exists(F.coalesce(F.col("line_items"), F.array()), lambda x: x["amount"].isNull() | (x["amount"] <= 0))
    return errors_in_order(
        [
            ("missing_number", is_blank("invoice_number")),
            ("missing_vendor", is_blank("vendor_id")),
            ("bad_invoice_date", inv.isNull()),
            ("bad_due_date", nonblank("due_date") & due.isNull()),
            ("no_lines", F.coalesce(F.size("line_items"), F.lit(0)) <= 0),
            ("bad_line_amount", bad_line),
            ("bad_total", F.col("total_amount").isNotNull() & (F.col("total_amount") <= 0)),
            ("due_before_invoice", inv.isNotNull() & due.isNotNull() & (due < inv)),
        ]
    )


def vendor_address(prefer_flat: bool) -> list[Column]:
    """line1, city, state, zip and country from the flat address_* columns or the nested struct.

    prefer_flat: each field is the flat value when non-blank, else the nested one.  Otherwise
    the whole nested struct is used when present, else the flat columns.
    """
    pairs = [("line1", "address_line1"), ("city", "address_city"), ("state", "address_state"), ("zip", "address_zip")]
    out = []
    for nested, flat in pairs:
        if prefer_flat:
            value = first_nonblank(flat, f"address.{nested}")
        else:
            value = F.when(F.col("address").isNotNull(), trimmed(f"address.{nested}")).otherwise(trimmed(flat))
        out.append(value.alias(nested))
    out.append(F.coalesce(trimmed("address.country"), F.lit(DEFAULT_COUNTRY)).alias("country"))
    return out


def normalized_vendors(feed: DataFrame) -> DataFrame:
    """Typed vendor rows with defaults: country US, method ACH (upper), terms 30 when null."""
    return feed.select(
        "row_no",
        trimmed("external_id").alias("external_id"),
        trimmed("name").alias("name"),
        trimmed_lower("email").alias("email"),
        trimmed("phone").alias("phone"),
        *vendor_address(prefer_flat=True),
        vendor_method("payment_method").alias("payment_method"),
        F.coalesce(F.col("payment_term_days"), F.lit(DEFAULT_TERMS)).alias("payment_term_days"),
        vendor_status("status").alias("status"),
    )
