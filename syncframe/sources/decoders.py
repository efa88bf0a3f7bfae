"""Decoders from landed records (VARIANT) to typed target-system rows.

Each decoder reads the latest usable pages of one endpoint and returns flat,
typed columns plus `page_no`/`position` so that "last in page order" rules can
be applied by the caller.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.functions import money, strict_date, trimmed, trimmed_lower, trimmed_upper
from syncframe.functions.dates import date_lit
from syncframe.functions.money import MONEY, line_sum
from syncframe.sources.landing import landed_records, last_by_id, vget

BILLS = "expense/bills"
PAYMENTS = "expense/payments"
VENDORS = "expense/vendors"
DEPARTMENTS = "expense/departments"
LOCATIONS = "hr/locations"
TRAVEL_USERS = "travel/Users"

# SCIM extension URNs of travel users.
ENTERPRISE_URN = "urn:ietf:params:scim:schemas:extension:enterprise:2.0:User"

LINE_TYPE = (
    "array<struct<amount:decimal(18,2),description:string,glAccountId:string,departmentId:string,"
    "locationId:string,classId:string,quantity:decimal(18,4)>>"
)


def _recs(pages: DataFrame, endpoint: str) -> DataFrame:
    return landed_records(pages, [endpoint])


def bill_records(pages: DataFrame) -> DataFrame:
    """Raw bill fields, one row per record of the latest bill pages."""
    r = _recs(pages, BILLS)
    return r.select(
        "page_no",
        "position",
        F.col("record_id").alias("bill_id"),
        vget("rec", "$.vendorId").alias("vendor_id"),
        vget("rec", "$.invoice.number").alias("number"),
        vget("rec", "$.invoice.date").alias("invoice_date_text"),
        vget("rec", "$.dueDate").alias("due_date_text"),
        vget("rec", "$.status").alias("status_text"),
        vget("rec", "$.poNumber").alias("po_number"),
        vget("rec", "$.externalId").alias("external_id"),
        vget("rec", "$.totalAmount").alias("total_text"),
        vget("rec", "$.amountDue").alias("amount_due_text"),
        vget("rec", "$.billLineItems", LINE_TYPE).alias("lines"),
    )


def bill_status(c) -> F.Column:
    """Lower trimmed bill status; a missing status counts as open."""
    return F.coalesce(trimmed_lower(c), F.lit("open"))


def decode_bills(pages: DataFrame, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Typed target invoices: nested number and date, zero totals as null, dated defaults."""
    b = bill_records(pages)
    inv_date = F.coalesce(strict_date("invoice_date_text"), date_lit(as_of))
    total = money("total_text")
    return b.select(
        "page_no",
        "position",
        "bill_id",
        "vendor_id",
        "number",
        inv_date.alias("invoice_date"),
        F.coalesce(strict_date("due_date_text"), F.date_add(inv_date, 30)).alias("due_date"),
        F.when(total != 0, total).alias("total"),
        F.coalesce(money("amount_due_text"), F.lit(0).cast(MONEY)).alias("amount_due"),
        bill_status("status_text").alias("status"),
        line_sum(F.coalesce("lines", F.array())).alias("line_sum"),
        "external_id",
        "po_number",
        "lines",
    )


def latest_bills(pages: DataFrame, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Decoded bills, one per bill id (last in page order)."""
    return last_by_id(decode_bills(pages, as_of), "bill_id")


# Payment status synonyms; a missing status is PENDING.
PAYMENT_STATUS_SYNONYMS = {"PAID": "COMPLETED", "ERROR": "FAILED", "IN_PROGRESS": "PROCESSING", "CANCELED": "CANCELLED"}
# Card-like payment methods and funding accounts.
CARD_CODES = ["CARD", "VIRTUAL_CARD"]


def normalize_payment_status(c) -> F.Column:
    """Upper trimmed payment status with synonyms applied; missing is PENDING."""
    s = trimmed_upper(c)
    synonyms = F.create_map(*[F.lit(x) for pair in PAYMENT_STATUS_SYNONYMS.items() for x in pair])
    return F.coalesce(F.try_element_at(synonyms, s), s, F.lit("PENDING"))


def normalize_card(c, default: str) -> F.Column:
    """Upper trimmed method or account type; CARD and VIRTUAL_CARD become CARD_ACCOUNT."""
    s = trimmed_upper(c)
    return F.coalesce(F.when(s.isin(CARD_CODES), F.lit("CARD_ACCOUNT")).otherwise(s), F.lit(default))


def payment_records(pages: DataFrame) -> DataFrame:
    r = _recs(pages, PAYMENTS)
    return r.select(
        "page_no",
        "position",
        F.col("record_id").alias("payment_id"),
        vget("rec", "$.billId").alias("bill_id"),
        vget("rec", "$.amount").alias("amount_text"),
        vget("rec", "$.processDate").alias("process_date_text"),
        vget("rec", "$.status").alias("status_text"),
        vget("rec", "$.paymentMethod").alias("method_text"),
        vget("rec", "$.vendorId").alias("vendor_id"),
        vget("rec", "$.completedDate").alias("completed_date_text"),
        vget("rec", "$.fundingAccount.id").alias("funding_account_id"),
        vget("rec", "$.fundingAccount.type").alias("funding_account_type"),
    )


def decode_payments(pages: DataFrame) -> DataFrame:
    """Target payments with normalized status, method and funding account type."""
    p = payment_records(pages)
    return p.select(
        "*",
        normalize_payment_status("status_text").alias("status"),
        normalize_card("method_text", "CHECK").alias("method"),
        normalize_card("funding_account_type", "BANK_ACCOUNT").alias("account_type"),
        F.coalesce(money("amount_text"), F.lit(0).cast(MONEY)).alias("amount"),
        strict_date("process_date_text").alias("process_date"),
    )


def vendor_records(pages: DataFrame) -> DataFrame:
    r = _recs(pages, VENDORS)
    return r.select(
        "page_no",
        "position",
        F.col("record_id").alias("vendor_id"),
        vget("rec", "$.name").alias("name"),
        vget("rec", "$.email").alias("email"),
        vget("rec", "$.externalId").alias("external_id"),
        vget("rec", "$.status").alias("status"),
        vget("rec", "$.paymentMethod").alias("payment_method"),
        vget("rec", "$.paymentTermDays", "int").alias("payment_term_days"),
        vget("rec", "$.shortName").alias("short_name"),
        vget("rec", "$.phone").alias("phone"),
        vget("rec", "$.address", "struct<line1:string,line2:string,city:string,state:string,zip:string,country:string>").alias("address"),
    )


def vendor_id_map(pages: DataFrame) -> DataFrame:
    """External vendor id -> expense-system vendor id; the last record in page order wins."""
    return vendor_ids(vendor_records(pages))


def vendor_ids(vendors: DataFrame) -> DataFrame:
    """External vendor id -> expense-system vendor id of vendor records or a vendor snapshot."""
    v = vendors.where(trimmed("external_id").isNotNull() & F.col("vendor_id").isNotNull())
    return v.groupBy("external_id").agg(F.max_by("vendor_id", F.struct("page_no", "position")).alias("target_vendor_id"))


def travel_user_records(pages: DataFrame) -> DataFrame:
    r = _recs(pages, TRAVEL_USERS)
    return r.select(
        "page_no",
        "position",
        F.col("record_id").alias("target_id"),
        vget("rec", "$.userName").alias("user_name"),
        vget("rec", "$.externalId").alias("external_id"),
        vget("rec", "$.name.givenName").alias("given_name"),
        vget("rec", "$.name.familyName").alias("family_name"),
        vget("rec", "$.active", "boolean").alias("active"),
        vget("rec", f"$['{ENTERPRISE_URN}'].costCenter").alias("cost_center"),
        vget("rec", f"$['{ENTERPRISE_URN}'].manager.value").alias("manager_id"),
    )


def location_records(pages: DataFrame) -> DataFrame:
    r = _recs(pages, LOCATIONS)
    return r.select(
        "page_no",
        "position",
        vget("rec", "$.locationCode").alias("location_code"),
        vget("rec", "$.description").alias("description"),
        vget("rec", "$.state").alias("state"),
    )


def department_records(pages: DataFrame) -> DataFrame:
    r = _recs(pages, DEPARTMENTS)
    return r.select("page_no", "position", vget("rec", "$.id").alias("department_id"), vget("rec", "$.name").alias("name"))
