"""Jobs over landed API pages: landing, response classification and target bill and payment views."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import first_nonblank, money_display, strict_date, trimmed, trimmed_lower, trimmed_upper
from syncframe.functions.dates import date_lit
from syncframe.functions.money import MONEY
from syncframe.sources import decoders
from syncframe.sources.landing import landed_records, last_by_id, unusable_fetches, vget, with_usable
from syncframe.operators.keys import pick_per_key
from syncframe.operators.quality import errors_in_order, split_valid
from syncframe.sources.tables import new_run_dir, read_table

# Status codes worth retrying.
RETRYABLE_STATUS = [429, 500, 502, 503, 504]
# Bill statuses payable under each selection rule.
PAYABLE_RULES = {"service": ["approved", "scheduled"], "unpaid": ["open", "approved"]}
# Normalized payment statuses that are final, and those that can still be cancelled.
FINAL_PAYMENT_STATUS = ["COMPLETED", "FAILED", "CANCELLED", "VOIDED"]
CANCELLABLE_PAYMENT_STATUS = ["PENDING", "APPROVED", "SCHEDULED"]


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_pages")


def snapshot_landing(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per record of the latest usable fetch of each page.

    The records (as parsed JSON) and the set-aside unusable fetches are written under the run
    folder for the snapshot decoders.
    """
    pages = _pages(spark, base)
    run = new_run_dir(spark, "snapshot_landing", out_dir)
    recs = landed_records(pages)
    recs.write.partitionBy("endpoint").parquet(f"{run}/records")
    unusable_fetches(pages).write.parquet(f"{run}/unusable")
    return spark.read.parquet(f"{run}/records").select("endpoint", "page_no", "position", "record_id", "complete")


def _text(c: Column) -> Column:
    """A VARIANT value when it holds text, else null."""
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def _nonblank(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def error_message(doc: Column, body: Column) -> Column:
    """message, error.message, error (text), errors[0] (its message or text, or itself as text), detail;
    else the first 500 characters of the body."""
    first_error = F.try_variant_get(doc, "$.errors[0]", "variant")
    candidates = [
        vget(doc, "$.message"),
        vget(doc, "$.error.message"),
        _text(F.try_variant_get(doc, "$.error", "variant")),
        vget(first_error, "$.message"),
        vget(first_error, "$.text"),
        _text(first_error),
        vget(doc, "$.detail"),
    ]
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    from_object = F.when(is_object, F.coalesce(*[_nonblank(c) for c in candidates]))
    return F.coalesce(from_object, F.substring(body, 1, 500))


def response_classification(spark: SparkSession, base: str) -> DataFrame:
    """Every landed response as success or failure, with its error message and retryability."""
    p = with_usable(_pages(spark, base).select("row_no", "endpoint", "status_code", "body"))
    success = F.col("status_code").between(200, 299) & F.col("doc").isNotNull()
    return p.select(
        "row_no",
        "endpoint",
        "status_code",
        success.alias("success"),
        F.when(~success, error_message(F.col("doc"), F.col("body"))).alias("message"),
        F.col("status_code").isin(RETRYABLE_STATUS).alias("retryable"),
    )


def code_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Payment status, method and funding account type conformed to canonical codes."""
    p = decoders.decode_payments(_pages(spark, base))
    return p.select("payment_id", "status", "method", "account_type")


def payable_invoices(spark: SparkSession, base: str, rule: str = "service", vendor_id: str | None = None) -> DataFrame:
    """Target bills that may be paid under the rule, optionally for one vendor."""
    b = decoders.latest_bills(_pages(spark, base))
    b = b.where(F.col("status").isin(PAYABLE_RULES[rule]))
    if vendor_id is not None:
        b = b.where(F.col("vendor_id") == vendor_id)
    return b.select("bill_id", "vendor_id", "status")


def overdue_invoices(spark: SparkSession, base: str, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Unpaid target bills past due, with days until due (negative when late)."""
    b = last_by_id(decoders.bill_records(_pages(spark, base)), "bill_id")
    due = F.coalesce(strict_date("due_date_text"), F.date_add(strict_date("invoice_date_text"), 30))
    status = decoders.bill_status("status_text")
    b = b.select("bill_id", due.alias("due_date"), status.alias("status"))
    b = b.where(F.col("due_date").isNotNull() & (F.col("due_date") < date_lit(as_of)) & ~F.col("status").isin("paid", "voided"))
    return b.select("bill_id", "due_date", F.datediff("due_date", date_lit(as_of)).alias("days_until_due"))


def payment_flags(status: Column) -> list[Column]:
    final = status.isin(FINAL_PAYMENT_STATUS)
    return [final.alias("final"), (~final).alias("pending"), status.isin(CANCELLABLE_PAYMENT_STATUS).alias("cancellable")]


def payment_selection(
    spark: SparkSession,
    base: str,
    status: str | None = None,
    bill_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Target payments by status, bill and inclusive process-date range, with lifecycle flags."""
    p = last_by_id(decoders.decode_payments(_pages(spark, base)), "payment_id")
    if status is not None:
        p = p.where(F.col("status") == status.strip().upper())
    if bill_id is not None:
        p = p.where(F.col("bill_id") == bill_id)
    if start is not None:
        p = p.where(F.col("process_date") >= date_lit(start))
    if end is not None:
        p = p.where(F.col("process_date") <= date_lit(end))
    return p.select("payment_id", "status", *payment_flags(F.col("status")))


def snapshot_decode(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """Typed target invoices from the latest bill pages, one row per record."""
    b = decoders.decode_bills(_pages(spark, base), as_of)
    return b.select("bill_id", "vendor_id", "number", "invoice_date", "due_date", "total", "status", "line_sum")


def amount_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Payment amounts as exact decimals (junk as 0) with their display form."""
    p = decoders.decode_payments(_pages(spark, base))
    return p.select("payment_id", "amount", money_display("amount").alias("display"))


def payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and exact total of target payments per normalized status."""
    p = decoders.decode_payments(_pages(spark, base))
    return p.groupBy("status").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Guarded bulk status changes on bills: approve open bills, void bills not paid or voided.

    Each command of `bill_commands` is checked against the bill's current status.
    """
    bills = decoders.latest_bills(_pages(spark, base)).select("bill_id", "position", "status")
    return apply_bill_commands(bills.select("bill_id", "status"), bill_commands(bills))


def bill_commands(bills: DataFrame) -> DataFrame:
    """Commands derived from the bills themselves (approve at even positions, void at odd ones) plus one
    approve of an unknown id."""
    commands = bills.select("bill_id", F.when(F.col("position") % 2 == 0, F.lit("approve")).otherwise(F.lit("void")).alias("command"))
    return commands.unionByName(bills.sparkSession.createDataFrame([("missing", "approve")], "bill_id string, command string"))


def apply_bill_commands(bills: DataFrame, commands: DataFrame) -> DataFrame:
    """Result of each (bill_id, command): success with the new status, or error with a reason."""
    x = commands.join(bills, "bill_id", "left")
    known = F.col("status").isNotNull()
    allowed = F.when(F.col("command") == "approve", F.col("status") == "open").when(
        F.col("command") == "void", ~F.col("status").isin("paid", "voided")
    )
    new_status = F.when(F.col("command") == "approve", F.lit("approved")).otherwise(F.lit("voided"))
    return x.select(
        "bill_id",
        "command",
        F.when(known & allowed, F.lit("success")).otherwise(F.lit("error")).alias("result"),
        F.when(~known, F.lit("not_found")).when(~allowed, F.lit("not_allowed")).alias("reason"),
        F.when(~known, F.lit(None).cast("string")).when(allowed, new_status).otherwise(F.col("status")).alias("new_status"),
    )


def external_payment_recording(spark: SparkSession, base: str) -> DataFrame:
    """Payments made outside the system recorded as completed check payments; their bills become paid."""
    return external_payments(_pages(spark, base))


def external_payments(pages: DataFrame) -> DataFrame:
    """Completed payments of the landed pages, checked and recorded as check payments of their bills."""
    pay = decoders.payment_records(pages)
    pay = pay.where(trimmed_upper("status_text").isin("COMPLETED", "PAID"))
    bills = decoders.bill_records(pages).select("bill_id").where("bill_id is not null").distinct()
    x = pay.join(bills.select(F.col("bill_id").alias("_known")), pay.bill_id == F.col("_known"), "left")
    amount = F.trim("amount_text").try_cast(MONEY)
    valid = (amount > 0) & strict_date("completed_date_text").isNotNull() & F.col("_known").isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return x.select(
        "bill_id",
        F.when(valid, amount).alias("amount"),
        F.when(valid, F.lit("COMPLETED")).otherwise(F.lit("error")).alias("status"),
        F.when(valid, F.lit("CHECK")).alias("method"),
        F.when(valid, F.lit("paid")).alias("bill_status"),
        F.when(~valid, F.lit("invalid")).alias("reason"),
    )


def payment_cancellation(spark: SparkSession, base: str) -> DataFrame:
    """Guarded cancellation of target payments: only a PENDING payment can be cancelled; it becomes
    CANCELLED and its bill goes back to approved.  Any other status is an error (not_allowed, status
    unchanged) and an unknown id is an error (not_found).

    Commands are derived from the payments themselves: a cancel of every payment (last record per id
    in page order) plus one cancel of an unknown id.
    """
    return cancel_payments(last_by_id(decoders.decode_payments(_pages(spark, base)), "payment_id"))


def cancel_payments(payments: DataFrame) -> DataFrame:
    """Result of cancelling every payment (payment_id, bill_id, status) and one unknown id."""
    payments = payments.select("payment_id", "bill_id", "status")
    commands = payments.select("payment_id").unionByName(payments.sparkSession.createDataFrame([("missing",)], "payment_id string"))
    x = commands.join(payments, "payment_id", "left")
    known = F.col("status").isNotNull()
    allowed = F.col("status") == "PENDING"
    ok = known & allowed
    return x.select(
        "payment_id",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("result"),
        F.when(~known, F.lit("not_found")).when(~allowed, F.lit("not_allowed")).alias("reason"),
        F.when(ok, F.lit("CANCELLED")).when(known, F.col("status")).alias("new_status"),
        "bill_id",
        F.when(ok & F.col("bill_id").isNotNull(), F.lit("approved")).alias("bill_status"),
    )


def active_expense_users(spark: SparkSession, base: str) -> DataFrame:
    """Expense users that are active: not retired and with a role that has access (anything but
    NO_ACCESS; a missing role is the default MEMBER).  One row per user id (uuid, else id), the
    highest row_no when an id repeats."""
    t = read_table(spark, base, "expense_target")
    t = t.withColumn("target_id", first_nonblank("uuid", "id")).where(F.col("target_id").isNotNull())
    t = pick_per_key(t.select("target_id", "row_no", "email", "role", "retired"), ["target_id"], keep="last")
    role = F.coalesce(trimmed_upper("role"), F.lit("MEMBER"))
    active = ~F.coalesce(F.col("retired"), F.lit(False)) & (role != "NO_ACCESS")
    return t.where(active).select("target_id", trimmed_lower("email").alias("email"), role.alias("role"))


def active_vendors(spark: SparkSession, base: str) -> DataFrame:
    """Expense-system vendors whose status is active (a missing status counts as active), one per
    vendor id, last record in page order."""
    v = last_by_id(decoders.vendor_records(_pages(spark, base)), "vendor_id")
    status = F.coalesce(trimmed_lower("status"), F.lit("active"))
    return v.where(status == "active").select("vendor_id", trimmed("name").alias("name"), status.alias("status"))


def payment_validation(spark: SparkSession, base: str, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Every target payment (last record per id) checked against the payment rules, errors in a fixed
    order: missing_bill (no bill id), bad_amount (not a number above 0), missing_date (no yyyy-MM-dd
    process date), past_date (process date before as_of), missing_funding_account (no account id)."""
    p = last_by_id(decoders.payment_records(_pages(spark, base)), "payment_id")
    amount = F.trim("amount_text").try_cast(MONEY)
    date = strict_date("process_date_text")
    errors = errors_in_order(
        [
            ("missing_bill", F.col("bill_id").isNull() | (F.trim("bill_id") == "")),
            ("bad_amount", F.coalesce(amount <= 0, F.lit(True))),
            ("missing_date", date.isNull()),
            ("past_date", F.coalesce(date < date_lit(as_of), F.lit(False))),
            ("missing_funding_account", F.col("funding_account_id").isNull() | (F.trim("funding_account_id") == "")),
        ]
    )
    return split_valid(p, errors).select("payment_id", "valid", "errors")
