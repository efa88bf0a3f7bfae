"""Payables jobs: vendor and invoice files, validation, sync plans, payment scheduling and the batch."""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import blank_null, is_blank, money, nonblank, strict_date, trimmed, trimmed_lower, trimmed_upper
from syncframe.functions.dates import date_lit
from syncframe.functions.money import MONEY
from syncframe.operators import payables as ops
from syncframe.operators.hr import last10_digits
from syncframe.operators.keys import join_unique, pick_per_key
from syncframe.operators.matching import join_on_key, match_cascade, spread_blank_key
from syncframe.operators.quality import email_ok, errors_in_order, split_valid, validation_counts
from syncframe.operators.runs import summarize_runs
from syncframe.operators.stages import finished_stages, note_finished
from syncframe.sources import decoders, ledger
from syncframe.sources.landing import store_records, stored_records
from syncframe.sources.sinks import outcome_rows, write_csv, write_outbox, write_version
from syncframe.sources.tables import materialize, new_run_dir, read_table

log = logging.getLogger(__name__)

# What a stage of the payables batch reports for each record.
OUTCOME = "stage string, key string, action string, reason string"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- files


def vendor_search(spark: SparkSession, base: str, query: str = "medical") -> DataFrame:
    """Vendor records whose name contains the query text, ignoring case."""
    v = _t(spark, base, "vendor_feed")
    return v.where(F.lower("name").contains(query.lower())).select("row_no", "name")


def vendor_csv_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every vendor record as a flat CSV row for bulk import."""
    out = vendor_csv_rows(_t(spark, base, "vendor_feed"))
    write_csv(out, f"{new_run_dir(spark, 'vendor_csv_export', out_dir)}/vendors.csv")
    return out


def vendor_csv_rows(vendors: DataFrame, more: tuple[F.Column, ...] = ()) -> DataFrame:
    """Vendor records as flat rows under the import's column names; `more` columns follow."""
    terms = F.col("payment_term_days")
    return vendors.select(
        "row_no",
        F.trim("name").alias("name"),
        F.trim("email").alias("email"),
        *[c.alias(f"address_{n}") for c, n in zip(ops.vendor_address(prefer_flat=False)[:4], ["line1", "city", "state", "zip"])],
        ops.vendor_address(prefer_flat=False)[4],
        ops.vendor_method("payment_method").alias("payment_method"),
        F.when(terms.isNull() | (terms == 0), F.lit(ops.DEFAULT_TERMS)).otherwise(terms).alias("payment_term_days"),
        *more,
    )


def invoice_csv_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every invoice record as a flat CSV row with its effective amount and first line description."""
    i = _t(spark, base, "invoice_feed")
    first_desc = blank_null(F.try_element_at(F.col("line_items"), F.lit(1))["description"])
    out = i.select(
        "row_no",
        "invoice_number",
        "vendor_id",
        "invoice_date",
        "due_date",
        ops.effective_total().alias("amount"),
        F.coalesce(first_desc, blank_null("description")).alias("description"),
        "po_number",
    )
    write_csv(out, f"{new_run_dir(spark, 'invoice_csv_export', out_dir)}/invoices.csv")
    return out


def invoice_file_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed invoices under strict date rules; rows with an unreadable invoice date are set aside."""
    i = _t(spark, base, "invoice_feed")
    inv = strict_date("invoice_date")
    rows = i.select(
        "row_no",
        inv.alias("invoice_date"),
        ops.invoice_due(inv).alias("due"),
        F.concat(F.col("vendor_id"), F.lit(":"), trimmed("invoice_number")).alias("external_id"),
        F.coalesce(F.size("line_items"), F.lit(0)).cast("int").alias("line_count"),
        F.col("total_amount").cast(MONEY).alias("total"),
        inv.isNull().alias("rejected"),
    )
    run = new_run_dir(spark, "invoice_file_load", out_dir)
    rows = materialize(rows, f"{run}/invoices")
    rows.where("rejected").withColumn("reason", F.lit("bad_invoice_date")).write.parquet(f"{run}/rejected")
    return rows


def vendor_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed vendors with flat-or-nested address and default country, method and terms."""
    v = ops.normalized_vendors(_t(spark, base, "vendor_feed"))
    return v.select("row_no", "name", "line1", "city", "state", "zip", "country", "payment_method", "payment_term_days")


def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact line sum, effective total and header/line mismatch of every invoice record."""
    i = _t(spark, base, "invoice_feed")
    ls = ops.lines_total()
    return i.select(
        "row_no",
        ls.alias("line_sum"),
        F.coalesce(F.col("total_amount"), ls).cast(MONEY).alias("effective_total"),
        (F.col("total_amount").isNotNull() & (F.col("total_amount") != ls)).alias("mismatch"),
    )


def payables_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validation errors of every invoice record, in a fixed order."""
    i = _t(spark, base, "invoice_feed")
    return split_valid(i, ops.invoice_errors()).select("row_no", "valid", "errors")


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, valid, invalid and valid rate of the invoice records."""
    return validation_counts(payables_validation(spark, base))


def vendor_id_remap(spark: SparkSession, base: str) -> DataFrame:
    """External vendor ids on invoices translated to expense-system ids; unmapped ids pass through."""
    i = _t(spark, base, "invoice_feed").select("row_no", "vendor_id")
    return remap_vendors(i, decoders.vendor_id_map(_t(spark, base, "landed_pages"))).select("row_no", "mapped_vendor_id", "mapped")


def remap_vendors(invoices: DataFrame, mapping: DataFrame) -> DataFrame:
    """Adds mapped_vendor_id and mapped.  Rows without a vendor id get unique stand-in keys, so they
    spread over the shuffle like every other row."""
    m = mapping.select(F.col("external_id").alias("_k"), "target_vendor_id")
    x = join_unique(invoices.withColumn("_k", spread_blank_key(F.col("vendor_id"), F.col("row_no"))), m, ["_k"]).drop("_k")
    return x.withColumn("mapped_vendor_id", F.coalesce("target_vendor_id", "vendor_id")).withColumn(
        "mapped", F.col("target_vendor_id").isNotNull()
    ).drop("target_vendor_id")


# ---------------------------------------------------------------- vendor sync


def plan_vendors(feed: DataFrame, targets: DataFrame) -> DataFrame:
    """One plan row per vendor feed row: create, update, skip (unchanged or duplicate) or error."""
    v = ops.normalized_vendors(feed).withColumn("source_key", F.coalesce("external_id", F.lower("name")))
    winners = v.where(F.col("source_key").isNotNull()).groupBy("source_key").agg(F.max("row_no").alias("_winner"))
    v = join_on_key(v, winners, "source_key", "row_no")
    t = targets.select(
        "page_no",
        "position",
        F.col("vendor_id").alias("target_id"),
        trimmed("external_id").alias("t_external_id"),
        trimmed_lower("name").alias("t_name_key"),
        trimmed("name").alias("t_name"),
        trimmed_lower("email").alias("t_email"),
        ops.vendor_status("status").alias("t_status"),
        ops.vendor_method("payment_method").alias("t_method"),
    )
    m = match_cascade(
        v,
        t,
        [("external_id", F.col("external_id"), F.col("t_external_id")), ("name", F.lower("name"), F.col("t_name_key"))],
        unique="row_no",
    )
    latest = pick_per_key(t.select("target_id", "page_no", "position", "t_name", "t_email", "t_status", "t_method").withColumn(
        "_o", F.struct("page_no", "position")), ["target_id"], keep="last", order="_o").drop("_o", "page_no", "position")
    m = join_on_key(m, latest, "target_id", "row_no")  # what is to be created has no target yet
    same = (
        F.col("name").eqNullSafe(F.col("t_name"))
        & F.col("email").eqNullSafe(F.col("t_email"))
        & F.col("status").eqNullSafe(F.col("t_status"))
        & F.col("payment_method").eqNullSafe(F.col("t_method"))
    )
    duplicate = F.col("_winner").isNotNull() & (F.col("row_no") != F.col("_winner"))
    action = (
        F.when(duplicate, "skip").when(F.col("name").isNull(), "error").when(F.col("target_id").isNull(), "create")
        .when(same, "skip").otherwise("update")
    )
    reason = F.when(duplicate, "duplicate").when(F.col("name").isNull(), "missing_name")
    return m.withColumn("action", action).withColumn("reason", reason).withColumn(
        "target_id", F.when(~duplicate & F.col("name").isNotNull(), F.col("target_id"))
    ).withColumn("matched_on", F.when(F.col("target_id").isNotNull(), F.col("matched_on")))


def complete_address() -> F.Column:
    """The address of a planned vendor, null unless line, city, state and zip are all known."""
    complete = F.col("line1").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("zip").isNotNull()
    return F.when(complete, F.struct("line1", "city", "state", "zip", "country"))


def vendor_payload() -> F.Column:
    return F.to_json(
        F.struct(
            F.col("name").alias("name"),
            F.col("email").alias("email"),
            F.col("phone").alias("phone"),
            F.col("external_id").alias("externalId"),
            F.col("payment_method").alias("paymentMethod"),
            F.col("payment_term_days").alias("paymentTermDays"),
            complete_address().alias("address"),
        )
    )


def created_id(prefix: str, key: F.Column) -> F.Column:
    """Deterministic id for an entity the sync creates: same natural key, same id."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(key, 256), 1, 20))


def vendor_sync(spark: SparkSession, base: str, out_dir: str | None = None, vendors: DataFrame | None = None) -> DataFrame:
    """Plan every vendor record against the expense-system vendors and deliver payloads and snapshot.

    `vendors` is the last vendor snapshot that a job wrote, if the vendors changed since the pages landed.
    """
    return deliver_vendors(spark, base, out_dir, vendors)[0]


def deliver_vendors(
    spark: SparkSession, base: str, out_dir: str | None = None, vendors: DataFrame | None = None, pages: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """The vendor plan and the path of the vendors as they are after it, with its payloads and outcomes written.

    `pages` are the landed pages or a store of their records; by default the folder's pages.
    """
    pages = _t(spark, base, "landed_pages") if pages is None else pages
    run = new_run_dir(spark, "vendor_sync", out_dir)
    # Target vendors feed both match keys, the latest-record lookup and the next snapshot: parse once.
    targets = materialize(decoders.vendor_records(pages) if vendors is None else vendors, f"{run}/targets")
    run_id = run.rsplit("=", 1)[-1]
    plan = materialize(plan_vendors(_t(spark, base, "vendor_feed"), targets), f"{run}/plan")
    changes = plan.where(F.col("action").isin("create", "update"))
    write_outbox(
        changes.select(
            F.lit(run_id).alias("run_id"), F.lit("vendors").alias("target"), "action",
            F.coalesce("target_id", "source_key").alias("key"), vendor_payload().alias("payload"),
        ),
        f"{run}/outbox",
    )
    snapshot = write_version(next_vendor_snapshot(targets, changes), f"{run}/snapshots/vendors", run_id)
    write_outcomes(plan, run, run_id, "payables", "row_no")
    return plan.select("row_no", "action", "reason", "target_id", "matched_on"), snapshot


def next_vendor_snapshot(targets: DataFrame, changes: DataFrame) -> DataFrame:
    """The vendors after the planned changes, with the columns of `targets`.

    A blank source field keeps what the vendor has, and an archived vendor stays archived.  Created vendors have
    no place in the landed pages.  If several records change one vendor, the last one counts.
    """
    new = changes.select(
        "row_no",
        F.coalesce("target_id", created_id("ven_", F.col("source_key"))).alias("vendor_id"),
        *[F.col(c).alias(f"d_{c}") for c in ("name", "email", "external_id", "status", "payment_method", "payment_term_days", "phone")],
        F.when(complete_address().isNotNull(), F.struct("line1", F.lit(None).cast("string").alias("line2"), "city", "state", "zip", "country")).alias("d_address"),
    )
    current = last_in_pages(targets, "vendor_id").withColumn("_archived", trimmed_lower("status") == "archived")
    after = apply_changes(current, new, "vendor_id")
    return after.withColumn("status", F.when(F.col("_archived"), "archived").otherwise(F.col("status"))).select(*targets.columns)


def apply_changes(current: DataFrame, new: DataFrame, id_col: str) -> DataFrame:
    """`current` records with the non-null `d_<column>` values of `new`, and a record for every new id."""
    new = pick_per_key(new, [id_col], keep="last").drop("row_no")
    changed = {c[2:]: F.coalesce(c, c[2:]) for c in new.columns if c != id_col}
    return current.join(new, id_col, "full_outer").withColumns(changed)


def last_in_pages(records: DataFrame, id_col: str) -> DataFrame:
    r = records.where(F.col(id_col).isNotNull()).withColumn("_o", F.struct("page_no", "position"))
    return pick_per_key(r, [id_col], keep="last", order="_o").drop("_o")


def write_outcomes(plan: DataFrame, run: str, run_id: str, target: str, key: str) -> None:
    outcomes = materialize(outcome_rows(plan, run_id, target, key), f"{run}/outcomes")
    summarize_runs(outcomes).write.parquet(f"{run}/summary")


# ---------------------------------------------------------------- invoice sync


def plan_invoices(feed: DataFrame, bills: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """One plan row per invoice record: error (invalid or locked_paid), skip (duplicate, unchanged,
    locked), update or create."""
    inv = strict_date("invoice_date")
    x = remap_vendors(feed, vendor_map).select(
        "row_no",
        trimmed("invoice_number").alias("number"),
        F.col("mapped_vendor_id").alias("vendor_target_id"),
        ops.effective_total().alias("total"),
        ops.invoice_due(inv).alias("due"),
        inv.alias("invoice_date"),
        ops.invoice_errors().alias("errors"),
        "po_number",
        "line_items",
    )
    invalid = is_blank("number") | is_blank("vendor_target_id") | F.col("invoice_date").isNull() | F.array_contains("errors", "no_lines") \
        | F.array_contains("errors", "bad_line_amount") | (F.col("total") <= 0) | (F.col("due") < F.col("invoice_date"))
    x = x.withColumn("invalid", F.coalesce(invalid, F.lit(True)))
    x = x.withColumn("dup_key", F.when(~F.col("invalid"), F.concat_ws("\u0000", F.lower("number"), "vendor_target_id")))
    winners = x.where(F.col("dup_key").isNotNull()).groupBy("dup_key").agg(F.max("row_no").alias("_winner"))
    x = join_on_key(x, winners, "dup_key", "row_no")
    b = bills.select(
        "page_no", "position", "bill_id",
        F.concat_ws("\u0000", trimmed("external_id"), "vendor_id").alias("t_ext_key"),
        F.concat_ws("\u0000", trimmed_lower("number"), "vendor_id").alias("t_num_key"),
    ).where("bill_id is not null")
    ok = ~F.col("invalid")
    m = match_cascade(
        x,
        b.withColumnRenamed("bill_id", "target_id"),
        [
            ("external_id", F.when(ok, F.concat_ws("\u0000", "number", "vendor_target_id")), F.col("t_ext_key")),
            ("number", F.when(ok, F.concat_ws("\u0000", F.lower("number"), "vendor_target_id")), F.col("t_num_key")),
        ],
        unique="row_no",
    )
    latest = last_in_pages(bills, "bill_id").select(
        F.col("bill_id").alias("target_id"), F.col("number").alias("t_number"), F.col("vendor_id").alias("t_vendor"),
        F.col("total").alias("t_total"), F.col("due_date").alias("t_due"), F.col("status").alias("t_status"),
    )
    m = join_on_key(m, latest, "target_id", "row_no")  # what is to be created has no target yet
    duplicate = ok & (F.col("row_no") != F.col("_winner"))
    same = (
        F.col("number").eqNullSafe(trimmed("t_number")) & F.col("vendor_target_id").eqNullSafe(F.col("t_vendor"))
        & F.col("total").eqNullSafe(F.col("t_total")) & F.col("due").eqNullSafe(F.col("t_due"))
    )
    action = (
        F.when(F.col("invalid"), "error").when(duplicate, "skip").when(F.col("target_id").isNull(), "create")
        .when(same, "skip").when(F.col("t_status").isin("paid", "voided"), "error")
        .when(F.col("t_status") == "partial", "skip").otherwise("update")
    )
    reason = (
        F.when(F.col("invalid"), "invalid").when(duplicate, "duplicate").when(F.col("target_id").isNull(), None)
        .when(same, None).when(F.col("t_status").isin("paid", "voided"), "locked_paid").when(F.col("t_status") == "partial", "locked")
    )
    return m.withColumn("action", action).withColumn("reason", reason).withColumn(
        "target_id", F.when(~F.col("invalid") & ~duplicate, F.col("target_id"))
    )


def invoice_payload() -> F.Column:
    lines = F.transform("line_items", lambda l: F.struct(l["amount"].alias("amount"), l["description"].alias("description"), l["quantity"].alias("quantity")))
    return F.to_json(
        F.struct(
            F.col("vendor_target_id").alias("vendorId"),
            F.struct(F.col("number").alias("number"), F.date_format("invoice_date", "yyyy-MM-dd").alias("date")).alias("invoice"),
            F.date_format("due", "yyyy-MM-dd").alias("dueDate"),
            blank_null("po_number").alias("poNumber"),
            F.col("total").alias("totalAmount"),
            lines.alias("billLineItems"),
        )
    )


def invoice_sync(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate invoice records, map vendors and plan them against the expense-system bills."""
    return deliver_invoices(spark, base, out_dir)[0]


def deliver_invoices(
    spark: SparkSession, base: str, out_dir: str | None = None, vendors: DataFrame | None = None, pages: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """The invoice plan and the path of the bills as they are after it, with its payloads and outcomes written.

    `vendors` are the expense system's current vendors, if they changed since the pages landed.  `pages` are the landed
    pages or a store of their records; by default the folder's pages.
    """
    pages = _t(spark, base, "landed_pages") if pages is None else pages
    run = new_run_dir(spark, "invoice_sync", out_dir)
    run_id = run.rsplit("=", 1)[-1]
    # Target bills feed both match keys, the latest-record lookup and the next snapshot: parse once.
    bills = materialize(decoders.decode_bills(pages), f"{run}/targets/bills")
    vendor_map = materialize(decoders.vendor_ids(decoders.vendor_records(pages) if vendors is None else vendors), f"{run}/targets/vendor_map")
    plan = materialize(plan_invoices(_t(spark, base, "invoice_feed"), bills, vendor_map), f"{run}/plan")
    plan.where("invalid").select("row_no", "errors").write.parquet(f"{run}/quarantined")
    changes = plan.where(F.col("action").isin("create", "update"))
    write_outbox(
        changes.select(
            F.lit(run_id).alias("run_id"), F.lit("bills").alias("target"), "action",
            F.coalesce("target_id", F.concat_ws(":", "vendor_target_id", "number")).alias("key"), invoice_payload().alias("payload"),
        ),
        f"{run}/outbox",
    )
    snapshot = write_version(next_bill_snapshot(bills, changes), f"{run}/snapshots/bills", run_id)
    write_outcomes(plan, run, run_id, "payables", "row_no")
    return plan.select("row_no", "action", "reason", "target_id", "vendor_target_id", "total"), snapshot


def next_bill_snapshot(bills: DataFrame, changes: DataFrame) -> DataFrame:
    """The bills after the planned changes, with the columns of `bills`.

    Only unpaid bills change, so the whole total is due.  Created bills are open and have no place in the landed
    pages.
    """
    new = changes.select(
        "row_no",
        F.coalesce("target_id", created_id("bill_", F.concat_ws(":", "vendor_target_id", F.lower("number")))).alias("bill_id"),
        F.col("vendor_target_id").alias("d_vendor_id"), F.col("number").alias("d_number"), F.col("invoice_date").alias("d_invoice_date"),
        F.col("due").alias("d_due_date"), F.col("total").alias("d_total"), blank_null("po_number").alias("d_po_number"),
        F.col("total").alias("d_amount_due"), ops.lines_total().alias("d_line_sum"),
        F.col("line_items").cast(decoders.LINE_TYPE).alias("d_lines"),  # both list a line's fields in the same order
    )
    snapshot = apply_changes(last_in_pages(bills, "bill_id"), new, "bill_id")
    return snapshot.withColumn("status", F.coalesce("status", F.lit("open"))).select(*bills.columns)


# ---------------------------------------------------------------- payments


# Payment statuses that mean a bill is already being paid or is paid.
IN_FLIGHT_PAYMENT_STATUS = ["PENDING", "PROCESSING", "SCHEDULED", "IN_PROGRESS", "COMPLETED", "PAID"]


def plan_payments(bills: DataFrame, payments: DataFrame, as_of: str | _dt.date = "2025-12-31", recorded: DataFrame | None = None) -> DataFrame:
    """One row per payable bill (approved or scheduled): skip already_paid, error invalid_amount, or create.

    `recorded` payments (see `syncframe.sources.ledger`) count as well: a bill with one that stands is paid, and after
    a failed one it gets another.  The id of a payment depends on its bill and on how many failed before it, not on
    the day, so a request that is sent twice is the same payment.
    """
    payable = bills.where(F.col("status").isin("approved", "scheduled"))
    busy = payments.where(trimmed_upper("status_text").isin(IN_FLIGHT_PAYMENT_STATUS)).select("bill_id").where("bill_id is not null").distinct()
    if recorded is None:
        recorded = bills.sparkSession.createDataFrame([], ledger.ENTRY)
    history = ledger.payment_history(recorded, str(as_of))
    x = payable.join(busy.withColumn("_busy", F.lit(True)), "bill_id", "left").join(history, "bill_id", "left")
    x = x.withColumn("_busy", F.coalesce("_busy", "paid_before", F.lit(False)))
    amount = money("total_text")
    action = F.when(F.col("_busy"), "skip").when(amount.isNull() | (amount <= 0), "error").otherwise("create")
    reason = F.when(F.col("_busy"), "already_paid").when(amount.isNull() | (amount <= 0), "invalid_amount")
    create = action == "create"
    return x.select(
        "bill_id",
        "vendor_id",
        action.alias("action"),
        reason.alias("reason"),
        F.when(create, amount).alias("amount"),
        F.when(create, date_lit(as_of)).alias("process_date"),
        F.when(create, created_id("pay_", F.concat_ws(":", "bill_id", F.coalesce("failed_payments", F.lit(0))))).alias("payment_id"),
        F.coalesce("paid_before", F.lit(False)).alias("paid_before"),
        F.coalesce("sent_today", F.lit(False)).alias("sent_today"),
    )


def payment_requests(plan: DataFrame, funding_account: str) -> DataFrame:
    """One payment request per payment that the plan creates."""
    return plan.where(F.col("action") == "create").select(
        "payment_id",
        "bill_id",
        "amount",
        F.date_format("process_date", "yyyy-MM-dd").alias("process_date"),
        F.lit("ACH").alias("payment_method"),
        F.lit(funding_account).alias("funding_account_id"),
        F.lit("BANK_ACCOUNT").alias("funding_account_type"),
    )


def write_payment_requests(requests: DataFrame, run: str) -> None:
    """The requests as JSON payloads in the outbox of a run; with a payment_id, a payload names it as its requestId."""
    request_id = [F.col("payment_id").alias("requestId")] if "payment_id" in requests.columns else []
    account = F.struct(F.col("funding_account_type").alias("type"), F.col("funding_account_id").alias("id"))
    payload = F.to_json(
        F.struct(
            *request_id, F.col("bill_id").alias("billId"), "amount", F.col("process_date").alias("processDate"),
            account.alias("fundingAccount"), F.col("payment_method").alias("paymentMethod"),
        )
    )
    write_outbox(
        requests.select(
            F.lit(run.rsplit("=", 1)[-1]).alias("run_id"), F.lit("payments").alias("target"), F.lit("create").alias("action"),
            F.col("bill_id").alias("key"), payload.alias("payload"),
        ),
        f"{run}/outbox",
    )


def payment_payloads(
    spark: SparkSession, base: str, as_of: str = "2025-12-31", funding_account: str = "fa001", out_dir: str | None = None
) -> DataFrame:
    """The request of every payment that payment scheduling creates, written to the outbox."""
    run = new_run_dir(spark, "payment_payloads", out_dir)
    requests = payment_requests(payment_plan(spark, base, as_of), funding_account).drop("payment_id")
    requests = materialize(requests, f"{run}/requests")
    write_payment_requests(requests, run)
    return requests


def payment_plan(
    spark: SparkSession, base: str, as_of: str = "2025-12-31", sent: DataFrame | None = None, bills: DataFrame | None = None,
    recorded: DataFrame | None = None, pages: DataFrame | None = None,
) -> DataFrame:
    """The payment plan over the landed bills and payments, over those `recorded` in the ledger, and over payments
    `sent` in any other way since the pages landed.

    `bills` are the expense system's current bills, if they changed since then.
    """
    pages = _t(spark, base, "landed_pages") if pages is None else pages
    if bills is None:
        bills = last_in_pages(decoders.bill_records(pages), "bill_id").withColumn("status", decoders.bill_status("status_text"))
    else:
        bills = bills.withColumn("total_text", F.col("total").cast("string"))
    payments = decoders.payment_records(pages).select("bill_id", "status_text")
    if sent is not None:
        payments = payments.unionByName(sent.select("bill_id", F.col("status").alias("status_text")))
    return plan_payments(bills, payments, as_of, recorded)


def payment_scheduling(
    spark: SparkSession, base: str, as_of: str = "2025-12-31", funding_account: str = "fa001", out_dir: str | None = None,
    sent: DataFrame | None = None, bills: DataFrame | None = None, pages: DataFrame | None = None,
) -> DataFrame:
    """One pending payment per payable bill not already being paid; delivers the payment requests, the new
    payments, the next bill snapshot (paid bills scheduled) and the batch count and exact total.

    Payments are recorded in a ledger under the shared folder (or `out_dir`), which every later run reads.  So a run
    on another day skips bills with a payment that stands, and pays again those whose payment failed (see
    `record_payment_results`).  A rerun on the same day plans the same payments but sends none again.  `sent` adds
    payments that the ledger does not know.  `bills` are the current bills, if they changed since the pages landed.
    """
    run = new_run_dir(spark, "payment_scheduling", out_dir)
    run_id = run.rsplit("=", 1)[-1]
    book = ledger.ledger_path(spark, base, out_dir)
    plan = materialize(payment_plan(spark, base, as_of, sent, bills, ledger.read_payments(spark, book), pages), f"{run}/plan")
    creates = plan.where(F.col("action") == "create")
    new_payments = creates.select(
        "payment_id", "bill_id", "vendor_id", "amount", "process_date",
        F.lit("PENDING").alias("status"), F.lit("ACH").alias("method"), F.lit(funding_account).alias("funding_account_id"),
    )
    write_version(new_payments, f"{run}/snapshots/new_payments", run_id)
    unsent = plan.where(~F.col("sent_today"))
    # Requests go out before they are recorded: after a crash in between they go out again, under the same ids.
    write_payment_requests(payment_requests(unsent, funding_account), run)
    ledger.add_entries(unsent.where(F.col("action") == "create").withColumn("result", F.lit("sent")), book, run_id)
    if bills is None:
        bills = decoders.latest_bills(_t(spark, base, "landed_pages") if pages is None else pages, as_of)
    paid = plan.where((F.col("action") == "create") | F.col("paid_before")).select("bill_id", F.lit("scheduled").alias("_new"))
    snap = bills.join(paid, "bill_id", "left").withColumn("status", F.coalesce("_new", "status")).drop("_new")
    write_version(snap, f"{run}/snapshots/bills", run_id)
    creates.agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total")).write.parquet(
        f"{run}/batch_totals"
    )
    write_outcomes(plan, run, run_id, "payables", "bill_id")
    return plan.select("bill_id", "action", "reason", "amount", "process_date")


def record_payment_results(spark: SparkSession, base: str, results: DataFrame, out_dir: str | None = None) -> None:
    """Note in the ledger what became of payments: `results` has bill_id and result, `succeeded` or `failed`.

    A result counts for the bill's payments that have none yet; bills without such a payment are ignored.
    """
    book = ledger.ledger_path(spark, base, out_dir)
    told = results.where(F.col("result").isin("succeeded", "failed")).groupBy("bill_id").agg(F.max("result").alias("result"))
    waiting = ledger.read_payments(spark, book).where("result = 'sent'").drop("result")
    ledger.add_entries(waiting.join(told, "bill_id"), book, uuid.uuid4().hex)


def payment_retry_run(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """Two payment runs on consecutive days over the same landing, the first of which partly failed.

    A payment of the first run fails if its bill has a failed payment in the landed pages, else it succeeds.  Both
    runs work in a folder of their own, where the second finds what the first has recorded.
    """
    run = new_run_dir(spark, "payment_retry_run", out_dir)
    first = payment_scheduling(spark, base, as_of, out_dir=run).where("action = 'create'").select("bill_id")
    payments = decoders.payment_records(_t(spark, base, "landed_pages"))
    failing = payments.where(decoders.normalize_payment_status("status_text") == "FAILED").select("bill_id", F.lit("failed").alias("result")).distinct()
    results = first.join(failing, "bill_id", "left").withColumn("result", F.coalesce("result", F.lit("succeeded")))
    results = materialize(results, f"{run}/results")
    record_payment_results(spark, base, results, run)
    next_day = (_dt.date.fromisoformat(as_of) + _dt.timedelta(days=1)).isoformat()
    second = payment_scheduling(spark, base, next_day, out_dir=run)
    return second.join(results.withColumnRenamed("result", "first_result"), "bill_id", "left").select(
        "bill_id", "first_result", "action", "reason", "amount", "process_date"
    )


def payment_result_pairing(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """Pair bulk payment results with the payment requests by bill id."""
    requests = payment_plan(spark, base, as_of).where(F.col("action") == "create").select("bill_id")
    results = decoders.payment_records(_t(spark, base, "landed_pages")).where(F.col("bill_id").isNotNull())
    results = results.withColumn("payment_id", blank_null("payment_id")).where("payment_id is not null")
    last = results.groupBy("bill_id").agg(F.max_by("payment_id", F.struct("page_no", "position")).alias("payment_id"))
    x = requests.join(last, "bill_id", "left")
    ok = F.col("payment_id").isNotNull()
    return x.select(
        "bill_id",
        F.when(ok, "created").otherwise("error").alias("status"),
        F.when(~ok, "no_result").alias("reason"),
        "payment_id",
    )


def payables_batch(spark: SparkSession, base: str, out_dir: str | None = None, batch: str | None = None) -> DataFrame:
    """Vendors, then invoices, then payments as one batch; a failing stage does not stop later ones.

    Invoices see the vendors that the first stage left, and payments the bills that the second left.  After a
    failed stage the next one reads the landed pages instead.  The pages are parsed once, for all stages.

    `batch` names the batch.  Run again under its name, it repeats only stages that failed or never ran, on the
    pages as they were at first; no finished stage sends anything again.

    Returns one row per stage outcome: stage, key, action, reason (a failed stage gives one error row).
    """
    run = new_run_dir(spark, "payables_batch", out_dir, batch)
    done = finished_stages(spark, run)
    landed = _t(spark, base, "landed_pages")
    if "records" in done:
        pages = stored_records(landed, done["records"].state)
    else:
        path = f"{run}/records-{uuid.uuid4().hex}"
        pages = store_records(landed, path)
        note_finished(spark, run, "records", None, path)

    def left_by(stage: str) -> DataFrame | None:
        return spark.read.parquet(done[stage].state) if stage in done else None

    def vendors() -> tuple[DataFrame, str | None]:
        plan, state = deliver_vendors(spark, base, out_dir, pages=pages)
        return plan.withColumn("key", F.col("row_no").cast("string")), state

    def invoices() -> tuple[DataFrame, str | None]:
        plan, state = deliver_invoices(spark, base, out_dir, left_by("vendors"), pages)
        return plan.withColumn("key", F.col("row_no").cast("string")), state

    def payments() -> tuple[DataFrame, str | None]:
        return payment_scheduling(spark, base, out_dir=out_dir, bills=left_by("invoices"), pages=pages).withColumn("key", F.col("bill_id")), None

    failed = []
    for name, stage in [("vendors", vendors), ("invoices", invoices), ("payments", payments)]:
        if name in done:
            continue
        try:
            outcomes, state = stage()
            path = f"{run}/outcomes-{uuid.uuid4().hex}"
            outcomes.select(F.lit(name).alias("stage"), "key", "action", "reason").write.parquet(path)
            note_finished(spark, run, name, path, state)
            done = finished_stages(spark, run)
        except Exception as exc:  # a failed stage becomes an error row; later stages still run
            log.warning("payables stage %s failed: %s", name, exc)
            failed.append((name, None, "error", str(exc)))
    out = spark.createDataFrame(failed, OUTCOME)
    finished = [note.outcomes for note in done.values() if note.outcomes]
    return out.unionByName(spark.read.schema(OUTCOME).parquet(*finished)) if finished else out


# ---------------------------------------------------------------- field differences and vendor checks


# Vendor fields compared between a vendor record and the expense-system vendor it matched.
VENDOR_DIFF_FIELDS = [
    "name", "short_name", "email", "phone", "payment_method", "payment_term_days",
    "address.line1", "address.line2", "address.city", "address.state", "address.zip", "address.country",
]


def _vendor_compare_columns(line1, line2, city, state, zip_code, country) -> list:
    """The compared vendor fields as text, named as in VENDOR_DIFF_FIELDS."""
    values = [
        trimmed("name"), trimmed("short_name"), trimmed_lower("email"), trimmed("phone"),
        ops.vendor_method("payment_method"), F.coalesce(F.col("payment_term_days"), F.lit(ops.DEFAULT_TERMS)),
        line1, line2, city, state, zip_code, country,
    ]
    return [v.cast("string").alias(f.replace(".", "_")) for f, v in zip(VENDOR_DIFF_FIELDS, values)]


def _field_pairs(fields: list[str], old_prefix: str, new_prefix: str) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"{old_prefix}{f.replace('.', '_')}").alias("old"),
                     F.col(f"{new_prefix}{f.replace('.', '_')}").alias("new"))
            for f in fields
        ]
    )


def vendor_field_diff(spark: SparkSession, base: str) -> DataFrame:
    """One row per field that differs between a planned vendor record and the expense-system vendor it
    matched: six vendor fields and six address fields, both sides normalized alike (trimmed, email lower
    case, method upper case with ACH by default, terms 30 by default, country US by default)."""
    feed = _t(spark, base, "vendor_feed")
    targets = decoders.vendor_records(_t(spark, base, "landed_pages"))
    plan = plan_vendors(feed, targets).where(F.col("target_id").isNotNull()).select("row_no", "target_id")
    line1, city, state, zip_code, country = ops.vendor_address(prefer_flat=True)
    desired = feed.select(
        "row_no",
        *[
            c.alias("new_" + f.replace(".", "_"))
            for f, c in zip(
                VENDOR_DIFF_FIELDS,
                _vendor_compare_columns(line1, trimmed("address.line2"), city, state, zip_code, country),
            )
        ],
    )
    t = last_in_pages(targets, "vendor_id")
    current = t.select(
        F.col("vendor_id").alias("target_id"),
        *[
            c.alias("old_" + f.replace(".", "_"))
            for f, c in zip(
                VENDOR_DIFF_FIELDS,
                _vendor_compare_columns(
                    trimmed("address.line1"), trimmed("address.line2"), trimmed("address.city"), trimmed("address.state"),
                    trimmed("address.zip"), F.coalesce(trimmed("address.country"), F.lit(ops.DEFAULT_COUNTRY)),
                ),
            )
        ],
    )
    x = plan.join(desired, "row_no").join(current, "target_id")
    rows = x.select("row_no", "target_id", F.inline(_field_pairs(VENDOR_DIFF_FIELDS, "old_", "new_")))
    return rows.where(~F.col("old").eqNullSafe(F.col("new")))


# Two invoice totals differ only when they are more than this far apart.
TOTAL_TOLERANCE = "0.01"


def invoice_field_diff(spark: SparkSession, base: str) -> DataFrame:
    """One row per field that differs between a planned invoice record and the bill it matched: due
    date, PO number (blank equals null), and the total when it differs by more than 0.01.  Totals on
    both sides are the header total, else the exact line sum."""
    pages = _t(spark, base, "landed_pages")
    bills = decoders.decode_bills(pages)
    plan = plan_invoices(_t(spark, base, "invoice_feed"), bills, decoders.vendor_id_map(pages)).where(F.col("target_id").isNotNull())
    current = last_in_pages(bills, "bill_id").select(
        F.col("bill_id").alias("target_id"),
        F.col("due_date").alias("t_due"),
        blank_null("po_number").alias("t_po"),
        F.coalesce("total", "line_sum").alias("t_total"),
    )
    x = plan.select("row_no", "target_id", "due", blank_null("po_number").alias("po"), "total").join(current, "target_id")
    far = F.abs(F.col("total") - F.col("t_total")) > F.lit(TOTAL_TOLERANCE).cast("decimal(18,2)")
    pairs = F.array(
        F.struct(F.lit("due_date").alias("field"), F.date_format("t_due", "yyyy-MM-dd").alias("old"),
                 F.date_format("due", "yyyy-MM-dd").alias("new"), (~F.col("due").eqNullSafe(F.col("t_due"))).alias("differs")),
        F.struct(F.lit("po_number").alias("field"), F.col("t_po").alias("old"), F.col("po").alias("new"),
                 (~F.col("po").eqNullSafe(F.col("t_po"))).alias("differs")),
        F.struct(F.lit("total_amount").alias("field"), F.col("t_total").cast("string").alias("old"),
                 F.col("total").cast("string").alias("new"), F.coalesce(far, F.col("total").isNull() != F.col("t_total").isNull()).alias("differs")),
    )
    return x.select("row_no", "target_id", F.inline(pairs)).where("differs").drop("differs")


def vendor_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every vendor record checked before submission, errors in a fixed order: invalid_name (blank or
    under two characters), invalid_email (present but not local@domain.tld), negative_terms."""
    v = _t(spark, base, "vendor_feed")
    name = F.trim("name")
    errors = errors_in_order(
        [
            ("invalid_name", F.col("name").isNull() | (F.length(name) < 2)),
            ("invalid_email", nonblank("email") & ~email_ok(F.col("email"))),
            ("negative_terms", F.coalesce(F.col("payment_term_days") < 0, F.lit(False))),
        ]
    )
    return split_valid(v, errors).select("row_no", "valid", "errors")


# Description of a CSV invoice line when the row has none.
DEFAULT_LINE_DESCRIPTION = "Invoice payment"


def _csv_date(c: F.Column) -> F.Column:
    """yyyy-MM-dd text (month and day may have one digit) as a date, else null."""
    t = F.trim(c)
    parts = F.split(t, "-")
    text = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-MM-dd"))


# Column names under which a vendor file may hold each field.
VENDOR_CSV_NAMES = {
    "external_id": ["external_id", "vendor_id"],
    "name": ["name", "vendor_name"],
    "short_name": ["short_name"],
    "email": ["email", "vendor_email"],
    "phone": ["phone", "vendor_phone"],
    "line1": ["line1", "address1", "address_line1"],
    "line2": ["line2", "address2", "address_line2"],
    "city": ["city", "address_city"],
    "state": ["state", "address_state"],
    "zip": ["zip", "postal_code", "address_zip"],
    "country": ["country"],
    "payment_method": ["payment_method"],
    "payment_term_days": ["payment_term_days"],
}
# Payment methods a vendor can have; any other is read as ACH.
VENDOR_METHODS = ["CHECK", "ACH", "WIRE", "CARD_ACCOUNT"]


def load_vendor_csv(rows: DataFrame) -> DataFrame:
    """Typed vendors from CSV rows (text columns, any of them may be missing), one per row.

    Where a file has several names of one field, the first non-blank value counts.  Defaults: country US,
    method ACH, terms 30 days.
    """
    def text(field: str) -> F.Column:
        found = [blank_null(name) for name in VENDOR_CSV_NAMES[field] if name in rows.columns]
        return F.coalesce(*found, F.lit(None).cast("string"))

    method = trimmed_upper(text("payment_method"))
    typed = {
        "name": trimmed(text("name")),
        "short_name": trimmed(text("short_name")),
        "email": trimmed_lower(text("email")),
        "phone": last10_digits(text("phone")),
        "country": F.coalesce(text("country"), F.lit(ops.DEFAULT_COUNTRY)),
        "payment_method": F.when(method.isin(VENDOR_METHODS), method).otherwise(ops.DEFAULT_METHOD),
        "payment_term_days": F.coalesce(F.trim(text("payment_term_days")).try_cast("int"), F.lit(ops.DEFAULT_TERMS)),
    }
    return rows.select(*[typed.get(field, text(field)).alias(field) for field in VENDOR_CSV_NAMES])


def load_invoice_csv(rows: DataFrame, vendor_map: DataFrame | None = None, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Single-line invoices from CSV rows (text columns, any of them may be missing).

    A missing or unreadable invoice date is as_of; a missing or unreadable due date is the invoice
    date plus payment_term_days (30 when blank).  The vendor id is translated through `vendor_map`
    (external_id -> target_vendor_id) when it has one.  The one line carries the amount (0 when
    blank), the trimmed description ("Invoice payment" when blank) and the GL account.
    """
    def text(name: str) -> F.Column:
        return F.col(name) if name in rows.columns else F.lit(None).cast("string")

    inv = F.coalesce(_csv_date(text("invoice_date")), date_lit(as_of))
    terms = F.coalesce(F.trim(text("payment_term_days")).try_cast("int"), F.lit(ops.DEFAULT_TERMS))
    # row_no keeps the file's own line key; files without one get a unique stand-in per row.
    row_no = F.coalesce(F.trim(text("row_no")).try_cast("long"), -1 - F.monotonically_increasing_id())
    x = rows.select(
        row_no.alias("row_no"),
        F.coalesce(F.trim(text("invoice_number")), F.lit("")).alias("invoice_number"),
        trimmed(text("vendor_id")).alias("vendor_id"),
        inv.alias("invoice_date"),
        F.coalesce(_csv_date(text("due_date")), F.date_add(inv, terms)).alias("due_date"),
        F.coalesce(F.trim(text("amount")).try_cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"),
        F.coalesce(trimmed(text("description")), F.lit(DEFAULT_LINE_DESCRIPTION)).alias("description"),
        F.coalesce(F.trim(text("gl_account")), F.lit("")).alias("gl_account_id"),
        F.coalesce(F.trim(text("po_number")), F.lit("")).alias("po_number"),
    )
    if vendor_map is not None:
        x = remap_vendors(x, vendor_map).drop("vendor_id", "mapped").withColumnRenamed("mapped_vendor_id", "vendor_id")
    x = x.withColumn("vendor_id", F.coalesce("vendor_id", F.lit("")))
    return x.select(
        "row_no", "invoice_number", "vendor_id", "invoice_date", "due_date", "amount", "description", "gl_account_id", "po_number"
    )
