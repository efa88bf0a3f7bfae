"""Reports that compare systems with each other or look back over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import blank_null, first_nonblank, nonblank, strict_date, trimmed, trimmed_lower, trimmed_upper
from syncframe.functions.dates import date_lit
from syncframe.functions.money import MONEY
from syncframe.operators.keys import join_unique, pick_per_key
from syncframe.operators.runs import action_class
from syncframe.plans.expense import hr_accounts
from syncframe.plans.targets import FINAL_PAYMENT_STATUS
from syncframe.sources import decoders
from syncframe.sources.landing import last_by_id
from syncframe.sources.tables import read_table


def _sum_where(amount: str, condition: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast(MONEY)


def bill_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every bill with what was paid and is still to be paid on it, and the first thing that does not add up:
    unknown_bill, overpaid, paid_short or not_marked_paid."""
    pages = read_table(spark, base, "landed_pages")
    bills = decoders.latest_bills(pages).select("bill_id", F.col("status").alias("bill_status"), F.coalesce("total", "line_sum").alias("total"))
    payments = last_by_id(decoders.decode_payments(pages), "payment_id").withColumn("bill_id", blank_null("bill_id")).where("bill_id is not null")
    sums = payments.groupBy("bill_id").agg(
        _sum_where("amount", F.col("status") == "COMPLETED").alias("paid"),
        _sum_where("amount", ~F.col("status").isin(FINAL_PAYMENT_STATUS)).alias("pending"),
    )
    x = bills.join(sums, "bill_id", "full_outer")
    for name in ("paid", "pending"):
        x = x.withColumn(name, F.coalesce(name, F.lit(0)).cast(MONEY))
    x = x.withColumn("balance", (F.col("total") - F.col("paid") - F.col("pending")).cast(MONEY))
    is_paid = F.col("bill_status") == "paid"
    finding = (
        F.when(F.col("bill_status").isNull(), "unknown_bill").when(F.col("balance") < 0, "overpaid")
        .when(is_paid & (F.col("paid") < F.col("total")), "paid_short")
        .when(~is_paid & (F.col("total") > 0) & (F.col("paid") >= F.col("total")), "not_marked_paid")
    )
    return x.select("bill_id", "bill_status", "total", "paid", "pending", "balance", finding.alias("finding"))


def payables_aging(spark: SparkSession, base: str, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """What is owed to each vendor on open bills, by how many days they are late."""
    pages = read_table(spark, base, "landed_pages")
    bills = decoders.latest_bills(pages, as_of).where(~F.col("status").isin("paid", "voided"))
    bills = bills.select(blank_null("vendor_id").alias("vendor_id"), "amount_due", F.datediff(date_lit(as_of), "due_date").alias("late"))
    late = F.col("late")
    classes = {"not_due": late <= 0, "late_30": late.between(1, 30), "late_60": late.between(31, 60), "late_90": late.between(61, 90), "late_over_90": late > 90}
    owed = bills.groupBy("vendor_id").agg(
        F.count("*").alias("bills"),
        *[_sum_where("amount_due", condition).alias(name) for name, condition in classes.items()],
        F.sum("amount_due").cast(MONEY).alias("total"),
    )
    names = last_by_id(decoders.vendor_records(pages), "vendor_id").select("vendor_id", trimmed("name").alias("vendor_name"))
    return owed.join(names, "vendor_id", "left").select("vendor_id", "vendor_name", "bills", *classes, "total")


def open_failures(spark: SparkSession, base: str) -> DataFrame:
    """Every entity whose latest sync attempt failed, with how often and since when it has been failing.

    Dry runs do not count.  The last attempt that did not fail is found first, then the failures after it are
    counted, both as aggregates, so an entity with very many attempts is never sorted in one task.
    """
    key = ["target", "entity_id"]
    dry_run = F.lower(F.trim(F.try_element_at("details", F.lit("dry_run")))) == "true"
    attempts = read_table(spark, base, "outcomes").where(nonblank("entity_id") & ~F.coalesce(dry_run, F.lit(False))).select(
        *key, "run_id", "message", "ts", F.struct("ts", "row_no").alias("_at"), F.coalesce(action_class("action") == "errors", F.lit(False)).alias("_failed")
    )
    last_good = attempts.where("not _failed").groupBy(*key).agg(F.max("_at").alias("_good"))
    failures = join_unique(attempts.where("_failed"), last_good, key).where("_good is null or _at > _good")
    return failures.groupBy(*key).agg(
        F.count("*").alias("attempts"),
        F.min("ts").alias("failing_since"),
        F.max_by("run_id", "_at").alias("last_run_id"),
        F.max_by("message", "_at").alias("message"),
    )


def account_access_review(spark: SparkSession, base: str, as_of: str | _dt.date = "2025-12-31") -> DataFrame:
    """Each employee's accounts in the expense, mileage and travel systems (active, inactive or missing), and
    whether someone no longer active in HR still has an active one."""
    accounts = hr_accounts(read_table(spark, base, "employment"), read_table(spark, base, "person"))
    people = accounts.groupBy("employee_number").agg(F.max("active").alias("hr_active"))

    users = read_table(spark, base, "expense_target").withColumn("target_id", first_nonblank("uuid", "id")).where("target_id is not null")
    users = pick_per_key(users.select("target_id", "row_no", "email", "role", "retired"), ["target_id"], keep="last")
    may_enter = ~F.coalesce("retired", F.lit(False)) & (F.coalesce(trimmed_upper("role"), F.lit("")) != "NO_ACCESS")
    by_email = users.select(trimmed_lower("email").alias("email"), may_enter.alias("expense")).where("email is not null")
    by_email = by_email.groupBy("email").agg(F.max("expense").alias("expense"))
    owners = accounts.where("email is not null").select("employee_number", "email").distinct()
    expense = join_unique(owners, by_email, ["email"], "inner").groupBy("employee_number").agg(F.max("expense").alias("expense"))

    drivers = read_table(spark, base, "driver_target").select(F.col("client_employee_id1").alias("employee_number"), "row_no", "end_date")
    drivers = pick_per_key(drivers, ["employee_number"], keep="last")
    ended = F.coalesce(strict_date("end_date") <= date_lit(as_of), F.lit(False))
    drivers = drivers.select("employee_number", (~ended).alias("mileage"))

    travel = last_by_id(decoders.travel_user_records(read_table(spark, base, "landed_pages")), "external_id")
    travel = travel.select(F.col("external_id").alias("employee_number"), F.coalesce("active", F.lit(False)).alias("travel"))

    x = people
    for system in (expense, drivers, travel):
        x = x.join(system, "employee_number", "left")
    systems = ["expense", "mileage", "travel"]
    leftover = ~F.col("hr_active") & F.greatest(*[F.coalesce(s, F.lit(False)) for s in systems])
    states = [F.when(F.col(s), "active").when(~F.col(s), "inactive").otherwise("missing").alias(s) for s in systems]
    return x.select("employee_number", "hr_active", *states, leftover.alias("leftover_access"))
