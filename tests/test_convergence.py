"""Applying a plan and planning again changes nothing: no payment twice, no vendor created or updated twice."""

from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.plans import payables
from syncframe.sources import decoders
from syncframe.sources.tables import read_table


def test_rerun_after_apply_pays_nothing_twice(spark):
    base = data_dir("odd")
    pages = read_table(spark, base, "landed_pages")
    bills = payables.last_in_pages(decoders.bill_records(pages), "bill_id").withColumn("status", decoders.bill_status("status_text"))
    payments = decoders.payment_records(pages)
    plan = payables.plan_payments(bills, payments)
    creates = plan.where(F.col("action") == "create").select("bill_id")
    assert creates.count() > 0
    # apply: the new payments are pending and their bills scheduled
    paid = creates.withColumn("_paid", F.lit(True))
    bills_next = bills.join(paid, "bill_id", "left").withColumn(
        "status", F.when(F.col("_paid"), F.lit("scheduled")).otherwise(F.col("status"))
    ).drop("_paid")
    payments_next = payments.select("bill_id", "status_text").unionByName(creates.select("bill_id", F.lit("PENDING").alias("status_text")))
    replan = payables.plan_payments(bills_next, payments_next)
    assert replan.where(F.col("action") == "create").count() == 0
    assert replan.where(F.col("reason") == "already_paid").count() >= creates.count()


def test_vendor_replan_after_apply_changes_nothing(spark):
    base = data_dir("sf0.001")
    feed = read_table(spark, base, "vendor_feed")
    targets = decoders.vendor_records(read_table(spark, base, "landed_pages"))
    plan = payables.plan_vendors(feed, targets)
    changes = plan.where(F.col("action").isin("create", "update"))
    snapshot = payables.next_vendor_snapshot(targets, changes)
    assert snapshot.count() == snapshot.select("vendor_id").distinct().count()
    replan = payables.plan_vendors(feed, snapshot)
    # a blank source field never clears the target's value, so such rows stay updates; leave them out
    blanks = plan.where(F.col("email").isNull() | F.col("name").isNull()).select("row_no")
    again = replan.join(blanks, "row_no", "left_anti").where(F.col("action").isin("create", "update"))
    assert again.count() == 0


def test_created_drivers_are_found_in_the_next_snapshot(spark, tmp_path):
    from syncframe.plans.mileage import latest_targets, mileage_driver_sync

    plan = mileage_driver_sync(spark, data_dir("sf0.001"), out_dir=str(tmp_path))
    created = {r.employee_number for r in plan.where("action = 'create'").collect()}
    written = next(tmp_path.glob("**/snapshots/drivers/*"))
    snapshot = spark.read.parquet(str(written))
    assert created and snapshot.where("row_no is null").count() == 0
    found = {r.client_employee_id1: r.email for r in latest_targets(snapshot).collect()}
    assert created <= found.keys() and sum(found[k] is not None for k in created) > len(created) // 2


def test_each_payables_stage_sees_what_the_one_before_left(spark, tmp_path):
    base = data_dir("sf0.001")
    out = payables.payables_batch(spark, base, out_dir=str(tmp_path))
    assert out.where("action = 'error' and key is null").count() == 0

    def written(job, name):
        return spark.read.parquet(str(next(tmp_path.glob(f"{job}/*/{name}"))))

    vendors = written("vendor_sync", "snapshots/vendors")
    created = vendors.where("page_no is null")
    plan = written("invoice_sync", "plan").where("action = 'create'")
    # new vendors are known by the id they got, not by the one of the invoice file
    assert plan.join(created, plan["vendor_target_id"] == created["vendor_id"], "left_semi").count() > 0
    assert plan.join(vendors, plan["vendor_target_id"] == vendors["external_id"], "left_semi").count() == 0
    bills, after = written("invoice_sync", "snapshots/bills"), written("payment_scheduling", "snapshots/bills")
    assert bills.count() == bills.select("bill_id").distinct().count() == after.count()

    # a second run over those bills changes none of them
    vendor_map = decoders.vendor_ids(vendors)
    again = payables.plan_invoices(read_table(spark, base, "invoice_feed"), after, vendor_map)
    assert again.where("action = 'create'").count() == 0
