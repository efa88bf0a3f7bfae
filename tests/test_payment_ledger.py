"""Payments are remembered from run to run: none is made twice, and failed ones are made again."""

from collections import Counter

from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.plans import payables
from syncframe.sources.ledger import ledger_path, read_payments


def test_runs_on_different_days_pay_each_bill_once(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path)
    created = lambda day: {r.bill_id for r in payables.payment_scheduling(spark, base, day, out_dir=out).where("action = 'create'").collect()}
    first = created("2025-12-31")
    assert first and created("2025-12-31") == first  # planned again, but not sent again
    assert created("2026-01-01") == set()
    unlucky = min(first)
    results = spark.createDataFrame([(b, "failed" if b == unlucky else "succeeded") for b in first] + [("unknown", "failed")], "bill_id string, result string")
    payables.record_payment_results(spark, base, results, out)
    assert created("2026-01-02") == {unlucky} and created("2026-01-03") == set()
    sent = spark.read.option("recursiveFileLookup", True).json([str(p) for p in tmp_path.glob("payment_scheduling/*/outbox")])
    sent = sent.select(F.get_json_object("payload", "$.billId").alias("bill_id"), F.get_json_object("payload", "$.requestId").alias("id"))
    sent = sent.collect()
    assert Counter(r.bill_id for r in sent) == Counter(first) + Counter([unlucky])
    assert len({r.id for r in sent}) == len(sent)
    recorded = {(r.bill_id, str(r.process_date), r.result) for r in read_payments(spark, ledger_path(spark, base, out)).collect()}
    assert {(unlucky, "2025-12-31", "failed"), (unlucky, "2026-01-02", "sent")} < recorded and len(recorded) == len(first) + 1


def test_a_paid_bill_stays_scheduled_in_the_next_snapshot(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path)
    first = {r.bill_id for r in payables.payment_scheduling(spark, base, out_dir=out).where("action = 'create'").collect()}
    before = set(tmp_path.glob("payment_scheduling/*"))
    payables.payment_scheduling(spark, base, "2026-01-05", out_dir=out)
    (second,) = set(tmp_path.glob("payment_scheduling/*")) - before
    bills = spark.read.parquet(f"{second}/snapshots/bills")
    assert {r.bill_id for r in bills.where("status = 'scheduled'").collect()} >= first
