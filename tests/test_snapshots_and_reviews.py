"""Next snapshots, payloads and reviews: applied changes hold, and nothing is done twice."""

import json
from pathlib import Path

from oracle import data_dir
from syncframe.plans import expense, payables


def written(spark, folder, pattern):
    found = [str(p) for p in Path(folder).glob(pattern)]
    assert len(found) == 1
    return found[0]


def test_payments_sent_earlier_are_not_planned_again(spark, tmp_path):
    base = data_dir("sf0.001")
    first = payables.payment_scheduling(spark, base, out_dir=str(tmp_path)).where("action = 'create'").count()
    sent = spark.read.parquet(written(spark, tmp_path, "payment_scheduling/*/snapshots/new_payments/*"))
    again = payables.payment_scheduling(spark, base, sent=sent).where("action = 'create'").count()
    assert first == sent.count() > 0 and again == 0


def test_payment_payloads_hold_the_values_of_their_rows(spark, tmp_path):
    rows = {r.bill_id: r for r in payables.payment_payloads(spark, data_dir("sf0.001"), out_dir=str(tmp_path)).collect()}
    outbox = spark.read.json(written(spark, tmp_path, "payment_payloads/*/outbox")).collect()
    assert len(outbox) == len(rows) > 0
    for line in outbox:
        payload, row = json.loads(line.payload), rows[line.key]
        assert payload == {
            "billId": row.bill_id, "amount": float(row.amount), "processDate": "2025-12-31",
            "fundingAccount": {"type": "BANK_ACCOUNT", "id": "fa001"}, "paymentMethod": "ACH",
        }


def test_one_row_updates_each_user_found_by_number(spark):
    rows = expense.expense_external_id_match(spark, data_dir("sf0.01"))
    updates = rows.where("action = 'update'")
    assert updates.count() == updates.select("target_id").distinct().count() > 0


def test_vendor_file_under_either_spelling(spark):
    # Made-up vendors, one file for each spelling of the column names.
    first = spark.createDataFrame([(" 007 ", " Ada, Inc ", "A@X.example ", "+1 (555) 010-1234", "01234", "wire", "")],
                                  "vendor_id string, vendor_name string, vendor_email string, vendor_phone string, postal_code string, payment_method string, payment_term_days string")
    second = spark.createDataFrame([("", "007", "Ada", "cash", "45")], "external_id string, vendor_id string, name string, payment_method string, payment_term_days string")
    a, b = payables.load_vendor_csv(first).first(), payables.load_vendor_csv(second).first()
    assert (a.external_id, a.name, a.email, a.phone, a.zip, a.payment_method, a.payment_term_days) == (" 007 ", "Ada, Inc", "a@x.example", "5550101234", "01234", "WIRE", 30)
    assert (b.external_id, b.name, b.phone, b.country, b.payment_method, b.payment_term_days) == ("007", "Ada", None, "US", "ACH", 45)
