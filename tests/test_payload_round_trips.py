"""Round trips of the rendered documents: every payload parses back to the planned values."""

import json
import re
from collections import Counter

from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.plans import expense, mileage, payables, privacy, travel
from syncframe.plans.travel import SCIM_CORE, SCIM_ENTERPRISE, SCIM_PATCH

EMAIL = re.compile(r"[\w.+-]+@[\w-]+\.[a-z]+")


def test_outbox_payloads_round_trip(spark, tmp_path):
    base = data_dir("odd")
    out = expense.outbox_payloads(spark, base, out_dir=str(tmp_path))
    plan = expense.expense_plan(spark, base).where(F.col("action").isin("create", "update"))
    want = {(r.action, r.target_id or r.email): r for r in plan.collect()}
    rows = out.collect()
    assert len(rows) == len(want)
    for r in rows:
        doc = json.loads(r.payload)
        p = want[(r.action, r.key)]
        assert doc["email"] == p.email and doc.get("firstName") == p.first_name and doc.get("phone") == p.phone
        assert doc["externalId"] == p.employee_number and doc["role"] == "MEMBER"
        assert all(v not in ("", None) for v in doc.values())


def test_scim_create_documents(spark):
    base = data_dir("odd")
    plan = travel.rendered_plan(spark, base).where(F.col("action") == "create")
    want = {(r.employee_number, r.company_id): r for r in plan.collect()}
    docs = travel.scim_create_payloads(spark, base).collect()
    assert len(docs) == len(want) > 0
    for d in docs:
        doc = json.loads(d.payload)
        p = want[(d.employee_number, d.company_id)]
        assert d.target_id == p.target_id
        assert doc["schemas"][:2] == [SCIM_CORE, SCIM_ENTERPRISE]
        assert doc["userName"] == p.user_name and doc["externalId"] == p.employee_number
        assert doc["name"] == {"givenName": p.first_name, "familyName": p.last_name}
        assert doc["emails"] == [{"value": p.user_name, "type": "work", "primary": True}]
        manager = doc.get(SCIM_ENTERPRISE, {}).get("manager")
        assert (manager or {}).get("value") == p.manager_id


def test_scim_patch_operations(spark):
    base = data_dir("odd")
    plan = travel.rendered_plan(spark, base).where(F.col("action") == "update")
    want = {(r.employee_number, r.company_id): r for r in plan.collect()}
    docs = travel.scim_patch_payloads(spark, base).collect()
    assert len(docs) == len(want) > 0
    for d in docs:
        doc = json.loads(d.payload)
        assert doc["schemas"] == [SCIM_PATCH]
        ops = doc["Operations"]
        paths = [o["path"] for o in ops]
        assert paths[:5] == ["userName", "externalId", "active", "name.givenName", "name.familyName"]
        assert all(o["op"] == "replace" for o in ops)
        assert not any(p.startswith("emails") or p.endswith("displayName") for p in paths)
        values = {o["path"]: o.get("value") for o in ops}
        assert values["externalId"] == want[(d.employee_number, d.company_id)].employee_number


def test_driver_attributes_are_ordered_and_never_blank(spark):
    base = data_dir("odd")
    rows = mileage.driver_attributes(spark, base).collect()
    assert rows
    by_driver = {}
    for r in rows:
        assert r.value is not None and r.value.strip() != ""
        by_driver.setdefault((r.employee_number, r.company_id), []).append((r.position, r.name))
    names = [
        "Project Code", "Project", "Job Code", "Job", "Location Code", "Location", "Org Level 1 Code", "Org Level 2 Code",
        "Org Level 3 Code", "Org Level 4 Code", "Full/Part Time Code", "Employment Type Code", "Employment Status Code",
        "Last Hire", "Termination Date", "Derived Status", "Manager Name", "Org Level 1 Description",
        "Org Level 2 Description", "Org Level 3 Description", "Org Level 4 Description",
    ]
    rank = {n: i for i, n in enumerate(names)}
    for attrs in by_driver.values():
        attrs.sort()
        assert [p for p, _ in attrs] == list(range(len(attrs)))
        ranks = [rank[n] for _, n in attrs]
        assert ranks == sorted(ranks) and len(set(ranks)) == len(ranks)


def test_driver_drift_reports_only_differences(spark):
    base = data_dir("odd")
    rows = mileage.driver_drift(spark, base).collect()
    assert rows
    for r in rows:
        assert r.hr_value != r.target_value
        assert r.change == ("UPDATE" if r.hr_value is not None else "CLEAR")


def test_record_redaction_hides_secrets_and_keeps_shape(spark):
    base = data_dir("odd")
    rows = privacy.record_redaction(spark, base).collect()
    assert rows
    secret_words = ["password", "token", "secret", "ssn", "pin", "auth", "cookie", "session"]

    def walk(v, key=""):
        if isinstance(v, dict):
            for k, x in v.items():
                if any(w in k.lower() for w in secret_words):
                    assert x == "[REDACTED]", k
                else:
                    walk(x, k)
        elif isinstance(v, list):
            for x in v:
                walk(x, key)
        elif isinstance(v, str):
            assert not EMAIL.search(v), v

    for r in rows:
        walk(json.loads(r.redacted))


def test_payables_batch_runs_every_stage(spark, tmp_path):
    base = data_dir("odd")
    out = payables.payables_batch(spark, base, out_dir=str(tmp_path))
    stages = {r.stage for r in out.select("stage").distinct().collect()}
    assert stages == {"vendors", "invoices", "payments"}


def test_payables_batch_goes_on_after_a_failed_stage(spark, tmp_path):
    # a folder without vendor_feed makes the first stage fail
    base = tmp_path / "tables"
    base.mkdir()
    src = data_dir("odd")
    for name in ("invoice_feed", "landed_pages"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    out = payables.payables_batch(spark, str(base), out_dir=str(tmp_path / "out"))
    first = out.where(F.col("stage") == "vendors").collect()
    assert len(first) == 1 and first[0].action == "error"
    assert out.where(F.col("stage") == "invoices").count() > 0
    assert out.where(F.col("stage") == "payments").count() > 0


def test_a_batch_goes_on_where_it_stopped(spark, tmp_path):
    base, src = tmp_path / "tables", data_dir("odd")
    base.mkdir()
    copy = lambda name: spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    copy("vendor_feed")
    copy("landed_pages")
    run = lambda: payables.payables_batch(spark, str(base), out_dir=str(tmp_path / "out"), batch="monday").collect()
    runs = lambda: {job: len(list(tmp_path.glob(f"out/{job}/run=*"))) for job in ("vendor_sync", "invoice_sync", "payment_scheduling")}
    first = run()  # there are no invoices yet
    assert [r.stage for r in first if r.key is None and r.action == "error"] == ["invoices"]
    assert runs() == {"vendor_sync": 1, "invoice_sync": 1, "payment_scheduling": 1}
    copy("invoice_feed")
    second = run()
    assert runs() == {"vendor_sync": 1, "invoice_sync": 2, "payment_scheduling": 1}
    rows = lambda result, *stages: Counter(r for r in result if r.stage in stages)
    assert rows(second, "vendors", "payments") == rows(first, "vendors", "payments")
    assert len(rows(second, "invoices")) > 1
    # bills made by the repeated stage used the vendors that the finished one left
    plans = [spark.read.parquet(str(p)) for p in tmp_path.glob("out/invoice_sync/run=*/plan")]
    assert [p.where("action = 'create'").count() > 0 for p in plans] == [True]
    assert Counter(run()) == Counter(second) and runs()["invoice_sync"] == 2
