"""The next driver snapshot and how little of the drivers it moves."""

from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.plans.mileage import audit_new_hires, next_driver_snapshot, plan_drivers

TEXTS = ["first_name", "last_name", "email", "address1", "address2", "city", "state_province", "country", "postal_code", "phone", "alternate_phone"]
DATES = ["end_date", "leave_start_date", "leave_end_date"]


def test_snapshot_overlays_changes_without_shuffling_them(spark):
    columns = ["row_no", "client_employee_id1", "start_date", "program_id", "custom_variables", "other_id", *TEXTS, *DATES]
    kinds = {"row_no": "long", "program_id": "int", "custom_variables": "array<struct<name: string, value: string>>"}
    target = spark.createDataFrame(
        [(n, key, "2020-01-01", 1, [("a", "b")], f"o{n}", *["old"] * len(TEXTS), *[None] * len(DATES)) for n, key in [(1, "E1"), (2, "E1"), (3, "E2"), (4, None)]],
        ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns),
    )
    # E1 works for two companies, E2 has no row here, E3 is new, and two rows have no number.
    drivers = spark.createDataFrame([("E1", "A", "x"), ("E1", "B", " "), ("E3", "A", "x"), (None, "A", "x"), (" ", "A", "x")], "employee_number string, company_id string, first_name string")
    person = F.struct(F.col("employee_number").alias("employee_id"), F.lit(None).cast("string").alias("date_time_changed"))
    drivers = drivers.select(
        "*", person.alias("asg"), F.struct(F.lit("1").alias("primary_job_code")).alias("emp"), F.lit(2).alias("program_id"),
        F.lit(None).cast(kinds["custom_variables"]).alias("custom_variables"), F.lit("2024-05-06").cast("date").alias("start_date"),
        *[F.lit(None).cast("string").alias(c) for c in TEXTS[1:]], *[F.lit(None).cast("date").alias(c) for c in DATES],
    )
    changes = plan_drivers(drivers, target, "2025-12-31", None, ()).where("action != 'skip'").localCheckpoint()
    found = next_driver_snapshot(target, changes, "2025-12-31")
    rows = sorted((r.client_employee_id1 or "", r.first_name, r.last_name, r.start_date, r.program_id, r.other_id, min(r.row_no, 5)) for r in found.collect())
    assert rows == [
        ("", "old", "old", "2020-01-01", 1, "o4", 4),
        ("E1", "old", "old", "2020-01-01", 2, "o2", 2),
        ("E1", "x", "old", "2020-01-01", 2, "o2", 2),
        ("E2", "old", "old", "2020-01-01", 1, "o3", 3),
        ("E3", "x", None, "2024-05-06", 2, None, 5),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "FullOuter" not in plan


def test_new_hire_audit_reads_only_what_it_checks(spark):
    plan = audit_new_hires(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "original_hire_date#" in plan and "address_city#" in plan
    assert not [c for c in ("job_title", "last_hire_date", "home_phone", "address_line2", "primary_project_description") if f"{c}#" in plan]
