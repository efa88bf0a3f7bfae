"""Expense user plan on literal rows: every action, shared emails, and convergence after apply."""

import pytest
from pyspark.sql import functions as F

from syncframe.plans.expense import apply_user_plan, desired_users, plan_users

EMP = (
    "row_no long, employee_id string, employee_number string, company_id string, employee_status_code string, "
    "employee_type_code string, primary_job_code string, termination_date string, full_or_part_time string, date_time_changed string"
)
PER = "row_no long, employee_id string, first_name string, last_name string, email_address string, work_phone string, mobile_phone string"
TGT = (
    "row_no long, uuid string, id string, email string, first_name string, last_name string, role string, phone string, "
    "external_id string, retired boolean"
)


@pytest.fixture
def tables(spark):
    emp = spark.createDataFrame(
        [
            (1, "E1", "001", "C1", "A", "FTC", "1", None, None, None),  # matches, unchanged
            (2, "E2", "002", "C1", "A", "HRC", "1", None, None, None),  # matches, last name changed
            (3, "E3", "003", "C1", "A", "FTC", "1", None, None, None),  # new user
            (4, "E4", "004", "C1", "A", "FTC", "1", None, None, None),  # no email
            (5, "E5", "005", "C1", "T", "FTC", "1", None, None, None),  # terminated: not desired
            (6, "E6", "006", "C1", "A", "TMC", "1", None, None, None),  # not eligible
            (7, "E7", "007", "C1", "A", "FTC", "1", None, None, None),  # shares an email with 8
            (8, "E8", "008", "C1", "A", "FTC", "1", None, None, None),
            (9, "E1", "001", "C1", "A", "FTC", "1", None, None, None),  # resend of row 1
        ],
        EMP,
    )
    person = spark.createDataFrame(
        [
            (1, "E1", " Ann ", "Lee", " Ann.Lee@X.com ", "(555) 111-2222", None),
            (2, "E2", "Bo", "New", "bo@x.com", None, "555 333 4444"),
            (3, "E3", "Cy", "Do", "cy@x.com", None, None),
            (4, "E4", "Di", "Ek", "  ", None, None),
            (5, "E5", "Ed", "Fo", "ed@x.com", None, None),
            (6, "E6", "Fa", "Go", "fa@x.com", None, None),
            (7, "E7", "Gi", "Ho", "shared@x.com", None, None),
            (8, "E8", "Ha", "Io", "Shared@x.com", None, None),
        ],
        PER,
    )
    target = spark.createDataFrame(
        [
            (1, "u1", "1", "ann.lee@x.com", "Ann", "Lee", "MEMBER", "5551112222", "001", False),
            (2, None, "2", "BO@x.com", "Bo", "Old", "MEMBER", "5553334444", "002", False),
            (3, "u3", None, "nobody@x.com", "No", "Body", "ADMIN", None, None, False),
            (4, "", "", "lost@x.com", "Lo", "St", "MEMBER", None, None, False),  # no id: never matched
            (5, "u5", "5", None, "Em", "Pty", "MEMBER", None, None, False),
        ],
        TGT,
    )
    return emp, person, target


def test_every_action(spark, tables):
    emp, person, target = tables
    plan = plan_users(desired_users(emp, person), target)
    got = {r.employee_number: (r.action, r.reason, r.target_id, list(r.changed_fields)) for r in plan.collect()}
    assert got == {
        "001": ("skip", None, "u1", []),
        "002": ("update", None, "2", ["email", "last_name"]),
        "003": ("create", None, None, []),
        "004": ("error", "missing_email", None, []),
        "007": ("skip", "duplicate", None, []),
        "008": ("create", None, None, []),
    }


def test_apply_converges_and_is_idempotent(spark, tables):
    emp, person, target = tables
    desired = desired_users(emp, person)
    plan = plan_users(desired, target)
    once = apply_user_plan(target, plan).drop("target_id")
    twice = apply_user_plan(once, plan).drop("target_id")
    cols = ["uuid", "id", "email", "first_name", "last_name", "role", "phone"]
    assert sorted(once.select(*cols).collect(), key=repr) == sorted(twice.select(*cols).collect(), key=repr)
    replan = plan_users(desired, once)
    actions = {r.action for r in replan.collect()}
    assert "create" not in actions and "update" not in actions
    assert once.where(F.col("email") == "cy@x.com").count() == 1


def test_a_third_of_employees_sharing_one_email(spark):
    # made-up employees for the test: every third one shares the same mailbox
    n = 3000
    emp = spark.createDataFrame(
        [(i, f"E{i}", f"{i:06d}", "C1", "A", "FTC", "1", None, None, None) for i in range(n)], EMP
    ).repartition(7)
    person = spark.createDataFrame(
        [(i, f"E{i}", f"F{i}", f"L{i}", "shared@x.com" if i % 3 == 0 else f"u{i}@x.com", None, None) for i in range(n)], PER
    )
    target = spark.createDataFrame([(1, "u-shared", None, "SHARED@x.com", "F0", "L0", "MEMBER", None, None, False)], TGT)
    plan = plan_users(desired_users(emp, person), target)
    shared = plan.where(F.col("email") == "shared@x.com")
    winner = n - 3 if (n - 1) % 3 else n - 1
    rows = {r.employee_number: r for r in shared.collect()}
    assert len(rows) == n // 3
    assert rows[f"{winner:06d}"].action == "update" and rows[f"{winner:06d}"].target_id == "u-shared"
    assert {r.action for k, r in rows.items() if k != f"{winner:06d}"} == {"skip"}
    assert plan.where(F.col("action") == "create").count() == n - n // 3
