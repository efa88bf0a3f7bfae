"""Status, eligibility, job-code and scope rules on literal rows, and assembly invariants."""

from pyspark.sql import functions as F

from syncframe.operators.hr import (
    assemble_employees,
    changed_since,
    employment_statuses,
    expense_eligible,
    job_code_match,
)
from syncframe.operators.keys import pick_per_key

STATUS_SCHEMA = (
    "row_no long, employee_status_code string, termination_date string, date_of_termination string, "
    "employee_status_start_date string, employee_status_expected_end_date string"
)


def _statuses(spark, rows):
    df = spark.createDataFrame(rows, STATUS_SCHEMA)
    s = employment_statuses()
    return {r.row_no: (r.expense_status, r.mileage_status, r.travel_active) for r in df.select("row_no", *[v.alias(k) for k, v in s.items()]).collect()}


def test_status_rules(spark):
    got = _statuses(
        spark,
        [
            (1, "A", None, None, "2024-03-01", None),  # leave by status start without an expected end
            (2, "T", "2024-05-01", None, None, None),
            (3, " a ", None, None, None, None),
            (4, "LOA", None, None, None, None),
            (5, "", None, None, None, None),
            (6, None, "2024-01-01", None, None, None),
            (7, "INACTIVE", None, None, None, None),
            (8, "A", None, "2024-06-30", None, None),
            (9, "A", None, None, "2024-03-01", "2024-04-01"),
            (10, "X", "  ", None, None, None),
        ],
    )
    assert got[1] == ("A", "Leave", True)
    assert got[2] == ("T", "Terminated", False)
    assert got[3] == ("A", "Active", True)
    assert got[4] == ("A", "Leave", False)
    assert got[5] == ("A", "Active", True)
    assert got[6] == ("T", "Terminated", False)
    assert got[7] == ("A", "Terminated", False)
    assert got[8] == ("A", "Terminated", True)
    assert got[9] == ("A", "Active", True)
    assert got[10] == ("A", "Active", False)


def test_expense_eligibility(spark):
    rows = [
        ("FTC", "Part Time", "1"),
        ("hrc ", None, "2"),
        ("PRD", " FT ", "3"),
        ("PRD", "", "4"),
        ("PRD", None, "5"),
        ("PRD", "Part Time", "6"),
        ("TMC", "Full Time", "7"),
        (None, "Full Time", "8"),
    ]
    df = spark.createDataFrame(rows, "t string, fp string, id string")
    kept = {r.id for r in df.where(expense_eligible(F.col("t"), F.col("fp"), F.lit(None))).collect()}
    assert kept == {"1", "2", "3", "4", "5"}


def test_expense_eligibility_by_job_code_list(spark):
    df = spark.createDataFrame([(" 01103 ", "a"), ("1103", "b"), ("", "c"), (None, "d")], "code string, id string")
    kept = {r.id for r in df.where(expense_eligible(F.lit("TMC"), F.lit(None), F.col("code"), ["01103"])).collect()}
    assert kept == {"a"}


def test_job_code_match_ignores_leading_zeros_both_ways(spark):
    df = spark.createDataFrame([("01103",), ("1103",), (" 1103 ",), ("11030",), ("",), (None,), ("000",)], "code string")
    kept = sorted(r.code for r in df.where(job_code_match(F.col("code"), ["1103"])).collect())
    assert kept == [" 1103 ", "01103", "1103"]
    kept = sorted(r.code for r in df.where(job_code_match(F.col("code"), ["01103"])).collect())
    assert kept == [" 1103 ", "01103", "1103"]


def test_changed_since_keeps_undated_rows(spark):
    rows = [
        (1, "2025-12-30T00:00:00"),
        (2, "2025-11-01T00:00:00Z"),
        (3, "2025"),
        (4, "N/A"),
        (5, ""),
        (6, None),
        (7, "2025-12-01T00:00:00"),
        (8, "2025-12-01T04:59:59+05:00"),
    ]
    df = spark.createDataFrame(rows, "row_no long, date_time_changed string")
    kept = sorted(r.row_no for r in changed_since(df, 30, "2025-12-31T00:00:00").collect())
    assert kept == [1, 3, 4, 5, 6, 7]
    assert df.count() == changed_since(df, None).count()
    at_as_of = sorted(r.row_no for r in changed_since(df, 0, "2025-12-30T00:00:00").collect())
    assert at_as_of == [1, 3, 4, 5, 6]


def test_assembly_never_multiplies_rows(spark):
    emp = spark.createDataFrame(
        [(1, "001", "C1", "E1"), (2, "001", "C1", "E1"), (3, "002", "C1", "E2"), (4, "002", "C2", ""), (5, "003", "C1", None)],
        "row_no long, employee_number string, company_id string, employee_id string",
    )
    asg = spark.createDataFrame(
        [(10, "001", "C1"), (11, "001", "C1"), (12, "002", "C2"), (13, "", "C1")],
        "row_no long, employee_number string, company_id string",
    )
    person = spark.createDataFrame([(20, "E1"), (21, "E1"), (22, "E2"), (23, "")], "row_no long, employee_id string")
    x = assemble_employees(emp, assignment=asg, person=person)
    got = {(r.employee_number, r.company_id): (r.emp.row_no, r.asg and r.asg.row_no, r.per and r.per.row_no) for r in x.collect()}
    assert got == {
        ("001", "C1"): (1, 10, 20),
        ("002", "C1"): (3, None, 22),
        ("002", "C2"): (4, 12, None),
        ("003", "C1"): (5, None, None),
    }


def test_pick_per_key_first_and_last(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x")], "key string, row_no long, v string")
    first = {r.key: r.v for r in pick_per_key(df, ["key"]).collect()}
    last = {r.key: r.v for r in pick_per_key(df, ["key"], keep="last").collect()}
    assert first == {"k": "a", "j": "x"}
    assert last == {"k": "c", "j": "x"}
