"""HR record operators: assembly, survivorship, status, filters and enrichment.

Inputs are the landed HR feeds (employment, assignment, person, supervisor,
org_level).  The same record may be sent twice, so every keyed lookup first
picks one row per key (lowest row_no) and rows never multiply.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import (
    blank_null,
    change_time,
    digits,
    first_given,
    first_nonblank,
    is_blank,
    nonblank,
    trimmed,
    trimmed_lower,
    trimmed_upper,
)
from syncframe.functions.dates import utc_instant_lit
from syncframe.operators.keys import pick_per_key, usable_keys

EMP_KEY = ["employee_number", "company_id"]

# Raw status codes read under each target's rules.
EXPENSE_CODES = ["A", "T", "L", "R"]
MILEAGE_TERMINATED_CODES = ["T", "TERM", "TERMINATED", "I", "INACTIVE"]
MILEAGE_LEAVE_CODES = ["L", "LOA", "LEAVE"]
# Employee types eligible for expense accounts, and the full-time spellings accepted for PRD.
EXPENSE_TYPES = ["FTC", "HRC"]
FULL_TIME_VALUES = ["full time", "fulltime", "full", "ft", "f"]


# ---------------------------------------------------------------- assembly

def assemble_employees(
    driving: DataFrame,
    employment: DataFrame | None = None,
    assignment: DataFrame | None = None,
    person: DataFrame | None = None,
    supervisor: DataFrame | None = None,
    driver: str = "employment",
) -> DataFrame:
    """One row per distinct (employee_number, company_id) of the driving table (lowest row_no).

    The driving table's row is kept whole as the struct `emp` (employment-driven) or `asg`
    (assignment-driven).  Other feeds join left, each reduced first to its lowest row_no
    per key: assignment / employment / supervisor on (employee_number, company_id), person on
    employee_id (employment's, else assignment's).  Blank keys never match.  Each side is a
    struct column (`emp`, `asg`, `per`, `sup`), null when nothing matched.
    """
    base = pick_per_key(driving, EMP_KEY)
    base = base.select(*EMP_KEY, F.struct(*base.columns).alias("emp" if driver == "employment" else "asg"))
    sides = []
    if driver == "employment" and assignment is not None:
        sides.append(("asg", assignment))
    if driver == "assignment" and employment is not None:
        sides.append(("emp", employment))
    if supervisor is not None:
        sides.append(("sup", supervisor))
    out = base
    for name, side in sides:
        one = pick_per_key(usable_keys(side, EMP_KEY), EMP_KEY)
        out = out.join(one.select(*EMP_KEY, F.struct(*one.columns).alias(name)), EMP_KEY, "left")
    if person is not None:
        fields = {f.name: f.dataType for f in out.schema.fields}
        ids = [
            F.col(f"{side}.employee_id")
            for side in ("emp", "asg")
            if side in fields and "employee_id" in fields[side].fieldNames()
        ]
        out = out.withColumn("_pid", first_given(*ids))
        one = pick_per_key(usable_keys(person, ["employee_id"]), ["employee_id"])
        per = one.select(F.col("employee_id").alias("_pid"), F.struct(*one.columns).alias("per"))
        out = out.join(per, "_pid", "left").drop("_pid")
    return out


# ---------------------------------------------------------------- status

def expense_status(termination_date: Column, code: Column) -> Column:
    """T when a termination date is present, else the code if A/T/L/R, else A."""
    c = trimmed_upper(code)
    return F.when(nonblank(termination_date), F.lit("T")).when(c.isin(EXPENSE_CODES), c).otherwise(F.lit("A"))


def mileage_status(termination: Column, code: Column, status_start: Column, expected_end: Column) -> Column:
    """Terminated, then Leave, then Active, in that order of precedence."""
    c = trimmed_upper(code)
    return (
        F.when(nonblank(termination) | c.isin(MILEAGE_TERMINATED_CODES), F.lit("Terminated"))
        .when((nonblank(status_start) & is_blank(expected_end)) | c.isin(MILEAGE_LEAVE_CODES), F.lit("Leave"))
        .otherwise(F.lit("Active"))
    )


def travel_active(code: Column, termination_date: Column) -> Column:
    """With a code, active iff it is A; without one, active iff there is no termination date."""
    c = trimmed_upper(code)
    return F.when(c.isNotNull(), c == "A").otherwise(is_blank(termination_date))


def employment_statuses(emp_prefix: str = "") -> dict[str, Column]:
    """The three status columns of an employment row (optionally inside a struct)."""
    p = emp_prefix
    return {
        "expense_status": expense_status(F.col(f"{p}termination_date"), F.col(f"{p}employee_status_code")),
        "mileage_status": mileage_status(
            first_given(F.col(f"{p}date_of_termination"), F.col(f"{p}termination_date")),
            F.col(f"{p}employee_status_code"),
            F.col(f"{p}employee_status_start_date"),
            F.col(f"{p}employee_status_expected_end_date"),
        ),
        "travel_active": travel_active(F.col(f"{p}employee_status_code"), F.col(f"{p}termination_date")),
    }


# ---------------------------------------------------------------- filters

def changed_since(df: DataFrame, days: int | None, as_of: str = "2025-12-31T00:00:00", col: str = "date_time_changed") -> DataFrame:
    """Rows changed at or after as_of - days; missing or unreadable change times are kept.

    `days=None` keeps every row; 0 is a real cutoff at as_of.  Adds `changed_at`.
    """
    df = df.withColumn("changed_at", change_time(col))
    if days is None:
        return df
    cutoff = utc_instant_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.where(F.col("changed_at").isNull() | (F.col("changed_at") >= cutoff))


def active_code(code: Column) -> Column:
    return trimmed_upper(code) == "A"


def expense_eligible(type_code: Column, full_part: Column, job_code: Column, job_codes: Sequence[str] | None = None) -> Column:
    """By listed job code when a list is given, else by employee type and full-time flag."""
    if job_codes:
        return F.trim(job_code).isin(list(job_codes))
    t = trimmed_upper(type_code)
    fp = F.lower(F.trim(full_part))
    full = full_part.isNull() | fp.isin(FULL_TIME_VALUES + [""])
    return t.isin(EXPENSE_TYPES) | ((t == "PRD") & full)


def strip_zeros(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+", "")


def job_code_match(job_code: Column, codes: Sequence[str]) -> Column:
    """Trimmed code in the list as is, or with leading zeros removed on either side."""
    codes = [str(c).strip() for c in codes]
    allowed = sorted(set(codes) | {c.lstrip("0") for c in codes})
    t = trimmed(job_code)
    return t.isNotNull() & (t.isin(allowed) | strip_zeros(t).isin(allowed))


def scope(df: DataFrame, company: str | None, numbers: Sequence[str] = (), type_codes: Sequence[str] = ()) -> DataFrame:
    """Company equality, number list and case-insensitive type list; an empty list means no filter."""
    if company is not None:
        df = df.where(F.col("company_id") == company)
    if numbers:
        df = df.where(F.col("employee_number").isin(list(numbers)))
    if type_codes:
        df = df.where(trimmed_upper("employee_type_code").isin([t.strip().upper() for t in type_codes]))
    return df


def in_states(df: DataFrame, person: DataFrame, states: Sequence[str], id_col: str = "employee_id") -> DataFrame:
    """Semi join to person rows whose trimmed upper state is listed; an empty list keeps all."""
    if not states:
        return df
    wanted = person.where(trimmed_upper("address_state").isin([s.strip().upper() for s in states]))
    return df.join(wanted.select(F.col("employee_id").alias(id_col)).distinct(), id_col, "left_semi")


# ---------------------------------------------------------------- contact fields

def last10_digits(c: Column) -> Column:
    d = digits(c)
    return F.when(d != "", F.substring(d, -10, 10))


def dashed_phone(c: Column) -> Column:
    """ddd-ddd-dddd for 10 digits, or 11 starting with 1; otherwise the trimmed input."""
    d = digits(c)
    ten = F.when(F.length(d) == 10, d).when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10))
    fmt = F.concat_ws("-", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4))
    return F.when(ten.isNotNull(), fmt).otherwise(F.trim(c))


def dashed_ten_only(c: Column) -> Column:
    """ddd-ddd-dddd for exactly 10 digits; otherwise the trimmed input."""
    d = digits(c)
    fmt = F.concat_ws("-", F.substring(d, 1, 3), F.substring(d, 4, 3), F.substring(d, 7, 4))
    return F.when(F.length(d) == 10, fmt).otherwise(F.trim(c))


# Phone styles of the contact cleaner: dashed (10 digits, or 11 starting with 1), dashed for
# exactly 10 digits only, and the last 10 digits.
PHONE_STYLES = {"dashed": dashed_phone, "dashed10": dashed_ten_only, "last10": last10_digits}


def full_name(first: Column, last: Column) -> Column:
    return F.trim(F.concat_ws(" ", F.trim(first), F.trim(last)))
