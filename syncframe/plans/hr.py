"""HR record jobs: assembly, survivorship, status, filters, enrichment and cleansing.

Each job takes (spark, base) where `base` is the folder holding the landed tables, and
returns a DataFrame over the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import (
    blank_null,
    date_prefix,
    first_given,
    first_nonblank,
    is_blank,
    nonblank,
    trimmed,
    trimmed_lower,
    trimmed_upper,
)
from syncframe.operators import enrich, quality
from syncframe.operators.hr import (
    EMP_KEY,
    PHONE_STYLES,
    active_code,
    assemble_employees,
    changed_since,
    dashed_phone,
    employment_statuses,
    expense_eligible,
    expense_status,
    full_name,
    in_states,
    job_code_match,
    last10_digits,
    scope,
    strip_zeros,
    travel_active,
)
from syncframe.operators.keys import pick_per_key
from syncframe.sources.decoders import department_records, location_records
from syncframe.sources.tables import materialize, new_run_dir, read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ---------------------------------------------------------------- assembly and records


def employee_assembly(spark: SparkSession, base: str) -> DataFrame:
    """Which employment, assignment, person and supervisor rows make up each employee."""
    x = assemble_employees(
        _t(spark, base, "employment").select("row_no", *EMP_KEY, "employee_id"),
        assignment=_t(spark, base, "assignment").select("row_no", *EMP_KEY),
        person=_t(spark, base, "person").select("row_no", "employee_id"),
        supervisor=_t(spark, base, "supervisor").select("row_no", *EMP_KEY),
    )
    return x.select(
        *EMP_KEY,
        F.col("emp.row_no").alias("employment_row"),
        F.col("asg.row_no").alias("assignment_row"),
        F.col("per.row_no").alias("person_row"),
        F.col("sup.row_no").alias("supervisor_row"),
    )


def canonical_employees(spark: SparkSession, base: str) -> DataFrame:
    """One canonical employee per employment key by field-level survivorship."""
    emp = _t(spark, base, "employment").select(
        "row_no", *EMP_KEY, "employee_id", "job_title", "primary_job_code", "employee_type_code", "cost_center", "cost_center_code"
    )
    asg = _t(spark, base, "assignment").select(
        "row_no", *EMP_KEY, "employee_id", "job_title", "primary_job_code", "employee_type_code", "primary_project_code"
    )
    per = _t(spark, base, "person").select(
        "row_no", "employee_id", "first_name", "last_name", "email_address", "work_phone", "mobile_phone",
        "address_line1", "address_city", "address_state", "address_zip_code",
    )
    return canonical_rows(assemble_employees(emp, assignment=asg, person=per))


def canonical_rows(x: DataFrame) -> DataFrame:
    has_person = F.col("per").isNotNull()
    return x.select(
        *EMP_KEY,
        F.trim("per.first_name").alias("first_name"),
        F.trim("per.last_name").alias("last_name"),
        trimmed_lower("per.email_address").alias("email"),
        last10_digits(first_given("per.work_phone", "per.mobile_phone")).alias("phone"),
        first_nonblank("emp.job_title", "asg.job_title").alias("job_title"),
        first_nonblank("emp.primary_job_code", "asg.primary_job_code").alias("primary_job_code"),
        first_nonblank("emp.employee_type_code", "asg.employee_type_code").alias("employee_type_code"),
        first_nonblank("emp.cost_center", "emp.cost_center_code", "asg.primary_project_code").alias("cost_center"),
        F.when(has_person, F.trim("per.address_state")).alias("address_state"),
        F.when(has_person, F.trim("per.address_zip_code")).alias("address_zip"),
    )


def employee_status(spark: SparkSession, base: str) -> DataFrame:
    """Expense, mileage and travel status of every employment row."""
    emp = _t(spark, base, "employment")
    s = employment_statuses()
    return emp.select("row_no", *[v.alias(k) for k, v in s.items()])


_DRIVER_EMP_COLS = [
    "row_no", *EMP_KEY, "employee_id", "employee_status_code", "termination_date", "date_of_termination",
    "original_hire_date", "employee_status_start_date", "employee_status_expected_end_date",
]


def _assignment_assembled(spark: SparkSession, base: str, person_cols: Sequence[str]) -> DataFrame:
    return assemble_employees(
        _t(spark, base, "assignment").select("row_no", *EMP_KEY, "employee_id"),
        employment=_t(spark, base, "employment").select(*_DRIVER_EMP_COLS),
        person=_t(spark, base, "person").select("row_no", "employee_id", *person_cols),
        driver="assignment",
    )


def driver_columns() -> list:
    return [
        dashed_phone(F.col("per.home_phone")).alias("phone"),
        first_nonblank("per.mobile_phone", "per.work_phone").alias("alternate_phone"),
        date_prefix("emp.original_hire_date").alias("start_date"),
        date_prefix(first_given("emp.date_of_termination", "emp.termination_date")).alias("end_date"),
        date_prefix("emp.employee_status_start_date").alias("leave_start_date"),
        date_prefix("emp.employee_status_expected_end_date").alias("leave_end_date"),
        F.trim("per.address_line1").alias("address1"),
        F.trim("per.address_state").alias("state_province"),
        F.trim("per.address_zip_code").alias("postal_code"),
    ]


def driver_records(spark: SparkSession, base: str) -> DataFrame:
    """The mileage driver record of each assigned employee."""
    x = _assignment_assembled(
        spark, base, ["home_phone", "mobile_phone", "work_phone", "address_line1", "address_state", "address_zip_code"]
    )
    return x.select(*EMP_KEY, *driver_columns())


def travel_columns() -> list:
    # The dialling code with a leading + dropped first; blank (or only "+") falls back to 1.
    cc = trimmed(F.regexp_replace(F.trim("per.country_code"), r"^\+", ""))
    number = first_nonblank("per.work_phone", "per.mobile_phone", "per.home_phone")
    gender = trimmed_upper("per.gender")
    return [
        F.trim("per.email_address").alias("user_name"),
        F.when(number.isNotNull(), F.concat(F.lit("+"), F.coalesce(cc, F.lit("1")), number)).alias("phone"),
        F.when(gender.isin("M", "MALE"), "M").when(gender.isin("F", "FEMALE"), "F").alias("gender"),
        trimmed("per.language_code").alias("language"),
        trimmed("per.language_code").alias("locale"),
        F.when(F.col("emp").isNotNull(), travel_active(F.col("emp.employee_status_code"), F.col("emp.termination_date"))).alias("active"),
    ]


def travel_user_records(spark: SparkSession, base: str) -> DataFrame:
    """The travel-system user of each assigned employee."""
    x = _assignment_assembled(spark, base, ["email_address", "country_code", "work_phone", "mobile_phone", "home_phone", "gender", "language_code"])
    return x.select(*EMP_KEY, *travel_columns())


# ---------------------------------------------------------------- enrichment


def supervisor_email_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's supervisor email and the lookup step that found it."""
    employment = _t(spark, base, "employment")
    emp = assemble_employees(
        employment.select(
            "row_no", *EMP_KEY, "supervisor_email_address", "supervisor_employee_id", "supervisor_employee_number", "supervisor"
        )
    )
    return enrich.resolve_supervisor_email(emp, employment, _t(spark, base, "supervisor"), _t(spark, base, "person"))


def cost_center_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Expense and travel cost center labels of every assignment row."""
    asg = _t(spark, base, "assignment").select("row_no", "primary_project_code")
    return enrich.lookup_cost_center(asg, _t(spark, base, "org_level")).select("row_no", "expense_cost_center", "travel_cost_center")


def org_label_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Org level 1-4 descriptions and the work location name of every employment row."""
    emp = _t(spark, base, "employment").select(
        "row_no", "org_level1_code", "org_level2_code", "org_level3_code", "org_level4_code", "primary_work_location_code"
    )
    locations = location_records(_t(spark, base, "landed_pages"))
    out = enrich.lookup_org_labels(emp, _t(spark, base, "org_level"), locations)
    return out.select("row_no", "org1", "org2", "org3", "org4", "location")


def program_assignment(spark: SparkSession, base: str, programs: DataFrame | None = None) -> DataFrame:
    """Mileage program of every employment row by job code."""
    emp = _t(spark, base, "employment").select("row_no", "primary_job_code")
    programs = programs if programs is not None else enrich.default_programs(emp)
    return enrich.assign_program(emp, programs).select("row_no", "program_id")


def budget_match(spark: SparkSession, base: str) -> DataFrame:
    """Expense budget of every employment row: the first department containing the cost center digits."""
    emp = _t(spark, base, "employment").select("row_no", first_given("cost_center", "cost_center_code").alias("_raw"))
    deps = department_records(_t(spark, base, "landed_pages"))
    return enrich.match_budget(emp, deps).select("row_no", "prefix", "budget")


def direct_reports(spark: SparkSession, base: str, managers: Sequence[str] | None = None) -> DataFrame:
    """Employment rows reporting directly to the given managers (default: managers with 50+ reports)."""
    emp = _t(spark, base, "employment").select("row_no", "employee_number", "supervisor_employee_id", "supervisor")
    if managers is None:
        mgr = enrich.frequent_managers(emp)
    else:
        mgr = spark.createDataFrame([(m,) for m in managers], "manager_id string")
    return enrich.direct_reports(emp, mgr).select("row_no", "employee_number", "manager_id")


def supervisor_chain_depth(spark: SparkSession, base: str) -> DataFrame:
    """Depth and top manager of every employee in the supervisor hierarchy."""
    sup = pick_per_key(_t(spark, base, "supervisor").select("employee_id", "row_no", "supervisor_employee_id"), ["employee_id"], keep="last")
    edges = sup.select("employee_id", trimmed("supervisor_employee_id").alias("supervisor_id"))
    return enrich.chain_depth(edges)


# ---------------------------------------------------------------- filters


def changed_since_filter(spark: SparkSession, base: str, as_of: str = "2025-12-31T00:00:00", days: int | None = 30) -> DataFrame:
    """Employment rows changed within the look-back window (unreadable change times kept)."""
    emp = _t(spark, base, "employment").select("row_no", "date_time_changed")
    return changed_since(emp, days, as_of).select("row_no", "changed_at")


def active_employees(spark: SparkSession, base: str) -> DataFrame:
    """Employment rows whose raw status code is A."""
    emp = _t(spark, base, "employment")
    return emp.where(active_code(F.col("employee_status_code"))).select("row_no", *EMP_KEY)


def expense_eligibility(spark: SparkSession, base: str, job_codes: Sequence[str] = ()) -> DataFrame:
    """Employment rows eligible for an expense account."""
    emp = _t(spark, base, "employment")
    keep = expense_eligible(F.col("employee_type_code"), F.col("full_or_part_time"), F.col("primary_job_code"), job_codes)
    return emp.where(keep).select("row_no", "employee_type_code")


def default_job_codes(employment: DataFrame, n: int = 10) -> list[str]:
    """The n smallest distinct non-blank trimmed job codes, leading zeros removed (a bounded top-n)."""
    codes = employment.select(trimmed("primary_job_code").alias("c")).where("c is not null").distinct().orderBy("c").limit(n)
    return [r.c.lstrip("0") for r in codes.collect()]


def job_code_filter(spark: SparkSession, base: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Employment rows whose job code is listed, ignoring leading zeros and spaces."""
    emp = _t(spark, base, "employment")
    codes = list(codes) if codes is not None else default_job_codes(emp)
    return emp.where(job_code_match(F.col("primary_job_code"), codes)).select("row_no", "primary_job_code")


def scope_filter(
    spark: SparkSession, base: str, company: str | None = "QX4T1", numbers: Sequence[str] = (), type_codes: Sequence[str] = ("FTC", "HRC")
) -> DataFrame:
    """Employment rows of one company, listed numbers and listed type codes."""
    emp = _t(spark, base, "employment")
    return scope(emp, company, numbers, type_codes).select("row_no", "employee_number", "employee_type_code")


def state_filter(spark: SparkSession, base: str, states: Sequence[str] = ("CA", "TX", "NY")) -> DataFrame:
    """Employment rows whose employee lives in one of the listed states."""
    emp = _t(spark, base, "employment").select("row_no", "employee_id")
    return in_states(emp, _t(spark, base, "person"), states).select("row_no", "employee_id")


def dedupe_latest(spark: SparkSession, base: str, keep: str = "first") -> DataFrame:
    """One person row per employee id: first for scans, last for lookup builds."""
    per = _t(spark, base, "person").select("employee_id", "row_no", "email_address")
    return pick_per_key(per, ["employee_id"], keep=keep)


def filter_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Employment keys surviving each cumulative stage of the expense sync filter."""
    emp = pick_per_key(
        _t(spark, base, "employment").select(
            "row_no", *EMP_KEY, "termination_date", "employee_status_code", "employee_type_code", "full_or_part_time", "primary_job_code"
        ),
        EMP_KEY,
    )
    active = expense_status(F.col("termination_date"), F.col("employee_status_code")) == "A"
    eligible = active & expense_eligible(F.col("employee_type_code"), F.col("full_or_part_time"), F.col("primary_job_code"))
    counts = emp.agg(F.count(F.lit(1)).alias("total"), F.count_if(active).alias("active"), F.count_if(eligible).alias("eligible"))
    stages = F.array(
        *[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).cast("long").alias("survivors")) for i, s in enumerate(["total", "active", "eligible"])]
    )
    return counts.select(F.inline(stages))


# ---------------------------------------------------------------- cleansing and loading


def contact_cleaning(spark: SparkSession, base: str, phone_style: str = "dashed") -> DataFrame:
    """Cleaned contact fields of every person row; `phone_style` is one of PHONE_STYLES."""
    p = _t(spark, base, "person")
    complete = nonblank("address_line1") & nonblank("address_city") & nonblank("address_state") & nonblank("address_zip_code")
    country = trimmed_upper("address_country")
    return p.select(
        "row_no",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        trimmed_lower("email_address").alias("email"),
        PHONE_STYLES[phone_style](F.col("work_phone")).alias("phone"),
        complete.alias("complete_address"),
        (complete & (country.isNull() | country.isin("US", "USA"))).alias("us_address"),
    )


def date_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """HR dates as written: expense form (null when unreadable) and mileage form (raw text kept)."""
    e = _t(spark, base, "employment")
    term = date_prefix("termination_date")
    return e.select(
        "row_no",
        date_prefix("original_hire_date").alias("hire_date"),
        term.alias("termination_date"),
        F.when(term.isNotNull(), F.date_format(term, "yyyy-MM-dd")).otherwise(F.col("termination_date")).alias("termination_text"),
    )


def hr_employee_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed employee rows; rows with an unreadable key are written apart with the reason."""
    e = _t(spark, base, "employment")
    code = trimmed_upper("employee_status_code")
    rows = e.select(
        "row_no",
        "employee_number",
        "company_id",
        F.when(code.isin("A", "T", "L", "R"), code).otherwise(F.lit("A")).alias("status"),
        date_prefix("original_hire_date").alias("hire_date"),
        date_prefix("termination_date").alias("termination_date"),
        first_nonblank("supervisor_email_address", "supervisor.email_address").alias("_sup"),
        F.when(is_blank("employee_number"), F.lit("missing_employee_number"))
        .when(is_blank("employee_id"), F.lit("missing_employee_id"))
        .alias("reason"),
    ).withColumn("supervisor_email", F.lower("_sup")).drop("_sup")
    run = new_run_dir(spark, "hr_employee_load", out_dir)
    rows = materialize(rows, f"{run}/employees")
    rows.where(F.col("reason").isNotNull()).write.parquet(f"{run}/quarantined")
    return rows.select(
        "row_no", "employee_number", "company_id", "status", "hire_date", "termination_date", "supervisor_email",
        F.col("reason").isNotNull().alias("quarantined"),
    )


# ---------------------------------------------------------------- quality


def field_violations(spark: SparkSession, base: str) -> DataFrame:
    """One row per person row and failed contact-format rule."""
    return quality.person_violations(_t(spark, base, "person"))


def employee_record_violations(spark: SparkSession, base: str) -> DataFrame:
    """One row per assembled employee and failed entity rule (number, email, names, state, country,
    phone, hire date), with the value that failed."""
    x = assemble_employees(
        _t(spark, base, "employment").select("row_no", *EMP_KEY, "employee_id", "original_hire_date"),
        person=_t(spark, base, "person").select(
            "row_no", "employee_id", "first_name", "last_name", "email_address", "address_state", "address_country",
            "work_phone", "mobile_phone",
        ),
    )
    return quality.employee_record_checks(x)


def quarantine_errors() -> "F.Column":
    num = F.col("employee_number")
    return quality.errors_in_order(
        [
            ("missing_employee_number", is_blank(num) | ~F.trim(num).rlike(quality.EMPLOYEE_NUMBER_SHAPE)),
            ("missing_first_name", is_blank("first_name")),
            ("missing_last_name", is_blank("last_name")),
            ("missing_email", is_blank("email")),
            ("invalid_email", nonblank("email") & ~quality.email_ok(F.col("email"))),
            ("invalid_phone", nonblank("phone") & ~F.col("phone").rlike(r"^[0-9]{10}$")),
            ("invalid_state", nonblank("address_state") & ~F.trim("address_state").rlike(r"^[A-Za-z]{2}$")),
        ]
    )


def people_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Canonical employees split into valid rows and quarantined rows with ordered errors."""
    rows = quality.split_valid(canonical_employees(spark, base), quarantine_errors())
    run = new_run_dir(spark, "people_quarantine", out_dir)
    rows = materialize(rows, f"{run}/checked")
    rows.where(~F.col("valid")).write.parquet(f"{run}/quarantined")
    rows.where("valid").write.parquet(f"{run}/valid")
    return rows.select(*EMP_KEY, "valid", "errors")
