"""Mileage-system driver jobs: driver build, attributes, sync plan, drift and audits.

Assigned employees (assignment is the driving table) are built into drivers with contact,
address, employment and leave dates, a reimbursement program and an ordered list of custom
attributes, then planned against the driver snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import blank_null, date_prefix, first_given, first_nonblank, is_blank, strict_date, trimmed, trimmed_upper
from syncframe.functions.dates import date_lit
from syncframe.operators import enrich
from syncframe.operators.hr import (
    EMP_KEY,
    MILEAGE_TERMINATED_CODES,
    assemble_employees,
    changed_since,
    dashed_phone,
    full_name,
    job_code_match,
    mileage_status,
)
from syncframe.operators.keys import pick_per_key, usable_keys
from syncframe.operators.quality import errors_in_order, split_valid
from syncframe.operators.runs import summarize_runs
from syncframe.plans.hr import driver_columns
from syncframe.sources.decoders import location_records
from syncframe.sources.sinks import outcome_rows, write_outbox, write_version
from syncframe.sources.tables import materialize, new_run_dir, read_table, shared_dir

# Driver fields compared between HR-built and target drivers.
DRIFT_FIELDS = [
    "first_name", "last_name", "email", "address1", "address2", "city", "state_province", "postal_code",
    "phone", "alternate_phone", "end_date", "leave_start_date", "leave_end_date",
]
MANAGER_ATTRIBUTE = "Manager Name"
STATUS_ATTRIBUTE = "Derived Status"

_EMP_COLS = [
    "row_no", *EMP_KEY, "employee_id", "employee_status_code", "employee_type_code", "primary_job_code", "job_title",
    "termination_date", "date_of_termination", "original_hire_date", "last_hire_date", "employee_status_start_date",
    "employee_status_expected_end_date", "full_time_or_part_time_code", "primary_work_location_code",
    "org_level1_code", "org_level2_code", "org_level3_code", "org_level4_code",
]
_PERSON_COLS = [
    "row_no", "employee_id", "first_name", "last_name", "email_address", "home_phone", "mobile_phone", "work_phone",
    "address_line1", "address_line2", "address_city", "address_state", "address_zip_code", "address_country",
]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _text_date(c: str | Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _fail_blank(c: str | Column) -> Column:
    return F.when(is_blank(c), F.lit("FAIL"))


def first_attribute(attrs: str | Column, name: str) -> Column:
    """Value of the first attribute with exactly this name, blank as null."""
    attrs = F.col(attrs) if isinstance(attrs, str) else attrs
    hit = F.try_element_at(F.filter(attrs, lambda a: a["name"] == name), F.lit(1))
    return blank_null(hit["value"])


def mileage_date_text(c: str | Column) -> Column:
    """ISO date text as written, or the raw text when it does not start with a date."""
    d = date_prefix(c)
    return F.when(d.isNotNull(), F.date_format(d, "yyyy-MM-dd")).otherwise(blank_null(c))


def attribute_list() -> Column:
    """The ordered custom attributes: 16 fixed, then manager and org level 1-4 descriptions; blanks dropped."""
    pairs = [
        ("Project Code", trimmed("asg.primary_project_code")),
        ("Project", trimmed("asg.primary_project_description")),
        ("Job Code", trimmed("emp.primary_job_code")),
        ("Job", trimmed("emp.job_title")),
        ("Location Code", trimmed("emp.primary_work_location_code")),
        ("Location", trimmed("location")),
        ("Org Level 1 Code", trimmed("emp.org_level1_code")),
        ("Org Level 2 Code", trimmed("emp.org_level2_code")),
        ("Org Level 3 Code", trimmed("emp.org_level3_code")),
        ("Org Level 4 Code", trimmed("emp.org_level4_code")),
        ("Full/Part Time Code", trimmed("emp.full_time_or_part_time_code")),
        ("Employment Type Code", trimmed("emp.employee_type_code")),
        ("Employment Status Code", trimmed("emp.employee_status_code")),
        ("Last Hire", mileage_date_text("emp.last_hire_date")),
        ("Termination Date", mileage_date_text("emp.date_of_termination")),
        (STATUS_ATTRIBUTE, F.col("derived_status")),
        (MANAGER_ATTRIBUTE, F.col("manager_name")),
        ("Org Level 1 Description", trimmed("org1")),
        ("Org Level 2 Description", trimmed("org2")),
        ("Org Level 3 Description", trimmed("org3")),
        ("Org Level 4 Description", trimmed("org4")),
    ]
    attrs = F.array(*[F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in pairs])
    return F.filter(attrs, lambda a: a["value"].isNotNull() & (F.trim(a["value"]) != ""))


def _filled(table: DataFrame, used: Sequence[str] | None) -> DataFrame:
    """The table with all columns but the `used` ones left null, so that they take no room in a shuffle."""
    if used is None:
        return table
    return table.select(*[F.col(f.name) if f.name in used else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])


def built_drivers(
    spark: SparkSession, base: str, target: DataFrame | None = None, programs: DataFrame | None = None, used: Sequence[str] | None = None
) -> DataFrame:
    """Every assigned employee built as a driver, with program, derived status, manager and attributes.

    Manager name is the HR supervisor's name, else (when a target snapshot is given) the target's
    first Manager Name attribute.  A caller that needs few fields names their HR columns in `used`; what is
    built from other columns is then not filled.
    """
    employment = _t(spark, base, "employment").select(*_EMP_COLS)
    asg = _t(spark, base, "assignment").select(
        "row_no", *EMP_KEY, "employee_id", "primary_project_code", "primary_project_description", "date_time_changed"
    )
    sup = _t(spark, base, "supervisor").select("row_no", *EMP_KEY, "supervisor_first_name", "supervisor_last_name")
    person = _t(spark, base, "person").select(*_PERSON_COLS)
    if used is not None:
        used = ["row_no", *EMP_KEY, "employee_id", "primary_job_code", *used]
    x = assemble_employees(
        _filled(asg, used), employment=_filled(employment, used), person=_filled(person, used), supervisor=_filled(sup, used), driver="assignment"
    )
    if target is not None:
        # Joined before the labels are added, which would make the shuffled rows wider.
        t = pick_per_key(target.select("client_employee_id1", "row_no", "custom_variables"), ["client_employee_id1"], keep="last")
        t = t.select(F.col("client_employee_id1").alias("employee_number"), first_attribute("custom_variables", MANAGER_ATTRIBUTE).alias("target_manager"))
        x = x.join(t, "employee_number", "left")
    else:
        x = x.withColumn("target_manager", F.lit(None).cast("string"))
    flat = x.select(
        "*",
        F.col("emp.org_level1_code").alias("org_level1_code"),
        F.col("emp.org_level2_code").alias("org_level2_code"),
        F.col("emp.org_level3_code").alias("org_level3_code"),
        F.col("emp.org_level4_code").alias("org_level4_code"),
        F.col("emp.primary_work_location_code").alias("primary_work_location_code"),
        F.col("emp.primary_job_code").alias("primary_job_code"),
    )
    flat = enrich.lookup_org_labels(flat, _t(spark, base, "org_level"), location_records(_t(spark, base, "landed_pages")))
    programs = programs if programs is not None else enrich.default_programs(employment)
    flat = enrich.assign_program(flat, programs)
    hr_manager = F.when(F.col("sup").isNotNull(), trimmed(full_name(F.col("sup.supervisor_first_name"), F.col("sup.supervisor_last_name"))))
    flat = flat.withColumn("hr_manager", hr_manager).withColumn("manager_name", F.coalesce("hr_manager", "target_manager")).drop("target_manager")
    status = mileage_status(
        first_given(F.col("emp.date_of_termination"), F.col("emp.termination_date")),
        F.col("emp.employee_status_code"),
        F.col("emp.employee_status_start_date"),
        F.col("emp.employee_status_expected_end_date"),
    )
    flat = flat.withColumn("derived_status", F.when(F.col("emp").isNotNull(), status))
    return flat.select(
        "*",
        trimmed("per.first_name").alias("first_name"),
        trimmed("per.last_name").alias("last_name"),
        trimmed("per.email_address").alias("email"),
        trimmed("per.address_line2").alias("address2"),
        trimmed("per.address_city").alias("city"),
        trimmed("per.address_country").alias("country"),
        *driver_columns(),
        attribute_list().alias("custom_variables"),
    )


def driver_attributes(spark: SparkSession, base: str) -> DataFrame:
    """One row per kept custom attribute of every driver, in attribute order."""
    d = built_drivers(spark, base)
    return d.select(*EMP_KEY, F.posexplode("custom_variables").alias("position", "attr")).select(
        *EMP_KEY, "position", F.col("attr.name").alias("name"), F.col("attr.value").alias("value")
    )


def latest_targets(target: DataFrame) -> DataFrame:
    return pick_per_key(target, ["client_employee_id1"], keep="last")


def plan_drivers(drivers: DataFrame, target: DataFrame, as_of: str, days: int | None, job_codes: Sequence[str]) -> DataFrame:
    """skip missing_id / terminated / no_employment / no_program, else update when the target has
    the driver, else create.  The target's row stays with the driver, its columns named t_*."""
    x = drivers.withColumn("date_time_changed", F.col("asg.date_time_changed"))
    x = changed_since(x, days, f"{as_of}T00:00:00" if len(as_of) == 10 else as_of).drop("date_time_changed", "changed_at")
    if job_codes:
        x = x.where(job_code_match(F.col("emp.primary_job_code"), job_codes))
    t = latest_targets(target).select(
        F.col("client_employee_id1").alias("employee_number"), F.lit(True).alias("_in_target"),
        *[F.col(c).alias(f"t_{c}") for c in target.columns if c != "client_employee_id1"],
    )
    x = x.join(t, "employee_number", "left")
    terminated = F.coalesce(strict_date("t_end_date") <= date_lit(as_of), F.lit(False))
    missing = is_blank("employee_number") | is_blank("asg.employee_id")
    reason = (
        F.when(missing, "missing_id").when(terminated, "terminated").when(F.col("emp").isNull(), "no_employment")
        .when(F.col("program_id").isNull(), "no_program")
    )
    action = F.when(reason.isNotNull(), "skip").when(F.col("_in_target"), "update").otherwise("create")
    return x.withColumn("reason", reason).withColumn("action", action)


def driver_payload(as_of: str) -> Column:
    """Sparse driver JSON: blanks and integer 0 left out; updates carry no start date."""
    start = F.when(F.col("action") == "create", F.coalesce(F.date_format("start_date", "yyyy-MM-dd"), F.lit(as_of)))
    fields = [
        ("clientEmployeeId1", F.col("employee_number")),
        ("programId", F.when(F.col("program_id") != 0, F.col("program_id"))),
        ("firstName", F.col("first_name")),
        ("lastName", F.col("last_name")),
        ("address1", blank_null("address1")),
        ("address2", F.col("address2")),
        ("city", F.col("city")),
        ("stateProvince", blank_null("state_province")),
        ("country", F.col("country")),
        ("postalCode", blank_null("postal_code")),
        ("email", F.col("email")),
        ("phone", blank_null("phone")),
        ("alternatePhone", F.col("alternate_phone")),
        ("startDate", start),
        ("endDate", F.date_format("end_date", "yyyy-MM-dd")),
        ("leaveStartDate", F.date_format("leave_start_date", "yyyy-MM-dd")),
        ("leaveEndDate", F.date_format("leave_end_date", "yyyy-MM-dd")),
        ("customVariables", F.when(F.size("custom_variables") > 0, F.col("custom_variables"))),
    ]
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields]))


def mileage_driver_sync(
    spark: SparkSession,
    base: str,
    as_of: str = "2025-12-31",
    days: int | None = None,
    job_codes: Sequence[str] = (),
    programs: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Plan every assigned employee as a driver and deliver payloads, next snapshot and summary."""
    target = _t(spark, base, "driver_target")
    run = new_run_dir(spark, "mileage_driver_sync", out_dir)
    run_id = run.rsplit("=", 1)[-1]
    drivers = built_drivers(spark, base, target, programs)
    plan = plan_drivers(drivers, target, as_of, days, job_codes).drop("emp", "asg", "per", "sup")
    plan = materialize(plan, f"{run}/plan")
    changes = plan.where(F.col("action").isin("create", "update"))
    write_outbox(
        changes.select(F.lit(run_id).alias("run_id"), F.lit("mileage").alias("target"), "action",
                       F.col("employee_number").alias("key"), driver_payload(as_of).alias("payload")),
        f"{run}/outbox",
    )
    write_version(next_driver_snapshot(target, changes, as_of), f"{run}/snapshots/drivers", run_id)
    outcomes = materialize(
        outcome_rows(plan.withColumn("action", F.when(F.col("reason") == "terminated", "terminated_skip").otherwise(F.col("action"))),
                     run_id, "mileage", "employee_number"),
        f"{run}/outcomes",
    )
    summarize_runs(outcomes).write.parquet(f"{run}/summary")
    return plan.select(*EMP_KEY, "action", "reason", "program_id")


def next_driver_snapshot(target: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """Target drivers overlaid with planned changes (updates keep their start date), plus creates.

    A planned change already holds its driver's target row (t_*), so only the other target rows are looked up.
    """
    dates = {c: _text_date(c) for c in ["end_date", "leave_start_date", "leave_end_date"]}
    texts = ["first_name", "last_name", "email", "address1", "address2", "city", "state_province", "country", "postal_code", "phone", "alternate_phone"]
    new = {c: blank_null(F.col(c)) for c in texts} | {c: blank_null(d) for c, d in dates.items()}
    new |= {c: F.col(c) for c in ["program_id", "custom_variables"]}
    cols = []
    for f in target.columns:
        if f in ("row_no", "client_employee_id1"):
            continue
        old = F.col(f"t_{f}")
        if f == "start_date":
            old = F.when(F.col("action") == "create", F.coalesce(_text_date(f), F.lit(as_of))).otherwise(old)
        cols.append((F.coalesce(new[f], old) if f in new else old).alias(f))
    changed = changes.select(F.col("t_row_no").alias("row_no"), F.col("employee_number").alias("client_employee_id1"), *cols)
    others = latest_targets(target).join(changes.select(F.col("employee_number").alias("client_employee_id1")), "client_employee_id1", "left_anti")
    x = changed.unionByName(others)
    # New drivers follow the last row, so the next run can tell which row of a driver is the latest.
    last = target.agg(F.coalesce(F.max("row_no"), F.lit(0))).first()[0]
    return x.withColumn("row_no", F.coalesce("row_no", F.lit(last + 1) + F.monotonically_increasing_id()))


def driver_drift(spark: SparkSession, base: str) -> DataFrame:
    """Field-level drift between HR-built drivers and target drivers: UPDATE, or CLEAR when HR is empty.
    Custom attributes are compared by name for the attributes HR has."""
    target = _t(spark, base, "driver_target")
    d = built_drivers(spark, base, target)
    hr = d.select(
        "employee_number",
        *[blank_null(F.col(f) if f not in ("end_date", "leave_start_date", "leave_end_date") else _text_date(f)).alias(f) for f in DRIFT_FIELDS],
        "custom_variables",
    )
    t = latest_targets(target).select(
        F.col("client_employee_id1").alias("employee_number"),
        *[blank_null(F.col(f)).alias(f"t_{f}") for f in DRIFT_FIELDS],
        F.col("custom_variables").alias("t_custom_variables"),
    )
    # The joined pairs feed the field diff and both attribute sides: compute them once.
    shared_dir(spark)
    x = hr.join(t, "employee_number", "inner").checkpoint()
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("hr_value"), F.col(f"t_{f}").alias("target_value")) for f in DRIFT_FIELDS])
    plain = x.select("employee_number", F.inline(fields)).where(~F.col("hr_value").eqNullSafe(F.col("target_value")))
    plain = plain.withColumn("change", F.when(F.col("hr_value").isNotNull(), "UPDATE").otherwise("CLEAR"))
    # Attributes: HR attributes joined to the target's last value of the same name.
    hr_attrs = x.select("employee_number", F.explode("custom_variables").alias("a")).select(
        "employee_number", F.col("a.name").alias("name"), F.col("a.value").alias("hr_value")
    )
    t_attrs = x.select("employee_number", F.posexplode("t_custom_variables").alias("pos", "a")).select(
        "employee_number", "pos", F.col("a.name").alias("name"), F.col("a.value").alias("target_value")
    )
    t_last = t_attrs.groupBy("employee_number", "name").agg(F.max_by("target_value", "pos").alias("target_value"))
    attrs = hr_attrs.join(t_last, ["employee_number", "name"], "left").where(~F.col("hr_value").eqNullSafe(F.col("target_value")))
    attrs = attrs.select(
        "employee_number", F.concat(F.lit("customVariables."), F.col("name")).alias("field"), "hr_value", "target_value",
        F.lit("UPDATE").alias("change"),
    )
    return plain.unionByName(attrs)


def manager_carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """Manager name of each target driver: HR supervisor name, else the target's Manager Name attribute."""
    t = latest_targets(_t(spark, base, "driver_target").select("client_employee_id1", "row_no", "custom_variables"))
    sup = pick_per_key(
        usable_keys(_t(spark, base, "supervisor").select("employee_number", "row_no", "supervisor_first_name", "supervisor_last_name"), ["employee_number"]),
        ["employee_number"],
    )
    hr = sup.select("employee_number", blank_null(full_name(F.col("supervisor_first_name"), F.col("supervisor_last_name"))).alias("hr"))
    x = t.select(F.col("client_employee_id1").alias("employee_number"), first_attribute("custom_variables", MANAGER_ATTRIBUTE).alias("tm"))
    x = x.join(hr, "employee_number", "left")
    return x.select(
        "employee_number",
        F.coalesce("hr", "tm").alias("manager_name"),
        F.when(F.col("hr").isNotNull(), "hr").when(F.col("tm").isNotNull(), "target").alias("source"),
    )


# ---------------------------------------------------------------- audits


def _audit_rows(rows: DataFrame, keys: Sequence[str], checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per key and check; each check expression yields FAIL, WARN or null (PASS)."""
    arr = F.array(*[F.struct(F.lit(n).alias("check"), F.coalesce(c, F.lit("PASS")).alias("status")) for n, c in checks])
    return rows.select(*keys, F.inline(arr))


def audit_new_hires(spark: SparkSession, base: str) -> DataFrame:
    """New-hire audit of every assigned employee against the mileage system."""
    contact = ["first_name", "last_name", "email_address", "address_line1", "address_city", "address_state", "address_zip_code"]
    x = built_drivers(spark, base, used=[*contact, "original_hire_date"])
    in_target = latest_targets(_t(spark, base, "driver_target").select("client_employee_id1", "row_no")).select(
        F.col("client_employee_id1").alias("employee_number"), F.lit(True).alias("_in")
    )
    x = x.join(in_target, "employee_number", "left")
    checks = [
        ("program", F.when(F.col("program_id").isNull(), F.lit("FAIL"))),
        ("first_name", _fail_blank("per.first_name")),
        ("last_name", _fail_blank("per.last_name")),
        ("email", _fail_blank("per.email_address")),
        ("address1", _fail_blank("per.address_line1")),
        ("city", _fail_blank("per.address_city")),
        ("state", _fail_blank("per.address_state")),
        ("postal_code", _fail_blank("per.address_zip_code")),
        ("in_target", F.when(F.col("_in"), F.lit("WARN"))),
        ("start_date", F.when(is_blank("emp.original_hire_date"), F.lit("WARN"))),
    ]
    return _audit_rows(x, EMP_KEY, checks)


def _status_population(spark: SparkSession, base: str, status: str) -> DataFrame:
    emp = pick_per_key(_t(spark, base, "employment").select(*_EMP_COLS), EMP_KEY)
    s = mileage_status(
        first_given("date_of_termination", "termination_date"), F.col("employee_status_code"),
        F.col("employee_status_start_date"), F.col("employee_status_expected_end_date"),
    )
    emp = emp.withColumn("derived_status", s).where(F.col("derived_status") == status)
    t = latest_targets(_t(spark, base, "driver_target")).select(
        F.col("client_employee_id1").alias("employee_number"), F.lit(True).alias("_in"),
        F.col("end_date").alias("t_end_date"), F.col("leave_start_date").alias("t_leave_start"),
        F.col("leave_end_date").alias("t_leave_end"), first_attribute("custom_variables", STATUS_ATTRIBUTE).alias("t_status"),
    )
    return emp.join(t, "employee_number", "left")


def audit_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Termination audit of employees whose mileage status is Terminated."""
    x = _status_population(spark, base, "Terminated")
    checks = [
        ("termination_date", F.when(is_blank(first_given("date_of_termination", "termination_date")), F.lit("FAIL"))),
        ("derived_status", F.when(F.col("derived_status") != "Terminated", F.lit("FAIL"))),
        ("target_end_date", F.when(F.col("_in").isNull() | is_blank("t_end_date"), F.lit("FAIL"))),
        ("target_status", F.when(~F.coalesce(F.col("t_status") == "Terminated", F.lit(False)), F.lit("FAIL"))),
        ("code", F.when(~F.coalesce(trimmed_upper("employee_status_code").isin(MILEAGE_TERMINATED_CODES), F.lit(False)), F.lit("WARN"))),
    ]
    return _audit_rows(x, EMP_KEY, checks)


def audit_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Leave audit of employees whose mileage status is Leave."""
    x = _status_population(spark, base, "Leave")
    same = date_prefix("employee_status_start_date").eqNullSafe(strict_date("t_leave_start")) & date_prefix(
        "employee_status_expected_end_date"
    ).eqNullSafe(strict_date("t_leave_end"))
    checks = [
        ("leave_start", F.when(is_blank("employee_status_start_date"), F.lit("FAIL"))),
        ("target_dates", F.when(F.col("_in").isNull() | ~same, F.lit("FAIL"))),
        ("leave_end", F.when(is_blank("employee_status_expected_end_date"), F.lit("WARN"))),
        ("derived_status", F.when(F.col("derived_status") != "Leave", F.lit("WARN"))),
    ]
    return _audit_rows(x, EMP_KEY, checks)


def audit_manager_changes(spark: SparkSession, base: str) -> DataFrame:
    """Does each driver's HR manager match the target's Manager Name attribute."""
    m = manager_carry_forward(spark, base)
    t = latest_targets(_t(spark, base, "driver_target").select("client_employee_id1", "row_no", "custom_variables")).select(
        F.col("client_employee_id1").alias("employee_number"), first_attribute("custom_variables", MANAGER_ATTRIBUTE).alias("target_manager")
    )
    x = m.select("employee_number", F.when(F.col("source") == "hr", F.col("manager_name")).alias("hr_manager")).join(t, "employee_number")
    status = F.when(is_blank("hr_manager"), "WARN").when(is_blank("target_manager") | (F.col("target_manager") != F.col("hr_manager")), "FAIL").otherwise("PASS")
    return x.select("employee_number", "hr_manager", "target_manager", status.alias("status"))


def audit_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Street, city, state and postal code of each driver: HR person data vs the mileage system."""
    t = latest_targets(_t(spark, base, "driver_target"))
    emp = pick_per_key(usable_keys(_t(spark, base, "employment").select("employee_number", "row_no", "employee_id"), ["employee_number"]), ["employee_number"])
    per = pick_per_key(usable_keys(_t(spark, base, "person").select(*_PERSON_COLS), ["employee_id"]), ["employee_id"])
    x = t.withColumnRenamed("client_employee_id1", "employee_number").join(emp.select("employee_number", "employee_id"), "employee_number")
    x = x.join(per.drop("row_no"), "employee_id")
    pairs = [("street", "address_line1", "address1"), ("city", "address_city", "city"), ("state", "address_state", "state_province"), ("postal_code", "address_zip_code", "postal_code")]
    arr = F.array(
        *[F.struct(F.lit(n).alias("field"), F.when(trimmed(h).eqNullSafe(trimmed(tc)), "PASS").otherwise("FAIL").alias("status")) for n, h, tc in pairs]
    )
    return x.select("employee_number", F.inline(arr))


def audit_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Termination and leave audit checks rolled up per employee and scenario."""
    checks = audit_terminations(spark, base).withColumn("scenario", F.lit("termination")).unionByName(
        audit_leaves(spark, base).withColumn("scenario", F.lit("leave"))
    )
    agg = checks.groupBy(*EMP_KEY, "scenario").agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
    )
    return agg.withColumn("issue", F.col("failed") > 0)


def driver_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every assigned employee's driver checked against the mileage system's required fields, errors in a
    fixed order: missing_employee_id1, missing_program, missing_first_name, missing_last_name,
    missing_email or invalid_email (no '@'), missing_address1, missing_city, missing_state,
    missing_postal_code, missing_start_date."""
    d = built_drivers(spark, base)
    email = F.col("email")
    errors = errors_in_order(
        [
            ("missing_employee_id1", is_blank("employee_number")),
            ("missing_program", F.coalesce(F.col("program_id"), F.lit(0)) == 0),
            ("missing_first_name", is_blank("first_name")),
            ("missing_last_name", is_blank("last_name")),
            ("missing_email", is_blank(email)),
            ("invalid_email", ~is_blank(email) & ~email.contains("@")),
            ("missing_address1", is_blank("address1")),
            ("missing_city", is_blank("city")),
            ("missing_state", is_blank("state_province")),
            ("missing_postal_code", is_blank("postal_code")),
            ("missing_start_date", F.col("start_date").isNull()),
        ]
    )
    return split_valid(d, errors).select(*EMP_KEY, "valid", "errors")
