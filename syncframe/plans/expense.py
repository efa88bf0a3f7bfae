"""Expense-system user sync.

HR employees -> desired expense users -> match on trimmed lower email against the user
snapshot -> create / update / skip / error.  A run delivers one JSON payload per create
and update to the outbox, the next user snapshot as a new version, and its outcomes
with summary counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import blank_null, first_given, first_nonblank, is_blank, nonblank, trimmed, trimmed_lower
from syncframe.operators.enrich import lookup_cost_center, match_budget, resolve_supervisor_email
from syncframe.operators.hr import (
    EMP_KEY,
    assemble_employees,
    changed_since,
    expense_eligible,
    expense_status,
    last10_digits,
)
from syncframe.operators.keys import join_unique, pick_per_key
from syncframe.operators.matching import join_on_key
from syncframe.operators.runs import summarize_runs
from syncframe.plans.hr import canonical_employees
from syncframe.sources.decoders import department_records
from syncframe.sources.sinks import outcome_rows, write_csv, write_outbox, write_version
from syncframe.sources.tables import materialize, new_run_dir, read_table, shared_dir

USER_FIELDS = ["email", "first_name", "last_name", "role", "phone"]
DEFAULT_ROLE = "MEMBER"

EMPLOYMENT_COLS = [
    "row_no",
    "employee_id",
    "employee_number",
    "company_id",
    "employee_status_code",
    "employee_type_code",
    "primary_job_code",
    "termination_date",
    "full_or_part_time",
    "date_time_changed",
]
PERSON_COLS = ["row_no", "employee_id", "first_name", "last_name", "email_address", "work_phone", "mobile_phone"]
# Employment fields the user payload's manager is found by.
ENRICHMENT_COLS = [
    "supervisor_email_address", "supervisor_employee_id", "supervisor_employee_number", "supervisor",
]


def desired_users(
    employment: DataFrame,
    person: DataFrame,
    as_of: str = "2025-12-31",
    days: int | None = None,
    job_codes: Sequence[str] | None = None,
    extra_employment_cols: Sequence[str] = (),
) -> DataFrame:
    """Active, eligible employees as desired expense users (one per employee number + company)."""
    emp = employment.select(*dict.fromkeys(EMPLOYMENT_COLS + list(extra_employment_cols)))
    x = assemble_employees(emp, person=person.select(*PERSON_COLS))
    x = x.select("*", F.col("emp.date_time_changed").alias("date_time_changed"))
    x = changed_since(x, days, f"{as_of}T00:00:00" if len(as_of) == 10 else as_of).drop("date_time_changed")
    x = x.where(expense_status(F.col("emp.termination_date"), F.col("emp.employee_status_code")) == "A")
    x = x.where(expense_eligible(F.col("emp.employee_type_code"), F.col("emp.full_or_part_time"), F.col("emp.primary_job_code"), job_codes))
    return x.select(
        *EMP_KEY,
        F.col("emp.row_no").alias("employment_row"),
        "emp",
        trimmed_lower("per.email_address").alias("email"),
        trimmed("per.first_name").alias("first_name"),
        trimmed("per.last_name").alias("last_name"),
        F.lit(DEFAULT_ROLE).alias("role"),
        last10_digits(first_given("per.work_phone", "per.mobile_phone")).alias("phone"),
    )


def hr_accounts(employment: DataFrame, person: DataFrame) -> DataFrame:
    """Each employee (number and company) with their email and whether they are active.  Leave is not active."""
    emp = employment.select("row_no", *EMP_KEY, "employee_id", "employee_status_code", "termination_date")
    x = assemble_employees(emp, person=person.select("row_no", "employee_id", "email_address"))
    status = expense_status(F.col("emp.termination_date"), F.col("emp.employee_status_code"))
    return x.select(*EMP_KEY, trimmed_lower("per.email_address").alias("email"), (status == "A").alias("active"))


def usable_targets(target: DataFrame) -> DataFrame:
    """Snapshot users with a non-blank email and id, one per trimmed lower email (highest row_no)."""
    t = target.where(nonblank("email")).withColumn("target_id", first_nonblank("uuid", "id")).where("target_id is not null")
    t = t.select(
        trimmed_lower("email").alias("match_email"),
        "row_no",
        "target_id",
        *[F.col(f).alias(f"t_{f}") for f in USER_FIELDS],
    )
    return pick_per_key(t, ["match_email"], keep="last")


def differs(a: Column, b: Column) -> Column:
    """Text differs exactly, with blank equal to null."""
    return ~blank_null(a).eqNullSafe(blank_null(b))


def plan_users(desired: DataFrame, target: DataFrame) -> DataFrame:
    """One plan row per desired user.

    action: error (no email), skip / duplicate (another row with the same email and a higher
    employment row_no is planned), create (no match), update (a user field differs), skip.
    Rows without an email bypass the join, so null keys never pile into one partition.
    """
    targets = usable_targets(target)
    # The desired users feed three branches (winners, matches, rows without email); a checkpoint in
    # the shared folder computes their joins once and cuts the lineage.
    shared_dir(desired.sparkSession)
    desired = desired.checkpoint()
    with_email = desired.where(F.col("email").isNotNull())
    winners = with_email.groupBy("email").agg(F.max("employment_row").alias("_winner"))
    # A mailbox shared by many employees is a hot key: both lookups are one row per email.
    matched = join_unique(with_email, winners, ["email"], "inner")
    matched = join_unique(matched, targets.withColumnRenamed("match_email", "email").drop("row_no"), ["email"])
    no_email = desired.where(F.col("email").isNull()).select(
        "*",
        F.lit(None).cast("long").alias("_winner"),
        F.lit(None).cast("string").alias("target_id"),
        *[F.lit(None).cast("string").alias(f"t_{f}") for f in USER_FIELDS],
    )
    x = matched.unionByName(no_email)
    changed = F.array_compact(F.array(*[F.when(differs(F.col(f), F.col(f"t_{f}")), F.lit(f)) for f in USER_FIELDS]))
    x = x.withColumn("_changed", changed)
    action = (
        F.when(F.col("email").isNull(), "error")
        .when(F.col("employment_row") != F.col("_winner"), "skip")
        .when(F.col("target_id").isNull(), "create")
        .when(F.size("_changed") > 0, "update")
        .otherwise("skip")
    )
    reason = (
        F.when(F.col("email").isNull(), "missing_email")
        .when(F.col("employment_row") != F.col("_winner"), "duplicate")
    )
    x = x.withColumn("action", action).withColumn("reason", reason)
    return x.withColumn(
        "changed_fields", F.when(F.col("action") == "update", F.col("_changed")).otherwise(F.array().cast("array<string>"))
    ).drop("_changed", "_winner")


def created_user_id(email: Column) -> Column:
    """Deterministic id for a user the sync creates: same trimmed lower email, same id."""
    return F.concat(F.lit("usr_"), F.substring(F.sha2(F.lower(F.trim(email)), 256), 1, 24))


def apply_user_plan(target: DataFrame, plan: DataFrame) -> DataFrame:
    """The next user snapshot (same columns as the input snapshot).

    Updates overlay the desired non-blank user fields and the employee number, and keep the id and other fields; creates
    add a user with a deterministic id; everything else stays.  Applying the same plan to the
    result changes nothing, because a create's id then exists and is overlaid with the same values.
    """
    cur = target.withColumn("target_id", first_nonblank("uuid", "id")).where("target_id is not null")
    cur = pick_per_key(cur, ["target_id"], keep="last")
    changes = plan.where(F.col("action").isin("create", "update")).select(
        F.when(F.col("action") == "create", created_user_id(F.col("email"))).otherwise(F.col("target_id")).alias("target_id"),
        *[F.col(f).alias(f"d_{f}") for f in USER_FIELDS],
        F.col("employee_number").alias("d_external_id"),
    )
    max_row = target.agg(F.max("row_no")).first()[0] or 0
    x = cur.join(changes, "target_id", "full_outer")
    new = F.col("row_no").isNull()
    return x.select(
        F.when(new, F.lit(max_row + 1) + F.monotonically_increasing_id()).otherwise(F.col("row_no")).alias("row_no"),
        F.when(new, F.col("target_id")).otherwise(F.col("uuid")).alias("uuid"),
        F.col("id"),
        *[F.coalesce(blank_null(F.col(f"d_{f}")), F.col(f)).alias(f) for f in USER_FIELDS],
        F.coalesce(blank_null("d_external_id"), "external_id").alias("external_id"),
        F.coalesce(F.col("retired"), F.lit(False)).alias("retired"),
        "target_id",
    )


def enrich_users(spark: SparkSession, base: str, users: DataFrame) -> DataFrame:
    """Adds manager (the supervisor email, first successful lookup), cost_center (the expense label
    of the employee's cost center) and budget (first department containing its leading digits).

    `users` holds one row per (employee_number, company_id) with the employment row as struct `emp`.
    """
    employment, supervisor, person = (read_table(spark, base, name) for name in ("employment", "supervisor", "person"))
    mgr = resolve_supervisor_email(users.select(*EMP_KEY, "emp"), employment, supervisor, person)
    codes = canonical_employees(spark, base).select(*EMP_KEY, F.col("cost_center").alias("_cc"))
    x = users.join(mgr.select(*EMP_KEY, F.col("supervisor_email").alias("manager")), EMP_KEY, "left")
    x = x.join(codes, EMP_KEY, "left")
    x = lookup_cost_center(x, read_table(spark, base, "org_level"), code_col="_cc").drop("travel_cost_center").withColumnRenamed("expense_cost_center", "cost_center")
    x = match_budget(x, department_records(read_table(spark, base, "landed_pages")), raw_col="_cc").drop("prefix")
    return x.drop("_cc")


def user_payloads(plan: DataFrame, run_id: str) -> DataFrame:
    """Sparse JSON payload per create and update: blank fields are left out.  Manager, cost center
    and budget are included when the plan carries them."""
    extra = [(c, name) for c, name in [("manager", "managerEmail"), ("cost_center", "costCenter"), ("budget", "budget")] if c in plan.columns]
    body = F.to_json(
        F.struct(
            F.col("email").alias("email"),
            F.col("first_name").alias("firstName"),
            F.col("last_name").alias("lastName"),
            F.col("role").alias("role"),
            F.col("phone").alias("phone"),
            F.col("employee_number").alias("externalId"),
            F.lit(False).alias("retired"),
            *[blank_null(F.col(c)).alias(name) for c, name in extra],
        )
    )
    return plan.where(F.col("action").isin("create", "update")).select(
        F.lit(run_id).alias("run_id"),
        F.lit("expense").alias("target"),
        "action",
        F.coalesce("target_id", "email").alias("key"),
        body.alias("payload"),
    )


PLAN_COLUMNS = ["employee_number", "company_id", "email", "action", "target_id", "changed_fields"]


def expense_plan(
    spark: SparkSession, base: str, as_of: str = "2025-12-31", days: int | None = None, job_codes=None, extra_employment_cols=()
) -> DataFrame:
    employment = read_table(spark, base, "employment")
    person = read_table(spark, base, "person")
    target = read_table(spark, base, "expense_target")
    return plan_users(desired_users(employment, person, as_of, days, job_codes, extra_employment_cols), target)


def expense_user_sync(
    spark: SparkSession,
    base: str,
    as_of: str = "2025-12-31",
    days: int | None = None,
    job_codes: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Plan every HR employee against the expense user snapshot and deliver the run.

    Writes, under a fresh run folder: the plan, the outbox payloads (with manager, cost center and
    budget), the next user snapshot version, the outcomes and their summary.  Returns the plan.
    """
    run_dir = new_run_dir(spark, "expense_user_sync", out_dir)
    run_id = run_dir.rsplit("=", 1)[-1]
    target = read_table(spark, base, "expense_target")
    plan = materialize(expense_plan(spark, base, as_of, days, job_codes, ENRICHMENT_COLS), f"{run_dir}/plan")
    changes = enrich_users(spark, base, plan.where(F.col("action").isin("create", "update")))
    write_outbox(user_payloads(changes, run_id), f"{run_dir}/outbox")
    write_version(apply_user_plan(target, plan).drop("target_id"), f"{run_dir}/snapshots/expense_users", run_id)
    outcomes = materialize(outcome_rows(plan, run_id, "expense", "employee_number"), f"{run_dir}/outcomes")
    summarize_runs(outcomes).write.parquet(f"{run_dir}/summary")
    return plan.select(*PLAN_COLUMNS)


def expense_snapshot_apply(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """The next expense user snapshot, written as a new version; the input is never overwritten."""
    run_dir = new_run_dir(spark, "expense_snapshot_apply", out_dir)
    target = read_table(spark, base, "expense_target")
    plan = materialize(expense_plan(spark, base, as_of).drop("emp"), f"{run_dir}/plan")
    path = write_version(apply_user_plan(target, plan), f"{run_dir}/snapshots/expense_users", run_dir.rsplit("=", 1)[-1])
    return spark.read.parquet(path).select("target_id", *USER_FIELDS)


def user_field_diff(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """One row per user field that differs between a desired user and its matched target user."""
    plan = expense_plan(spark, base, as_of).where(F.col("target_id").isNotNull())
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), blank_null(F.col(f"t_{f}")).alias("old"), blank_null(F.col(f)).alias("new")) for f in USER_FIELDS]
    )
    rows = plan.select(*EMP_KEY, F.inline(pairs))
    return rows.where(~F.col("old").eqNullSafe(F.col("new"))).select(*EMP_KEY, "field", "old", "new")


def people_rows(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """All active, eligible employees with name, email, role and their manager's email."""
    employment = read_table(spark, base, "employment")
    person = read_table(spark, base, "person")
    supervisor = read_table(spark, base, "supervisor")
    extra = ["supervisor_email_address", "supervisor_employee_id", "supervisor_employee_number", "supervisor"]
    d = desired_users(employment, person, as_of, extra_employment_cols=extra)
    mgr = resolve_supervisor_email(d.select(*EMP_KEY, "emp"), employment, supervisor, person)
    return d.join(mgr, EMP_KEY, "left").select(
        *EMP_KEY,
        "first_name",
        "last_name",
        F.col("email").alias("email_address"),
        F.lit("Member").alias("role"),
        F.col("supervisor_email").alias("manager"),
    )


def people_csv_export(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """All active, eligible employees as a people-import CSV with their manager's email."""
    out = people_rows(spark, base, as_of)
    write_csv(out, f"{new_run_dir(spark, 'people_csv_export', out_dir)}/people.csv")
    return out


# Columns of the people import and the headers that the expense system expects.
PEOPLE_HEADERS = {
    "first_name": "first name", "last_name": "last name", "email_address": "email address", "role": "role", "manager": "manager",
    "cost_center": "cost center", "budget_count": "budget count", "company": "company", "employee_type": "employee type", "sal": "sal",
}


def people_import_file(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """The complete people import: the rows of the people export with cost center, budget, company, employee type and
    pay class, written as CSV under the import's own headers."""
    employment = read_table(spark, base, "employment").select(
        "row_no", *EMP_KEY, "employee_id", "cost_center", "cost_center_code", "employee_type_code", "pay_frequency"
    )
    assignment = read_table(spark, base, "assignment").select(
        "row_no", *EMP_KEY, "employee_id", "primary_project_code", "primary_project_description", "employee_type_code"
    )
    salaried = trimmed_lower("emp.pay_frequency").isin("salary", "salaried", "s")
    described = F.concat(F.lit(" \u2013 "), trimmed("asg.primary_project_description"))
    jobs = assemble_employees(employment, assignment=assignment).select(
        *EMP_KEY,
        first_nonblank("emp.cost_center", "emp.cost_center_code", "asg.primary_project_code").alias("code"),
        described.alias("described"),
        F.col("company_id").alias("company"),
        first_nonblank("emp.employee_type_code", "asg.employee_type_code").alias("employee_type"),
        F.when(salaried, "Salaried").otherwise("Hourly").alias("sal"),
    )
    jobs = match_budget(jobs, department_records(read_table(spark, base, "landed_pages")), raw_col="code").withColumnRenamed("budget", "budget_count")
    jobs = jobs.withColumn("cost_center", F.concat("code", F.coalesce("described", F.lit(""))))
    run = new_run_dir(spark, "people_import_file", out_dir)
    rows = people_rows(spark, base, as_of).join(jobs, EMP_KEY, "left")
    rows = materialize(rows.select(*EMP_KEY, *[blank_null(c).alias(c) for c in PEOPLE_HEADERS]), f"{run}/people")
    write_csv(rows.select(*[F.col(c).alias(header) for c, header in PEOPLE_HEADERS.items()]), f"{run}/people.csv")
    return rows


def snapshot_key_health(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """Usable-key counts of the user snapshot and flags for suspicious plans."""
    target = read_table(spark, base, "expense_target")
    has_id = first_nonblank("uuid", "id").isNotNull()
    zero = F.lit(0).cast("long")
    counts = target.select(
        F.lit(1).cast("long").alias("rows"),
        (nonblank("email") & has_id).cast("long").alias("usable"),
        is_blank("email").cast("long").alias("no_email"),
        (~has_id).cast("long").alias("no_id"),
        zero.alias("creates"),
        zero.alias("matched"),
    )
    plan = expense_plan(spark, base, as_of).select(
        zero.alias("rows"),
        zero.alias("usable"),
        zero.alias("no_email"),
        zero.alias("no_id"),
        (F.col("action") == "create").cast("long").alias("creates"),
        F.col("action").isin("update", "skip").cast("long").alias("matched"),
    )
    cols = ["rows", "usable", "no_email", "no_id", "creates", "matched"]
    x = counts.unionByName(plan).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in cols])
    return x.select(
        "usable",
        "no_email",
        "no_id",
        (F.col("rows") == 0).alias("empty_snapshot"),
        (F.col("usable") == 0).alias("no_usable_key"),
        ((F.col("creates") > 0) & (F.col("matched") == 0) & (F.col("rows") > 0)).alias("all_creates"),
    )


def outbox_payloads(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """The expense sync's payloads: one sparse JSON document per created or updated user, written
    to the outbox partitioned by run, target and action, and returned as rows."""
    run_dir = new_run_dir(spark, "outbox_payloads", out_dir)
    run_id = run_dir.rsplit("=", 1)[-1]
    plan = materialize(expense_plan(spark, base, as_of).drop("emp"), f"{run_dir}/plan")
    write_outbox(user_payloads(plan, run_id), f"{run_dir}/outbox")
    written = spark.read.schema("run_id string, target string, action string, key string, payload string").json(f"{run_dir}/outbox")
    return written.select("run_id", "target", "action", "key", "payload")


def expense_user_payloads(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """The complete payload of every expense user to create or update, with manager, cost center and budget,
    written to the outbox without its blank fields and returned as columns."""
    run_dir = new_run_dir(spark, "expense_user_payloads", out_dir)
    plan = expense_plan(spark, base, as_of, extra_employment_cols=ENRICHMENT_COLS).where(F.col("action").isin("create", "update"))
    users = materialize(enrich_users(spark, base, materialize(plan, f"{run_dir}/plan")), f"{run_dir}/users")
    write_outbox(user_payloads(users, run_dir.rsplit("=", 1)[-1]), f"{run_dir}/outbox")
    fields = [*USER_FIELDS, "external_id", "manager", "cost_center", "budget"]
    users = users.withColumn("external_id", F.col("employee_number"))
    return users.select(*EMP_KEY, "action", "target_id", *[blank_null(f).alias(f) for f in fields])


def expense_external_id_match(spark: SparkSession, base: str, as_of: str = "2025-12-31") -> DataFrame:
    """Planned new expense users who exist already under another email, found by employee number.

    The existing user is updated instead.  If several employees claim one user, the latest employment row
    updates it and the others are skipped.
    """
    users = read_table(spark, base, "expense_target").withColumn("found_id", first_nonblank("uuid", "id"))
    users = users.where(F.col("found_id").isNotNull() & nonblank("external_id"))
    users = users.select(F.col("external_id").alias("employee_number"), "row_no", "found_id", trimmed_lower("email").alias("old_email"))
    creates = expense_plan(spark, base, as_of).where("action = 'create'").select(*EMP_KEY, "employment_row", F.col("email").alias("new_email"))
    x = creates.join(pick_per_key(users, ["employee_number"]).drop("row_no"), "employee_number", "left")
    shared_dir(spark)
    x = x.checkpoint()
    winners = x.where("found_id is not null").groupBy("found_id").agg(F.max("employment_row").alias("_winner"))
    x = join_on_key(x, winners, "found_id", "employment_row")
    action = F.when(F.col("found_id").isNull(), "create").when(F.col("employment_row") == F.col("_winner"), "update").otherwise("skip")
    return x.select(*EMP_KEY, action.alias("action"), F.col("found_id").alias("target_id"), "old_email", "new_email")
