"""Travel-system (SCIM) user jobs: manager phases, two-phase sync plan, id crosswalk, manager ids
and SCIM create / patch documents.

The two phases exist because a report's manager id must be known before the report is sent:
employees without a manager go first (phase 1), then those with one (phase 2).  Here every id
is assigned first (existing ids from the target snapshot, deterministic ids for creates) and
managers are resolved once with a join, so nothing depends on the order threads finish.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import blank_null, date_prefix, first_nonblank, is_blank, trimmed, trimmed_upper
from syncframe.operators import enrich
from syncframe.operators.hr import EMP_KEY, assemble_employees, full_name
from syncframe.operators.keys import first_n_per_group, join_unique, pick_per_key, usable_keys
from syncframe.operators.matching import match_cascade
from syncframe.operators.quality import errors_in_order, split_valid
from syncframe.plans.hr import travel_columns
from syncframe.sources import decoders
from syncframe.sources.landing import landed_records, last_by_id, vget
from syncframe.sources.sinks import outcome_rows, write_outbox
from syncframe.sources.tables import materialize, new_run_dir, read_table, shared_dir

# SCIM schema URNs.
SCIM_CORE = "urn:ietf:params:scim:schemas:core:2.0:User"
SCIM_ENTERPRISE = "urn:ietf:params:scim:schemas:extension:enterprise:2.0:User"
SCIM_PATCH = "urn:ietf:params:scim:api:messages:2.0:PatchOp"
# The travel vendor's own extension URN (a parameter of the renderers).
DEFAULT_VENDOR_URN = "urn:example:params:scim:schemas:extension:travel:2.0:User"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def created_travel_id(employee_number: Column) -> Column:
    """Deterministic id of a travel user the sync creates: same employee number, same id."""
    return F.concat(F.lit("tp_"), F.substring(F.sha2(F.trim(employee_number), 256), 1, 16))


def supervisor_rows(supervisor: DataFrame) -> DataFrame:
    """The supervisor row per employee number (highest row_no)."""
    s = usable_keys(supervisor, ["employee_number"])
    return pick_per_key(s, ["employee_number"], keep="last")


def phases(employees: DataFrame, supervisor: DataFrame, preinsert: Sequence[str] = ()) -> DataFrame:
    """Adds phase (0 pre-inserted, 1 no manager, 2 with a manager, null without a supervisor row)
    and the supervisor row as struct `srow`."""
    s = supervisor_rows(supervisor)
    s = s.select("employee_number", F.struct(*s.columns).alias("srow"))
    x = employees.join(s, "employee_number", "left")
    phase = (
        F.when(F.col("employee_number").isin(list(preinsert)) if preinsert else F.lit(False), F.lit(0))
        .when(F.col("srow").isNull(), F.lit(None))
        .when(is_blank("srow.supervisor_employee_id"), F.lit(1))
        .otherwise(F.lit(2))
    )
    return x.withColumn("phase", phase.cast("int"))


def manager_phases(spark: SparkSession, base: str, preinsert: Sequence[str] = ()) -> DataFrame:
    """Each assigned employee number's sync phase; no supervisor row gives a null phase with a reason."""
    emp = _t(spark, base, "assignment").select("employee_number").distinct()
    x = phases(emp, _t(spark, base, "supervisor"), preinsert)
    return x.select("employee_number", "phase", F.when(F.col("phase").isNull(), "no_supervisor_row").alias("reason"))


def phase_limit(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first n employees of each phase (by their lowest assignment row_no); n = 0 keeps all."""
    emp = _t(spark, base, "assignment").groupBy("employee_number").agg(F.min("row_no").alias("first_row"))
    x = phases(emp, _t(spark, base, "supervisor")).where(F.col("phase").isNotNull())
    if n > 0:
        x = first_n_per_group(x, ["phase"], ["first_row", "employee_number"], n)
    return x.select("employee_number", "phase")


def travel_targets(pages: DataFrame) -> DataFrame:
    return decoders.travel_user_records(pages).where(F.col("target_id").isNotNull())


def plan_travel(spark: SparkSession, base: str, company: str | None = None, states: Sequence[str] = ()) -> DataFrame:
    """One plan row per assigned employee (number + company) with phase, action, target id and manager number."""
    asg = _t(spark, base, "assignment").select("row_no", *EMP_KEY, "employee_id", "primary_project_code", "job_title")
    if company is not None:
        asg = asg.where(F.col("company_id") == company)
    emp = _t(spark, base, "employment").select("row_no", *EMP_KEY, "employee_id", "employee_status_code", "termination_date", "job_title")
    per = _t(spark, base, "person").select(
        "row_no", "employee_id", "first_name", "last_name", "email_address", "country_code", "work_phone", "mobile_phone",
        "home_phone", "gender", "language_code", "address_state", "birth_date",
    )
    x = assemble_employees(asg, employment=emp, person=per, driver="assignment")
    x = phases(x, _t(spark, base, "supervisor"))
    x = x.select(
        "*",
        *travel_columns(),
        trimmed("per.email_address").alias("email"),
        trimmed("per.first_name").alias("first_name"),
        trimmed("per.last_name").alias("last_name"),
        trimmed_upper("per.address_state").alias("state"),
        F.concat_ws("\u0000", *EMP_KEY).alias("_u"),
    )
    targets = travel_targets(_t(spark, base, "landed_pages"))
    m = match_cascade(
        x,
        targets,
        [("external_id", trimmed("employee_number"), trimmed("external_id")), ("user_name", F.col("email"), F.trim("user_name"))],
        unique="_u",
    )
    wanted = [s.strip().upper() for s in states]
    reason = (
        F.when(F.col("phase").isNull(), "no_supervisor_row")
        .when(F.lit(bool(wanted)) & ~F.coalesce(F.col("state").isin(wanted) if wanted else F.lit(True), F.lit(False)), "out_of_state")
        .when(F.col("email").isNull() | F.col("first_name").isNull() | F.col("last_name").isNull(), "invalid")
    )
    action = F.when(reason.isNotNull(), "skip").when(F.col("target_id").isNotNull(), "update").otherwise("create")
    m = m.withColumn("reason", reason).withColumn("action", action)
    m = m.withColumn(
        "target_id",
        F.when(F.col("action") == "update", F.col("target_id")).when(F.col("action") == "create", created_travel_id(F.col("employee_number"))),
    )
    return m.withColumn("manager_number", F.when(F.col("phase") == 2, trimmed("srow.supervisor_employee_number"))).drop("_u")


def crosswalk_from(targets: DataFrame, plan: DataFrame) -> DataFrame:
    """Employee number -> travel id from targets, then phase 1 creates, then phase 2 creates (later wins)."""
    t = targets.select(
        trimmed("external_id").alias("employee_number"), "target_id", F.lit("target").alias("source"),
        F.lit(0).alias("_rank"), F.struct("page_no", "position").alias("_o"),
    )
    creates = plan.where(F.col("action") == "create").select(
        trimmed("employee_number").alias("employee_number"), "target_id",
        F.concat(F.lit("phase"), F.col("phase").cast("string")).alias("source"), F.col("phase").alias("_rank"),
        F.struct(F.lit(0).alias("page_no"), F.lit(0).alias("position")).alias("_o"),
    )
    u = t.unionByName(creates).where(F.col("employee_number").isNotNull() & F.col("target_id").isNotNull())
    return u.groupBy("employee_number").agg(F.max_by(F.struct("target_id", "source"), F.struct("_rank", "_o")).alias("w")).select(
        "employee_number", "w.target_id", "w.source"
    )


def resolve_managers(plan: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Adds manager_id (crosswalk id of the manager number) and, only when it resolves, manager name and email."""
    cw = crosswalk.select(F.col("employee_number").alias("manager_number"), F.col("target_id").alias("manager_id"))
    x = join_unique(plan, cw, ["manager_number"])  # a manager may have very many reports
    ok = F.col("manager_id").isNotNull()
    return x.withColumn(
        "manager_name", F.when(ok, blank_null(full_name(F.col("srow.supervisor_first_name"), F.col("srow.supervisor_last_name"))))
    ).withColumn("manager_email", F.when(ok, trimmed("srow.supervisor_email")))


def id_crosswalk(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Employee number -> travel user id across pre-insert, phase 1 and phase 2; saved as a table."""
    targets = travel_targets(_t(spark, base, "landed_pages"))
    cw = crosswalk_from(targets, plan_travel(spark, base))
    path = f"{new_run_dir(spark, 'id_crosswalk', out_dir)}/crosswalk"
    return materialize(cw, path)


def manager_id_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each phase 2 employee's manager travel id, with name and email set only when it resolves."""
    emp = _t(spark, base, "assignment").select("employee_number").distinct()
    x = phases(emp, _t(spark, base, "supervisor")).where(F.col("phase") == 2)
    x = x.withColumn("manager_number", trimmed("srow.supervisor_employee_number"))
    targets = travel_targets(_t(spark, base, "landed_pages"))
    cw = crosswalk_from(targets, plan_travel(spark, base))
    return resolve_managers(x, cw).select("employee_number", "manager_id", "manager_name", "manager_email")


# ---------------------------------------------------------------- SCIM documents


def _as_variant(c: Column) -> Column:
    """Any column as a VARIANT value (null stays null), so mixed-type values share one array."""
    return F.try_variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")))), "$.v", "variant")


def scim_create(vendor_urn: str = DEFAULT_VENDOR_URN, scim_base: str = "/api/v2/scim/Users") -> Column:
    """SCIM 2.0 create document of a planned user (sparse: empty fields and extensions left out)."""
    manager = F.when(
        F.col("manager_id").isNotNull(),
        F.struct(F.col("manager_id").alias("value"), F.concat(F.lit(scim_base + "/"), F.col("manager_id")).alias("$ref"),
                 F.col("manager_name").alias("displayName")),
    )
    enterprise = F.when(
        F.col("travel_cost_center").isNotNull() | manager.isNotNull(),
        F.struct(F.col("travel_cost_center").alias("costCenter"), manager.alias("manager")),
    )
    vendor = F.struct(
        F.col("employee_number").alias("uniqueId"), F.col("gender").alias("gender"),
        F.col("birth_date").alias("dateOfBirth"), F.col("manager_email").alias("lineManagerEmail"),
    )
    doc = F.struct(
        F.array(F.lit(SCIM_CORE), F.lit(SCIM_ENTERPRISE), F.lit(vendor_urn)).alias("schemas"),
        F.col("user_name").alias("userName"),
        F.col("employee_number").alias("externalId"),
        F.struct(F.col("first_name").alias("givenName"), F.col("last_name").alias("familyName")).alias("name"),
        F.col("active").alias("active"),
        F.array(F.struct(F.col("user_name").alias("value"), F.lit("work").alias("type"), F.lit(True).alias("primary"))).alias("emails"),
        F.col("title").alias("title"),
        F.when(F.col("phone").isNotNull(), F.array(F.struct(F.col("phone").alias("value"), F.lit("work").alias("type")))).alias("phoneNumbers"),
        F.col("language").alias("preferredLanguage"),
        F.col("locale").alias("locale"),
        enterprise.alias(SCIM_ENTERPRISE),
        vendor.alias(vendor_urn),
    )
    return F.to_json(doc)


def scim_patch(include_manager: bool = True, vendor_urn: str = DEFAULT_VENDOR_URN, scim_base: str = "/api/v2/scim/Users") -> Column:
    """Ordered SCIM replace operations: six always, then cost center, manager, title, phones, language,
    locale, unique id, gender, birth date and line manager email when set.  Never emails or the
    manager display name."""
    manager = F.when(
        F.lit(include_manager) & F.col("manager_id").isNotNull(),
        F.struct(F.col("manager_id").alias("value"), F.concat(F.lit(scim_base + "/"), F.col("manager_id")).alias("$ref")),
    )
    ops = [
        ("userName", F.col("user_name"), True),
        ("externalId", F.col("employee_number"), True),
        ("active", F.col("active"), True),
        ("name.givenName", F.col("first_name"), True),
        ("name.familyName", F.col("last_name"), True),
        (f"{SCIM_ENTERPRISE}:costCenter", F.col("travel_cost_center"), False),
        (f"{SCIM_ENTERPRISE}:manager", manager, False),
        ("title", F.col("title"), False),
        ("phoneNumbers", F.when(F.col("phone").isNotNull(), F.array(F.struct(F.col("phone").alias("value"), F.lit("work").alias("type")))), False),
        ("preferredLanguage", F.col("language"), False),
        ("locale", F.col("locale"), False),
        (f"{vendor_urn}:uniqueId", F.col("employee_number"), True),
        (f"{vendor_urn}:gender", F.col("gender"), False),
        (f"{vendor_urn}:dateOfBirth", F.col("birth_date"), False),
        (f"{vendor_urn}:lineManagerEmail", F.col("manager_email"), False),
    ]
    arr = F.array(
        *[F.struct(F.lit("replace").alias("op"), F.lit(p).alias("path"), _as_variant(v).alias("value"), F.lit(always).alias("_always"), v.isNotNull().alias("_set"))
          for p, v, always in ops]
    )
    kept = F.transform(F.filter(arr, lambda o: o["_always"] | o["_set"]), lambda o: F.struct(o["op"].alias("op"), o["path"].alias("path"), o["value"].alias("value")))
    return F.to_json(F.struct(F.array(F.lit(SCIM_PATCH)).alias("schemas"), kept.alias("Operations")))


def described_plan(spark: SparkSession, base: str, company: str | None = None, states: Sequence[str] = ()) -> DataFrame:
    """The travel plan with everything the SCIM documents need but the managers."""
    # The plan feeds both the crosswalk and the manager join: compute it once.
    shared_dir(spark)
    x = plan_travel(spark, base, company, states).withColumn("primary_project_code", F.col("asg.primary_project_code"))
    x = enrich.lookup_cost_center(x, _t(spark, base, "org_level"))
    return x.withColumn("title", first_nonblank("emp.job_title", "asg.job_title")).withColumn(
        "birth_date", F.date_format(date_prefix("per.birth_date"), "yyyy-MM-dd")
    ).checkpoint()


def rendered_plan(spark: SparkSession, base: str, company: str | None = None, states: Sequence[str] = ()) -> DataFrame:
    """The travel plan with everything the SCIM documents need, managers resolved once."""
    plan = described_plan(spark, base, company, states)
    return resolve_managers(plan, crosswalk_from(travel_targets(_t(spark, base, "landed_pages")), plan))


def scim_payload() -> Column:
    """The document that a planned user's action needs."""
    return F.when(F.col("action") == "create", scim_create()).when(F.col("action") == "update", scim_patch())


def scim_create_payloads(spark: SparkSession, base: str) -> DataFrame:
    """A SCIM create document for every travel user to be created."""
    x = rendered_plan(spark, base).where(F.col("action") == "create")
    return x.select(*EMP_KEY, "target_id", scim_create().alias("payload"))


def scim_patch_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The ordered SCIM replace operations for every travel user to be updated."""
    x = rendered_plan(spark, base).where(F.col("action") == "update")
    return x.select(*EMP_KEY, "target_id", scim_patch().alias("payload"))


def travel_user_sync(
    spark: SparkSession, base: str, company: str | None = None, states: Sequence[str] = (), out_dir: str | None = None
) -> DataFrame:
    """Two-phase travel sync: plan, save the crosswalk, write the payloads of each phase.

    The outbox has a folder per phase, `phase=1` for managers and `phase=2` for their reports; all of the first
    is to be sent before the second.  Ids of new users are foreseen here; `delivery.travel_phase_delivery` waits for
    those that the travel system returns.
    """
    run = new_run_dir(spark, "travel_user_sync", out_dir)
    run_id = run.rsplit("=", 1)[-1]
    x = rendered_plan(spark, base, company, states)
    plan = materialize(x.select(*EMP_KEY, "phase", "action", "reason", "target_id", "manager_number", scim_payload().alias("payload")), f"{run}/plan")
    targets = travel_targets(_t(spark, base, "landed_pages"))
    crosswalk_from(targets, plan).write.parquet(f"{run}/crosswalk")
    for phase in (1, 2):
        write_outbox(
            plan.where((F.col("phase") == phase) & F.col("action").isin("create", "update")).select(
                F.lit(run_id).alias("run_id"), F.lit("travel").alias("target"), "action", F.col("employee_number").alias("key"), "payload"
            ),
            f"{run}/outbox/phase={phase}",
        )
    outcome_rows(plan, run_id, "travel", "employee_number").write.parquet(f"{run}/outcomes")
    return plan.select(*EMP_KEY, "phase", "action", "reason", "target_id", "manager_number")


def travel_user_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every assigned employee's travel user checked before it is sent, errors in a fixed order:
    missing_external_id, missing_user_name or invalid_user_name (no '@'), missing_given_name,
    missing_family_name."""
    asg = _t(spark, base, "assignment").select("row_no", *EMP_KEY, "employee_id")
    emp = _t(spark, base, "employment").select("row_no", *EMP_KEY, "employee_id")
    per = _t(spark, base, "person").select("row_no", "employee_id", "first_name", "last_name", "email_address")
    x = assemble_employees(asg, employment=emp, person=per, driver="assignment")
    user = F.trim("per.email_address")
    errors = errors_in_order(
        [
            ("missing_external_id", is_blank("employee_number")),
            ("missing_user_name", is_blank(user)),
            ("invalid_user_name", ~is_blank(user) & ~user.contains("@")),
            ("missing_given_name", is_blank("per.first_name")),
            ("missing_family_name", is_blank("per.last_name")),
        ]
    )
    return split_valid(x, errors).select(*EMP_KEY, "valid", "errors")


def _extension(record: Column, suffix: str) -> Column:
    """The SCIM extension of a record whose name ends in `suffix`."""
    fields = F.map_filter(F.try_variant_get(record, "$", "map<string,variant>"), lambda name, _: name.endswith(suffix))
    return F.try_element_at(F.map_values(fields), F.lit(1))


def travel_user_diff(spark: SparkSession, base: str) -> DataFrame:
    """What each planned update changes on its travel user: one row per field with its old and new text.
    Blank desired values change nothing."""
    plan = plan_travel(spark, base).where(F.col("action") == "update").withColumn("primary_project_code", F.col("asg.primary_project_code"))
    plan = enrich.lookup_cost_center(plan, _t(spark, base, "org_level"))
    users = last_by_id(landed_records(_t(spark, base, "landed_pages"), [decoders.TRAVEL_USERS])).select(F.col("record_id").alias("target_id"), "rec")
    # Each field: its desired value and where the travel user holds it.
    fields = {
        "external_id": ("employee_number", vget("rec", "$.externalId")),
        "user_name": ("user_name", vget("rec", "$.userName")),
        "phone": ("phone", vget("rec", "$.phoneNumbers[0].value")),
        "gender": ("gender", vget(_extension(F.col("rec"), "travel:2.0:User"), "$.gender")),
        "language": ("language", vget("rec", "$.preferredLanguage")),
        "locale": ("locale", vget("rec", "$.locale")),
        "active": ("active", vget("rec", "$.active")),
        "given_name": ("first_name", vget("rec", "$.name.givenName")),
        "family_name": ("last_name", vget("rec", "$.name.familyName")),
        "cost_center": ("travel_cost_center", vget(_extension(F.col("rec"), "enterprise:2.0:User"), "$.costCenter")),
    }
    rows = [
        F.struct(F.lit(field).alias("field"), blank_null(old).alias("old"), blank_null(F.col(new).cast("string")).alias("new"))
        for field, (new, old) in fields.items()
    ]
    x = plan.join(users, "target_id").select(*EMP_KEY, F.inline(F.array(*rows)))
    return x.where(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
