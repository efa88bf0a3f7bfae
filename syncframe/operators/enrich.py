"""Enrichment joins: supervisor email, cost center, org labels, program, budget, reports, hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import first_given, first_nonblank, nonblank, trimmed, trimmed_lower
from syncframe.operators.hr import EMP_KEY, strip_zeros
from syncframe.operators.keys import bounded_broadcast, join_unique, pick_per_key, usable_keys
from syncframe.sources.tables import shared_dir

# ---------------------------------------------------------------- supervisor email


def resolve_supervisor_email(emp: DataFrame, employment: DataFrame, supervisor: DataFrame, person: DataFrame) -> DataFrame:
    """First successful lookup of a supervisor email, and the step that found it.

    `emp` has employee_number, company_id and the employment row as struct `emp`.
    Steps: direct (employment fields), table (the employee's supervisor row),
    manager_id (person of the supervisor id), manager_number (employment row of the
    supervisor number in the same company, then its person).  Each lookup is a left
    equi-join against a table reduced to one row per key first.
    """
    sup = pick_per_key(usable_keys(supervisor.select(*EMP_KEY, "row_no", "supervisor_email"), EMP_KEY), EMP_KEY)
    per = pick_per_key(usable_keys(person.select("employee_id", "row_no", "email_address"), ["employee_id"]), ["employee_id"])
    per_email = per.select("employee_id", trimmed_lower("email_address").alias("_email"))
    mgr_emp = pick_per_key(usable_keys(employment.select(*EMP_KEY, "row_no", "employee_id"), EMP_KEY), EMP_KEY)

    x = emp.select(
        *EMP_KEY,
        first_nonblank("emp.supervisor_email_address", "emp.supervisor.email_address").alias("_direct"),
        first_given("emp.supervisor_employee_id", "emp.supervisor.employee_id").alias("_mgr_id"),
        first_given("emp.supervisor_employee_number", "emp.supervisor.employee_number").alias("_mgr_number"),
    ).withColumn("_direct", F.lower("_direct"))
    # Many employees share one manager, so the manager lookups go through join_unique.
    x = x.join(sup.select(*EMP_KEY, trimmed_lower("supervisor_email").alias("_table")), EMP_KEY, "left")
    x = join_unique(x, per_email.withColumnRenamed("employee_id", "_mgr_id").withColumnRenamed("_email", "_by_id"), ["_mgr_id"])
    mgr = mgr_emp.select(
        F.col("employee_number").alias("_mgr_number"), "company_id", F.col("employee_id").alias("_mgr_emp_id")
    )
    x = join_unique(x, mgr, ["_mgr_number", "company_id"])
    x = join_unique(
        x, per_email.withColumnRenamed("employee_id", "_mgr_emp_id").withColumnRenamed("_email", "_by_number"), ["_mgr_emp_id"]
    )
    steps = [("direct", "_direct"), ("table", "_table"), ("manager_id", "_by_id"), ("manager_number", "_by_number")]
    step = F.lit(None).cast("string")
    for name, c in reversed(steps):
        step = F.when(F.col(c).isNotNull(), F.lit(name)).otherwise(step)
    return x.select(*EMP_KEY, F.coalesce(*[F.col(c) for _, c in steps]).alias("supervisor_email"), step.alias("step"))


# ---------------------------------------------------------------- cost center


def cost_center_labels(org_level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """GL segment -> label parts for the expense profile (all levels, last row per segment)
    and the travel profile (level 1 only, long description preferred)."""
    seg = org_level.where(nonblank("gl_segment")).withColumn("segment", F.trim("gl_segment"))
    expense = pick_per_key(seg.select("segment", "row_no", "code", "description"), ["segment"], keep="last")
    expense = expense.select("segment", trimmed("code").alias("org_code"), trimmed("description").alias("org_desc"))
    travel = pick_per_key(
        seg.where(F.col("level") == 1).select(
            "segment", "row_no", "code", first_nonblank("long_description", "description").alias("description")
        ),
        ["segment"],
        keep="last",
    )
    travel = travel.select("segment", trimmed("code").alias("org_code"), F.col("description").alias("org_desc"))
    return expense, travel


def _label(code: Column, org_code: Column, org_desc: Column, seg: Column) -> Column:
    full = F.concat_ws(" - ", seg, org_code, org_desc)
    short = F.concat_ws(" - ", seg, org_code)
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(org_code.isNotNull() & org_desc.isNotNull(), full)
        .when(org_code.isNotNull(), short)
        .otherwise(code)
    )


def lookup_cost_center(df: DataFrame, org_level: DataFrame, code_col: str = "primary_project_code") -> DataFrame:
    """Adds expense_cost_center and travel_cost_center: 'segment - code - description' on a
    GL-segment match, else the project code alone; a blank code gives null."""
    expense, travel = cost_center_labels(org_level)
    expense = bounded_broadcast(expense)
    travel = bounded_broadcast(travel)
    x = df.withColumn("_code", trimmed(code_col))
    x = x.join(expense.withColumnRenamed("segment", "_code").withColumnRenamed("org_code", "_ec").withColumnRenamed("org_desc", "_ed"), "_code", "left")
    x = x.join(travel.withColumnRenamed("segment", "_code").withColumnRenamed("org_code", "_tc").withColumnRenamed("org_desc", "_td"), "_code", "left")
    c = F.col("_code")
    return x.withColumn("expense_cost_center", _label(c, F.col("_ec"), F.col("_ed"), c)).withColumn(
        "travel_cost_center", _label(c, F.col("_tc"), F.col("_td"), c)
    ).drop("_code", "_ec", "_ed", "_tc", "_td")


# ---------------------------------------------------------------- org labels and location


def lookup_org_labels(df: DataFrame, org_level: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds org1..org4 (long ?? short description of (level, trimmed code), last row on repeats)
    and location (description of the work location code)."""
    labels = pick_per_key(
        org_level.select("level", "code", "row_no", first_nonblank("long_description", "description").alias("label")),
        ["level", "code"],
        keep="last",
    )
    labels = bounded_broadcast(labels)
    x = df
    for k in range(1, 5):
        lk = labels.where(F.col("level") == k).select(F.col("code").alias(f"_c{k}"), F.col("label").alias(f"org{k}"))
        x = x.withColumn(f"_c{k}", F.trim(F.col(f"org_level{k}_code"))).join(lk, f"_c{k}", "left").drop(f"_c{k}")
    loc = locations.where(F.col("location_code").isNotNull()).groupBy("location_code").agg(
        F.max_by("description", F.struct("page_no", "position")).alias("location")
    )
    loc = bounded_broadcast(loc)
    x = x.withColumn("_loc", F.trim("primary_work_location_code")).join(
        loc.withColumnRenamed("location_code", "_loc"), "_loc", "left"
    ).drop("_loc")
    return x


# ---------------------------------------------------------------- program


def default_programs(employment: DataFrame) -> DataFrame:
    """Default job code -> program table: codes with an even last digit get FAVR (21232),
    odd ones CPM (21233).  Built from the distinct trimmed job codes of the data."""
    codes = employment.select(trimmed("primary_job_code").alias("job_code")).where("job_code is not null").distinct()
    last = F.substring("job_code", -1, 1).try_cast("int")
    return codes.where(last.isNotNull()).select(
        "job_code", F.when(last % 2 == 0, F.lit(21232)).otherwise(F.lit(21233)).alias("program_id")
    )


def assign_program(df: DataFrame, programs: DataFrame, code_col: str = "primary_job_code") -> DataFrame:
    """Adds program_id: exact trimmed job code, else both sides without leading zeros, else null."""
    exact = programs.select(F.trim("job_code").alias("_exact"), F.col("program_id").cast("int").alias("_p1"))
    exact = pick_per_key(exact.withColumn("row_no", F.lit(0)), ["_exact"]).drop("row_no")
    stripped = programs.select(strip_zeros(F.trim("job_code")).alias("_stripped"), F.col("program_id").cast("int").alias("_p2"))
    stripped = stripped.groupBy("_stripped").agg(F.min("_p2").alias("_p2"))
    x = df.withColumn("_exact", trimmed(code_col)).withColumn("_stripped", strip_zeros(F.col("_exact")))
    x = join_unique(join_unique(x, exact, ["_exact"]), stripped, ["_stripped"])
    return x.withColumn("program_id", F.coalesce("_p1", "_p2")).drop("_exact", "_stripped", "_p1", "_p2")


# ---------------------------------------------------------------- budget (theta join as equi-join)


def digit_substrings(name: Column, max_len: int = 4) -> Column:
    """All-digit substrings of length 1..max_len of a text, as an array."""
    n = F.length(name)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    subs = F.flatten(
        F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.lit(max_len)), lambda k: F.substring(name, i, k)))
    )
    return F.array_distinct(F.filter(subs, lambda s: s.rlike(r"^[0-9]{1,4}$")))


def match_budget(df: DataFrame, departments: DataFrame, raw_col: str = "_raw") -> DataFrame:
    """Adds prefix (digits among the first 4 characters of the raw cost center) and budget (the
    first department, in page order, whose name contains the prefix).

    The "contains" theta join becomes an equi-join: every department name is expanded to its
    all-digit substrings of length 1 to 4, reduced to the first department per substring.  That
    table has at most 11,110 keys whatever the data size, so it is broadcast.
    """
    subs = departments.where(F.col("name").isNotNull()).select(
        "page_no", "position", "name", F.explode(digit_substrings(F.col("name"))).alias("prefix")
    )
    first = subs.groupBy("prefix").agg(F.min_by("name", F.struct("page_no", "position")).alias("budget"))
    x = df.withColumn("prefix", F.regexp_replace(F.substring(F.col(raw_col), 1, 4), r"[^0-9]", ""))
    x = x.withColumn("prefix", F.when(F.col("prefix") != "", F.col("prefix")))
    return x.join(F.broadcast(first), "prefix", "left")


# ---------------------------------------------------------------- reports and hierarchy


def direct_reports(employment: DataFrame, managers: DataFrame) -> DataFrame:
    """Employment rows whose supervisor id (flat ?? nested, trimmed) is one of `managers.manager_id`."""
    x = employment.withColumn("manager_id", first_nonblank("supervisor_employee_id", "supervisor.employee_id"))
    return join_unique(x.where("manager_id is not null"), managers.select("manager_id").distinct(), ["manager_id"], "left_semi")


def frequent_managers(employment: DataFrame, min_reports: int = 50) -> DataFrame:
    """Distinct non-blank supervisor ids that occur at least `min_reports` times."""
    sid = trimmed("supervisor_employee_id")
    return (
        employment.select(sid.alias("manager_id"))
        .where("manager_id is not null")
        .groupBy("manager_id")
        .count()
        .where(F.col("count") >= min_reports)
        .select("manager_id")
    )


def chain_depth(edges: DataFrame) -> DataFrame:
    """Depth and top of every node of a forest given as (employee_id, supervisor_id) edges.

    Pointer doubling: each round replaces a node's pointer by its pointer's pointer and adds
    the distances, so a chain of depth D resolves in log2(D) rounds of one shuffle join each.
    A supervisor without an edge of its own is a top (depth 0).  When a round resolves no new
    node, the nodes left point into a cycle and get null depth and top.  Each round's state is
    checkpointed, so lineage stays short and a lost executor recomputes one round at most.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("employee_id", F.col("supervisor_id").alias("ptr"))
    tops = (
        e.where(F.col("ptr").isNotNull())
        .select(F.col("ptr").alias("employee_id"))
        .distinct()
        .join(e.select("employee_id"), "employee_id", "left_anti")
        .select("employee_id", F.lit(None).cast("string").alias("ptr"), F.lit(False).alias("own"))
    )
    nodes = e.select("employee_id", "ptr", F.lit(True).alias("own")).unionByName(tops)
    # A top points at itself with distance 0; everyone else at its supervisor with distance 1.
    state = nodes.select(
        "employee_id",
        "own",
        F.coalesce("ptr", "employee_id").alias("ptr"),
        F.when(F.col("ptr").isNull(), 0).otherwise(1).alias("dist"),
        F.col("ptr").isNull().alias("done"),
    ).checkpoint()
    pending = state.where(~F.col("done")).count()
    while pending:
        nxt = state.select(
            F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr2"), F.col("dist").alias("_d2"), F.col("done").alias("_done2")
        )
        # Resolved nodes skip the join, so pointers that converge on a few tops never form a hot key.
        moved = state.where(~F.col("done")).join(nxt, "ptr", "left").select(
            "employee_id",
            "own",
            F.col("_ptr2").alias("ptr"),
            (F.col("dist") + F.col("_d2")).alias("dist"),
            F.col("_done2").alias("done"),
        )
        state = state.where("done").unionByName(moved).checkpoint()
        left = state.where(~F.col("done")).count()
        if left == pending:
            break
        pending = left
    return state.where("own").select(
        "employee_id",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
    )
