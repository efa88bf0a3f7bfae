"""Delivering the travel plan phase by phase.

Managers are sent first, and their reports are rendered only when it is known which managers were saved and under
which id.  Whoever reports to a manager of the second phase gets that manager once the phase is over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import trimmed
from syncframe.operators.hr import EMP_KEY
from syncframe.operators.keys import join_unique
from syncframe.operators.runs import action_class
from syncframe.plans.travel import SCIM_ENTERPRISE, SCIM_PATCH, crosswalk_from, described_plan, resolve_managers, scim_payload, travel_targets
from syncframe.sources.sinks import outcome_rows, write_outbox
from syncframe.sources.tables import materialize, new_run_dir, read_table

# Takes requests (employee_number, company_id, action, target_id, payload), one per user, sends them and returns for
# each employee_number, company_id, delivered (boolean) and target_id, the id in the travel system.
Deliver = Callable[[DataFrame], DataFrame]


def repeat_last_outcome(outcomes: DataFrame) -> Deliver:
    """A stand-in for the travel system: a user fails if the last travel outcome in the run log is an error."""
    last = outcomes.where("target = 'travel'").groupBy("entity_id").agg(F.max_by("action", F.struct("ts", "row_no")).alias("last_action"))
    failing = last.where(action_class("last_action") == "errors").select(F.col("entity_id").alias("employee_number"), F.lit(True).alias("fails"))

    def deliver(requests: DataFrame) -> DataFrame:
        sent = join_unique(requests, failing, ["employee_number"])
        return sent.select(*EMP_KEY, F.col("fails").isNull().alias("delivered"), "target_id")

    return deliver


def deliver_phases(spark: SparkSession, base: str, deliver: Deliver, out_dir: str | None = None) -> DataFrame:
    """Send the travel plan of all employees: phase 1, then phase 2 with the ids that phase 1 returned.

    Each phase's payloads are written to `outbox/phase=N` before they are sent and its results to `results/phase=N`
    after, so the next phase starts from what is on record.  `outbox/managers` then sets the managers that were
    themselves saved in phase 2.  A user whose manager has no id is saved without one.  The crosswalk of employee
    numbers to ids and the outcomes are written too.
    """
    run = new_run_dir(spark, "travel_phase_delivery", out_dir)
    run_id = run.rsplit("=", 1)[-1]
    plan = described_plan(spark, base)
    existing = crosswalk_from(travel_targets(read_table(spark, base, "landed_pages")), plan.where("false")).select("employee_number", "target_id")
    known = materialize(existing, f"{run}/existing")

    def with_delivered(results: DataFrame) -> DataFrame:
        """The ids known so far: those that were returned, else those of users that were there before."""
        saved = results.where("delivered").select(trimmed("employee_number").alias("employee_number"), "target_id", F.lit(1).alias("rank"))
        ids = saved.unionByName(known.withColumn("rank", F.lit(0))).where("employee_number is not null and target_id is not null")
        return ids.groupBy("employee_number").agg(F.max(F.struct("rank", "target_id")).alias("last")).select("employee_number", "last.target_id")

    def send(users: DataFrame, phase: int) -> tuple[DataFrame, DataFrame]:
        requests = materialize(users.select(*EMP_KEY, "action", "target_id", "manager_number", "manager_id", scim_payload().alias("payload")), f"{run}/requests/phase={phase}")
        write_outbox(_lines(requests, run_id), f"{run}/outbox/phase={phase}")
        return requests, materialize(deliver(requests.drop("manager_number", "manager_id")), f"{run}/results/phase={phase}")

    actions = plan.where(F.col("action").isin("create", "update"))
    none = known.where("false")
    _, managers = send(resolve_managers(actions.where("phase = 1"), none), 1)
    reports = resolve_managers(actions.where("phase = 2"), with_delivered(managers))
    requests, results = send(reports, 2)

    ids = with_delivered(managers.unionByName(results))
    ids = materialize(ids, f"{run}/crosswalk")
    final = join_unique(requests.drop("target_id"), ids.select(F.col("employee_number").alias("manager_number"), F.col("target_id").alias("final_id")), ["manager_number"])
    final = final.join(results, EMP_KEY).where("delivered").select(*EMP_KEY, "target_id", "manager_number", "manager_id", "final_id")
    final = materialize(final, f"{run}/managers")
    late = final.where("final_id is not null and not final_id <=> manager_id")
    operation = F.struct(F.lit("replace").alias("op"), F.lit(f"{SCIM_ENTERPRISE}:manager").alias("path"), F.struct(F.col("final_id").alias("value")).alias("value"))
    late = late.withColumn("payload", F.to_json(F.struct(F.array(F.lit(SCIM_PATCH)).alias("schemas"), F.array(operation).alias("Operations"))))
    write_outbox(_lines(late.withColumn("action", F.lit("update")), run_id), f"{run}/outbox/managers")

    sent = managers.unionByName(results).withColumnRenamed("target_id", "saved_id")
    of_manager = final.select(*EMP_KEY, F.col("final_id").alias("manager_id"), F.when(F.col("final_id").isNotNull(), F.col("manager_number")).alias("manager_number"))
    out = plan.select(*EMP_KEY, "phase", "action", "reason").join(sent, EMP_KEY, "left").join(of_manager, EMP_KEY, "left")
    result = F.when(F.col("action") == "skip", "skipped").when(~F.col("delivered"), "failed").when(F.col("action") == "create", "created").otherwise("updated")
    out = out.select(*EMP_KEY, "phase", result.alias("result"), F.when(F.col("delivered"), F.col("saved_id")).alias("target_id"), "manager_id", "manager_number", "reason")
    out = materialize(out, f"{run}/delivered")
    logged = out.withColumn("action", F.when(F.col("result") == "failed", "error").otherwise(F.col("result")))
    outcome_rows(logged.withColumn("reason", F.when(F.col("result") == "failed", "delivery failed").otherwise(F.col("reason"))), run_id, "travel", "employee_number").write.parquet(f"{run}/outcomes")
    return out.drop("reason")


def _lines(requests: DataFrame, run_id: str) -> DataFrame:
    """Requests as lines of the outbox."""
    return requests.select(F.lit(run_id).alias("run_id"), F.lit("travel").alias("target"), "action", F.col("employee_number").alias("key"), "payload")


def travel_phase_delivery(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The travel plan delivered phase by phase, where each user fares as in the run log."""
    return deliver_phases(spark, base, repeat_last_outcome(read_table(spark, base, "outcomes")), out_dir)
