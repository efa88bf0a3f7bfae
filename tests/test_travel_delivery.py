"""The travel plan is delivered in phases: reports wait for what became of their managers."""

import json

from pyspark.sql import functions as F

from oracle import data_dir
from syncframe.plans.delivery import deliver_phases

EXTENSION = "urn:ietf:params:scim:schemas:extension:enterprise:2.0:User"


def test_reports_get_the_returned_ids_of_their_managers(spark, tmp_path):
    """A made-up travel system gives its own ids to new users and refuses every fifth one."""
    seen = []

    def deliver(requests):
        seen.append({(r.employee_number, r.company_id): json.loads(r.payload) for r in requests.where("action = 'create'").collect()})
        new = F.concat(F.lit("new-"), F.col("employee_number"))
        return requests.select(
            "employee_number", "company_id", (F.crc32("employee_number") % 5 != 0).alias("delivered"),
            F.when(F.col("action") == "create", new).otherwise(F.col("target_id")).alias("target_id"),
        )

    rows = deliver_phases(spark, data_dir("sf0.001"), deliver, str(tmp_path)).collect()
    first, second = seen
    by_number = {r.employee_number: r for r in rows}
    assert len(first) and len(second) and {by_number[n].phase for n, _ in second} == {2}
    created = [r for r in rows if r.result == "created"]
    assert created and all(r.target_id == f"new-{r.employee_number}" for r in created)
    assert any(r.result == "failed" and r.target_id is None for r in rows)
    sent_with = {k: v.get(EXTENSION, {}).get("manager", {}).get("value") for k, v in second.items()}
    late = {}
    for line in spark.read.option("recursiveFileLookup", True).json(str(next(tmp_path.glob("travel_phase_delivery/*/outbox/managers")))).collect():
        late[line.key] = json.loads(line.payload)["Operations"][0]["value"]["value"]
    for r in created:
        if r.phase == 2:  # the manager comes with the user, or as soon as the manager is there
            assert r.manager_id == late.get(r.employee_number, sent_with[r.employee_number, r.company_id])
            manager = by_number.get(r.manager_number)
            assert r.manager_id is None or manager is None or manager.result in ("failed", "skipped") or r.manager_id == manager.target_id
    assert any(x and x.startswith("new-") for x in [*sent_with.values(), *late.values()])
    logged = spark.read.parquet(str(next(tmp_path.glob("travel_phase_delivery/*/outcomes"))))
    assert logged.where("action = 'error' and not success").count() == sum(r.result == "failed" for r in rows)
