"""Plan checks: no Python UDF, no nested-loop join or cartesian product in any job's final plan."""

import pytest

from oracle import data_dir
from syncframe.catalog import JOBS

# Physical operators that mean per-row Python or a join without equi-keys.
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
