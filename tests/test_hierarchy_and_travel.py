"""Supervisor chain depth against a brute-force walk, travel phases and cost-center labels."""

import random

from syncframe.operators.enrich import chain_depth, lookup_cost_center
from syncframe.plans.travel import phases


def _walk(edges):
    """Brute-force depth and top of each employee; None on cycles."""
    out = {}
    for start in edges:
        seen, node, depth = {start}, start, 0
        while True:
            sup = edges.get(node)
            if sup is None:
                out[start] = (depth, node)
                break
            depth += 1
            if sup in seen:
                out[start] = (None, None)
                break
            seen.add(sup)
            node = sup
    return out


def test_chain_depth_matches_a_walk(spark):
    rnd = random.Random(3)
    edges = {f"e{i}": (f"e{rnd.randint(0, i - 1)}" if i > 0 and i % 50 else None) for i in range(400)}
    edges["e7"] = "outside"  # supervisor without a row of its own
    edges["c1"], edges["c2"], edges["c3"] = "c2", "c3", "c1"  # a cycle
    edges["c4"] = "c1"  # hangs below the cycle
    edges["self"] = "self"
    df = spark.createDataFrame(list(edges.items()), "employee_id string, supervisor_id string")
    got = {r.employee_id: (r.depth, r.top_id) for r in chain_depth(df).collect()}
    assert got == _walk(edges)
    assert got["e7"] == (1, "outside")
    assert got["c4"] == (None, None)


def test_one_manager_two_reports(spark):
    sup = spark.createDataFrame(
        [(1, "M1", "E0", "", None), (2, "R1", "E1", "E0", "M1"), (3, "R2", "E2", "E0", "M1")],
        "row_no long, employee_number string, employee_id string, supervisor_employee_id string, supervisor_employee_number string",
    )
    emp = spark.createDataFrame([("M1",), ("R1",), ("R2",), ("X9",)], "employee_number string")
    got = {r.employee_number: r.phase for r in phases(emp, sup).collect()}
    assert got == {"M1": 1, "R1": 2, "R2": 2, "X9": None}
    pre = {r.employee_number: r.phase for r in phases(emp, sup, ["R1"]).collect()}
    assert pre["R1"] == 0


def test_cost_center_labels(spark):
    org = spark.createDataFrame(
        [
            (1, 1, "53203", "Account Mgmt", "Account Management", "27"),
            (2, 1, "53203", "Account Mgmt", "Account Management", " 27 "),
            (3, 2, "60001", "", None, "31"),
            (4, 3, "70000", "Ops", None, None),
        ],
        "row_no long, level int, code string, description string, long_description string, gl_segment string",
    )
    asg = spark.createDataFrame([(1, "27"), (2, " 31"), (3, "99"), (4, "  "), (5, None)], "row_no long, primary_project_code string")
    got = {r.row_no: (r.expense_cost_center, r.travel_cost_center) for r in lookup_cost_center(asg, org).collect()}
    assert got == {
        1: ("27 - 53203 - Account Mgmt", "27 - 53203 - Account Management"),
        2: ("31 - 60001", "31"),
        3: ("99", "99"),
        4: (None, None),
        5: (None, None),
    }
