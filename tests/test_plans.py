"""Every report plans without all-pairs joins and without Python evaluation."""

import pytest

from quarry.__main__ import reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
REPORTS = reports()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_pairs_or_python(spark, sf001, name):
    df = REPORTS[name][0](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    from quarry.plans import rental
    plan = rental.run_open_rentals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "staff_id" not in plan and "IsNull(return_date)" in plan
