"""Physical-plan checks: no job joins rows by a nested loop or a cartesian
product, and none evaluates Python per row."""

from __future__ import annotations

import inspect
import os

import pytest

from staffmart.plans import jobs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_")
              and not n.startswith("streaming_"))


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_nested_loops_or_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.sla_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sla_days_target:int,days_in_previous_stage:int,sla_met_flag:boolean>" in plan
