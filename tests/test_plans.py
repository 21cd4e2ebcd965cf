"""Physical plans stay inside Spark: no Python UDFs, no cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from sellstar import jobs

# Jobs that write to a store or backup folder; their plans are covered by the load tests.
WRITING = {"weekly_load", "reload_same_batch", "resume_interrupted_load", "fact_backup_export",
           "dimension_export", "restore_batch_backup", "load_delivery_backlog", "withdraw_delivery",
           "repair_stored_fact", "create_star_tables"}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")

JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    and name not in WRITING)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_python_or_cross_join(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]
