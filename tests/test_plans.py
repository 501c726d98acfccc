"""Physical plans: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and Python only where names are folded."""

import inspect
import os

import pytest

from reelstar import jobs

WRITERS = {"build_star", "external_lookup", "enrich_actors", "keyed_update", "run_catalog_jobs"}
FOLDING = {"ascii_fold_names", "request_keys", "label_model", "external_lookup", "enrich_actors",
           "keyed_update", "run_catalog_jobs"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in {"costar_distance", "costar_components"})


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = plan_text(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in FOLDING:
        assert "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_text(jobs.invalid_durations(spark, small))
    assert "ReadSchema: struct<show_id:bigint,duration:string>" in plan
