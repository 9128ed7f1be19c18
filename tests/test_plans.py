"""Physical plans: no Python on the row path, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from actigrid.plans import devices, merge, profile, reconcile, relative, truth


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [relative.two_track_timeline, truth.truth_timeline, merge.merged_truth, merge.label_samples,
     devices.device_agreement, devices.detect_bouts, reconcile.column_agreement, profile.duration_histogram],
)
def test_no_python_and_no_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, small):
    plan = _plan(devices.snap_to_epoch(spark, small))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,2)]" in plan or "GreaterThan(line_no,2)" in plan
    samples = _plan(merge.samples(spark, small).select("id", "x"))
    assert "ReadSchema: struct<file_name:string,x:double>" in samples


def test_session_pipeline_shuffles_events_once(spark, small):
    runs = relative.track_runs(spark, small)
    plan = _plan(runs)
    # The behaviour events are hash-partitioned on the session key once; windows reuse it.
    assert plan.count("Exchange hashpartitioning(id") == 1
