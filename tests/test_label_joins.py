"""Labels join the samples, and the devices' epochs each other, without passing through the driver, and layouts are counted from runs. All rows are invented."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from test_stored_and_exported import rows_of, two_sessions  # a fixture

from actigrid.functions import floor_to_second
from actigrid.plans import devices, merge, motion

__all__ = ["two_sessions"]


def test_labelled_seconds_are_not_broadcast(spark, small):
    plan = merge.training_views(spark, small)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and ("date_time" in line or "ts#" in line)]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_aligned_epochs_are_not_broadcast(spark, small):
    plan = devices.align_devices(spark, small)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "epoch_ts" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_samples_are_labelled_from_runs(spark, small):
    got = merge.label_samples(spark, small)
    assert not re.search(r"\b_lo#", got._jdf.queryExecution().optimizedPlan().toString())  # no run is cut into its seconds
    seconds = merge.merged_full(spark, small).select("id", "do", F.col("ts").alias("second"), "posture", "activity_type", "steps")
    samples = merge.samples(spark, small).withColumn("second", floor_to_second("ts"))
    step = F.when(F.col("ts") == F.col("second"), F.col("steps")).otherwise(0)
    wanted = samples.join(seconds, ["id", "do", "second"]).select("id", "do", "ts", "x", "y", "z", "posture", "activity_type", step.alias("step"))
    assert got.count() and rows_of(got) == rows_of(wanted)


def test_labelled_samples_stay_where_they_are_until_their_windows_are_done(spark, small):
    plan = motion.sample_feature_windows(spark, small)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("ShuffledHashJoin", 1)
    assert "Exchange" not in above and "Join" not in above and "ObjectHashAggregate" not in above
    assert "accel_samples" in below


def test_window_features_over_several_postures(spark):
    # Made-up samples: two postures and none, a tie, a missing value, equal values, and a single sample.
    rows = [(1, 1, 5, x, y, 0.5, p, 1) for x, y, p in [(0.1, 1.0, "b"), (0.4, 1.0, "b"), (None, 1.0, "a"), (0.9, 1.0, "a"), (0.2, 1.0, None)]]
    rows += [(1, 1, 6, 0.3, 0.3, 0.3, None, 0), (2, 1, 5, 0.1, 0.7, 0.2, "a", 0), (2, 1, 5, 0.1, 0.7, 0.2, "a", 2)]
    samples = spark.createDataFrame(rows, "id long, do long, block long, x double, y double, z double, posture string, step long")
    size = F.sqrt(sum(F.col(c) * F.col(c) for c in "xyz"))
    wanted = samples.withColumn("mag", size).groupBy("id", "do", "block").agg(
        F.count("*").alias("samples"), F.mode("posture", True).alias("posture"), F.sum("step").alias("step"),
        *[f(c).alias(f"{k}_{c}") for c in ("x", "y", "z", "mag") for k, f in (("mean", F.avg), ("sd", F.stddev_samp))],
    )
    got = motion.feature_windows(samples).select(wanted.columns)
    digits = [F.round(c, 12).alias(c) if kind == "double" else c for c, kind in wanted.dtypes]
    assert rows_of(got.select(digits)) == rows_of(wanted.select(digits))
