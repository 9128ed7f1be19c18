"""Run-level reconciliation against brute force over every candidate second."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from actigrid.plans import reconcile

KEYS = ["id", "do"]
SECOND = ["id", "do", "ts"]


def _rows(df, order):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*order).collect()), key=str)


@pytest.fixture(scope="module")
def sides(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return root, reconcile.candidate(spark, root), reconcile.truth(spark, root)


def test_agreement_pairs_match_a_join(spark, sides):
    root, c, t = sides
    brute = c.join(t, SECOND, "inner")
    ours = reconcile.annotated_truth(spark, root).where("covered")
    cols = [*SECOND, "activity_code", "posture_code", "broad_domain", "updated_activity"]
    assert _rows(ours, cols) == _rows(brute, cols)


def test_key_overlap_matches_distinct_sets(spark, sides):
    root, c, t = sides
    ours = {r["level"]: r.asDict() for r in reconcile.key_overlap(spark, root).collect()}
    cs = {tuple(r) for r in c.select(*SECOND).distinct().collect()}
    ts = {tuple(r) for r in t.where("ts is not null").select(*SECOND).distinct().collect()}
    assert ours["second"]["both"] == len(cs & ts)
    assert ours["second"]["c_only"] == len(cs - ts)
    assert ours["second"]["t_only"] == len(ts - cs)
    assert ours["second"]["union_count"] == len(cs | ts)


def test_unmatched_breakdown_matches_brute_force(spark, sides):
    root, c, t = sides
    t = t.where("ts is not null").select(*SECOND)
    w = Window.partitionBy(*KEYS)
    c = c.select(*SECOND).withColumn("_off", F.timestamp_diff("SECOND", F.min("ts").over(w), F.col("ts")))
    t = t.withColumn("_off", F.timestamp_diff("SECOND", F.min("ts").over(w), F.col("ts")))
    c_only = c.join(t.select(*SECOND), SECOND, "left_anti").withColumn("side", F.lit("c"))
    t_only = t.join(c.select(*SECOND), SECOND, "left_anti").withColumn("side", F.lit("t"))
    off = F.col("_off").cast("double")
    brute = c_only.unionByName(t_only).withColumn("date", F.to_date("ts")).groupBy("side", *KEYS, "date").agg(
        F.count(F.lit(1)).alias("n"), F.min(off).alias("min_s"), F.max(off).alias("max_s"),
        F.avg(off).alias("mean_s"), F.percentile(off, 0.5).alias("median_s"),
    )
    cols = ["side", *KEYS, "date", "n", "min_s", "max_s", "mean_s", "median_s"]
    assert _rows(reconcile.unmatched_breakdown(spark, root), cols) == _rows(brute, cols)


def test_distributions_and_coverage_match_brute_force(spark, sides):
    root, c, t = sides
    cc = c.groupBy(F.trim("posture_code").alias("value")).count().where("value is not null")
    total = cc.agg(F.sum("count")).collect()[0][0]
    expected = {r["value"]: r["count"] / total for r in cc.collect()}
    got = {r["value"]: r["c_share"] for r in reconcile.compare_distributions(spark, root).collect() if r["c_share"] > 0}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    counts = {(r["id"], r["do"]): r["c_rows"] for r in reconcile.session_count_diff(spark, root).collect()}
    brute = {(r["id"], r["do"]): r["count"] for r in c.groupBy(*KEYS).count().collect()}
    assert all(counts[k] == v for k, v in brute.items())
