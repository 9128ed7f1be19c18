"""Laws the jobs keep on the sample tables, whatever the data holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from actigrid.operators.tracks import fill_both_ways
from actigrid.plans import ingest, merge, profile, relative, steps, truth


def test_lookup_keeps_one_row_per_keyed_event(spark, medium):
    keyed = ingest.derive_session_keys(spark, medium).where("id is not null and do is not null")
    looked = ingest.lookup_session_start(spark, medium)
    assert looked.count() == keyed.count() == looked.select("seq").distinct().count()


def test_steps_are_conserved(spark, medium):
    counted = steps.count_steps_per_second(spark, medium).agg(F.sum("steps")).collect()[0][0]
    tagged = steps.tag_steps_with_state(spark, medium).where("offset_s is not null").count()
    assert counted == tagged


def test_grids_have_one_row_per_second(spark, medium):
    for df, keys in [
        (relative.expand_carry_forward(spark, medium), ["id", "do", "track", "tick"]),
        (relative.two_track_timeline(spark, medium), ["id", "do", "tick"]),
        (truth.truth_timeline(spark, medium), ["id", "do", "ts"]),
        (merge.merged_truth(spark, medium), ["id", "do", "ts"]),
    ]:
        assert df.groupBy(*keys).count().where("count > 1").count() == 0


def test_fill_is_idempotent_and_stays_in_session(spark):
    rows = [(1, 1, 0, None), (1, 1, 1, "a"), (1, 1, 2, None), (1, 2, 0, None), (2, 1, 0, "b"), (2, 1, 5, None)]
    df = spark.createDataFrame(rows, "id bigint, do bigint, start bigint, v string")
    once = fill_both_ways(df, ["v"])
    twice = fill_both_ways(once, ["v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {(r["id"], r["do"], r["start"]): r["v"] for r in once.collect()}
    assert got[(1, 1, 0)] == "a" and got[(1, 1, 2)] == "a" and got[(1, 2, 0)] is None and got[(2, 1, 5)] == "b"


def test_minutes_equal_expanded_ticks(spark, medium):
    ticks = relative.expand_carry_forward(spark, medium).groupBy("id", "track", "label").count()
    minutes = relative.minutes_per_state(spark, medium)
    joined = ticks.join(minutes, ["id", "track", "label"], "full")
    assert joined.where(~F.col("count").eqNullSafe(F.col("ticks"))).count() == 0


def test_coverage_is_a_share(spark, medium):
    cov = profile.label_coverage(spark, medium)
    assert cov.where("coverage < 0 or coverage > 1 or labelled > seconds").count() == 0
    assert profile.check_contiguity(spark, medium).where("not contiguous").count() == 0


def test_overrides_never_change_row_count(spark, medium):
    assert merge.apply_range_overrides(spark, medium).count() == merge.merge_on_overlap(spark, medium).count()
