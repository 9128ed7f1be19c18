"""Cases on made-up rows: large and edited codebooks, labels without a code, empty sides, CSV logs."""

from __future__ import annotations

import os
import shutil

import pytest

from actigrid.operators.codebooks import encode
from actigrid.operators.expand import as_of_runs
from actigrid.plans import merge, outputs, profile, reconcile, relative
from actigrid.plans.common import table
from actigrid.plans.devices import match
from actigrid.sources.tables import SchemaError, read_table


def copied(study, tmp_path, without):
    """A new folder with the study's tables but for some; the originals may be read-only."""
    folder = tmp_path / "study"
    folder.mkdir()
    for name in os.listdir(study):
        if name.removesuffix(".parquet") not in without:
            shutil.copyfile(f"{study}/{name}", folder / name)
    return str(folder)


def test_large_codebook_longest_prefix_wins(spark):
    rows = [(f"label {k}", "exact", f"e{k}") for k in range(6000)] + [("la", "prefix", "short"), ("label 1", "prefix", "long"), ("xyz", "prefix", "other")]
    labels = spark.createDataFrame([("label 17",), ("label 25",), ("nothing",), (None,), ("",)], "label string")
    got = {r.label: r.code for r in encode(labels, "label", spark.createDataFrame(rows, "label string, match string, code string"), {"code": "code"}).collect()}
    assert got == {"label 17": "long", "label 25": "short", "nothing": None, None: None, "": None}


def test_tables_are_read_afresh(spark, tmp_path, small):
    source = spark.read.parquet(f"{small}/session_cuts.parquet")
    path = f"{tmp_path}/session_cuts.parquet"
    source.write.parquet(path)
    read_table(spark, str(tmp_path), "session_cuts")
    source.drop("cut_ts").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "session_cuts")


def test_timeline_keeps_seconds_without_a_code(spark, small, tmp_path):
    folder = copied(small, tmp_path, without=("activity_codebook", "posture_codebook"))
    for name in ("activity_codebook", "posture_codebook"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    timeline = relative.two_track_timeline(spark, folder)
    assert timeline.count() == relative.fill_both_ways(spark, folder).count() > 0


def test_a_csv_log_reads_like_its_parquet_copy(spark, small, tmp_path):
    log = table(spark, small, "session_log")
    log.coalesce(1).write.option("header", True).csv(f"{tmp_path}/session_log.csv")
    assert sorted(map(str, table(spark, str(tmp_path), "session_log").collect())) == sorted(map(str, log.collect()))


def test_expired_grid_ends_at_its_greatest_end(spark):
    events = spark.createDataFrame([(1, 1, 0, 100, 90, "a", None), (1, 1, 1, 105, 95, "b", None)], "id long, do long, seq long, start_s long, end_s long, label string, modifier string")
    assert as_of_runs(events, ["id", "do"]).count() == 0


def test_empty_log_and_missing_side(spark, small, tmp_path):
    folder = copied(small, tmp_path, without=("coded_seconds", "behavior_events"))
    shutil.copyfile(f"{small}/behavior_events.parquet", f"{folder}/behavior_events.parquet")
    spark.read.parquet(f"{small}/coded_seconds.parquet").limit(0).write.parquet(f"{folder}/coded_seconds.parquet")
    assert {r.t_share for r in reconcile.compare_distributions(spark, folder).collect()} == {0.0}
    shares = reconcile.column_shares(spark, folder).groupBy("column_name").agg({"c_share": "sum", "t_share": "sum"}).collect()
    assert all(r["sum(c_share)"] == pytest.approx(1) and r["sum(t_share)"] == 0 for r in shares)
    os.remove(f"{folder}/behavior_events.parquet")
    spark.read.parquet(f"{small}/behavior_events.parquet").limit(0).write.parquet(f"{folder}/behavior_events.parquet")
    assert {(r.nulls, r.share) for r in profile.null_profile(spark, folder).collect()} == {(0, None)}


def test_bouts_match_once_across_ranges(spark):
    rows = [(1, "a", 200, 900), (1, "b", 100, 210), (1, "b", 500, 800), (1, "b", 901, 950), (2, "b", 200, 900)]
    got = match(spark.createDataFrame(rows, "participant long, device string, first_pos long, last_pos long"))
    assert sorted(map(tuple, got.collect())) == [(1, 200, 100), (1, 200, 500)]


def test_minutes_add_up_to_the_timeline(spark, small):
    minutes = relative.minutes_per_state_by_session(spark, small).groupBy("track").sum("ticks").collect()
    assert {r[1] for r in minutes} == {relative.two_track_timeline(spark, small).count()}


def test_merged_truth_is_written_with_its_report(spark, small, tmp_path):
    outputs.write_merged_truth(spark, small, str(tmp_path))
    clean = spark.read.parquet(f"{tmp_path}/merged_truth_clean")
    assert clean.count() == merge.merged_truth_clean(spark, small).count()
    assert clean.where("posture = 'private/not coded' or activity_type = 'non_codable' or quality != 'Codable'").count() == 0
    assert os.path.isdir(f"{tmp_path}/merged_truth_unbalanced_sessions")
