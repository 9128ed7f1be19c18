"""Refreshing a stored timeline, CSV in and out, layouts, pages, epochs, overlays and long fills.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import write_table
from pyspark.sql import functions as F
from test_worked_cases import EVENTS_SCHEMA, LOG_SCHEMA, STEPS_SCHEMA, event
from actigrid.operators.runs import explode_runs
from actigrid.operators.tracks import fill_both_ways, fill_in_blocks
from actigrid.plans import devices, folders, relative, truth, views


@pytest.fixture()
def two_sessions(spark, study):
    rows = [
        event(1, "STU_1_1_FINAL", "SB-Sitting", "0:00:00", 40.0), event(2, "STU_1_1_FINAL", "WRK- General", "0:00:05", 50.0),
        event(3, "STU_1_2_FINAL", "WA- Walk", "0:00:00", 9.0), event(4, "STU_7_1_FINAL", "SB-Sitting", "0:00:00", 3.0),
    ]
    write_table(spark, study, "behavior_events", rows, EVENTS_SCHEMA)
    write_table(spark, study, "session_log", [(1, 1, 1, 1, 2024, "9:00:20 AM", "10:00"), (1, 2, 1, 2, 2024, "9:00:00 AM", "10:00")], LOG_SCHEMA)
    write_table(spark, study, "step_events", [], STEPS_SCHEMA)
    return str(study)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_pages_hold_every_row_once(spark, two_sessions):
    runs = relative.timeline_runs(spark, two_sessions)
    pages = [[tuple(r) for r in views.page(runs, at, 30).select("position", "id", "do", "tick").orderBy("position").collect()] for at in (0, 30, 60, 90)]
    want = [(1, 1, t) for t in range(56)] + [(1, 2, t) for t in range(10)] + [(7, 1, t) for t in range(4)]
    assert sum(pages, []) == [(k, *r) for k, r in enumerate(want)] and [len(p) for p in pages] == [30, 30, 10, 0]


def test_epochs_follow_the_clock(spark, two_sessions):
    runs = relative.timeline_runs(spark, two_sessions)
    got = sorted(tuple(r)[:4] + tuple(r)[5:] for r in views.coarser(runs).collect())
    day, night = dt.datetime(2024, 1, 1, 9, 0), dt.datetime(2024, 1, 2, 9, 0)
    half = dt.timedelta(seconds=30)
    assert got == [
        (1, 1, day, 10, "sitting", 10, None), (1, 1, day + half, 30, "sitting", 30, None), (1, 1, day + 2 * half, 16, "sitting", 16, None),
        (1, 2, night, 10, "walk", 0, None),
    ]
    assert views.coarser(runs, width=1).count() == 66
    assert [tuple(r) for r in views.sessions_without_start(spark, two_sessions).collect()] == [(7, 1, 4)]


def test_long_sessions_are_filled_in_blocks(spark):
    r = random.Random(2)
    rows = [(k % 2, 1, t, r.choice([None, None, None, "a", "b"]), "x" if t == 300 else None) for k in range(2) for t in r.sample(range(1000), 200)] + [(5, 1, 3, None, None)]
    df = spark.createDataFrame(rows, "id long, do long, start long, a string, b string")
    assert rows_of(fill_in_blocks(df, ["a", "b"], ticks=50)) == rows_of(fill_both_ways(df, ["a", "b"]))


def test_several_tasks_expand_a_timeline(spark):
    ticks = explode_runs(spark.createDataFrame([(1, 0, 200_000)], "id long, start long, end long").coalesce(1))
    made = [r["count"] for r in ticks.groupBy(F.spark_partition_id()).count().collect()]
    assert len(made) > 2 and max(made) < 150_000 and sum(made) == 200_001


def test_sessions_with_equal_bounds_are_spread_over_tasks(spark):
    ticks = explode_runs(spark.range(200).selectExpr("id", "0L AS start", "999L AS end"))
    made = [r["count"] for r in ticks.groupBy(F.spark_partition_id()).count().collect()]
    assert max(made) < 100_000 and sum(made) == 200_000


def test_ordered_seconds_sort_runs_only(spark, two_sessions):
    runs = relative.timeline_runs(spark, two_sessions)
    plan = relative.timeline_seconds(runs, in_order=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("posexplode") < plan.index("Sort [")  # the plan's last step comes first
    keys = [(r.id, r.do, r.tick) for r in relative.timeline_seconds(runs, in_order=True).collect()]
    assert keys == sorted(keys) and len(keys) == 70


def test_lines_are_numbered_across_pieces(spark, tmp_path):
    (tmp_path / "b").mkdir()
    body = [f"2024-01-01 09:{k // 2:02d}:{k % 2 * 30:02d};{k};0" for k in range(60)]
    (tmp_path / "b" / "PALS00001 events.txt").write_text("\n".join(["made up", "Time(approx);Cycling Time (s);Step Count", *body]) + "\n")
    (tmp_path / "b" / "PALS00002_events.txt").write_text("only a preamble\n")
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "pals00001_epochs.csv").write_text('bicycling,"note",time\n1,"a, b",2024-01-01 09:10:00.500\n,x,2024-01-01 09:11:00\n')
    (tmp_path / "a" / "nobody.csv").write_text("time,bicycling\n2024-01-01 09:10:00,1\n")
    paths = str(tmp_path / "a"), str(tmp_path / "b")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for pieces in ("300b", size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", pieces)
        try:
            got = folders.align_device_folders(spark, *paths).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert [tuple(r) for r in got] == [("00001", dt.datetime(2024, 1, 1, 9, 10), 30.0, 20.0, "pals00001_epochs.csv", "PALS00001 events.txt", 23)]
    assert {tuple(r) for r in folders.silent_files(spark, *paths).collect()} == {("a", "nobody.csv", "no participant"), ("b", "PALS00002_events.txt", "missing column")}


def test_participants_with_unreadable_files_are_diagnosed(spark, study):
    write_table(spark, study, "device_a_epochs", [("PALS00003_epochs.csv", "soon", 1.0)], "file_name string, epoch_time string, bicycling double")
    lines = [("PALS00001_events.txt", 1, "only a preamble"), ("PALS00003_events.txt", 1, "p"), ("PALS00003_events.txt", 2, "Time(approx)"), ("PALS00003_events.txt", 3, "09:00")]
    write_table(spark, study, "device_b_lines", lines, "file_name string, line_no bigint, line string")
    got = {r.participant: (r.a_files, r.b_files, r.b_empty, r.status) for r in devices.diagnose_source_pairs(spark, str(study)).collect()}
    assert got == {"00001": (0, 1, True, "missing_a"), "00003": (1, 1, False, "missing_column")}


def test_placeholders_leave_the_values_of_a_second(spark, study):
    rows = [event(k, "STU_1_1_FINAL", label, f"0:00:0{second}") for k, (label, second) in enumerate([("Other- Non codable", 0), ("WRK- General", 0), ("Other- Non codable", 1)])]
    write_table(spark, study, "behavior_events", rows, EVENTS_SCHEMA)
    write_table(spark, study, "session_log", [(1, 1, 1, 1, 2024, "9:00:00 AM", "10:00")], LOG_SCHEMA)
    got = truth.collapse_labels(spark, str(study)).orderBy("ts").collect()
    assert [(r["values"], r.label, r.conflict) for r in got] == [(["wrk- general"], "wrk- general", False), (["other- non codable"], "other- non codable", False)]
