"""Whole jobs on small made-up study folders with hand-worked answers.

All rows here are invented for the tests; they imitate the layout of the study tables.
"""

from __future__ import annotations

import datetime as dt

from conftest import write_table

from actigrid.plans import devices, merge, relative, steps, truth

EVENTS_SCHEMA = (
    "seq bigint, observation string, event_type string, behavior string, modifier_1 string, modifier_2 string, "
    "modifier_3 string, comment string, date_time_absolute timestamp_ntz, time_relative_hms string, "
    "time_relative_sf double, duration_sf double"
)
LOG_SCHEMA = "id bigint, do bigint, start_month bigint, start_day bigint, start_year bigint, start_time string, stop_time string"
STEPS_SCHEMA = (
    "seq bigint, observation string, time_relative_hms string, time_relative_hmsf string, behavior string, "
    "event_type string, date_time_absolute timestamp_ntz"
)


def event(seq, obs, label, offset_text=None, duration=None, modifier_2=None, at=None, event_type="State start", modifier_1=None, modifier_3=None):
    return (seq, obs, event_type, label, modifier_1, modifier_2, modifier_3, None, at, offset_text, None, duration)


def test_carry_forward_expansion(spark, study):
    # Worked case: sit, stand, walk, run, with the stand event lost inside second 2.
    rows = [
        event(1, "STU_1_1_FINAL", "SB-Sitting", "0:00:00", 2.2),
        event(2, "STU_1_1_FINAL", "LA- Stand", "0:00:02.2", 0.5, "Light"),
        event(3, "STU_1_1_FINAL", "WA- Walk", "0:00:02.7", 1.3, "Moderate"),
        event(4, "STU_1_1_FINAL", "WA- Running", "0:00:04", 2.5),
        event(5, "STU_1_2_FINAL", "SB-Sitting", "0:00:01.4", 0.2),
        event(5, "STU_1_2_FINAL", "SB-Sitting", "0:00:01.4", 0.2),  # a repeated delivery
    ]
    write_table(spark, study, "behavior_events", rows, EVENTS_SCHEMA)
    got = relative.expand_carry_forward(spark, str(study)).orderBy("do", "tick").collect()
    s1 = [r for r in got if r["do"] == 1]
    assert [r["tick"] for r in s1] == list(range(7))
    assert [r["label"] for r in s1] == ["sb-sitting"] * 2 + ["wa- walk"] * 2 + ["wa- running"] * 3
    assert [r["modifier"] for r in s1] == [None, None] + ["Moderate"] * 5
    assert not any(r["late_start"] for r in s1)
    s2 = [r for r in got if r["do"] == 2]
    assert [(r["tick"], r["label"], r["late_start"]) for r in s2] == [(2, "sb-sitting", True)]


def test_dominant_posture_and_session_clipping(spark, study):
    rows = [
        event(1, "STU_1_1_FINAL", "SB-Sitting", "0:00:00"),
        event(2, "STU_1_1_FINAL", "LA- Stand", "0:00:02.1"),
        event(3, "STU_1_1_FINAL", "WA- Walk", "0:00:02.8"),
        event(4, "STU_1_1_FINAL", "SB- Lying", "0:00:04.3"),
        event(5, "STU_1_1_FINAL", "WA- Running", "0:00:04.5"),
        event(6, "STU_1_1_FINAL", "WRK- General", "0:00:00"),
    ]
    write_table(spark, study, "behavior_events", rows, EVENTS_SCHEMA)
    write_table(spark, study, "session_log", [(1, 1, 1, 1, 2024, "9:00:00 AM", "09:00:05")], LOG_SCHEMA)
    dom = truth.dominant_posture_per_second(spark, str(study)).orderBy("ts").collect()
    assert [r["label"] for r in dom] == ["sb-sitting", "la- stand", "wa- running"]
    post = truth.expand_until_next(spark, str(study)).where("track = 'posture'").orderBy("ts").collect()
    assert [r["label"] for r in post] == ["sb-sitting"] * 2 + ["la- stand"] * 2 + ["wa- running"] * 2


def test_steps_per_second_and_quality(spark, study):
    labels = [("Codable", 0), ("step", 1), ("step", 1), ("Non-codeable", 3), ("step", 4), ("Codable", 6), ("step", 7)]
    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)
    rows = [
        (i, "STU_1_1", f"0:00:{s:02d}", f"0:00:{s:02d}.00", lab, "State point", t0 + dt.timedelta(seconds=s))
        for i, (lab, s) in enumerate(labels)
    ]
    write_table(spark, study, "step_events", rows, STEPS_SCHEMA)
    got = steps.count_steps_per_second(spark, str(study)).orderBy("second").collect()
    assert [r["second"] for r in got] == list(range(1, 8))
    assert [r["steps"] for r in got] == [2, 0, 0, 1, 0, 0, 1]
    assert [r["quality"] for r in got] == ["Non-codeable"] * 3 + ["Codable"] * 4
    tl = steps.step_timeline(spark, str(study)).orderBy("second").collect()
    assert tl[0]["quality"] == "Codable" and tl[0]["ts"] == t0 + dt.timedelta(seconds=1)
    tagged = steps.tag_steps_with_state(spark, str(study)).orderBy("seq").collect()
    assert [r["quality"] for r in tagged] == ["Codable", "Codable", "Non-codeable", "Codable"]


def test_bouts_and_agreement(spark):
    a = "1111011110000"
    b = "1111111110111"
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = [("00001", t0 + dt.timedelta(seconds=30 * i), float(x) * 30, float(y) * 30) for i, (x, y) in enumerate(zip(a, b))]
    aligned = spark.createDataFrame(rows, "participant string, epoch_ts timestamp_ntz, cycle_a double, cycle_b double")
    found = devices.bouts(aligned).orderBy("device", "first_pos").collect()
    assert [(r["device"], r["first_pos"], r["last_pos"]) for r in found] == [("a", 1, 4), ("a", 6, 9), ("b", 1, 9)]
    summary = devices.agreement(aligned).collect()[0].asDict()
    assert summary == {
        "participant": "00001", "bouts_a": 2, "bouts_b": 1, "matched_a": 2, "matched_b": 1,
        "only_a": 0, "only_b": 0, "seconds_a": 240.0, "seconds_b": 360.0,
    }


def test_half_day_repair_and_overlap(spark, study):
    # Behaviour 13:00:00-13:00:05 (one posture, one activity); steps logged 12 hours early.
    rows = [
        event(1, "STU_1_1_FINAL", "SB-Sitting", "0:00:00"),
        event(2, "STU_1_1_FINAL", "WRK- General", "0:00:00"),
    ]
    write_table(spark, study, "behavior_events", rows, EVENTS_SCHEMA)
    write_table(spark, study, "session_log", [(1, 1, 1, 1, 2024, "1:00:00 PM", "13:00:05")], LOG_SCHEMA)
    # Step second 1 falls at 01:00:02, so the step timeline runs 01:00:02-01:00:07.
    t0 = dt.datetime(2024, 1, 1, 1, 0, 1)
    step_rows = [(0, "STU_1_1", "0:00:00", "0:00:00.00", "Codable", "State start", t0)]
    step_rows += [(i, "STU_1_1", f"0:00:{s:02d}", f"0:00:{s:02d}.00", "step", "State point", t0 + dt.timedelta(seconds=s)) for i, s in enumerate(range(1, 7), start=1)]
    write_table(spark, study, "step_events", step_rows, STEPS_SCHEMA)
    write_table(spark, study, "range_overrides", [], "id bigint, observation bigint, from_ts timestamp_ntz, to_ts timestamp_ntz, column string, value string, priority bigint")
    bounds = merge.compare_bounds(spark, str(study)).collect()[0]
    assert bounds["start_diff_s"] == 43198
    rep = merge.repair_half_day_shift(spark, str(study)).collect()
    assert all(r["shifted"] for r in rep)
    m = merge.merge_on_overlap(spark, str(study)).orderBy("ts").collect()
    assert len(m) == 6 and sum(r["in_overlap"] for r in m) == 4
    bal = merge.check_overlap_balance(spark, str(study)).collect()[0]
    assert bal["expected"] == 4 and bal["balanced"]
