"""Profiles and session names on hand-worked cases. All rows here are invented for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from conftest import write_table
from test_worked_cases import EVENTS_SCHEMA, LOG_SCHEMA, event

from actigrid.plans import ingest, profile, relative

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.fixture()
def log(spark, study):
    rows = [
        event(1, "STU_1_1_FINAL", "WA- Walk", "0:00:00", 3.0, "Light", NOON), event(2, "STU_1_1_FINAL", "WA-  walk", "0:00:05", -1.0, None, NOON + dt.timedelta(seconds=5)),
        event(3, "stu-1-1-copyA", "WA- Walk", "####", None, " "), event(4, "STU_1_2_FINAL", "SB-Sitting", "1:00", 2.0, None, NOON),
        event(5, None, None, None, None, "Vigorous", event_type="State stop"),
    ]
    write_table(spark, study, "behavior_events", [*rows, rows[0]], EVENTS_SCHEMA)  # one row is delivered twice
    return str(study)


def test_names_of_a_session_are_counted(spark, log):
    got = {(r.id, r.do): (r.rows, r.copy_rows, r.names) for r in profile.audit_session_names(spark, log).collect()}
    assert got == {(1, 1): (3, 1, 2), (1, 2): (1, 0, 1), (None, None): (1, 0, 0)}


def test_distinct_values_and_missing_modifiers(spark, log):
    got = {r.column_name: (r["values"], r.n_values) for r in profile.value_domains(spark, log).collect()}
    assert got["label"] == (["sb-sitting", "wa- walk"], 2) and got["event_type"] == (["State start", "State stop"], 2)
    assert [(r.label, r.n, r.total) for r in profile.missing_modifiers(spark, log).collect()] == [("wa- walk", 2, 3)]


def test_repeated_sessions_are_named_by_start(spark, study):
    rows = [(1, 1, 1, 1, 2024, clock, "13:00") for clock in ("11:00", "9:00:00 AM", "10:00")] + [(1, 2, 1, 2, 2024, "9:00", "10:00")]
    write_table(spark, study, "session_log", rows, LOG_SCHEMA)
    got = {(r.do, r.start_ts.hour): (r.session_name, r.entry, r.entries) for r in ingest.number_repeat_sessions(spark, str(study)).collect()}
    assert got == {(1, 9): ("1_1_a", 1, 3), (1, 10): ("1_1_b", 2, 3), (1, 11): ("1_1_b1", 3, 3), (2, 9): ("1_2", 1, 1)}


def test_commonest_postures_and_the_rest(spark, medium):
    counts = Counter(r.code for r in relative.code_postures(spark, medium).collect() if r.code is not None)
    ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
    expected = dict(ranked[:10]) | ({"Other": sum(n for _, n in ranked[10:])} if len(ranked) > 10 else {})
    got = profile.top_labels_with_other(spark, medium).collect()
    assert {r.code: r.n for r in got} == expected and abs(sum(r.share for r in got) - 1) < 1e-9
