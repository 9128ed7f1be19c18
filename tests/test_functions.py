"""Column expressions: clocks, offsets, epochs, labels and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from actigrid.functions import (
    format_hms,
    format_hms_key,
    from_epoch_seconds,
    label_track,
    normalize_label,
    observation_keys,
    parse_clock_seconds,
    parse_offset,
    snap_to_epoch_ts,
)


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_text_in_every_format(spark):
    got = _one(spark, parse_clock_seconds, ["8:20 AM", "08:20:19 pm", "18:44:45", "  6:49:10  PM ", "12:05 AM", "25:00", None])
    assert got == [8 * 3600 + 20 * 60, 20 * 3600 + 20 * 60 + 19, 18 * 3600 + 44 * 60 + 45, 18 * 3600 + 49 * 60 + 10, 300, None, None]


def test_offsets_in_every_form(spark):
    got = _one(spark, parse_offset, ["1:02:03.5", "02:03,5", "7;25", "nan", "####", "", None, "15:29.7", " 0:00:35 "])
    assert got == [3723.5, 123.5, 7.25, None, None, None, None, 929.7, 35.0]


def test_offset_text_rendering(spark):
    assert _one(spark, format_hms, [3723.5, 0.005, 0.015, 90000.0], "double") == ["1:02:03.50", "0:00:00.00", "0:00:00.02", "25:00:00.00"]
    assert _one(spark, format_hms_key, [3723.99], "double") == ["1:02:03"]


def test_snap_to_thirty_second_epochs(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    values = [base + dt.timedelta(seconds=s) for s in (14, 15, 44)] + [dt.datetime(2024, 1, 1, 23, 59, 45)]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    got = [r[0] for r in df.select(snap_to_epoch_ts(F.col("v"))).collect()]
    assert got == [base, base + dt.timedelta(seconds=30), base + dt.timedelta(seconds=30), dt.datetime(2024, 1, 2)]


def test_labels_differing_in_case_dash_and_space_agree(spark):
    raw = ["SB-Sitting", "sb-sitting", "\tsb–sitting ", "WRK-  Screen\tBased", "wrk- screen based", "private/not coded", "xyz"]
    got = _one(spark, normalize_label, raw)
    assert got[0] == got[1] == got[2] == "sb-sitting"
    assert got[3] == got[4] == "wrk- screen based"
    tracks = _one(spark, lambda c: label_track(normalize_label(c)), raw)
    assert tracks == ["posture"] * 3 + ["activity"] * 2 + ["posture", "none"]


def test_session_keys_from_observation_names(spark):
    df = spark.createDataFrame([("stu-20001-2-final",), ("STU_1001_10_FINAL",), ("STU_x_1",), (None,)], "o string")
    id_, do = observation_keys("o")
    assert [tuple(r) for r in df.select(id_, do).collect()] == [(20001, 2), (1001, 10), (None, 1), (None, None)]


def test_epoch_round_trip(spark):
    df = spark.createDataFrame([(1_700_000_000,)], "s bigint")
    assert df.select(from_epoch_seconds("s")).collect()[0][0] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_zone_free_date_time_text(spark):
    from actigrid.functions import parse_day_and_clock, parse_iso_datetime

    got = _one(spark, parse_iso_datetime, ["2023-03-28 17:33:33.011488", " 2024-02-16 07:43:30 ", "2023-02-30 10:00:00", "07:43:30", None])
    assert got == [dt.datetime(2023, 3, 28, 17, 33, 33, 11488), dt.datetime(2024, 2, 16, 7, 43, 30), None, None, None]
    df = spark.createDataFrame([("06/05/2024", "18:22:53"), ("13/05/2024", "18:22:53"), ("6/5/2024", "7:00:01")], "d string, k string")
    got = [r[0] for r in df.select(parse_day_and_clock("d", "k")).collect()]
    assert got == [dt.datetime(2024, 6, 5, 18, 22, 53), None, dt.datetime(2024, 6, 5, 7, 0, 1)]


def test_parsing_does_not_depend_on_the_session_zone(spark):
    from actigrid.functions import parse_iso_datetime

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist on a New York wall clock; zone-free it does.
        got = _one(spark, parse_iso_datetime, ["2024-03-10 02:30:00"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]
