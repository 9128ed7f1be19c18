"""Reports and movement jobs: hand-worked cases, and recounts of the sample tables in pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from conftest import write_table

from actigrid.operators.quantiles import quantiles
from actigrid.plans import devices, motion, reconcile, relative, reports


def test_quantiles_interpolate_within_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(g, float(v)) for g in ("a", None) for v in rng.integers(0, 500, 101) / 4] + [("a", None), ("single", 7.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q05"], r["q50"]) for r in quantiles(df, ["g"], "v", {"q05": 0.05, "q50": 0.5}, 10.0).collect()}
    assert set(got) == {"a", None, "single"}
    for g, found in got.items():
        values = [v for k, v in rows if k == g and v is not None]
        np.testing.assert_allclose(found, np.quantile(values, [0.05, 0.5]))


def test_day_report_equals_recount_of_seconds(spark, small):
    seconds = relative.two_track_timeline(spark, small).toPandas()
    seconds["date"] = seconds["date"].astype(str)
    seconds = seconds.sort_values(["id", "do", "date", "tick"])
    still = seconds.sed_class.isin(["sedentary", "sed_drive"])
    new = seconds.tick.diff().ne(1) | seconds.do.diff().ne(0) | seconds.id.diff().ne(0) | seconds.date.ne(seconds.date.shift())
    bout = (new | still.ne(still.shift())).cumsum()
    bouts = seconds[still].groupby([seconds.id, seconds.date, bout]).size().groupby(level=[0, 1]).agg(["size", "max"])
    got = reports.participant_day_report(spark, small).toPandas()
    assert len(got) == seconds.groupby(["id", "date"]).ngroups
    for r in got.itertuples():
        day = seconds[(seconds.id == r.id) & (seconds.date == str(r.date))]
        assert r.sessions == day.do.nunique()
        assert round(r.coded_minutes * 60) == len(day)
        assert round(r.mvpa_minutes * 60) == day.intensity.isin(["moderate", "vigorous"]).sum()
        assert (0 if pd.isna(r.steps) else r.steps) == day.steps.sum()
        n, longest = bouts.loc[(r.id, str(r.date))] if (r.id, str(r.date)) in bouts.index else (0, 0)
        assert (r.sedentary_bouts, r.longest_bout_s) == (n, longest)


def test_confusion_adds_up_to_agreement(spark, small):
    cells = reports.coder_confusion(spark, small).toPandas()
    same = cells[(cells.t_value == cells.c_value) | (cells.t_value.isna() & cells.c_value.isna())]
    matches = {r["column_name"]: r["matches"] for r in reconcile.column_agreement(spark, small).collect()}
    assert same.groupby("column_name").n.sum().to_dict() == matches
    assert np.allclose(cells.groupby(["column_name", "t_value"], dropna=False).share.sum(), 1)


def test_clock_lag_finds_the_shift(spark, study):
    # Made-up readings: device B runs two epochs behind, so it has to move forward by two.
    start = dt.datetime(2024, 1, 1, 8)
    ride = [0, 0, 1, 1, 0, 1, 0, 0, 1, 1, 1, 0]
    at = lambda i: str(start + dt.timedelta(seconds=30 * i))
    write_table(spark, study, "device_a_epochs", [("PALS00001_epochs.csv", at(i), float(v)) for i, v in enumerate(ride)],
                "file_name string, epoch_time string, bicycling double")
    lines = ["made-up export", "Time(approx);Cycling Time (s);Step Count"] + [f"{at(i - 2)};{30 * v};0" for i, v in enumerate(ride)]
    write_table(spark, study, "device_b_lines", [("PALS00001_events.txt", i + 1, line) for i, line in enumerate(lines)],
                "file_name string, line_no bigint, line string")
    (row,) = devices.device_clock_lag(spark, str(study)).collect()
    assert (row["participant"], row["lag_epochs"], row["pairs"], row["agreeing"]) == ("00001", 2, 12, 12)
    assert row["agreeing_unmoved"] == sum(ride[i] == ride[i + 2] for i in range(10))


def test_inventory_and_label_fixes(spark, small):
    got = reports.session_inventory(spark, small).toPandas()
    assert not got.duplicated(["id", "do"]).any()
    full = (got.log_status == "ok") & (got.events > 0) & (got.step_rows > 0) & (got.samples > 0)
    assert (got.trainable == full).all()
    assert (got[got.log_entries == 0].log_status == "missing").all()
    fixes = reports.suggest_label_fixes(spark, small).toPandas()
    assert fixes.label.is_unique and (fixes.distance > 0).all()


def test_postures_are_predicted_for_unseen_participants(spark, medium):
    got = motion.posture_classifier(spark, medium).toPandas()
    assert got.groupby("id").fold.nunique().eq(1).all()
    assert got.predicted.notna().all() and set(got.predicted) <= set(got.posture)
