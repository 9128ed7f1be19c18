"""Release of the timeline, part names, disagreement stretches, cutoffs and sample files.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

from conftest import write_table

from actigrid.plans import motion, reconcile

START = dt.datetime(2024, 1, 1, 23, 59, 58)


def test_stretches_end_where_anything_changes(spark):
    at = [(0, "a", "b"), (1, "a", "b"), (1, "a", "b"), (1, "a", None), (2, "a", None), (4, "a", "b"), (5, "c", "b")]
    rows = [("posture_code", 1, 1, START + dt.timedelta(seconds=s), c, t) for s, c, t in at]
    df = spark.createDataFrame(rows, "column_name string, id long, do long, ts timestamp_ntz, c_value string, t_value string")
    got = {((r.from_ts - START).seconds, (r.to_ts - START).seconds, r.c_value, r.t_value, r.seconds) for r in reconcile.episodes(df).collect()}
    assert got == {(0, 1, "a", "b", 2), (1, 2, "a", None, 2), (4, 4, "a", "b", 1), (5, 5, "c", "b", 1)}


def test_cutoffs_equal_a_count_of_every_window(spark):
    random_ = random.Random(2)
    for active_share in (0.5, 1.0):
        rows = [(random_.randrange(30) / 10, random_.random() < active_share) for _ in range(200)]
        got = {r.cutoff: r for r in motion.cutoffs(spark.createDataFrame(rows, "movement double, active boolean")).collect()}
        moving, resting = [m for m, a in rows if a], [m for m, a in rows if not a]
        sums = {}
        for cut in {m for m, _ in rows}:
            found, false = sum(m >= cut for m in moving), sum(m >= cut for m in resting)
            assert (got[cut].active_found, got[cut].false_alarms) == (found, false)
            if resting:
                sums[cut] = Fraction(found, len(moving)) - Fraction(false, len(resting))
        best = [min(c for c in sums if sums[c] == max(sums.values()))] if sums else []
        assert [c for c in got if got[c].best] == best
        assert resting or all(r.specificity is None for r in got.values())


def test_sample_files_are_audited_across_hours(spark, study):
    """Steps of 0.5 s over an hour's end, with a gap, a repeated, an unreadable and a null time."""
    times = [START + dt.timedelta(seconds=s) for s in (0, 0.5, 1, 1.5, 2.25, 2.75, 5.25, 5.25)]
    rows = [("P7_S2_accel.csv", t.strftime("%Y-%m-%d %H:%M:%S.%f"), 0.0, 0.0, 1.0) for t in times]
    rows += [("P7_S2_accel.csv", "soon", None, 0.0, None), ("P7_S2_accel.csv", None, 0.0, 0.0, 0.0), ("other.csv", "2024-01-01 00:00:00.5", 0.0, 0.0, 0.0), (None, "x", 0.0, 0.0, 0.0)]
    for order in itertools.islice(itertools.permutations(range(3)), 2):  # the order of rows doesn't matter
        mixed = [r for k in order for r in rows[k::3]]
        write_table(spark, study, "accel_samples", mixed, "file_name string, sample_time string, x double, y double, z double")
        got = {r.file_name: r for r in motion.sample_file_audit(spark, str(study)).collect()}
        r = got["P7_S2_accel.csv"]
        assert (r.id, r.do, r.samples, r.null_axes, r.unreadable, r.first_ts, r.last_ts) == (7, 2, 10, 1, 2, times[0], times[-1])
        assert (r.step_s, r.longest_gap_s, r.missing, r.inexact_seconds) == (0.5, 2.5, 5, 2)
        one, nameless = got["other.csv"], got[None]
        assert (one.id, one.step_s, one.missing, one.inexact_seconds) == (None, None, None, 1)
        assert (nameless.samples, nameless.unreadable, nameless.first_ts, nameless.inexact_seconds) == (1, 1, None, 0)
