"""Written outputs: session-partitioned tables survive a rerun without duplicates."""

from __future__ import annotations

import os

from actigrid import cli
from actigrid.plans import outputs, relative


def test_rerun_replaces_sessions(spark, small, tmp_path):
    out = str(tmp_path / "out")
    outputs.write_two_track_timeline(spark, small, out)
    outputs.write_two_track_timeline(spark, small, out)
    written = spark.read.parquet(f"{out}/two_track_timeline")
    expected = relative.two_track_timeline(spark, small)
    assert written.count() == expected.count()
    assert written.groupBy("id", "do", "tick").count().where("count > 1").count() == 0


def test_command_line_writes_a_job(small, tmp_path, spark):
    out = str(tmp_path / "cli")
    cli.main(["label_frequencies", "--tables", small, "--out", out])
    assert os.path.isdir(f"{out}/label_frequencies")
    assert spark.read.parquet(f"{out}/label_frequencies").count() > 0
