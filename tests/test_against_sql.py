"""Jobs compared with independent SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import os

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from actigrid.plans import devices, ingest, motion, profile, relative, truth
from actigrid.sql import oracle_statements

JOBS = {
    "derive_session_keys": ingest.derive_session_keys,
    "normalize_labels": ingest.normalize_labels,
    "duplicate_keys": ingest.duplicate_keys,
    "event_bounds": ingest.event_bounds,
    "split_sessions_at_cuts": ingest.split_sessions_at_cuts,
    "filter_sessions": ingest.filter_sessions,
    "null_profile": profile.null_profile,
    "category_summary": profile.category_summary,
    "missing_by_session": profile.missing_by_session,
    "session_spans": profile.session_spans,
    "duration_summary": profile.duration_summary,
    "ingest_device_a": devices.ingest_device_a,
    "ingest_device_b": devices.ingest_device_b,
    "align_devices": devices.align_devices,
    "detect_bouts": devices.detect_bouts,
    "bout_agreement": devices.bout_agreement,
    "normalize_session_log": ingest.normalize_session_log,
    "normalize_offsets": ingest.normalize_offsets,
    "format_time_columns": ingest.format_time_columns,
    "anchor_offsets": truth.anchor_offsets,
    "label_frequencies": profile.label_frequencies,
    "code_activities": relative.code_activities,
    "code_postures": relative.code_postures,
    "refine_exercise": relative.refine_exercise,
    "gap_distribution": truth.gap_distribution,
    "sample_file_audit": motion.sample_file_audit,
}
TABLES = [
    "behavior_events", "session_log", "step_events", "session_cuts", "coded_seconds", "device_a_epochs",
    "activity_codebook", "posture_codebook", "range_overrides", "device_b_lines", "accel_samples",
]


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _canon(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    def norm(v):
        if v is None:
            return None
        if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
            return None
        if isinstance(v, (bool, np.bool_)):
            return bool(v)
        if isinstance(v, (int, float, np.integer, np.floating)):
            return round(float(v), 6)
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        if isinstance(v, dt.date):
            return dt.datetime.combine(v, dt.time())
        return v

    rows = [tuple(norm(v) for v in r) for r in df[cols].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(root):
        root = os.path.join(data_dir, "sf0.001")
    ours = JOBS[name](spark, root).toPandas()
    theirs = _duck(root, oracle_statements()[name])
    cols = list(ours.columns)
    assert sorted(cols) == sorted(theirs.columns)
    assert _canon(ours, cols) == _canon(theirs, cols)
