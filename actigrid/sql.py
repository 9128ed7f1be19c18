"""Independent SQL statements (DuckDB dialect) that state what some jobs return.

Each statement lives beside its job's code; this module only gathers them by job name.
"""

from __future__ import annotations

from actigrid.plans import absolute, devices, ingest, merge, motion, profile, relative, release, steps, truth


def _offset(column: str) -> str:
    return "(" + relative.OFFSET_SQL.format(t=column) + ")"


def _until_next(extra: str) -> str:
    return truth.EXPAND_UNTIL_NEXT_SQL.format(
        keyed=relative.KEYED_EVENTS_SQL, log=ingest.NORMALIZE_SESSION_LOG_SQL, extra=extra
    )


def _codes(labels: str, codebook: str, rollups: list[str]) -> str:
    """Codes and roll-ups of distinct labels, taken from the matched entry."""
    extra = "".join(
        f", CASE WHEN p.label IS NOT NULL THEN p.{c} ELSE x.{c} END AS {c}" for c in rollups
    )
    return relative.CODE_OF_LABELS_SQL.format(labels=labels, codebook=codebook, extra=extra)


def _truth() -> str:
    return truth.TRUTH_TIMELINE_SQL.format(
        until_next=_until_next(", modifier_1, modifier_2, modifier_3"),
        activity_codes=_codes("al", "activity_codebook", ["truth_class"]),
        posture_codes=_codes("pl", "posture_codebook", ["sedentary_flag", "walking_flag"]),
    )


def _merge(statement: str) -> str:
    """A statement over the merge chain of ground truth and step counts."""
    return statement.format(
        truth=_truth(), steps=steps.COUNT_STEPS_PER_SECOND_SQL, offset=_offset("time_relative_hmsf"),
        log=ingest.NORMALIZE_SESSION_LOG_SQL,
    )


def _two_track(statement: str) -> str:
    """A statement over the two-track chain (carry-forward grids, combination, fills)."""
    return statement.format(
        keyed=relative.KEYED_EVENTS_SQL, log=ingest.NORMALIZE_SESSION_LOG_SQL, steps=steps.COUNT_STEPS_PER_SECOND_SQL,
        activity_codes=_codes("al", "activity_codebook", ["broad_domain", "reporting_domain"]),
        posture_codes=_codes("pl", "posture_codebook", ["broad_class", "reporting_class"]),
    )


def _code_events(track: str, codebook: str, rollups: list[str], columns: str) -> str:
    return relative.CODE_EVENTS_SQL.format(
        keyed=relative.KEYED_EVENTS_SQL, track=track, codes=_codes("lab", codebook, rollups), columns=columns
    )


def _aligned() -> str:
    return devices.ALIGN_DEVICES_SQL.format(device_a=devices.INGEST_DEVICE_A_SQL, device_b=devices.INGEST_DEVICE_B_SQL)


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL over the study tables registered as views under their names."""
    return {
        "ingest_device_b": devices.INGEST_DEVICE_B_SQL,
        "align_devices": _aligned(),
        "detect_bouts": devices.DETECT_BOUTS_SQL.format(aligned=_aligned()),
        "bout_agreement": devices.BOUT_AGREEMENT_SQL.format(
            aligned=_aligned(), bouts=devices.DETECT_BOUTS_SQL.format(aligned=_aligned())
        ),
        "merged_truth": _merge(merge.MERGED_TRUTH_SQL),
        "step_timeline": _merge(merge.STEP_TIMELINE_SQL),
        "repair_half_day_shift": _merge(merge.REPAIR_HALF_DAY_SHIFT_SQL),
        "collapse_duplicate_ticks": _merge(merge.COLLAPSE_DUPLICATE_TICKS_SQL),
        "merge_on_overlap": _merge(merge.MERGE_ON_OVERLAP_SQL),
        "compare_bounds": _merge(merge.COMPARE_BOUNDS_SQL),
        "steps_by_state": _merge(merge.STEPS_BY_STATE_SQL),
        "reconcile_session_log": _merge(merge.RECONCILE_SESSION_LOG_SQL),
        "label_samples": _merge(merge.LABEL_SAMPLES_SQL),
        "training_set": _merge(merge.TRAINING_SET_SQL),
        "derive_session_keys": ingest.DERIVE_SESSION_KEYS_SQL,
        "normalize_labels": ingest.NORMALIZE_LABELS_SQL,
        "duplicate_keys": ingest.DUPLICATE_KEYS_SQL,
        "event_bounds": ingest.EVENT_BOUNDS_SQL,
        "split_sessions_at_cuts": ingest.SPLIT_SESSIONS_AT_CUTS_SQL,
        "filter_sessions": ingest.FILTER_SESSIONS_SQL,
        "null_profile": profile.NULL_PROFILE_SHARE_SQL,
        "category_summary": profile.CATEGORY_SUMMARY_SQL,
        "missing_by_session": profile.MISSING_BY_SESSION_SQL,
        "session_spans": profile.SESSION_SPANS_SQL,
        "duration_summary": profile.DURATION_SUMMARY_SQL,
        "ingest_device_a": devices.INGEST_DEVICE_A_SQL,
        "expand_carry_forward": relative.EXPAND_CARRY_FORWARD_SQL,
        "merge_tracks": relative.MERGE_TRACKS_SQL,
        "normalize_session_log": ingest.NORMALIZE_SESSION_LOG_SQL,
        "normalize_offsets": ingest.NORMALIZE_OFFSETS_SQL.replace("{offset}", _offset("time_relative_hms")),
        "format_time_columns": ingest.FORMAT_TIME_COLUMNS_SQL.replace("{offset}", _offset("time_relative_hms")),
        "anchor_offsets": ingest.ANCHOR_OFFSETS_SQL.format(keyed=relative.KEYED_EVENTS_SQL, log=ingest.NORMALIZE_SESSION_LOG_SQL),
        "label_frequencies": profile.LABEL_FREQUENCIES_SQL.replace("{label}", relative.LABEL_SQL.format(b="behavior")),
        "expand_as_of": absolute.EXPAND_AS_OF_SQL,
        "absolute_timeline": absolute.ABSOLUTE_TIMELINE_SQL.format(
            keyed=relative.KEYED_EVENTS_SQL, track=relative.TRACK_SQL.format(l="c.label"),
            activity_codes=_codes("labs", "activity_codebook", ["broad_domain"]),
            posture_codes=_codes("labs", "posture_codebook", ["broad_class", "reporting_class"]),
        ),
        "expand_until_next": _until_next(""),
        "two_track_timeline": _two_track(relative.TWO_TRACK_TIMELINE_SQL),
        "classify_sedentary": _two_track(relative.CLASSIFY_SEDENTARY_SQL),
        "derive_intensity": _two_track(relative.DERIVE_INTENSITY_SQL),
        "derive_work_type": _two_track(relative.DERIVE_WORK_TYPE_SQL),
        "drop_non_codable": _two_track(relative.DROP_NON_CODABLE_SQL),
        "fill_both_ways": _two_track(relative.FILL_BOTH_WAYS_SQL),
        "minutes_per_state": _two_track(relative.MINUTES_PER_STATE_SQL),
        "truth_timeline": _truth(),
        "encode_truth_classes": truth.ENCODE_TRUTH_CLASSES_SQL.format(truth=_truth()),
        "incomplete_rows": truth.INCOMPLETE_ROWS_SQL.format(truth=_truth()),
        "gap_distribution": truth.GAP_DISTRIBUTION_SQL.format(truth=_truth()),
        "code_activities": _code_events("activity", "activity_codebook", ["broad_domain", "reporting_domain"],
                                        "c.code, c.broad_domain, c.reporting_domain"),
        "code_postures": _code_events("posture", "posture_codebook", ["broad_class", "reporting_class"],
                                      "c.code, c.broad_class, c.reporting_class"),
        "refine_exercise": _code_events(
            "activity", "activity_codebook", [],
            "CASE WHEN c.code = 'ex_sport' AND nullif(trim(e.modifier_1), '') IS NOT NULL "
            "THEN 'EX-' || replace(replace(lower(trim(regexp_replace(e.modifier_1, '\\s+', ' ', 'g'))), ' ', '-'), '/', '-') "
            "ELSE c.code END AS activity_type",
        ).replace("SELECT e.seq, e.label, ", "SELECT e.seq, "),
        "sample_file_audit": motion.SAMPLE_FILE_AUDIT_SQL,
        "release_timeline": release.RELEASE_TIMELINE_SQL.format(timeline=_two_track(relative.TWO_TRACK_TIMELINE_SQL)),
        "count_steps_per_second": steps.COUNT_STEPS_PER_SECOND_SQL,
    }
