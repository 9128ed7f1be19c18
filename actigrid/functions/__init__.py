"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from actigrid.functions.keys import (
    integer_token,
    is_copy_observation,
    observation_keys,
    participant_from_file,
    session_id_token,
)
from actigrid.functions.text import (
    ACTIVITY_PREFIXES,
    NON_CODABLE_LABEL,
    POSTURE_PREFIXES,
    PRIVATE_LABEL,
    blank_to_null,
    collapse_spaces,
    label_prefix,
    label_track,
    normalize_label,
)
from actigrid.functions.time import (
    add_seconds,
    epoch_seconds,
    floor_to_second,
    format_hms,
    format_hms_key,
    from_epoch_seconds,
    parse_clock_seconds,
    parse_day_and_clock,
    parse_iso_datetime,
    parse_offset,
    seconds_between,
    snap_to_epoch_ts,
)

__all__ = [
    "ACTIVITY_PREFIXES", "NON_CODABLE_LABEL", "POSTURE_PREFIXES", "PRIVATE_LABEL",
    "add_seconds", "blank_to_null", "collapse_spaces", "epoch_seconds", "floor_to_second",
    "format_hms", "format_hms_key", "from_epoch_seconds", "integer_token", "is_copy_observation",
    "label_prefix", "label_track", "normalize_label", "observation_keys", "parse_clock_seconds",
    "parse_day_and_clock", "parse_iso_datetime", "parse_offset", "participant_from_file", "seconds_between", "session_id_token", "snap_to_epoch_ts",
]
