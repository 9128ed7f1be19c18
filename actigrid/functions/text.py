"""Label normalisation and track assignment as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefixes (text before the first '-') that put an event on the activity track.
ACTIVITY_PREFIXES = ["sl", "pc", "ha", "ca", "wrk", "edu", "org", "pur", "eat", "les", "ex", "trav", "other"]
# Label prefixes that put an event on the posture track.
POSTURE_PREFIXES = ["sb", "la", "wa", "sp"]
# The private placeholder carries no prefix but belongs to the posture track.
PRIVATE_LABEL = "private/not coded"
# The non-codable activity placeholder.
NON_CODABLE_LABEL = "other- non codable"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c) -> Column:
    """Every run of white space (tabs included) becomes one space, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def blank_to_null(c) -> Column:
    """Trim text and turn blank text into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def normalize_label(c) -> Column:
    """Canonical label: en/em dashes to '-', white space runs to one space, trimmed, lower case."""
    dashed = F.translate(_col(c), "–—", "--")
    return F.lower(collapse_spaces(dashed))


def label_prefix(label) -> Column:
    """Text before the first '-' of a normalised label, trimmed."""
    return F.trim(F.substring_index(_col(label), "-", 1))


def label_track(label) -> Column:
    """'activity', 'posture' or 'none' for a normalised label."""
    label = _col(label)
    prefix = label_prefix(label)
    return (
        F.when(prefix.isin(ACTIVITY_PREFIXES), F.lit("activity"))
        .when(prefix.isin(POSTURE_PREFIXES) | (label == PRIVATE_LABEL), F.lit("posture"))
        .otherwise(F.lit("none"))
    )
