"""Preparation of the behaviour event log: copies removed, keys, labels and offsets derived.

Copies of a row share its ``seq`` and are identical, so one row per ``seq`` is kept.
All derivations are narrow projections; only the de-duplication shuffles, and it hashes
on ``seq``, which spreads evenly whatever the sessions look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actigrid.functions import (
    blank_to_null,
    is_copy_observation,
    label_prefix,
    label_track,
    normalize_label,
    observation_keys,
    parse_offset,
)

KEYS = ["id", "do"]
TRACKS = ["activity", "posture"]


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated deliveries are identical copies)."""
    return df.dropDuplicates(["seq"])


def is_state_start(col: str = "event_type") -> Column:
    """event_type equals 'State start' after trimming, in any case."""
    return F.lower(F.trim(F.col(col))) == "state start"


def with_session_keys(df: DataFrame, observation: str = "observation") -> DataFrame:
    """Add ``id``, ``do`` (2nd and 3rd '_'/'-' tokens) and ``is_copy``."""
    id_, do = observation_keys(observation)
    return df.withColumns({"id": id_, "do": do, "is_copy": is_copy_observation(observation)})


def with_labels(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Add the normalised ``label``, its ``prefix`` and its ``track``."""
    label = normalize_label(behavior)
    return df.withColumns({"label": label}).withColumns(
        {"prefix": label_prefix("label"), "track": F.when(F.col("label").isNotNull(), label_track("label"))}
    )


def with_offsets(df: DataFrame, text: str = "time_relative_hms") -> DataFrame:
    """Add ``offset_s`` (seconds from session start) and ``bad`` (text present but unreadable)."""
    blank = blank_to_null(text)
    return df.withColumns({"offset_s": parse_offset(text)}).withColumns(
        {"bad": blank.isNotNull() & F.col("offset_s").isNull()}
    )


def prepared_events(raw: DataFrame) -> DataFrame:
    """Distinct behaviour events with keys, labels and offsets."""
    return with_offsets(with_labels(with_session_keys(distinct_by_seq(raw))))


def start_events(raw: DataFrame) -> DataFrame:
    """Prepared 'State start' events."""
    return prepared_events(raw).where(is_state_start())




def session_events(raw: DataFrame, with_keys=with_session_keys) -> DataFrame:
    """Distinct, prepared events of known sessions, hash-partitioned once on (id, do).

    ``with_keys`` adds ``id`` and ``do`` by the study's naming scheme.

    The copies of a row carry the same observation, so removing them per (id, do, seq)
    equals removing them per seq, and every later window or aggregate keyed by the
    session (plus further columns) reuses this one partitioning without a new shuffle.
    """
    keyed = with_keys(raw).where(F.col("id").isNotNull() & F.col("do").isNotNull())
    distinct = keyed.repartition(*KEYS).dropDuplicates([*KEYS, "seq"])
    return with_offsets(with_labels(distinct))


def session_start_events(raw: DataFrame) -> DataFrame:
    """:func:`session_events` that are 'State start' events on the activity or posture track."""
    return session_events(raw).where(is_state_start() & F.col("track").isin(TRACKS))


def ingested_events(raw: DataFrame) -> DataFrame:
    """Typed, keyed, normalised events with a ``quarantined`` flag.

    A row is quarantined when it cannot be placed on a timeline: no session key, no
    label, neither a relative nor an absolute time, or a negative offset.
    """
    ev = prepared_events(raw)
    quarantined = (
        F.col("id").isNull()
        | F.col("do").isNull()
        | F.col("label").isNull()
        | (F.col("offset_s").isNull() & F.col("date_time_absolute").isNull())
        | F.coalesce(F.col("offset_s") < 0, F.lit(False))
    )
    return ev.select(
        "seq", "id", "do",
        F.trim(F.col("event_type")).alias("event_type"),
        "label", "track", "offset_s", "date_time_absolute", "duration_sf",
        blank_to_null("modifier_1").alias("modifier_1"),
        blank_to_null("modifier_2").alias("modifier_2"),
        blank_to_null("modifier_3").alias("modifier_3"),
        quarantined.alias("quarantined"),
    )
