"""Session log normalisation and session-level lookups.

The session log has one row per logged session (``id``, ``do``) with date parts and
clock text. Sessions logged twice with different values are *conflicts*: they keep
no instants, so no event is ever anchored to an ambiguous start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.functions import add_seconds, parse_clock_seconds

KEYS = ["id", "do"]


def session_instants(log: DataFrame) -> DataFrame:
    """Per log row: ``start_ts`` and ``stop_ts`` from date parts and clock text.

    An impossible date or unreadable clock gives NULL. A stop clock earlier than the
    start clock falls on the next day.
    """
    start_s = parse_clock_seconds("start_time")
    stop_s = parse_clock_seconds("stop_time")
    day = F.try_make_timestamp_ntz(
        F.col("start_year").cast("int"), F.col("start_month").cast("int"), F.col("start_day").cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return log.withColumns({"_start_s": start_s, "_stop_s": stop_s, "_day": day}).withColumns(
        {
            "start_ts": F.timestamp_add("SECOND", F.col("_start_s"), F.col("_day")),
            "stop_ts": F.timestamp_add(
                "SECOND",
                F.col("_stop_s") + F.when(F.col("_stop_s") < F.col("_start_s"), 86400).otherwise(0),
                F.col("_day"),
            ),
        }
    ).drop("_start_s", "_stop_s", "_day")


def normalize_session_log(log: DataFrame) -> DataFrame:
    """One row per (id, do): start_ts, stop_ts, entries and conflict.

    ``conflict`` is true when the session's rows give more than one distinct
    (start_ts, stop_ts); both instants are then NULL. One aggregation: the least and
    greatest (start, stop) pair differ exactly when there is more than one.
    """
    pair = F.struct(F.col("start_ts").alias("s"), F.col("stop_ts").alias("e"))
    agg = session_instants(log).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("entries"), F.min(pair).alias("_lo"), F.max(pair).alias("_hi")
    )
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(
        *KEYS,
        F.when(~conflict, F.col("_lo.s")).alias("start_ts"),
        F.when(~conflict, F.col("_lo.e")).alias("stop_ts"),
        F.col("entries").cast("bigint").alias("entries"),
        conflict.alias("conflict"),
    )


def attach_session_start(events: DataFrame, sessions: DataFrame, cols=("start_ts",)) -> DataFrame:
    """Left join of session instants on the full key (id, do).

    ``sessions`` must hold one row per key (as :func:`normalize_session_log` gives), so
    the join never multiplies events. ``conflict`` is false for sessions absent from
    the log. Adaptive execution broadcasts the session side when its measured size is
    under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    right = sessions.select(*KEYS, *cols, "conflict")
    return events.join(right, KEYS, "left").withColumn("conflict", F.coalesce(F.col("conflict"), F.lit(False)))


def anchor_offsets(events: DataFrame, sessions: DataFrame, cols=("start_ts",)) -> DataFrame:
    """Start events with a non-negative offset, anchored at their session's logged start.

    ``event_ts`` = start_ts + offset_s (to the microsecond); ``date`` its date; ``tenths``
    the offset in whole tenths of a second. Instants are NULL for sessions that are
    absent from the log, conflicting or without a start.
    """
    ev = events.where(
        F.col("id").isNotNull() & F.col("do").isNotNull() & F.col("offset_s").isNotNull() & (F.col("offset_s") >= 0)
    )
    joined = attach_session_start(ev, sessions, cols)
    return joined.withColumns(
        {
            "event_ts": add_seconds("start_ts", "offset_s"),
            "tenths": F.floor(F.col("offset_s") * 10 + F.lit(1e-6)).cast("bigint"),
        }
    ).withColumn("date", F.to_date("event_ts"))


def number_repeat_sessions(log: DataFrame) -> DataFrame:
    """Name repeated log entries of a session by start time: '_a', '_b', '_b1', '_b2', ...

    A session logged once keeps an empty suffix. Ties in start time are broken by the
    remaining clock text so the numbering is deterministic.
    """
    inst = session_instants(log)
    w_all = Window.partitionBy(*KEYS)
    w = w_all.orderBy(
        F.col("start_ts").asc_nulls_last(), F.col("start_time").asc_nulls_last(),
        F.col("stop_time").asc_nulls_last(),
    )
    n = F.count(F.lit(1)).over(w_all)
    rn = F.row_number().over(w)
    suffix = (
        F.when(n == 1, F.lit(""))
        .when(rn == 1, F.lit("_a"))
        .when(rn == 2, F.lit("_b"))
        .otherwise(F.concat(F.lit("_b"), (rn - 2).cast("string")))
    )
    return inst.select(
        *KEYS, "start_time", "stop_time", "start_ts", "stop_ts",
        rn.cast("bigint").alias("entry"), n.cast("bigint").alias("entries"), suffix.alias("suffix"),
        F.concat(F.col("id").cast("string"), F.lit("_"), F.col("do").cast("string"), suffix).alias("session_name"),
    )
