"""Expansion of state events into per-second timelines, under three rules.

* :func:`carry_forward_runs` - relative offsets; a state holds until the next one starts,
  over a grid bounded by the track's offsets and durations.
* :func:`as_of_runs` - absolute instants; each second takes the latest-started event,
  and is unlabelled once that event has expired.
* :func:`until_next_runs` - anchored instants clipped to the logged session.

Each returns *runs* (inclusive tick ranges, see :mod:`actigrid.operators.runs`); windows
only ever see events, never ticks, so cost grows with events, not with seconds.
All windows partition on the session keys plus extra columns, so one hash partitioning
on the session keys serves every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds

KEYS = ["id", "do"]


def carry_forward_runs(
    events: DataFrame,
    keys: list[str],
    t: str = "offset_s",
    duration: str = "duration_sf",
    seq: str = "seq",
    payload: tuple[str, ...] = ("label",),
    modifier: str | None = "modifier_2",
) -> DataFrame:
    """Runs of the carry-forward expansion, one per surviving event.

    Per ``keys`` group the grid runs from ceil(min t) (0 when that minimum is below
    0.001) to floor(max(t + duration, t)), at least one tick. Within one second only the
    event with the largest (t, seq) survives; each tick takes the surviving event whose
    floor(t) is the largest not after it. ``modifier`` becomes the latest non-null value
    among surviving events so far (an event without one inherits the previous one).
    Columns: keys, start, end, grid_start, late (group starts after 0.001), payload, modifier.
    """
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(F.col(t), F.col(seq))
    sec = F.floor(F.col(t)).cast("bigint")
    ev = events.select(
        *keys, seq, t, *payload, *([modifier] if modifier else []),
        sec.alias("_sec"),
        F.min(t).over(w_all).alias("_min"),
        F.max(F.greatest(F.col(t) + F.coalesce(F.col(duration), F.lit(0.0)), F.col(t))).over(w_all).alias("_max"),
    )
    survivors = ev.withColumn("_next_in", F.lead("_sec").over(w)).where(
        F.col("_next_in").isNull() | (F.col("_next_in") != F.col("_sec"))
    )
    grid_start = F.when(F.col("_min") < 0.001, F.lit(0)).otherwise(F.ceil(F.col("_min"))).cast("bigint")
    grid_end = F.greatest(F.floor(F.col("_max")).cast("bigint"), grid_start)
    extra = {}
    if modifier:
        extra[modifier] = F.last(modifier, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    runs = survivors.withColumns(
        {"_next": F.lead("_sec").over(w), "grid_start": grid_start, "_grid_end": grid_end, **extra}
    )
    return runs.select(
        *keys,
        F.greatest(F.col("_sec"), F.col("grid_start")).alias("start"),
        F.coalesce(F.col("_next") - 1, F.col("_grid_end")).alias("end"),
        "grid_start",
        (F.col("_min") >= 0.001).alias("late"),
        *payload,
        *([modifier] if modifier else []),
    )


def event_bounds(events: DataFrame, ts: str = "date_time_absolute", duration: str = "duration_sf") -> DataFrame:
    """Add ``start_s`` (instant floored to the second, as epoch seconds) and the inclusive
    ``end_s`` = start_s + ceil(duration), a null duration counting as 0."""
    start = epoch_seconds(ts)
    return events.withColumns({"start_s": start}).withColumn(
        "end_s", F.col("start_s") + F.ceil(F.coalesce(F.col(duration), F.lit(0.0))).cast("bigint")
    )


def as_of_runs(
    events: DataFrame,
    keys: list[str],
    seq: str = "seq",
    payload: tuple[str, ...] = ("label", "modifier"),
) -> DataFrame:
    """Runs of the as-of expansion with expiry over ``start_s``/``end_s`` events.

    The grid runs from the least start to the greatest end per ``keys`` group. Each tick
    takes the event with the latest start not after it (ties to the larger ``seq``);
    where that event has ended the payload is NULL, even if an earlier event still covers
    the tick. Columns: keys, start, end, payload.
    """
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(F.col("start_s"), F.col(seq))
    ev = events.select(
        *keys, seq, "start_s", "end_s", *payload, F.max("end_s").over(w_all).alias("_grid_end")
    )
    survivors = ev.withColumn("_n", F.lead("start_s").over(w)).where(
        F.col("_n").isNull() | (F.col("_n") != F.col("start_s"))
    )
    bounded = survivors.withColumn("_stop", F.least(F.lead("start_s").over(w) - 1, F.col("_grid_end")))
    covered = F.struct(
        F.col("start_s").alias("start"), F.least(F.col("end_s"), F.col("_stop")).alias("end"),
        *[F.col(c).alias(c) for c in payload],
    )
    expired = F.struct(
        F.greatest(F.col("end_s") + 1, F.col("start_s")).alias("start"), F.col("_stop").alias("end"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in payload],
    )
    out = bounded.select(*keys, F.explode(F.array(covered, expired)).alias("_r")).select(*keys, "_r.*")
    return out.where(F.col("end") >= F.col("start"))


def dominant_per_second(events: DataFrame, keys: list[str], seq: str = "seq") -> DataFrame:
    """One event per ``keys`` group (keys include the second), chosen by time held.

    ``tenth`` is the event's tenth within its second. With mn and mx the least and
    greatest tenth, the earliest event (smallest tenth, then seq) scores mx - mn and
    every other 10 - mx; the highest score wins, ties to the smaller seq.
    """
    w_all = Window.partitionBy(*keys)
    w_first = Window.partitionBy(*keys).orderBy(F.col("tenth"), F.col(seq))
    scored = events.withColumns(
        {
            "_mn": F.min("tenth").over(w_all),
            "_mx": F.max("tenth").over(w_all),
            "_rank": F.row_number().over(w_first),
        }
    ).withColumn(
        "_score", F.when(F.col("_rank") == 1, F.col("_mx") - F.col("_mn")).otherwise(10 - F.col("_mx"))
    )
    w_best = Window.partitionBy(*keys).orderBy(F.col("_score").desc(), F.col(seq))
    return (
        scored.withColumn("_pick", F.row_number().over(w_best))
        .where(F.col("_pick") == 1)
        .drop("_mn", "_mx", "_rank", "_score", "_pick")
    )




def one_per_second(events: DataFrame, keys: list[str], t: str = "offset_s", seq: str = "seq", track: str = "track") -> DataFrame:
    """One event per ``keys`` group (keys include the track and the second): the dominant
    event for postures (:func:`dominant_per_second`), the latest (largest t, then seq)
    for other tracks. One window pass serves both rules."""
    w_all = Window.partitionBy(*keys)
    w_first = Window.partitionBy(*keys).orderBy(F.col("tenth"), F.col(seq))
    scored = events.withColumns(
        {"_mn": F.min("tenth").over(w_all), "_mx": F.max("tenth").over(w_all), "_rank": F.row_number().over(w_first)}
    )
    is_posture = F.col(track) == "posture"
    score = F.when(F.col("_rank") == 1, F.col("_mx") - F.col("_mn")).otherwise(10 - F.col("_mx"))
    k1 = F.when(is_posture, score.cast("double")).otherwise(F.col(t))
    k2 = F.when(is_posture, -F.col(seq)).otherwise(F.col(seq))
    w_best = Window.partitionBy(*keys).orderBy(k1.desc(), k2.desc())
    return (
        scored.withColumn("_pick", F.row_number().over(w_best))
        .where(F.col("_pick") == 1)
        .drop("_mn", "_mx", "_rank", "_pick")
    )


def until_next_runs(events: DataFrame, keys: list[str], order: str = "sec") -> DataFrame:
    """Runs where each event holds until the next event of its group starts.

    ``events`` hold one row per (keys, ``order``) with the session bounds ``lo`` and
    ``hi`` (inclusive). Each event fills [max(sec, lo), min(next sec, hi + 1)); the last
    runs to ``hi``. Empty ranges give no run.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    nxt = F.lead(order).over(w)
    return events.withColumns(
        {
            "start": F.greatest(F.col(order), F.col("lo")),
            "end": F.least(F.coalesce(nxt, F.col("hi") + 1), F.col("hi") + 1) - 1,
        }
    ).where(F.col("end") >= F.col("start"))
