"""Parts and coarser editions of the coded timeline, worked out from its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, from_epoch_seconds
from actigrid.operators.runs import explode_runs
from actigrid.plans.relative import timeline_runs, timeline_seconds
from actigrid.session import materialize

KEYS = ["id", "do"]
PAGE_ROWS = 1000
EPOCH_S = 30


def positioned(runs: DataFrame) -> DataFrame:
    """The runs with ``position``, the number of timeline rows before them in order of id, do and tick.

    Lengths are summed up in three steps (participants, a participant's sessions, a session's runs),
    so nothing is sorted as a whole; one task sees a number per participant, never runs or seconds.
    """
    sessions = runs.groupBy(*KEYS).agg(F.sum(F.col("end") - F.col("start") + 1).alias("rows"))
    people = sessions.groupBy("id").agg(F.sum("rows").alias("rows"))

    def before(w) -> F.Column:
        return F.coalesce(F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    people = people.select("id", before(Window.orderBy("id")).alias("_people"))
    sessions = sessions.select(*KEYS, before(Window.partitionBy("id").orderBy("do")).alias("_sessions")).join(people, "id")
    runs = runs.withColumn("rows", F.col("end") - F.col("start") + 1)
    runs = runs.withColumn("_runs", before(Window.partitionBy(*KEYS).orderBy("start"))).join(sessions, KEYS)
    return runs.withColumn("position", F.col("_people") + F.col("_sessions") + F.col("_runs")).drop("_people", "_sessions", "_runs", "rows")


def page(runs: DataFrame, first: int, rows: int = PAGE_ROWS) -> DataFrame:
    """The timeline rows from position ``first`` on, at most ``rows`` of them; fewer at the end."""
    skipped = F.col("start") - F.col("position") + first  # the tick that position ``first`` would have
    on_page = positioned(runs).withColumns({
        "start": F.greatest("start", skipped), "end": F.least("end", skipped + (rows - 1)),
        "position": F.greatest("position", F.lit(first)),
    }).where("end >= start")
    starts = on_page.select(*KEYS, "start", "end", "position")
    seconds = timeline_seconds(on_page.drop("position")).join(starts, KEYS).where("tick between start and end")
    return seconds.withColumn("position", F.col("position") + F.col("tick") - F.col("start")).drop("start", "end")


def timeline_page(spark: SparkSession, root: str) -> DataFrame:
    """A page from the middle of the two-track timeline."""
    runs = materialize(timeline_runs(spark, root))
    total = runs.agg(F.sum(F.col("end") - F.col("start") + 1)).first()[0] or 0
    return page(runs, total // 2).select("position", *KEYS, "tick", "date_time", "activity_type", "posture")


def coarser(runs: DataFrame, width: int = EPOCH_S) -> DataFrame:
    """Clock epochs of ``width`` seconds from runs with a ``start_ts``.

    A run's part of an epoch follows from where both begin and end, so no second is made. Per
    session and epoch: its ``seconds``, the commonest non-null ``activity_type`` and ``posture``
    (ties to the smaller text), ``sedentary_seconds`` and ``steps``. Sessions without a logged start
    have no place on the clock (see :func:`sessions_without_start`).
    """
    origin = epoch_seconds("start_ts")
    timed = runs.where(F.col("start_ts").isNotNull()).withColumns({"_from": F.col("start") + origin, "_to": F.col("end") + origin})
    timed = timed.withColumns({"start": F.floor(F.col("_from") / width), "end": F.floor(F.col("_to") / width)})
    parts = explode_runs(timed, tick="epoch").withColumn(
        "n", F.least("_to", (F.col("epoch") + 1) * width - 1) - F.greatest("_from", F.col("epoch") * width) + 1
    )
    keys = [*KEYS, "epoch"]
    sums = parts.groupBy(*keys, "activity_type", "posture").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("sed_class").isin("sedentary", "sed_drive"), F.col("n")).otherwise(0)).alias("sedentary"),
        F.sum(F.col("steps") * F.col("n")).alias("steps"),
    )
    for column in ("activity_type", "posture"):  # seconds of each value by itself, whatever the other column holds
        held = F.sum("n").over(Window.partitionBy(*keys, column))
        sums = sums.withColumn(f"_{column}", F.when(F.col(column).isNotNull(), F.struct((-held).alias("n"), F.col(column).alias("value"))))
    return sums.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("seconds"), F.min("_activity_type")["value"].alias("activity_type"), F.min("_posture")["value"].alias("posture"),
        F.sum("sedentary").cast("bigint").alias("sedentary_seconds"), F.sum("steps").cast("bigint").alias("steps"),
    ).select(
        *KEYS, from_epoch_seconds(F.col("epoch") * width).alias("epoch_start"), "seconds", "activity_type", "posture", "sedentary_seconds", "steps"
    )


def epoch_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The two-track timeline in 30-second clock epochs, the resolution of the cycling devices."""
    return coarser(timeline_runs(spark, root))


def sessions_without_start(spark: SparkSession, root: str) -> DataFrame:
    """Timeline sessions that no clock epoch can hold, since the log gives no start, and their seconds."""
    missing = timeline_runs(spark, root).where(F.col("start_ts").isNull())
    return missing.groupBy(*KEYS).agg(F.sum(F.col("end") - F.col("start") + 1).cast("bigint").alias("seconds"))
