"""Run-length timelines and their expansion to one row per tick.

A *run* is a row holding an inclusive integer tick range ``[start, end]`` and a payload
that is constant over it. Timelines are built, merged, filled and coded as runs, whose
number grows with the number of events; they are turned into ticks only at the end.

A corrupt duration can make a single run millions of ticks long. Such runs are first cut
into chunks, the chunks are hash-partitioned, and only then is each chunk expanded, so
one long run is spread over many tasks instead of being generated inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions.time import epoch_zero

# Ticks generated from one chunk of a long run.
DEFAULT_CHUNK = 4096


def expansion_tasks(spark: SparkSession) -> int:
    """Tasks that expand runs: the session's shuffle partitions, or its cores if those are more."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def explode_runs(
    runs: DataFrame,
    start: str = "start",
    end: str = "end",
    tick: str = "tick",
    chunk: int = DEFAULT_CHUNK,
    drop_bounds: bool = True,
    origin: Column | None = None,
    at: str = "ts",
    order: list[str] | None = None,
) -> DataFrame:
    """One row per tick of every non-empty run, the run's payload repeated.

    With ``origin``, the instant of tick 0, ticks are seconds and ``at`` is each one's instant: counted
    up from the chunk's first, which costs far less than adding seconds to an instant in every row.

    Every run is cut into chunks, and the chunks are spread over the tasks that expand them. The
    number of tasks is explicit: chunks are few bytes, so adaptive execution would otherwise merge
    them into one partition, whose task would then make every tick. All columns decide on the task,
    since many sessions have runs with the same bounds, above all from tick 0.

    With ``order``, columns within whose values runs are disjoint, the rows come sorted by these and the
    tick over all tasks. Chunks are sorted, not ticks; ``runs`` are read twice and should be stored.
    """
    s, e = F.col(start), F.col(end)
    chunks = runs.where(e >= s).withColumn("_lo", F.explode(F.sequence(s, e, F.lit(chunk).cast(runs.schema[start].dataType))))
    if order is None:
        chunks = chunks.repartition(expansion_tasks(runs.sparkSession), *[F.col(f"`{c}`") for c in chunks.columns])
    else:
        chunks = chunks.repartitionByRange(expansion_tasks(runs.sparkSession), *order, "_lo").sortWithinPartitions(*order, "_lo")
    return _ticks(chunks, start, end, tick, chunk, drop_bounds, origin, at)


def _ticks(chunks: DataFrame, start: str, end: str, tick: str, chunk: int, drop_bounds: bool, origin: Column | None, at: str) -> DataFrame:
    """The ticks of every chunk, in the order of the chunks."""
    last = F.least(F.col(end), F.col("_lo") + (chunk - 1))
    if origin is None:
        out = chunks.withColumn(tick, F.explode(F.sequence(F.col("_lo"), last)))
    else:
        first = F.timestamp_add("SECOND", F.col("_lo"), F.coalesce(origin, epoch_zero()))
        seconds = F.sequence(first, F.timestamp_add("SECOND", last - F.col("_lo"), first), F.expr("INTERVAL '1' SECOND"))
        out = chunks.withColumn("_timed", origin.isNotNull()).select("*", F.posexplode(seconds).alias("_at", at))
        out = out.withColumns({tick: F.col("_lo") + F.col("_at"), at: F.when(F.col("_timed"), F.col(at))}).drop("_at", "_timed")
    return out.drop("_lo", start, end) if drop_bounds else out.drop("_lo")


def overlaps(runs: DataFrame, block: int = DEFAULT_CHUNK) -> DataFrame:
    """Disjoint runs of the ticks that any of the given runs hold, with the number ``_n`` of runs that hold them.

    Runs are cut at whole blocks of ticks. A block has at most one bound per tick, however many runs meet there.
    """
    number = F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(F.col("end") / block))).alias("_block")
    parts = runs.select("start", "end", number)
    first, after = F.greatest("start", F.col("_block") * block), F.least(F.col("end"), F.col("_block") * block + (block - 1)) + 1
    bounds = F.explode(F.array(F.struct(first.alias("start"), F.lit(1).alias("step")), F.struct(after.alias("start"), F.lit(-1).alias("step"))))
    bounds = parts.select("_block", bounds.alias("_b")).groupBy("_block", "_b.start").agg(F.sum("_b.step").alias("_step"))
    along = Window.partitionBy("_block").orderBy("start")
    return bounds.select("start", (F.lead("start").over(along) - 1).alias("end"), F.sum("_step").over(along).alias("_n")).where("_n > 0")
