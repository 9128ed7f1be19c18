"""Step logs: points densified, tagged with the quality marker in force, counted per second
and placed on the absolute clock.

Step rows are ordered by ``seq`` within a session; every window partitions on the
session keys, and the step table is hash-partitioned on them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, from_epoch_seconds, observation_keys, parse_offset
from actigrid.operators.runs import explode_runs
from actigrid.plans.common import table
from actigrid.plans.relative import OFFSET_SQL
from actigrid.session import materialize

KEYS = ["id", "do"]


def keyed_steps(spark: SparkSession, root: str) -> DataFrame:
    """Step log rows with (id, do) from the observation, partitioned by session."""
    raw = table(spark, root, "step_events")
    id_, do = observation_keys("observation")
    return raw.withColumns({"id": id_, "do": do}).repartition(*KEYS)


def _marker(behavior: F.Column) -> F.Column:
    """A quality marker's canonical spelling."""
    t = F.trim(behavior)
    low = F.lower(t)
    return F.when(low == "non-codeable", F.lit("Non-codeable")).when(low == "codable", F.lit("Codable")).otherwise(t)


def _is_step(behavior: F.Column) -> F.Column:
    return F.coalesce(F.lower(F.trim(behavior)) == "step", F.lit(False))


def densify_points(spark: SparkSession, root: str) -> DataFrame:
    """Original step rows plus one generated row per missing second, label carried."""
    rows = keyed_steps(spark, root).select(
        *KEYS, "seq", F.floor(parse_offset("time_relative_hms")).cast("bigint").alias("second"),
        F.col("behavior").alias("label"), "event_type",
    )
    w = Window.partitionBy(*KEYS).orderBy(F.col("second"), F.col("seq"))
    gaps = rows.withColumn("_next", F.lead("second").over(w)).where(F.col("_next") > F.col("second") + 1)
    gaps = gaps.select(
        *KEYS, (F.col("second") + 1).alias("start"), (F.col("_next") - 1).alias("end"), "label"
    )
    generated = explode_runs(gaps, tick="second").select(
        *KEYS, "second", F.lit(None).cast("bigint").alias("seq"), "label",
        F.lit("State point").alias("event_type"), F.lit(True).alias("generated"),
    )
    original = rows.withColumn("generated", F.lit(False))
    return original.unionByName(generated)


def tagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """All step-log rows of known sessions with ``is_step``, ``quality`` in force (the latest
    earlier marker in seq order), ``offset_s`` from the hundredths text, and two
    session-wide values: the last marker and the anchor (epoch second of offset 0)."""
    rows = keyed_steps(spark, root)
    w = Window.partitionBy(*KEYS).orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = _is_step(F.col("behavior"))
    offset = parse_offset("time_relative_hmsf")
    origin = F.timestamp_add("MICROSECOND", -F.round(offset * 1_000_000).cast("bigint"), F.col("date_time_absolute"))
    marker = F.when(~step, _marker(F.col("behavior")))
    return rows.select(
        *KEYS, "seq", "behavior",
        step.alias("is_step"),
        F.last(marker, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("quality"),
        offset.alias("offset_s"),
        F.last(marker, ignorenulls=True).over(whole).alias("last_marker"),
        F.min(F.when(step & offset.isNotNull(), epoch_seconds(origin))).over(whole).alias("anchor_s"),
    )


def tag_steps_with_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per step with the quality marker in force before it."""
    return tagged_rows(spark, root).where("is_step").select(*KEYS, "seq", "offset_s", "quality")


def step_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the per-second step count with the quality in force, and the session anchor
    (materialized: the merge jobs read them from several branches)."""
    return materialize(_step_runs(spark, root))


def _step_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the per-second step count with the quality in force, and the session anchor.

    Seconds run from 1 (0 when a step falls there) to the last step second. A second's
    quality is the first step's quality of the next later second with steps; the last
    step second takes the session's last marker.
    """
    per_sec = (
        tagged_rows(spark, root)
        .where(F.col("is_step") & F.col("offset_s").isNotNull() & F.col("id").isNotNull() & F.col("do").isNotNull())
        .withColumn("_sec", F.floor("offset_s").cast("bigint"))
        .groupBy(*KEYS, "_sec")
        .agg(
            F.count(F.lit(1)).alias("_n"), F.min_by("quality", "seq").alias("_q"),
            F.first("last_marker").alias("_last_marker"), F.first("anchor_s").alias("anchor_s"),
        )
    )
    w = Window.partitionBy(*KEYS).orderBy("_sec")
    per_sec = per_sec.withColumns(
        {"_next_sec": F.lead("_sec").over(w), "_next_q": F.lead("_q").over(w), "_prev_sec": F.lag("_sec").over(w)}
    )
    on_second = F.struct(
        F.col("_sec").alias("start"), F.col("_sec").alias("end"), F.col("_n").cast("bigint").alias("steps"),
        F.when(F.col("_next_sec").isNull(), F.col("_last_marker")).otherwise(F.col("_next_q")).alias("quality"),
    )
    # Seconds before a step second take that second's first quality.
    before = F.struct(
        F.coalesce(F.col("_prev_sec") + 1, F.lit(1)).cast("bigint").alias("start"),
        (F.col("_sec") - 1).alias("end"), F.lit(0).cast("bigint").alias("steps"), F.col("_q").alias("quality"),
    )
    return per_sec.select(*KEYS, "anchor_s", F.explode(F.array(on_second, before)).alias("_r")).select(
        *KEYS, "anchor_s", "_r.start", "_r.end", "_r.steps", "_r.quality"
    ).where(F.col("end") >= F.col("start"))


def count_step_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the per-second step count: keys, start, end (seconds), steps, quality."""
    return _step_runs(spark, root).select(*KEYS, "start", "end", "steps", "quality")


def count_steps_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Steps per session second, zero-filled, with the quality in force."""
    return explode_runs(_step_runs(spark, root), tick="second").select(*KEYS, "second", "steps", "quality")


def repaired_quality() -> F.Column:
    """'Non-codeable' seconds with at least one step count as 'Codable'."""
    return F.when((F.col("quality") == "Non-codeable") & (F.col("steps") >= 1), F.lit("Codable")).otherwise(F.col("quality"))


def timeline_from_runs(runs: DataFrame) -> DataFrame:
    """Step timeline rows (absolute clock, repaired quality) from :func:`step_runs`."""
    out = explode_runs(runs.where(F.col("anchor_s").isNotNull()), tick="second")
    return out.select(
        *KEYS, "second", from_epoch_seconds(F.col("anchor_s") + F.col("second")).alias("ts"),
        "steps", repaired_quality().alias("quality"),
    )


def step_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per-second step counts on the absolute clock; non-codeable seconds with steps become codable."""
    return timeline_from_runs(_step_runs(spark, root))


# Independent SQL statement (DuckDB dialect) of the per-second step count, over the
# tables registered as views by name: a generated grid with an as-of join looking
# forward to the next step second, where the job builds runs. The tests compare the two.

COUNT_STEPS_PER_SECOND_SQL = """
WITH r AS (
  SELECT seq, behavior,
         TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[2]) AS BIGINT) AS id,
         TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[3]) AS BIGINT) AS "do",
         coalesce(lower(trim(behavior)) = 'step', false) AS is_step,
         CASE WHEN lower(trim(behavior)) = 'non-codeable' THEN 'Non-codeable'
              WHEN lower(trim(behavior)) = 'codable' THEN 'Codable' ELSE trim(behavior) END AS marker,
         {offset} AS offset_s
  FROM step_events
),
k AS (SELECT * FROM r WHERE id IS NOT NULL AND "do" IS NOT NULL),
tagged AS (
  SELECT *, last_value(CASE WHEN NOT is_step THEN marker END IGNORE NULLS)
              OVER (PARTITION BY id, "do" ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS quality
  FROM k
),
last_marker AS (SELECT id, "do", arg_max(marker, seq) AS m FROM k WHERE NOT is_step GROUP BY id, "do"),
per_sec AS (
  SELECT id, "do", CAST(floor(offset_s) AS BIGINT) AS sec, count(*) AS n, arg_min_null(quality, seq) AS q
  FROM tagged WHERE is_step AND offset_s IS NOT NULL GROUP BY id, "do", floor(offset_s)
),
g AS (SELECT id, "do", CASE WHEN min(sec) = 0 THEN 0 ELSE 1 END AS g0, max(sec) AS g1 FROM per_sec GROUP BY id, "do"),
grid AS (SELECT id, "do", g1, unnest(generate_series(g0, g1)) AS second FROM g)
SELECT grid.id, grid."do", grid.second, coalesce(here.n, 0) AS steps,
       CASE WHEN grid.second = grid.g1 THEN lm.m ELSE nxt.q END AS quality
FROM grid
ASOF LEFT JOIN per_sec nxt ON grid.id = nxt.id AND grid."do" = nxt."do" AND nxt.sec > grid.second
LEFT JOIN per_sec here ON grid.id = here.id AND grid."do" = here."do" AND grid.second = here.sec
LEFT JOIN last_marker lm ON grid.id = lm.id AND grid."do" = lm."do"
""".replace("{offset}", "(" + OFFSET_SQL.format(t="time_relative_hmsf") + ")")
