"""Profiles and data-quality audits of the behaviour log, its grid and the ground truth.

Every audit is one or two aggregations with partial (map-side) aggregation; grid audits
read the run-length grid, so their cost follows events rather than seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import blank_to_null, parse_offset
from actigrid.operators.codebooks import encode
from actigrid.operators.events import is_state_start, prepared_events
from actigrid.operators.expand import event_bounds
from actigrid.operators.quantiles import quantiles
from actigrid.plans import absolute
from actigrid.plans.common import table
from actigrid.plans.relative import code_postures

KEYS = ["id", "do"]
TEXT_COLUMNS = ["event_type", "behavior", "modifier_1", "modifier_2", "modifier_3"]
HISTOGRAM_BINS = 30
TOP_N = 10
# Postures that imply their own intensity, so a missing modifier is expected.
SELF_INTENSITY_POSTURES = ["sitting", "lying", "kneel_squat", "stand", "stretch"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return prepared_events(table(spark, root, "behavior_events"))


def _starts(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root).where(is_state_start())


def frequencies(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value of ``col``, NULL as its own value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))  # one row
    return counts.join(F.broadcast(total)).withColumn("share", F.col("n") / F.col("_total")).drop("_total")


def label_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each normalised label among start events."""
    return frequencies(_starts(spark, root).select("label"), "label")


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.column_name", "_kv.value")


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Long table of value counts for the log's text columns, values as given."""
    long = _unpivot_text(_events(spark, root), TEXT_COLUMNS)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share per column over the log as delivered."""
    raw = table(spark, root, "behavior_events")
    cols = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = agg.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("_kv"),
    )
    return long.select(
        "_kv.column_name", F.col("_kv.nulls").cast("bigint").alias("nulls"), F.try_divide("_kv.nulls", "_rows").alias("share")
    )


def duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution summary of start-event durations per track."""
    d = F.col("duration_sf")
    starts = _starts(spark, root).select("track", "duration_sf")
    points = quantiles(starts, ["track"], "duration_sf", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 60.0)
    points = points.withColumnRenamed("track", "_track")
    stats = starts.groupBy("track").agg(
        F.count(d).cast("bigint").alias("n"),
        F.count_if(d.isNull()).cast("bigint").alias("missing"),
        F.count_if(d <= 0).cast("bigint").alias("non_positive"),
        F.avg(d).alias("mean"), F.stddev_samp(d).alias("stddev"), F.min(d).alias("min"),
        F.max(d).alias("max"),
    )
    return stats.join(points, F.col("track").eqNullSafe(F.col("_track")), "left").select(
        "track", "n", "missing", "non_positive", "mean", "stddev", "min", "p05", "p50", "p95", "max"
    )


def approx_duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per track (bounded memory per group)."""
    d = F.col("duration_sf")
    q = F.percentile_approx(d, [0.05, 0.5, 0.95], 10000)
    return _starts(spark, root).groupBy("track").agg(F.count(d).cast("bigint").alias("n"), q.alias("_q")).select(
        "track", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-null values and their number for the coded columns."""
    ev = _events(spark, root)
    cols = ["event_type", "modifier_1", "modifier_2", "modifier_3", "label"]
    long = _unpivot_text(ev, cols).where(F.col("value").isNotNull()).distinct()
    return long.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("values"), F.count(F.lit(1)).cast("bigint").alias("n_values")
    )


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins of positive start-event durations, empty bins included.

    The bounds are one aggregate row fetched first; the bins are then a plain
    expression of each value and one grouped count, with no join of values to bounds.
    """
    vals = _starts(spark, root).where(F.col("duration_sf") > 0).select(F.col("duration_sf").alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    schema = "bin bigint, lo double, hi double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / HISTOGRAM_BINS
    if hi == lo:
        binned = F.lit(1)
    else:
        binned = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(HISTOGRAM_BINS))
    counts = vals.groupBy(binned.cast("bigint").alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    grid = spark.range(1, HISTOGRAM_BINS + 1).select(
        F.col("id").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("hi"),
    )
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _bounded(spark: SparkSession, root: str) -> DataFrame:
    return event_bounds(_starts(spark, root).where(F.col("date_time_absolute").isNotNull()))


def span_vs_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per session, summed durations against the inclusive span of event starts.

    Events without a session key form a group of their own."""
    agg = _bounded(spark, root).groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        (F.max("start_s") - F.min("start_s") + 1).cast("bigint").alias("span_s"),
        F.sum("duration_sf").alias("duration_s"),
    )
    return agg.withColumn("ratio", F.col("duration_s") / F.col("span_s"))


def estimate_grid_size(spark: SparkSession, root: str) -> DataFrame:
    """Rounded-up duration seconds per session, plus a total row with NULL keys.

    Events without a session key count in the total only."""
    b = _bounded(spark, root).where(F.col("duration_sf").isNotNull()).select(
        *KEYS, F.ceil("duration_sf").cast("bigint").alias("_s")
    )
    sums = b.groupingSets([[F.col("id"), F.col("do")], []], "id", "do").agg(F.sum("_s").cast("bigint").alias("seconds"), F.grouping_id().alias("_all"))
    return sums.where((F.col("_all") > 0) | (F.col("id").isNotNull() & F.col("do").isNotNull())).drop("_all")


def session_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last instant, row count and length of each session's absolute-time events."""
    ev = _events(spark, root).where(
        F.col("id").isNotNull() & F.col("do").isNotNull() & F.col("date_time_absolute").isNotNull()
    )
    agg = ev.groupBy(*KEYS).agg(
        F.min("date_time_absolute").alias("first_ts"), F.max("date_time_absolute").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return agg.withColumn("length_s", F.timestamp_diff("MICROSECOND", "first_ts", "last_ts") / 1_000_000.0)


def conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many time and number values convert, their range, and negative values."""
    ev = _events(spark, root)
    specs = {
        "time_relative_hms": (blank_to_null("time_relative_hms").isNotNull(), parse_offset("time_relative_hms")),
        "time_relative_sf": (F.col("time_relative_sf").isNotNull(), F.when(~F.isnan("time_relative_sf"), F.col("time_relative_sf"))),
        "duration_sf": (F.col("duration_sf").isNotNull(), F.when(~F.isnan("duration_sf"), F.col("duration_sf"))),
    }
    aggs = []
    for c, (present, value) in specs.items():
        aggs += [
            F.count_if(present).alias(f"{c}__p"), F.count(value).alias(f"{c}__c"),
            F.min(value).cast("string").alias(f"{c}__lo"), F.max(value).cast("string").alias(f"{c}__hi"),
            F.count_if(value < 0).alias(f"{c}__neg"),
        ]
    t = F.col("date_time_absolute")
    aggs += [
        F.count(t).alias("date_time_absolute__p"), F.count(t).alias("date_time_absolute__c"),
        F.min(t).cast("string").alias("date_time_absolute__lo"), F.max(t).cast("string").alias("date_time_absolute__hi"),
        F.lit(0).alias("date_time_absolute__neg"),
    ]
    row = ev.agg(*aggs)
    names = [*specs, "date_time_absolute"]
    long = row.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"{c}__p").cast("bigint").alias("present"),
                F.col(f"{c}__c").cast("bigint").alias("converted"), F.col(f"{c}__lo").alias("min_value"),
                F.col(f"{c}__hi").alias("max_value"), F.col(f"{c}__neg").cast("bigint").alias("negatives"),
            )
            for c in names
        ])).alias("_r")
    ).select("_r.*")
    return long.select(
        "column_name", "present", "converted",
        F.when(F.col("present") > 0, F.col("converted") / F.col("present")).alias("share"),
        "min_value", "max_value", "negatives",
    )


def audit_session_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows, copy rows and distinct observation spellings per parsed (id, do)."""
    return _events(spark, root).groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("is_copy")).cast("bigint").alias("copy_rows"),
        F.count_distinct("observation").cast("bigint").alias("names"),
    )


def missing_modifiers(spark: SparkSession, root: str) -> DataFrame:
    """Per posture label, start events without an intensity modifier where one is expected."""
    ev = _starts(spark, root).where(F.col("track") == "posture")
    ev = encode(ev, "label", table(spark, root, "posture_codebook"), {"_code": "code"})
    ev = ev.where(~F.coalesce(F.col("_code").isin(SELF_INTENSITY_POSTURES), F.lit(False)))
    missing = blank_to_null("modifier_2").isNull()
    agg = ev.groupBy("label").agg(
        F.count_if(missing).cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("total")
    )
    return agg.where(F.col("n") > 0)


def _grid_stats(spark: SparkSession, root: str) -> DataFrame:
    runs = absolute.as_of_coverage_runs(spark, root)
    length = F.col("end") - F.col("start") + 1
    return runs.groupBy(*KEYS).agg(
        F.sum(length).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("label").isNotNull(), length).otherwise(0)).cast("bigint").alias("labelled"),
        (F.max("end") - F.min("start") + 1).cast("bigint").alias("span"),
    )


def check_contiguity(spark: SparkSession, root: str) -> DataFrame:
    """Whether each session's absolute-time grid steps exactly one second everywhere.

    The grid's runs are disjoint, so it is gap-free exactly when their lengths add up
    to the span from first to last second.
    """
    g = _grid_stats(spark, root)
    return g.select(
        *KEYS, "rows", "span", (F.col("rows") == F.col("span")).alias("contiguous"),
        (F.col("rows") - F.col("span")).alias("extra"),
    )


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled seconds per session of the absolute-time grid."""
    g = _grid_stats(spark, root)
    return g.select(*KEYS, F.col("rows").alias("seconds"), "labelled", (F.col("labelled") / F.col("rows")).alias("coverage"))


def top_sessions_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """The ten sessions with the lowest label coverage."""
    return label_coverage(spark, root).orderBy("coverage", "id", "do").limit(TOP_N).select(*KEYS, "coverage")


def top_labels_with_other(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent posture codes and one 'Other' row for the rest."""
    counts = code_postures(spark, root).where(F.col("code").isNotNull()).groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    w = Window.partitionBy().orderBy(F.col("n").desc(), F.col("code"))
    ranked = counts.withColumns({"_rank": F.row_number().over(w), "_total": F.sum("n").over(Window.partitionBy())})
    top = ranked.where(F.col("_rank") <= TOP_N).select("code", "n", (F.col("n") / F.col("_total")).alias("share"))
    rest = ranked.where(F.col("_rank") > TOP_N).groupBy().agg(
        F.sum("n").cast("bigint").alias("n"), F.first("_total").alias("_total")
    ).where(F.col("n").isNotNull())
    other = rest.select(F.lit("Other").alias("code"), "n", (F.col("n") / F.col("_total")).alias("share"))
    return top.unionByName(other)


def approx_distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct normalised labels per participant (HyperLogLog, 1% error)."""
    ev = _events(spark, root).where(F.col("id").isNotNull())
    return ev.groupBy("id").agg(F.approx_count_distinct("label", 0.01).cast("bigint").alias("n_labels"))


def missing_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ground-truth seconds without a posture, per session and per participant."""
    cs = table(spark, root, "coded_seconds").where(blank_to_null("primary_posture").isNull())
    per = cs.groupBy("id", "do_session").agg(F.count(F.lit(1)).cast("bigint").alias("missing"))
    return per.withColumn("sessions_of_id", F.count(F.lit(1)).over(Window.partitionBy("id")).cast("bigint"))


def profile_events(spark: SparkSession, root: str) -> DataFrame:
    """A one-table profile of the raw log and its absolute-time grid, as (metric, value)."""
    raw = table(spark, root, "behavior_events")
    ev = _events(spark, root)
    grid = _grid_stats(spark, root)
    raw_m = raw.agg(F.count(F.lit(1)).alias("rows"))
    ev_m = ev.agg(
        F.count(F.lit(1)).alias("distinct_seq"),
        F.count_if(F.col("id").isNull() | F.col("do").isNull()).alias("unkeyed_rows"),
        F.count_if(F.col("is_copy")).alias("copy_rows"),
        F.count_if(F.col("bad")).alias("unreadable_offsets"),
        F.count_if(F.col("label").isNull()).alias("missing_labels"),
        F.count_if(F.col("duration_sf") < 0).alias("negative_durations"),
    )
    grid_m = grid.agg(
        F.count(F.lit(1)).alias("grid_sessions"),
        F.count_if(F.col("rows") != F.col("span")).alias("non_contiguous_sessions"),
        F.sum("rows").alias("grid_seconds"),
        (F.sum("labelled") / F.sum("rows")).alias("grid_coverage"),
    )
    parts = [_long_metrics(m) for m in (raw_m, ev_m, grid_m)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _long_metrics(row: DataFrame) -> DataFrame:
    """A one-row aggregate as (metric, value) rows."""
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in row.columns])).alias("_m")
    ).select("_m.metric", "_m.value")


# Independent SQL statements (DuckDB dialect) of some jobs above, over the tables
# registered as views by name; the tests compare each job with its statement.

NULL_PROFILE_SQL = """
UNPIVOT (SELECT count(*) FILTER (WHERE seq IS NULL) AS seq,
                count(*) FILTER (WHERE observation IS NULL) AS observation,
                count(*) FILTER (WHERE event_type IS NULL) AS event_type,
                count(*) FILTER (WHERE behavior IS NULL) AS behavior,
                count(*) FILTER (WHERE modifier_1 IS NULL) AS modifier_1,
                count(*) FILTER (WHERE modifier_2 IS NULL) AS modifier_2,
                count(*) FILTER (WHERE modifier_3 IS NULL) AS modifier_3,
                count(*) FILTER (WHERE comment IS NULL) AS comment,
                count(*) FILTER (WHERE date_time_absolute IS NULL) AS date_time_absolute,
                count(*) FILTER (WHERE time_relative_hms IS NULL) AS time_relative_hms,
                count(*) FILTER (WHERE time_relative_sf IS NULL) AS time_relative_sf,
                count(*) FILTER (WHERE duration_sf IS NULL) AS duration_sf
         FROM behavior_events)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""

NULL_PROFILE_SHARE_SQL = f"""
SELECT column_name, nulls, nulls / (SELECT count(*) FROM behavior_events) AS share FROM ({NULL_PROFILE_SQL})
"""

CATEGORY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM behavior_events)
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS n FROM e GROUP BY 2
UNION ALL SELECT 'behavior', behavior, count(*) FROM e GROUP BY 2
UNION ALL SELECT 'modifier_1', modifier_1, count(*) FROM e GROUP BY 2
UNION ALL SELECT 'modifier_2', modifier_2, count(*) FROM e GROUP BY 2
UNION ALL SELECT 'modifier_3', modifier_3, count(*) FROM e GROUP BY 2
"""

MISSING_BY_SESSION_SQL = """
WITH m AS (SELECT id, do_session, count(*) AS missing FROM coded_seconds
           WHERE primary_posture IS NULL OR trim(primary_posture) = '' GROUP BY id, do_session)
SELECT id, do_session, missing, count(*) OVER (PARTITION BY id) AS sessions_of_id FROM m
"""

SESSION_SPANS_SQL = """
WITH e AS (SELECT DISTINCT * FROM behavior_events),
     k AS (SELECT TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[2]) AS BIGINT) AS id,
                  TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[3]) AS BIGINT) AS "do",
                  date_time_absolute FROM e)
SELECT id, "do", min(date_time_absolute) AS first_ts, max(date_time_absolute) AS last_ts, count(*) AS rows,
       epoch_us(max(date_time_absolute)) / 1e6 - epoch_us(min(date_time_absolute)) / 1e6 AS length_s
FROM k WHERE id IS NOT NULL AND "do" IS NOT NULL AND date_time_absolute IS NOT NULL GROUP BY id, "do"
"""

DURATION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM behavior_events),
     l AS (SELECT lower(trim(regexp_replace(replace(replace(behavior, '–', '-'), '—', '-'), '\\s+', ' ', 'g'))) AS label,
                  duration_sf FROM e WHERE lower(trim(event_type)) = 'state start'),
     t AS (SELECT CASE WHEN label IS NULL THEN NULL
                       WHEN trim(split_part(label, '-', 1)) IN ('sl','pc','ha','ca','wrk','edu','org','pur','eat','les','ex','trav','other') THEN 'activity'
                       WHEN trim(split_part(label, '-', 1)) IN ('sb','la','wa','sp') OR label = 'private/not coded' THEN 'posture'
                       ELSE 'none' END AS track, duration_sf AS d FROM l)
SELECT track, count(d) AS n, count(*) FILTER (WHERE d IS NULL) AS missing, count(*) FILTER (WHERE d <= 0) AS non_positive,
       avg(d) AS mean, stddev_samp(d) AS stddev, min(d) AS min,
       quantile_cont(d, 0.05) AS p05, quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.95) AS p95, max(d) AS max
FROM t GROUP BY track
"""

LABEL_FREQUENCIES_SQL = """
WITH l AS (SELECT {label} AS label FROM (SELECT DISTINCT * FROM behavior_events) WHERE lower(trim(event_type)) = 'state start')
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY label
"""
