"""Loading and normalising the behaviour log and the session log.

Every job here is a projection of one table plus at most one aggregation or one
broadcastable lookup; the de-duplication of repeated deliveries hashes on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.functions import format_hms, format_hms_key, from_epoch_seconds, observation_keys
from actigrid.operators import sessions as session_ops
from actigrid.operators.events import (
    ingested_events,
    is_state_start,
    prepared_events,
)
from actigrid.operators.expand import event_bounds as bounds_expr
from actigrid.plans.common import table

KEYS = ["id", "do"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return prepared_events(table(spark, root, "behavior_events"))


def ingest_behavior_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed, normalised events, one per seq, with the quarantine flag."""
    return ingested_events(table(spark, root, "behavior_events"))


def derive_session_keys(spark: SparkSession, root: str) -> DataFrame:
    """Participant and observation number parsed from each event's observation name."""
    return _events(spark, root).select("seq", *KEYS, "is_copy")


def normalize_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Relative time text converted to seconds, with unreadable text flagged."""
    return _events(spark, root).select("seq", "offset_s", "bad")


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Canonical label, its prefix and its track."""
    return _events(spark, root).where(F.col("behavior").isNotNull()).select("seq", "label", "prefix", "track")


def normalize_session_log(spark: SparkSession, root: str) -> DataFrame:
    """Start and stop instants per logged session, with conflicting entries flagged."""
    return session_ops.normalize_session_log(table(spark, root, "session_log"))


def lookup_session_start(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed event's logged session start, on the full (id, do) key."""
    ev = _events(spark, root).where(F.col("id").isNotNull() & F.col("do").isNotNull()).select("seq", *KEYS)
    log = normalize_session_log(spark, root)
    return session_ops.attach_session_start(ev, log).select("seq", *KEYS, "start_ts", "conflict")


def session_log_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose log entries disagree, with their entries."""
    return normalize_session_log(spark, root).where("conflict").select(*KEYS, "entries")


def format_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Offsets rendered as H:MM:SS.ff export text and as truncated H:MM:SS key text."""
    ev = _events(spark, root).where(F.col("offset_s").isNotNull() & (F.col("offset_s") >= 0))
    return ev.select("seq", format_hms("offset_s").alias("hms_text"), format_hms_key("offset_s").alias("key_text"))


def event_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Closed whole-second interval covered by each absolute-time start event."""
    ev = _events(spark, root).where(is_state_start() & F.col("date_time_absolute").isNotNull())
    b = bounds_expr(ev)
    return b.select("seq", from_epoch_seconds("start_s").alias("start_ts"), from_epoch_seconds("end_s").alias("end_ts"))


def number_repeat_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Repeated session-log entries named _a, _b, _b1, ... by start time."""
    return session_ops.number_repeat_sessions(table(spark, root, "session_log"))


def session_parts(events: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``part``: 'a' before the session's earliest cut, 'b' from it on, NULL without a
    cut or a time. Cuts are aggregated to one row per session before the join."""
    first_cut = cuts.groupBy(*KEYS).agg(F.min("cut_ts").alias("_cut"))
    j = events.join(first_cut, KEYS, "left")
    part = (
        F.when(F.col("_cut").isNull() | F.col("date_time_absolute").isNull(), F.lit(None).cast("string"))
        .when(F.col("date_time_absolute") < F.col("_cut"), F.lit("a"))
        .otherwise(F.lit("b"))
    )
    return j.withColumn("part", part).drop("_cut")


def split_sessions_at_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Events of cut sessions split into parts a and b at the cut instant."""
    ev = _events(spark, root).where(F.col("id").isNotNull() & F.col("do").isNotNull())
    return session_parts(ev, table(spark, root, "session_cuts")).select("seq", *KEYS, "part")


def step_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id, do) of the step logs."""
    id_, do = observation_keys("observation")
    st = table(spark, root, "step_events").select(id_.alias("id"), do.alias("do"))
    return st.where(F.col("id").isNotNull() & F.col("do").isNotNull()).distinct()


def filter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour events of sessions that have no step coding at all."""
    ev = _events(spark, root).where(F.col("id").isNotNull() & F.col("do").isNotNull()).select("seq", *KEYS)
    return ev.join(step_sessions(spark, root), KEYS, "left_anti")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Session-log keys logged more than once, with surplus and distinct row counts."""
    log = table(spark, root, "session_log")
    full = F.struct(*[F.col(c) for c in log.columns])
    agg = log.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(full).cast("bigint").alias("distinct_rows")
    )
    return agg.where(F.col("rows") > 1).select(
        *KEYS, "rows", (F.col("rows") - 1).alias("surplus"), "distinct_rows", (F.col("distinct_rows") == 1).alias("identical")
    )


# Independent SQL statements (DuckDB dialect) of some jobs above, over the tables
# registered as views by name; the tests compare each job with its statement.

DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM behavior_events)"

DERIVE_SESSION_KEYS_SQL = f"""
WITH e AS (SELECT seq, observation, regexp_split_to_array(trim(observation), '[_-]') AS parts FROM {DISTINCT_EVENTS_SQL})
SELECT seq,
       CASE WHEN regexp_full_match(trim(parts[2]), '[0-9]{{1,18}}') THEN CAST(trim(parts[2]) AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(trim(parts[3]), '[0-9]{{1,18}}') THEN CAST(trim(parts[3]) AS BIGINT) END AS "do",
       contains(lower(observation), 'copy') AS is_copy
FROM e
"""

NORMALIZE_LABELS_SQL = f"""
WITH e AS (
  SELECT seq, lower(trim(regexp_replace(replace(replace(behavior, '–', '-'), '—', '-'), '\\s+', ' ', 'g'))) AS label
  FROM {DISTINCT_EVENTS_SQL} WHERE behavior IS NOT NULL
)
SELECT seq, label, trim(split_part(label, '-', 1)) AS prefix,
       CASE WHEN trim(split_part(label, '-', 1)) IN ('sl','pc','ha','ca','wrk','edu','org','pur','eat','les','ex','trav','other') THEN 'activity'
            WHEN trim(split_part(label, '-', 1)) IN ('sb','la','wa','sp') OR label = 'private/not coded' THEN 'posture'
            ELSE 'none' END AS track
FROM e
"""

DUPLICATE_KEYS_SQL = """
SELECT id, "do", count(*) AS rows, count(*) - 1 AS surplus,
       count(DISTINCT (id, "do", start_month, start_day, start_year, start_time, stop_time)) AS distinct_rows,
       count(DISTINCT (id, "do", start_month, start_day, start_year, start_time, stop_time)) = 1 AS identical
FROM session_log GROUP BY id, "do" HAVING count(*) > 1
"""

EVENT_BOUNDS_SQL = f"""
SELECT seq, date_trunc('second', date_time_absolute) AS start_ts,
       date_trunc('second', date_time_absolute) + to_seconds(CAST(ceil(coalesce(duration_sf, 0)) AS BIGINT)) AS end_ts
FROM {DISTINCT_EVENTS_SQL}
WHERE lower(trim(event_type)) = 'state start' AND date_time_absolute IS NOT NULL
"""

SPLIT_SESSIONS_AT_CUTS_SQL = f"""
WITH k AS ({DERIVE_SESSION_KEYS_SQL}),
     e AS (SELECT d.seq, k.id, k."do", d.date_time_absolute FROM {DISTINCT_EVENTS_SQL} d JOIN k USING (seq)
           WHERE k.id IS NOT NULL AND k."do" IS NOT NULL),
     c AS (SELECT id, "do", min(cut_ts) AS cut FROM session_cuts GROUP BY id, "do")
SELECT e.seq, e.id, e."do",
       CASE WHEN c.cut IS NULL OR e.date_time_absolute IS NULL THEN NULL
            WHEN e.date_time_absolute < c.cut THEN 'a' ELSE 'b' END AS part
FROM e LEFT JOIN c ON e.id = c.id AND e."do" = c."do"
"""

FILTER_SESSIONS_SQL = f"""
WITH k AS ({DERIVE_SESSION_KEYS_SQL}),
     s AS (SELECT DISTINCT
             TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[2]) AS BIGINT) AS id,
             TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[3]) AS BIGINT) AS "do"
           FROM step_events)
SELECT k.seq, k.id, k."do" FROM k
WHERE k.id IS NOT NULL AND k."do" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id = k.id AND s."do" = k."do")
"""

CLOCK_FORMATS_SQL = "['%I:%M:%S %p', '%I:%M %p', '%H:%M:%S', '%H:%M']"

NORMALIZE_SESSION_LOG_SQL = f"""
WITH r AS (
  SELECT id, "do",
         TRY_CAST(printf('%04d-%02d-%02d', start_year, start_month, start_day) AS DATE) AS day,
         try_strptime(upper(trim(regexp_replace(start_time, '\\s+', ' ', 'g'))), {CLOCK_FORMATS_SQL}) AS s_clock,
         try_strptime(upper(trim(regexp_replace(stop_time, '\\s+', ' ', 'g'))), {CLOCK_FORMATS_SQL}) AS e_clock
  FROM session_log
),
i AS (
  SELECT id, "do",
         day + (s_clock - date_trunc('day', s_clock)) AS start_ts,
         day + (e_clock - date_trunc('day', e_clock))
             + CASE WHEN (e_clock - date_trunc('day', e_clock)) < (s_clock - date_trunc('day', s_clock)) THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS stop_ts
  FROM r
)
SELECT id, "do",
       CASE WHEN count(DISTINCT (start_ts, stop_ts)) = 1 THEN any_value(start_ts) END AS start_ts,
       CASE WHEN count(DISTINCT (start_ts, stop_ts)) = 1 THEN any_value(stop_ts) END AS stop_ts,
       count(*) AS entries,
       count(DISTINCT (start_ts, stop_ts)) > 1 AS conflict
FROM i GROUP BY id, "do"
"""

NORMALIZE_OFFSETS_SQL = """
SELECT seq, {offset} AS offset_s,
       coalesce(trim(time_relative_hms) <> '', false) AND {offset} IS NULL AS bad
FROM (SELECT DISTINCT * FROM behavior_events)
"""

FORMAT_TIME_COLUMNS_SQL = """
WITH o AS (SELECT seq, {offset} AS offset_s FROM (SELECT DISTINCT * FROM behavior_events)),
h AS (SELECT seq, offset_s, CAST(round_even(CAST(offset_s AS DECIMAL(38,6)) * 100, 0) AS BIGINT) AS hs
      FROM o WHERE offset_s IS NOT NULL AND offset_s >= 0)
SELECT seq,
       printf('%d:%02d:%02d.%02d', (hs // 100) // 3600, ((hs // 100) // 60) % 60, (hs // 100) % 60, hs % 100) AS hms_text,
       printf('%d:%02d:%02d', CAST(floor(offset_s) AS BIGINT) // 3600, (CAST(floor(offset_s) AS BIGINT) // 60) % 60,
              CAST(floor(offset_s) AS BIGINT) % 60) AS key_text
FROM h
"""

ANCHOR_OFFSETS_SQL = """
WITH k AS ({keyed}),
l AS ({log})
SELECT k.seq, k.id, k."do", k.offset_s,
       l.start_ts + to_microseconds(CAST(round(k.offset_s * 1000000) AS BIGINT)) AS event_ts,
       CAST(l.start_ts + to_microseconds(CAST(round(k.offset_s * 1000000) AS BIGINT)) AS DATE) AS date,
       CAST(floor(k.offset_s * 10 + 1e-6) AS BIGINT) AS tenths
FROM k LEFT JOIN l ON k.id = l.id AND k."do" = l."do"
WHERE lower(trim(k.event_type)) = 'state start' AND k.id IS NOT NULL AND k."do" IS NOT NULL
  AND k.offset_s IS NOT NULL AND k.offset_s >= 0
"""
