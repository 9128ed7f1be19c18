"""Ground-truth timeline: anchored behaviour events bounded by the logged session.

Events are anchored at the logged session start, collisions inside one second are
resolved (dominant posture, latest activity), each state holds until the next one of
its track starts, clipped to the session, and the two tracks are combined on the
seconds both cover. Everything before the final expansion runs on events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, from_epoch_seconds
from actigrid.operators.codebooks import encode
from actigrid.operators.events import session_start_events
from actigrid.operators.expand import dominant_per_second, one_per_second, until_next_runs
from actigrid.operators.runs import explode_runs
from actigrid.operators.sessions import anchor_offsets as anchor_events
from actigrid.operators.sessions import normalize_session_log
from actigrid.operators.tracks import (
    WORK_ACTIVITIES,
    carry_forward,
    merge_track_segments,
    posture_text,
    refine_exercise_raw,
    truth_intensity,
    work_sector,
)
from actigrid.plans.common import table
from actigrid.session import materialize

KEYS = ["id", "do"]
PLACEHOLDERS = ["other- non codable", "private/not coded"]


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """The normalised session log."""
    return normalize_session_log(table(spark, root, "session_log"))


def anchored(spark: SparkSession, root: str) -> DataFrame:
    """Anchored start events of the activity and posture tracks, with session bounds."""
    ev = session_start_events(table(spark, root, "behavior_events"))
    log = sessions(spark, root)
    return anchor_events(ev, log, cols=("start_ts", "stop_ts"))


def anchor_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Start events anchored at their session's logged start."""
    ev = session_start_events_all(spark, root)
    out = anchor_events(ev, sessions(spark, root))
    return out.select("seq", *KEYS, "offset_s", "event_ts", "date", "tenths")


def session_start_events_all(spark: SparkSession, root: str) -> DataFrame:
    """All start events of known sessions, whatever their track."""
    from actigrid.operators.events import is_state_start, session_events

    return session_events(table(spark, root, "behavior_events")).where(is_state_start())


def _with_second(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"sec": epoch_seconds("event_ts"), "tenth": F.pmod(F.col("tenths"), F.lit(10))}
    )


def dominant_posture_per_second(spark: SparkSession, root: str) -> DataFrame:
    """One posture per session second, by time held within the second."""
    ev = _with_second(anchored(spark, root).where((F.col("track") == "posture") & F.col("event_ts").isNotNull()))
    best = dominant_per_second(ev, [*KEYS, "sec"])
    return best.select(*KEYS, from_epoch_seconds("sec").alias("ts"), "seq", "label")


def collapse_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct activity labels per session second, placeholders dropped when a real label is there."""
    ev = _with_second(anchored(spark, root).where((F.col("track") == "activity") & F.col("event_ts").isNotNull()))
    grouped = ev.groupBy(*KEYS, "sec").agg(F.sort_array(F.collect_set("label")).alias("values"))
    placeholders = F.array(*[F.lit(p) for p in PLACEHOLDERS])
    remaining = F.when(F.size("values") > 1, F.array_except("values", placeholders)).otherwise(F.col("values"))
    return grouped.withColumn("_rest", remaining).select(
        *KEYS, from_epoch_seconds("sec").alias("ts"), F.col("_rest").alias("values"),
        F.when(F.size("_rest") == 1, F.get(F.col("_rest"), 0)).alias("label"),
        (F.size("_rest") >= 2).alias("conflict"),
    )


def _resolved_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per (id, do, track, second) inside sessions with both bounds."""
    ev = _with_second(
        anchored(spark, root).where(
            F.col("event_ts").isNotNull() & F.col("start_ts").isNotNull() & F.col("stop_ts").isNotNull()
        )
    )
    picked = one_per_second(ev, [*KEYS, "track", "sec"])
    return picked.withColumns({"lo": epoch_seconds("start_ts"), "hi": epoch_seconds("stop_ts")})


def until_next(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Runs of the until-next expansion per track."""
    ev = _resolved_events(spark, root).select(*KEYS, "track", "sec", "lo", "hi", "seq", "label", *extra)
    return until_next_runs(ev, [*KEYS, "track"])


def expand_until_next(spark: SparkSession, root: str) -> DataFrame:
    """Session-bounded seconds per track, each state holding until the next starts."""
    runs = until_next(spark, root)
    return explode_runs(runs).select(*KEYS, "track", from_epoch_seconds("tick").alias("ts"), "label")


ACT_FIELDS = ["label", "code", "truth_class", "modifier_1", "modifier_3"]
POS_FIELDS = ["label", "code", "sedentary_flag", "walking_flag", "modifier_2"]


def truth_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the inner combination of both tracks, coded with the truth classes
    (materialized: many jobs read them from several branches)."""
    return materialize(_truth_segments(spark, root))


def _truth_segments(spark: SparkSession, root: str) -> DataFrame:
    runs = until_next(spark, root, extra=("modifier_1", "modifier_2", "modifier_3"))
    is_a = F.col("track") == "activity"
    runs = encode(runs, "label", table(spark, root, "activity_codebook"),
                  {"_a_code": "code", "truth_class": "truth_class"}, when=is_a)
    runs = encode(runs, "label", table(spark, root, "posture_codebook"),
                  {"_p_code": "code", "sedentary_flag": "sedentary_flag", "walking_flag": "walking_flag"}, when=~is_a)
    runs = runs.withColumn("code", F.coalesce("_a_code", "_p_code")).drop("_a_code", "_p_code")
    seg = merge_track_segments(runs, {"activity": ACT_FIELDS, "posture": POS_FIELDS})
    seg = seg.where(F.col("activity_label").isNotNull() & F.col("posture_label").isNotNull())
    seg = carry_forward(seg, {"_sector": work_sector(F.col("activity_modifier_3"))})
    return seg.select(
        *KEYS, "start", "end",
        refine_exercise_raw(F.col("activity_code"), F.col("activity_modifier_1")).alias("activity_type"),
        F.col("activity_truth_class").alias("broad_activity_type"),
        F.when(F.col("activity_code").isin(WORK_ACTIVITIES), F.col("_sector")).alias("work_type"),
        posture_text(F.col("posture_label")).alias("posture"),
        F.col("posture_sedentary_flag").alias("sedentary_not"),
        F.col("posture_walking_flag").alias("walking_not"),
        truth_intensity(F.col("posture_code"), F.col("posture_modifier_2")).alias("activity_intensity"),
        F.col("activity_code"),
        F.col("posture_code"),
    )


TRUTH_COLUMNS = [
    "id", "do", "ts", "date", "activity_type", "broad_activity_type", "work_type", "posture",
    "sedentary_not", "walking_not", "activity_intensity",
]


def timeline_from_segments(seg: DataFrame) -> DataFrame:
    """Ground-truth seconds from :func:`truth_segments`."""
    ticks = explode_runs(seg)
    ts = from_epoch_seconds("tick")
    return ticks.withColumns({"ts": ts}).withColumn("date", F.to_date("ts")).select(*TRUTH_COLUMNS)


def truth_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Session-bounded ground-truth seconds with both tracks and the truth classes."""
    return timeline_from_segments(_truth_segments(spark, root))


def encode_truth_classes(spark: SparkSession, root: str) -> DataFrame:
    """Truth class columns per ground-truth second."""
    return truth_timeline(spark, root).select(
        *KEYS, "ts", "broad_activity_type", "sedentary_not", "walking_not", "posture"
    )


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ground-truth seconds with a null in any required column."""
    required = ["activity_type", "posture", "sedentary_not", "walking_not", "activity_intensity"]
    seg = _truth_segments(spark, root)
    bad = None
    for c in required:
        bad = F.col(c).isNull() if bad is None else (bad | F.col(c).isNull())
    ticks = explode_runs(seg.where(bad))
    return ticks.select(*KEYS, from_epoch_seconds("tick").alias("ts"), *required)


def gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each gap between successive ground-truth seconds of a session.

    Inside a segment every gap is 1 s, so gaps are counted from segments: a segment of
    length L adds L - 1 one-second gaps, and each segment after the first adds the gap
    from its predecessor's end to its start.
    """
    from pyspark.sql import Window

    seg = _truth_segments(spark, root).select(*KEYS, "start", "end")
    w = Window.partitionBy(*KEYS).orderBy("start")
    between = seg.withColumn("gap_s", F.col("start") - F.lag("end").over(w)).where(F.col("gap_s").isNotNull())
    inner = seg.where(F.col("end") > F.col("start")).select(
        F.lit(1).cast("bigint").alias("gap_s"), (F.col("end") - F.col("start")).alias("n")
    )
    return (
        between.select(F.col("gap_s").cast("bigint"), F.lit(1).cast("bigint").alias("n"))
        .unionByName(inner)
        .groupBy("gap_s")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


# Independent SQL statement (DuckDB dialect) of the until-next expansion, over the
# tables registered as views by name: collisions resolved with window ranks, intervals
# generated per event. The tests compare the job with it.

EXPAND_UNTIL_NEXT_SQL = """
WITH k AS ({keyed}),
l AS ({log}),
a AS (
  SELECT k.seq, k.id, k."do", k.track, k.label, k.offset_s, k.modifier_1, k.modifier_2, k.modifier_3,
         l.start_ts + to_microseconds(CAST(round(k.offset_s * 1000000) AS BIGINT)) AS event_ts,
         CAST(floor(k.offset_s * 10 + 1e-6) AS BIGINT) % 10 AS tenth,
         epoch_us(l.start_ts) // 1000000 AS lo, epoch_us(l.stop_ts) // 1000000 AS hi
  FROM k JOIN l ON k.id = l.id AND k."do" = l."do"
  WHERE lower(trim(k.event_type)) = 'state start' AND k.offset_s IS NOT NULL AND k.offset_s >= 0
    AND k.track IN ('activity', 'posture') AND l.start_ts IS NOT NULL AND l.stop_ts IS NOT NULL
),
s AS (SELECT *, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS sec FROM a),
scored AS (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY id, "do", track, sec ORDER BY tenth, seq) = 1
              THEN max(tenth) OVER (PARTITION BY id, "do", track, sec) - min(tenth) OVER (PARTITION BY id, "do", track, sec)
              ELSE 10 - max(tenth) OVER (PARTITION BY id, "do", track, sec) END AS score
  FROM s
),
picked AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (
    PARTITION BY id, "do", track, sec
    ORDER BY CASE WHEN track = 'posture' THEN score END DESC NULLS LAST,
             CASE WHEN track = 'posture' THEN seq END ASC,
             CASE WHEN track <> 'posture' THEN offset_s END DESC,
             CASE WHEN track <> 'posture' THEN seq END DESC) = 1
),
iv AS (
  SELECT id, "do", track, label, modifier_1, modifier_2, modifier_3, greatest(sec, lo) AS first_s,
         least(coalesce(lead(sec) OVER (PARTITION BY id, "do", track ORDER BY sec), hi + 1), hi + 1) - 1 AS last_s
  FROM picked
),
expanded AS (
  SELECT id, "do", track, label, modifier_1, modifier_2, modifier_3, unnest(generate_series(first_s, last_s)) AS t
  FROM iv WHERE last_s >= first_s
)
SELECT id, "do", track, make_timestamp(t * 1000000) AS ts, label {extra} FROM expanded
"""

TRUTH_TIMELINE_SQL = r"""
WITH u AS ({until_next}),
a AS (SELECT * FROM u WHERE track = 'activity'),
p AS (SELECT * FROM u WHERE track = 'posture'),
al AS (SELECT DISTINCT label FROM a),
pl AS (SELECT DISTINCT label FROM p),
ac AS ({activity_codes}),
pc AS ({posture_codes}),
j AS (
  SELECT a.id, a."do", a.ts, a.modifier_1, a.modifier_3, p.modifier_2 AS p_mod, p.label AS p_label,
         ac.code AS a_code, ac.truth_class, pc.code AS p_code, pc.sedentary_flag, pc.walking_flag,
         CASE WHEN nullif(trim(a.modifier_3), '') IS NULL THEN NULL
              ELSE 'work_' || replace(regexp_replace(lower(trim(regexp_replace(trim(a.modifier_3), '^(?i)sp-\s*', ''))), '[\s/]+', '_', 'g'),
                                      'hospiltality', 'hospitality') END AS sector
  FROM a JOIN p ON a.id = p.id AND a."do" = p."do" AND a.ts = p.ts
  LEFT JOIN ac ON a.label = ac.label
  LEFT JOIN pc ON p.label = pc.label
)
SELECT id, "do", ts, CAST(ts AS DATE) AS date,
       CASE WHEN a_code = 'ex_sport' AND modifier_1 IS NOT NULL THEN 'EX- ' || modifier_1 ELSE a_code END AS activity_type,
       truth_class AS broad_activity_type,
       CASE WHEN a_code IN ('work_general', 'work_screen')
            THEN last_value(sector IGNORE NULLS) OVER (PARTITION BY id, "do" ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS work_type,
       CASE WHEN contains(p_label, '-') THEN trim(regexp_extract(p_label, '^[^-]*-(.*)$', 1)) ELSE p_label END AS posture,
       sedentary_flag AS sedentary_not, walking_flag AS walking_not,
       CASE WHEN p_code IN ('sitting', 'lying', 'kneel_squat') THEN 'sedentary'
            WHEN p_code IN ('stand', 'stretch') THEN 'light'
            WHEN p_code = 'not_coded' THEN 'non_codable'
            ELSE p_mod END AS activity_intensity
FROM j
"""

# Selects over the ground-truth statement for the jobs built on it.
ENCODE_TRUTH_CLASSES_SQL = """
WITH t AS ({truth}) SELECT id, "do", ts, broad_activity_type, sedentary_not, walking_not, posture FROM t
"""

INCOMPLETE_ROWS_SQL = """
WITH t AS ({truth})
SELECT id, "do", ts, activity_type, posture, sedentary_not, walking_not, activity_intensity FROM t
WHERE activity_type IS NULL OR posture IS NULL OR sedentary_not IS NULL OR walking_not IS NULL OR activity_intensity IS NULL
"""

GAP_DISTRIBUTION_SQL = """
WITH t AS ({truth}),
g AS (SELECT epoch(ts) - epoch(lag(ts) OVER (PARTITION BY id, "do" ORDER BY ts)) AS gap_s FROM t)
SELECT CAST(gap_s AS BIGINT) AS gap_s, count(*) AS n FROM g WHERE gap_s IS NOT NULL GROUP BY gap_s
"""
