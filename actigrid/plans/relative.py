"""Relative-time behaviour log to a coded two-track timeline.

Start events are coded against the codebooks *before* expansion, expanded per track
with the carry-forward rule as runs, cut into segments where either track changes, and
filled, carried and rolled up as segments. Ticks are generated last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds
from actigrid.operators.codebooks import encode
from actigrid.operators.events import prepared_events, session_start_events
from actigrid.operators.expand import carry_forward_runs
from actigrid.operators.runs import explode_runs
from actigrid.operators.sessions import attach_session_start, normalize_session_log
from actigrid.operators.tracks import (
    WORK_ACTIVITIES,
    carry_forward,
    collapse_mvpa,
    fill_in_blocks,
    fill_both_ways as fill_runs_both_ways,
    merge_track_segments,
    raw_intensity,
    refine_exercise as refine_exercise_expr,
    sedentary_class,
    work_sector,
)
from actigrid.plans.common import table
from actigrid.session import materialize

KEYS = ["id", "do"]
ACTIVITY_FIELDS = ["label", "modifier_2", "modifier_1", "modifier_3", "code", "broad_domain", "reporting_domain"]
POSTURE_FIELDS = ["label", "modifier_2", "code", "broad_class", "reporting_class"]


def with_codes(events: DataFrame, activity_codebook: DataFrame, posture_codebook: DataFrame) -> DataFrame:
    """Add the matching codebook entry's code and roll-ups, looked up by the event's track."""
    is_a = F.col("track") == "activity"
    is_p = F.col("track") == "posture"
    ev = encode(events, "label", activity_codebook,
                {"_a_code": "code", "broad_domain": "broad_domain", "reporting_domain": "reporting_domain"}, when=is_a)
    ev = encode(ev, "label", posture_codebook,
                {"_p_code": "code", "broad_class": "broad_class", "reporting_class": "reporting_class"}, when=is_p)
    return ev.withColumn("code", F.coalesce("_a_code", "_p_code")).drop("_a_code", "_p_code")


def _codebooks(spark: SparkSession, root: str):
    return table(spark, root, "activity_codebook"), table(spark, root, "posture_codebook")


def relative_start_events(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Coded start events of known sessions with a non-negative relative offset.

    ``raw`` defaults to the folder's behaviour log; a caller may pass rows of the same
    schema (for instance the rows received so far by a stream).
    """
    raw = table(spark, root, "behavior_events") if raw is None else raw
    ev = session_start_events(raw).where(F.col("offset_s").isNotNull() & (F.col("offset_s") >= 0))
    return with_codes(ev, *_codebooks(spark, root))


RUN_PAYLOAD = ("label", "modifier_1", "modifier_3", "code", "broad_domain", "reporting_domain", "broad_class", "reporting_class")


def track_runs_from_events(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Carry-forward runs per (id, do, track) of the given behaviour-log rows."""
    return carry_forward_runs(relative_start_events(spark, root, raw), [*KEYS, "track"], payload=RUN_PAYLOAD)


def track_runs(spark: SparkSession, root: str) -> DataFrame:
    """Carry-forward runs per (id, do, track), payload coded."""
    return carry_forward_runs(relative_start_events(spark, root), [*KEYS, "track"], payload=RUN_PAYLOAD)


def track_segments(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Segments of the full outer combination of both tracks."""
    runs = track_runs(spark, root) if raw is None else track_runs_from_events(spark, root, raw)
    return merge_track_segments(runs, {"activity": ACTIVITY_FIELDS, "posture": POSTURE_FIELDS})


def _intensity_modifier() -> F.Column:
    return F.coalesce(F.col("posture_modifier_2"), F.col("activity_modifier_2"))


# ---------------------------------------------------------------- named jobs


def expand_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """One row per session, track and second, each second carrying the last state started."""
    runs = track_runs(spark, root)
    ticks = explode_runs(runs, drop_bounds=True)
    return ticks.select(
        *KEYS, "track", "tick", "label", F.col("modifier_2").alias("modifier"),
        ((F.col("tick") == F.col("grid_start")) & F.col("late")).alias("late_start"),
    )


def minutes_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Ticks and minutes per participant, track and state, summed from run lengths."""
    runs = track_runs(spark, root)
    return (
        runs.groupBy("id", "track", "label")
        .agg(F.sum(F.col("end") - F.col("start") + 1).cast("bigint").alias("ticks"))
        .withColumn("minutes", F.col("ticks") / 60.0)
    )


def minutes_per_state_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and minutes of each session in each activity and posture of the two-track
    timeline, summed from segment lengths; a missing state is a state of its own."""
    states = F.array(
        F.struct(F.lit("activity").alias("track"), F.col("activity_type").alias("state")),
        F.struct(F.lit("posture").alias("track"), F.col("posture").alias("state")),
    )
    seg = two_track_segments(spark, root).select(*KEYS, (F.col("end") - F.col("start") + 1).alias("_n"), F.explode(states).alias("_s"))
    return (
        seg.groupBy(*KEYS, F.col("_s.track").alias("track"), F.col("_s.state").alias("state"))
        .agg(F.sum("_n").cast("bigint").alias("ticks"))
        .withColumn("minutes", F.col("ticks") / 60.0)
    )


def merge_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Both tracks' states per session second (full outer), with their codes."""
    seg = track_segments(spark, root)
    return explode_runs(seg).select(
        *KEYS, "tick",
        "activity_label", "posture_label", "activity_code", "posture_code",
        _intensity_modifier().alias("intensity_modifier"),
        F.coalesce("activity_label", "posture_label").alias("label"),
    )


def classify_sedentary(spark: SparkSession, root: str) -> DataFrame:
    """Sedentary class per second, with sitting while driving or riding split out."""
    seg = track_segments(spark, root).withColumn(
        "sed_class", sedentary_class(F.col("posture_code"), F.col("activity_code"))
    )
    return explode_runs(seg).select(*KEYS, "tick", "sed_class")


def derive_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Intensity per second from posture or the intensity modifier, carried forward."""
    seg = track_segments(spark, root).withColumn(
        "_raw", raw_intensity(F.col("posture_code"), _intensity_modifier())
    )
    seg = carry_forward(seg, {"intensity": "_raw"})
    return explode_runs(seg).select(
        *KEYS, "tick", "intensity", collapse_mvpa(F.col("intensity")).alias("intensity_mvpa")
    )


def derive_work_type(spark: SparkSession, root: str) -> DataFrame:
    """Work sector carried forward, shown only during work activities."""
    seg = carry_forward(track_segments(spark, root), {"_sector": work_sector(F.col("activity_modifier_3"))})
    seg = seg.withColumn("work_type", F.when(F.col("activity_code").isin(WORK_ACTIVITIES), F.col("_sector")))
    return explode_runs(seg).select(*KEYS, "tick", "work_type")


def _codable_segments(seg: DataFrame) -> DataFrame:
    return seg.where(
        ~F.coalesce(F.col("activity_code") == "non_codable", F.lit(False))
        & ~F.coalesce(F.col("posture_code") == "not_coded", F.lit(False))
    )


def drop_non_codable(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of the combined timeline without non-codable activity or private posture."""
    seg = _codable_segments(track_segments(spark, root))
    return explode_runs(seg).select(*KEYS, "tick", "activity_code", "posture_code")


def fill_both_ways(spark: SparkSession, root: str) -> DataFrame:
    """Codable seconds with both codes filled forward, then backward, within the session."""
    seg = materialize(_codable_segments(track_segments(spark, root)).select(*KEYS, "start", "end", "activity_code", "posture_code"))
    seg = fill_in_blocks(seg, ["activity_code", "posture_code"])
    return explode_runs(seg).select(*KEYS, "tick", "activity_code", "posture_code")


def two_track_segments(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Codable, filled and coded segments of the two-track timeline (before steps)."""
    seg = _codable_segments(track_segments(spark, root, raw))
    act = F.when(
        F.col("activity_code").isNotNull(),
        F.struct(*[F.col(f"activity_{c}").alias(c) for c in ["code", "modifier_1", "modifier_3", "broad_domain", "reporting_domain"]]),
    )
    pos = F.when(
        F.col("posture_code").isNotNull(),
        F.struct(*[F.col(f"posture_{c}").alias(c) for c in ["code", "broad_class", "reporting_class"]]),
    )
    seg = fill_runs_both_ways(seg.withColumns({"_act": act, "_pos": pos}), ["_act", "_pos"])
    seg = seg.withColumns(
        {
            "_raw": raw_intensity(F.col("_pos.code"), _intensity_modifier()),
            "_sector": work_sector(F.col("_act.modifier_3")),
        }
    )
    seg = carry_forward(seg, {"intensity": "_raw", "_sector_c": "_sector"})
    return seg.select(
        *KEYS, "start", "end",
        refine_exercise_expr(F.col("_act.code"), F.col("_act.modifier_1")).alias("activity_type"),
        F.col("_act.broad_domain").alias("broad_domain"),
        F.col("_act.reporting_domain").alias("reporting_domain"),
        F.col("_pos.code").alias("posture"),
        F.col("_pos.broad_class").alias("posture_broad"),
        F.col("_pos.reporting_class").alias("posture_reporting"),
        sedentary_class(F.col("_pos.code"), F.col("_act.code")).alias("sed_class"),
        "intensity",
        F.when(F.col("_act.code").isin(WORK_ACTIVITIES), F.col("_sector_c")).alias("work_type"),
    )


TIMELINE_FIELDS = [
    "activity_type", "broad_domain", "reporting_domain", "posture", "posture_broad", "posture_reporting",
    "sed_class", "intensity", "work_type",
]


def timeline_runs(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """The two-track timeline as tick ranges ``start``..``end`` with constant values, and the
    session's ``start_ts``.

    Step counts are runs too, so they join the coded segments through the same
    change-point merge (no per-second join). ``raw`` defaults to the folder's behaviour log;
    with other rows, the timeline has the sessions that these give.
    """
    from actigrid.plans.steps import count_step_runs

    seg = two_track_segments(spark, root, raw).withColumns({"track": F.lit("timeline"), "kept": F.lit(True)})
    steps = count_step_runs(spark, root).withColumn("track", F.lit("steps"))
    runs = seg.unionByName(steps, allowMissingColumns=True)
    merged = merge_track_segments(runs, {"timeline": [*TIMELINE_FIELDS, "kept"], "steps": ["steps", "quality"]})
    merged = merged.where("timeline_kept")  # seconds without any code stay; steps alone make none
    sessions = normalize_session_log(table(spark, root, "session_log"))
    return attach_session_start(merged, sessions).select(
        *KEYS, "start", "end", "start_ts",
        *[F.col(f"timeline_{c}").alias(c) for c in TIMELINE_FIELDS],
        F.col("steps_quality").alias("quality"), F.col("steps_steps").cast("bigint").alias("steps"),
    )


def with_first_day(runs: DataFrame) -> DataFrame:
    """Add the session's first day as ``day_0`` and its clock at tick 0 as ``clock_0``, in seconds, from which dates are counted."""
    return runs.withColumns({"day_0": F.to_date("start_ts"), "clock_0": F.pmod(epoch_seconds("start_ts"), F.lit(86_400))})


def timeline_seconds(runs: DataFrame, in_order: bool = False) -> DataFrame:
    """The cleaned two-track timeline by the second, from its runs; ``in_order``: sorted by session and second."""
    ticks = explode_runs(with_first_day(runs), origin=F.col("start_ts"), at="date_time", order=KEYS if in_order else None)
    date = F.date_add("day_0", F.expr("int((clock_0 + tick) div 86400)"))
    return ticks.withColumn("date", date).select(*KEYS, "tick", "date", "date_time", *TIMELINE_FIELDS, "quality", "steps")


def two_track_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned two-track timeline: coded seconds with clock time and steps."""
    return timeline_seconds(timeline_runs(spark, root))


def code_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activity events with their code, broad and reporting domains."""
    ev = prepared_events(table(spark, root, "behavior_events")).where(F.col("track") == "activity")
    ev = with_codes(ev, *_codebooks(spark, root))
    return ev.select("seq", "label", "code", "broad_domain", "reporting_domain")


def code_postures(spark: SparkSession, root: str) -> DataFrame:
    """Posture events with their code, broad and reporting classes."""
    ev = prepared_events(table(spark, root, "behavior_events")).where(F.col("track") == "posture")
    ev = with_codes(ev, *_codebooks(spark, root))
    return ev.select("seq", "label", "code", "broad_class", "reporting_class")


def refine_exercise(spark: SparkSession, root: str) -> DataFrame:
    """Activity events' codes with sport participation refined by the exercise modifier."""
    ev = prepared_events(table(spark, root, "behavior_events")).where(F.col("track") == "activity")
    ev = with_codes(ev, *_codebooks(spark, root))
    return ev.select("seq", refine_exercise_expr(F.col("code"), F.col("modifier_1")).alias("activity_type"))


# Independent SQL statement (DuckDB dialect) of the carry-forward expansion, over the
# tables registered as views by name: a generated grid with an as-of join to the
# surviving events, where the job expands runs. The tests compare the two.

OFFSET_SQL = """CASE WHEN regexp_full_match(trim({t}), '[0-9]+(:[0-9]+){{0,2}}([.,;][0-9]+)?')
  THEN CAST(CAST(list_reduce(list_transform(string_split(regexp_extract(trim({t}), '^([0-9:]+)', 1), ':'),
                                            lambda x: CAST(x AS DECIMAL(38,0))), lambda a, b: a * 60 + b) AS VARCHAR)
            || '.' || coalesce(nullif(regexp_extract(trim({t}), '[.,;]([0-9]+)$', 1), ''), '0') AS DOUBLE) END"""

LABEL_SQL = "lower(trim(regexp_replace(replace(replace({b}, '–', '-'), '—', '-'), '\\s+', ' ', 'g')))"

TRACK_SQL = """CASE WHEN {l} IS NULL THEN NULL
  WHEN trim(split_part({l}, '-', 1)) IN ('sl','pc','ha','ca','wrk','edu','org','pur','eat','les','ex','trav','other') THEN 'activity'
  WHEN trim(split_part({l}, '-', 1)) IN ('sb','la','wa','sp') OR {l} = 'private/not coded' THEN 'posture'
  ELSE 'none' END"""

KEYED_EVENTS_SQL = f"""
SELECT seq, event_type, modifier_1, modifier_2, modifier_3, duration_sf, date_time_absolute,
       CASE WHEN regexp_full_match(trim(regexp_split_to_array(trim(observation), '[_-]')[2]), '[0-9]{{1,18}}')
            THEN CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[2]) AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(trim(regexp_split_to_array(trim(observation), '[_-]')[3]), '[0-9]{{1,18}}')
            THEN CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[3]) AS BIGINT) END AS "do",
       {LABEL_SQL.format(b="behavior")} AS label,
       {TRACK_SQL.format(l=LABEL_SQL.format(b="behavior"))} AS track,
       {OFFSET_SQL.format(t="time_relative_hms")} AS offset_s
FROM (SELECT DISTINCT * FROM behavior_events)
"""

EXPAND_CARRY_FORWARD_SQL = f"""
WITH s AS (
  SELECT * FROM ({KEYED_EVENTS_SQL})
  WHERE lower(trim(event_type)) = 'state start' AND id IS NOT NULL AND "do" IS NOT NULL
    AND offset_s IS NOT NULL AND offset_s >= 0 AND track IN ('activity', 'posture')
),
g AS (
  SELECT id, "do", track,
         CAST(CASE WHEN min(offset_s) < 0.001 THEN 0 ELSE ceil(min(offset_s)) END AS BIGINT) AS g0,
         CAST(floor(max(greatest(offset_s + coalesce(duration_sf, 0), offset_s))) AS BIGINT) AS g1,
         min(offset_s) >= 0.001 AS late
  FROM s GROUP BY id, "do", track
),
surv AS (
  SELECT *, CAST(floor(offset_s) AS BIGINT) AS sec FROM s
  QUALIFY row_number() OVER (PARTITION BY id, "do", track, floor(offset_s) ORDER BY offset_s DESC, seq DESC) = 1
),
m AS (
  SELECT id, "do", track, sec, label,
         last_value(modifier_2 IGNORE NULLS) OVER (PARTITION BY id, "do", track ORDER BY sec
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS modifier
  FROM surv
),
grid AS (
  SELECT id, "do", track, g0, late, unnest(generate_series(g0, greatest(g1, g0))) AS tick FROM g
)
SELECT grid.id, grid."do", grid.track, grid.tick, m.label, m.modifier, grid.tick = grid.g0 AND grid.late AS late_start
FROM grid ASOF LEFT JOIN m ON grid.id = m.id AND grid."do" = m."do" AND grid.track = m.track AND grid.tick >= m.sec
"""

# Codes of distinct labels: the longest matching prefix entry, else the exact entry.
CODE_OF_LABELS_SQL = """
SELECT lab.label, CASE WHEN p.label IS NOT NULL THEN p.code ELSE x.code END AS code{extra}
FROM {labels} lab
LEFT JOIN (
  SELECT lab.label, c.* EXCLUDE (label, match) FROM {labels} lab
  JOIN {codebook} c ON lower(trim(c.match)) = 'prefix' AND starts_with(lab.label, c.label)
  QUALIFY row_number() OVER (PARTITION BY lab.label ORDER BY length(c.label) DESC, c.label) = 1
) p ON lab.label = p.label
LEFT JOIN (
  SELECT * EXCLUDE (match) FROM {codebook} WHERE lower(trim(match)) = 'exact'
  QUALIFY row_number() OVER (PARTITION BY label ORDER BY code) = 1
) x ON lab.label = x.label
"""

MERGE_TRACKS_SQL = f"""
WITH cf AS ({EXPAND_CARRY_FORWARD_SQL}),
a AS (SELECT * FROM cf WHERE track = 'activity'),
p AS (SELECT * FROM cf WHERE track = 'posture'),
al AS (SELECT DISTINCT label FROM a),
pl AS (SELECT DISTINCT label FROM p),
ac AS ({CODE_OF_LABELS_SQL.format(labels="al", codebook="activity_codebook", extra="")}),
pc AS ({CODE_OF_LABELS_SQL.format(labels="pl", codebook="posture_codebook", extra="")})
SELECT coalesce(a.id, p.id) AS id, coalesce(a."do", p."do") AS "do", coalesce(a.tick, p.tick) AS tick,
       a.label AS activity_label, p.label AS posture_label, ac.code AS activity_code, pc.code AS posture_code,
       coalesce(p.modifier, a.modifier) AS intensity_modifier, coalesce(a.label, p.label) AS label
FROM a FULL OUTER JOIN p ON a.id = p.id AND a."do" = p."do" AND a.tick = p.tick
LEFT JOIN ac ON a.label = ac.label
LEFT JOIN pc ON p.label = pc.label
"""

# Independent SQL statement (DuckDB dialect) of the cleaned two-track timeline: the
# carry-forward grid per track with the surviving event's modifiers, a full outer
# combination, the codable filter, two-way fills and forward carries over seconds.
TWO_TRACK_CHAIN_SQL = """
WITH s AS (
  SELECT * FROM ({keyed})
  WHERE lower(trim(event_type)) = 'state start' AND id IS NOT NULL AND "do" IS NOT NULL
    AND offset_s IS NOT NULL AND offset_s >= 0 AND track IN ('activity', 'posture')
),
g AS (
  SELECT id, "do", track,
         CAST(CASE WHEN min(offset_s) < 0.001 THEN 0 ELSE ceil(min(offset_s)) END AS BIGINT) AS g0,
         CAST(floor(max(greatest(offset_s + coalesce(duration_sf, 0), offset_s))) AS BIGINT) AS g1
  FROM s GROUP BY id, "do", track
),
surv AS (
  SELECT *, CAST(floor(offset_s) AS BIGINT) AS sec FROM s
  QUALIFY row_number() OVER (PARTITION BY id, "do", track, floor(offset_s) ORDER BY offset_s DESC, seq DESC) = 1
),
m AS (
  SELECT id, "do", track, sec, label, modifier_1, modifier_3,
         last_value(modifier_2 IGNORE NULLS) OVER (PARTITION BY id, "do", track ORDER BY sec
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS modifier
  FROM surv
),
grid AS (SELECT id, "do", track, unnest(generate_series(g0, greatest(g1, g0))) AS tick FROM g),
cf AS (
  SELECT grid.id, grid."do", grid.track, grid.tick, m.label, m.modifier, m.modifier_1, m.modifier_3
  FROM grid ASOF LEFT JOIN m ON grid.id = m.id AND grid."do" = m."do" AND grid.track = m.track AND grid.tick >= m.sec
),
a AS (SELECT * FROM cf WHERE track = 'activity'),
p AS (SELECT * FROM cf WHERE track = 'posture'),
al AS (SELECT DISTINCT label FROM a),
pl AS (SELECT DISTINCT label FROM p),
ac AS ({activity_codes}),
pc AS ({posture_codes}),
j AS (
  SELECT coalesce(a.id, p.id) AS id, coalesce(a."do", p."do") AS "do", coalesce(a.tick, p.tick) AS tick,
         coalesce(p.modifier, a.modifier) AS intensity_modifier,
         CASE WHEN ac.code IS NOT NULL THEN {{'code': ac.code, 'm1': a.modifier_1, 'm3': a.modifier_3,
                                              'broad': ac.broad_domain, 'rep': ac.reporting_domain}} END AS act,
         CASE WHEN pc.code IS NOT NULL THEN {{'code': pc.code, 'broad': pc.broad_class, 'rep': pc.reporting_class}} END AS pos
  FROM a FULL OUTER JOIN p ON a.id = p.id AND a."do" = p."do" AND a.tick = p.tick
  LEFT JOIN ac ON a.label = ac.label
  LEFT JOIN pc ON p.label = pc.label
),
kept AS (
  SELECT * FROM j WHERE coalesce(act.code <> 'non_codable', true) AND coalesce(pos.code <> 'not_coded', true)
),
filled AS (
  SELECT id, "do", tick, intensity_modifier,
         coalesce(last_value(act IGNORE NULLS) OVER w_f, first_value(act IGNORE NULLS) OVER w_b) AS act,
         coalesce(last_value(pos IGNORE NULLS) OVER w_f, first_value(pos IGNORE NULLS) OVER w_b) AS pos
  FROM kept
  WINDOW w_f AS (PARTITION BY id, "do" ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_b AS (PARTITION BY id, "do" ORDER BY tick ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
raw AS (
  SELECT *,
         CASE WHEN pos.code IN ('sitting', 'lying', 'kneel_squat') THEN 'sedentary'
              WHEN pos.code IN ('stand', 'stand_move', 'stretch') THEN 'light'
              WHEN starts_with(lower(trim(intensity_modifier)), 'vig') THEN 'vigorous'
              WHEN starts_with(lower(trim(intensity_modifier)), 'mod') THEN 'moderate'
              WHEN lower(trim(intensity_modifier)) IN ('light', 'sedentary') THEN lower(trim(intensity_modifier)) END AS raw_intensity,
         CASE WHEN nullif(trim(act.m3), '') IS NULL THEN NULL
              ELSE 'work_' || replace(regexp_replace(lower(trim(regexp_replace(trim(act.m3), '^(?i)sp-\\s*', ''))), '[\\s/]+', '_', 'g'),
                                      'hospiltality', 'hospitality') END AS sector
  FROM filled
),
carried AS (
  SELECT *,
         last_value(raw_intensity IGNORE NULLS) OVER w AS intensity,
         last_value(sector IGNORE NULLS) OVER w AS sector_c
  FROM raw
  WINDOW w AS (PARTITION BY id, "do" ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

TWO_TRACK_TIMELINE_SQL = TWO_TRACK_CHAIN_SQL.rstrip() + """,
log AS ({log}),
st AS ({steps})
SELECT c.id, c."do", c.tick,
       CAST(log.start_ts + to_seconds(c.tick) AS DATE) AS date,
       log.start_ts + to_seconds(c.tick) AS date_time,
       CASE WHEN act.code = 'ex_sport' AND nullif(trim(act.m1), '') IS NOT NULL
            THEN 'EX-' || replace(replace(lower(trim(regexp_replace(act.m1, '\\s+', ' ', 'g'))), ' ', '-'), '/', '-')
            ELSE act.code END AS activity_type,
       act.broad AS broad_domain, act.rep AS reporting_domain,
       pos.code AS posture, pos.broad AS posture_broad, pos.rep AS posture_reporting,
       CASE WHEN pos.code IS NULL THEN NULL
            WHEN pos.code = 'sitting' AND act.code IN ('trav_drive', 'trav_pass') THEN 'sed_drive'
            WHEN pos.code IN ('sitting', 'lying', 'kneel_squat') THEN 'sedentary' ELSE 'active' END AS sed_class,
       intensity,
       CASE WHEN act.code IN ('work_general', 'work_screen') THEN sector_c END AS work_type,
       st.quality, st.steps
FROM carried c
LEFT JOIN log ON c.id = log.id AND c."do" = log."do"
LEFT JOIN st ON c.id = st.id AND c."do" = st."do" AND c.tick = st.second
"""

# Selects over the chain for the jobs that stop at an intermediate step.
RAW_INTENSITY_SQL = """CASE WHEN pos.code IN ('sitting', 'lying', 'kneel_squat') THEN 'sedentary'
     WHEN pos.code IN ('stand', 'stand_move', 'stretch') THEN 'light'
     WHEN starts_with(lower(trim(intensity_modifier)), 'vig') THEN 'vigorous'
     WHEN starts_with(lower(trim(intensity_modifier)), 'mod') THEN 'moderate'
     WHEN lower(trim(intensity_modifier)) IN ('light', 'sedentary') THEN lower(trim(intensity_modifier)) END"""

SECTOR_SQL = """CASE WHEN nullif(trim(act.m3), '') IS NULL THEN NULL
     ELSE 'work_' || replace(regexp_replace(lower(trim(regexp_replace(trim(act.m3), '^(?i)sp-\\s*', ''))), '[\\s/]+', '_', 'g'),
                            'hospiltality', 'hospitality') END"""

CLASSIFY_SEDENTARY_SQL = TWO_TRACK_CHAIN_SQL + """
SELECT id, "do", tick,
       CASE WHEN pos.code IS NULL THEN NULL
            WHEN pos.code = 'sitting' AND act.code IN ('trav_drive', 'trav_pass') THEN 'sed_drive'
            WHEN pos.code IN ('sitting', 'lying', 'kneel_squat') THEN 'sedentary' ELSE 'active' END AS sed_class
FROM j
"""

DERIVE_INTENSITY_SQL = TWO_TRACK_CHAIN_SQL + """
, ji AS (SELECT id, "do", tick, last_value(({raw}) IGNORE NULLS) OVER (PARTITION BY id, "do" ORDER BY tick
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS intensity FROM j)
SELECT id, "do", tick, intensity,
       CASE WHEN intensity IN ('moderate', 'vigorous') THEN 'mvpa' ELSE intensity END AS intensity_mvpa FROM ji
""".replace("{raw}", RAW_INTENSITY_SQL)

DERIVE_WORK_TYPE_SQL = TWO_TRACK_CHAIN_SQL + """
, jw AS (SELECT id, "do", tick, act, last_value(({sector}) IGNORE NULLS) OVER (PARTITION BY id, "do" ORDER BY tick
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sector FROM j)
SELECT id, "do", tick, CASE WHEN act.code IN ('work_general', 'work_screen') THEN sector END AS work_type FROM jw
""".replace("{sector}", SECTOR_SQL)

DROP_NON_CODABLE_SQL = TWO_TRACK_CHAIN_SQL + '\nSELECT id, "do", tick, act.code AS activity_code, pos.code AS posture_code FROM kept\n'

FILL_BOTH_WAYS_SQL = TWO_TRACK_CHAIN_SQL + '\nSELECT id, "do", tick, act.code AS activity_code, pos.code AS posture_code FROM filled\n'

MINUTES_PER_STATE_SQL = TWO_TRACK_CHAIN_SQL + """
SELECT id, track, label, count(*) AS ticks, count(*) / 60.0 AS minutes FROM cf GROUP BY id, track, label
"""


# Codes of every event of one track, by its normalised label (distinct seq rows).
CODE_EVENTS_SQL = """
WITH k AS ({keyed}),
e AS (SELECT seq, label, modifier_1 FROM k WHERE track = '{track}'),
lab AS (SELECT DISTINCT label FROM e),
c AS ({codes})
SELECT e.seq, e.label, {columns} FROM e LEFT JOIN c ON e.label = c.label
"""
