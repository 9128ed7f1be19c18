"""Ground truth and step counts on one repaired clock, corrections and sample labelling.

All of it happens on runs: ground-truth segments, step counts and correction rules are tick
ranges on the absolute clock, cut where any of them changes. Bounds, overlaps and totals come
from run lengths, and only what a job returns by the second is expanded, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, from_epoch_seconds, parse_iso_datetime
from actigrid.functions.time import epoch_zero
from actigrid.operators.overlay import overlaid
from actigrid.operators.runs import explode_runs
from actigrid.operators.tracks import merge_track_segments
from actigrid.plans import steps as step_plans
from actigrid.plans import truth as truth_plans
from actigrid.plans.common import table

KEYS = ["id", "do"]
HALF_DAY_S = 12 * 3600
SHIFT_THRESHOLD_S = 40000
OVERRIDE_COLUMNS = ["posture", "activity_type", "quality", "activity_intensity"]


class MergeInputs:
    """The two run-level inputs of the merge jobs, materialized once per job: the
    ground-truth segments and the step-count runs. Every branch of a job reads these."""

    def __init__(self, spark: SparkSession, root: str):
        self.truth_segments = truth_plans.truth_segments(spark, root)
        self.step_runs = step_plans.step_runs(spark, root)


def truth_bounds(inp: MergeInputs) -> DataFrame:
    """Per session, the first and last ground-truth second (epoch seconds)."""
    return inp.truth_segments.groupBy(*KEYS).agg(F.min("start").alias("a_start_s"), F.max("end").alias("a_end_s"))


def step_bounds(inp: MergeInputs) -> DataFrame:
    """Per session, the first and last second of the step timeline (epoch seconds)."""
    runs = inp.step_runs.where(F.col("anchor_s").isNotNull())
    span = runs.groupBy(*KEYS).agg(
        F.min("start").alias("_lo"), F.max("end").alias("_hi"), F.first("anchor_s").alias("anchor_s")
    )
    return span.select(
        *KEYS, (F.col("anchor_s") + F.col("_lo")).alias("b_start_s"), (F.col("anchor_s") + F.col("_hi")).alias("b_end_s")
    )


def _bounds(inp: MergeInputs) -> DataFrame:
    """Both sides' bounds per session, and whether the step clock is half a day early."""
    b = truth_bounds(inp).join(step_bounds(inp), KEYS, "full")
    return b.withColumns(
        {
            "start_diff_s": F.col("a_start_s") - F.col("b_start_s"),
            "end_diff_s": F.col("a_end_s") - F.col("b_end_s"),
        }
    ).withColumn("shifted", F.coalesce(F.col("start_diff_s") > SHIFT_THRESHOLD_S, F.lit(False)))


def compare_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per session, start and end differences between the behaviour and step timelines."""
    b = _bounds(MergeInputs(spark, root))
    return b.select(
        *KEYS,
        from_epoch_seconds("a_start_s").alias("a_start"), from_epoch_seconds("a_end_s").alias("a_end"),
        from_epoch_seconds("b_start_s").alias("b_start"), from_epoch_seconds("b_end_s").alias("b_end"),
        F.col("start_diff_s").cast("bigint"), F.col("end_diff_s").cast("bigint"),
    )


def repaired_step_runs(inp: MergeInputs) -> DataFrame:
    """Step-count runs on the absolute clock (epoch seconds), sessions whose steps start far before
    the behaviour timeline moved forward by 12 hours.

    A session's runs are disjoint, so every second has one row: the steps counted in it and the
    quality in force. ``shifted`` tells whether the session was moved.
    """
    flags = _bounds(inp).where(F.col("b_start_s").isNotNull()).select(*KEYS, "shifted")
    runs = inp.step_runs.where(F.col("anchor_s").isNotNull()).join(flags, KEYS)
    move = F.col("anchor_s") + F.when(F.col("shifted"), HALF_DAY_S).otherwise(0)
    return runs.select(
        *KEYS, (F.col("start") + move).alias("start"), (F.col("end") + move).alias("end"),
        F.col("steps").cast("bigint").alias("steps"), step_plans.repaired_quality().alias("quality"), "shifted",
    )


def repair_half_day_shift(spark: SparkSession, root: str) -> DataFrame:
    """Step seconds moved forward 12 hours in sessions that start far before the behaviour timeline."""
    ticks = explode_runs(repaired_step_runs(MergeInputs(spark, root)))
    logged = F.col("tick") - F.when(F.col("shifted"), HALF_DAY_S).otherwise(0)
    return ticks.select(*KEYS, from_epoch_seconds(logged).alias("ts"), from_epoch_seconds("tick").alias("ts_fixed"), "shifted")


def collapse_duplicate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One repaired step row per session second: the most steps and the first quality."""
    ticks = explode_runs(repaired_step_runs(MergeInputs(spark, root)))
    return ticks.select(*KEYS, from_epoch_seconds("tick").alias("ts"), "steps", "quality")


def override_rules(spark: SparkSession, root: str) -> DataFrame:
    """Correction rules keyed like the timeline."""
    r = table(spark, root, "range_overrides")
    return r.select(
        "id", F.col("observation").alias("do"), "from_ts", "to_ts", F.trim(F.col("column")).alias("column"), "value", "priority"
    )


def override_runs(rules: DataFrame, columns: list[str] = OVERRIDE_COLUMNS) -> DataFrame:
    """Per session and column, disjoint runs of whole seconds with the value that the rules give.

    A rule covers the closed range ``from_ts`` to ``to_ts``, nothing if that is reversed. Where
    several cover a second, the highest priority wins, then the latest ``to_ts``, then the
    greatest value.
    """
    first = epoch_seconds("from_ts")
    first = first + F.when(from_epoch_seconds(first) < F.col("from_ts"), 1).otherwise(0)  # the first whole second inside
    ranged = rules.where(F.col("column").isin(columns)).select(
        *KEYS, "column", first.alias("start"), epoch_seconds("to_ts").alias("end"), "value", "priority", "to_ts"
    )
    return overlaid(ranged, [*KEYS, "column"], F.struct("priority", "to_ts", "value"))


TRUTH_STATES = ["activity_type", "posture", "activity_intensity"]


def _combined(inp: MergeInputs, rules: DataFrame | None = None) -> DataFrame:
    """Runs of the full outer combination of ground truth and repaired steps, with both sides' bounds.

    Only sessions with step rows take part. ``a`` and ``b`` tell which side holds the run;
    ``in_overlap`` is the closed range from the later start to the earlier end, all steps of a
    session without ground truth. All four bounds are ends of runs, so no run of the combination lies on both sides of one. With ``rules``
    (:func:`override_runs`), ``new_<column>`` is the corrected value.
    """
    steps = repaired_step_runs(inp)
    b_bounds = steps.groupBy(*KEYS).agg(F.min("start").alias("b_lo"), F.max("end").alias("b_hi"))
    bounds = b_bounds.join(truth_bounds(inp).withColumnsRenamed({"a_start_s": "a_lo", "a_end_s": "a_hi"}), KEYS, "left")
    held = F.lit(True).alias("held")
    runs = inp.truth_segments.select(*KEYS, F.lit("a").alias("track"), "start", "end", held, *TRUTH_STATES)
    runs = runs.unionByName(steps.select(*KEYS, F.lit("b").alias("track"), "start", "end", held, "steps", "quality"), allowMissingColumns=True)
    fields = {"a": ["held", *TRUTH_STATES], "b": ["held", "steps", "quality"]}
    if rules is not None:
        runs = runs.unionByName(rules.withColumnRenamed("column", "track"), allowMissingColumns=True)
        fields |= {c: ["value"] for c in OVERRIDE_COLUMNS}
    merged = merge_track_segments(runs, fields).where("a_held or b_held").join(bounds, KEYS)
    inside = F.col("start").between(F.greatest("a_lo", "b_lo"), F.least("a_hi", "b_hi"))
    return merged.select(
        *KEYS, "start", "end", "a_lo", "a_hi", "b_lo", "b_hi",
        F.coalesce("a_held", F.lit(False)).alias("a"), F.coalesce("b_held", F.lit(False)).alias("b"), inside.alias("in_overlap"),
        *[F.col(f"a_{c}").alias(c) for c in TRUTH_STATES], F.col("b_steps").alias("steps"), F.col("b_quality").alias("quality"),
        *([] if rules is None else [F.col(f"{c}_value").alias(f"new_{c}") for c in OVERRIDE_COLUMNS]),
    )


def _kept(c: DataFrame) -> DataFrame:
    """Runs that the merged ground truth keeps: all of the overlap, and ground truth outside it
    with 0 steps and 'Codable' quality."""
    return c.where(F.col("in_overlap") | F.col("a")).withColumns(
        {
            "steps": F.when(F.col("in_overlap"), F.col("steps")).otherwise(F.lit(0)).cast("bigint"),
            "quality": F.when(F.col("in_overlap"), F.col("quality")).otherwise(F.lit("Codable")),
        }
    )


def merge_on_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour seconds combined with repaired step seconds, as the merged ground truth keeps them."""
    ticks = explode_runs(_kept(_combined(MergeInputs(spark, root))))
    return ticks.select(*KEYS, from_epoch_seconds("tick").alias("ts"), "in_overlap", "steps", "quality")


def check_overlap_balance(spark: SparkSession, root: str, inp: MergeInputs | None = None) -> DataFrame:
    """Per session, whether the seconds outside the overlap equal the bound differences."""
    outside = F.when(~F.col("in_overlap"), F.col("end") - F.col("start") + 1)
    per = _combined(inp or MergeInputs(spark, root)).groupBy(*KEYS, "a_lo", "a_hi", "b_lo", "b_hi").agg(
        F.coalesce(F.sum(F.when(F.col("a"), outside)), F.lit(0)).alias("a_outside"),
        F.coalesce(F.sum(F.when(F.col("b"), outside)), F.lit(0)).alias("b_outside"),
    )
    expected = F.abs(F.col("a_lo") - F.col("b_lo")) + F.abs(F.col("a_hi") - F.col("b_hi"))
    return per.select(
        *KEYS, F.col("a_outside").cast("bigint"), F.col("b_outside").cast("bigint"),
        expected.cast("bigint").alias("expected"),
        ((F.col("a_outside") + F.col("b_outside")) == expected).alias("balanced"),
    )


MERGED_COLUMNS = ["id", "do", "ts", "relative_time", "activity_type", "posture", "activity_intensity", "quality", "steps"]


def merged_runs(spark: SparkSession, root: str, inp: MergeInputs | None = None) -> DataFrame:
    """Runs (``start``..``end`` in epoch seconds) of the merged ground truth, corrections applied.

    Steps are zeroed unless the second is codable, before the corrections, so a quality
    corrected to 'Codable' keeps zero steps. ``origin`` is the session's first kept second.
    """
    rules = override_runs(override_rules(spark, root))
    kept = _kept(_combined(inp or MergeInputs(spark, root), rules))
    steps = F.when(F.col("quality") == "Codable", F.coalesce("steps", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return kept.select(
        *KEYS, "start", "end", F.coalesce("a_lo", "b_lo").alias("origin"), steps.alias("steps"),
        *[F.coalesce(f"new_{c}", c).alias(c) for c in OVERRIDE_COLUMNS],
    )


def merged_seconds(runs: DataFrame) -> DataFrame:
    """The merged ground truth by the second, from its runs."""
    ticks = explode_runs(runs, origin=epoch_zero())
    relative = (F.col("tick") - F.col("origin")).cast("bigint").alias("relative_time")
    return ticks.withColumn("relative_time", relative).select(*MERGED_COLUMNS)


def merged_full(spark: SparkSession, root: str, inp: MergeInputs | None = None) -> DataFrame:
    """The full edition of the merged ground truth, corrections applied. ``relative_time`` counts
    from the session's first kept second."""
    return merged_seconds(merged_runs(spark, root, inp))


def clean_edition(full: DataFrame) -> DataFrame:
    """Codable seconds of the merged ground truth without private or non-codable states."""
    return full.where(
        (F.col("quality") == "Codable")
        & ~F.col("activity_type").eqNullSafe("non_codable")
        & ~F.col("posture").eqNullSafe("private/not coded")
    )


def merged_truth_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean edition of the merged ground truth, corrections applied."""
    return clean_edition(merged_full(spark, root))


def merged_truth(spark: SparkSession, root: str) -> DataFrame:
    """Ground truth and steps on one repaired clock (full edition)."""
    return merged_full(spark, root)


def apply_range_overrides(spark: SparkSession, root: str) -> DataFrame:
    """The corrected columns of the merged ground truth."""
    return merged_full(spark, root).select(*KEYS, "ts", *OVERRIDE_COLUMNS)


def reconcile_session_log(spark: SparkSession, root: str) -> DataFrame:
    """Observed bounds against logged bounds, and a corrected log preferring observed."""
    obs = merged_runs(spark, root).groupBy(*KEYS).agg(
        from_epoch_seconds(F.min("start")).alias("obs_start"), from_epoch_seconds(F.max("end")).alias("obs_end")
    )
    log = truth_plans.sessions(spark, root).select(*KEYS, F.col("start_ts").alias("log_start"), F.col("stop_ts").alias("log_stop"))
    j = obs.join(log, KEYS, "full")
    return j.select(
        *KEYS, "obs_start", "obs_end", "log_start", "log_stop",
        F.timestamp_diff("SECOND", "log_start", "obs_start").cast("bigint").alias("start_diff_s"),
        F.timestamp_diff("SECOND", "log_stop", "obs_end").cast("bigint").alias("stop_diff_s"),
        F.coalesce("obs_start", "log_start").alias("new_start"),
        F.coalesce("obs_end", "log_stop").alias("new_stop"),
    )


def steps_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Total steps and seconds by activity, posture and quality, summed from run lengths."""
    length = F.col("end") - F.col("start") + 1
    return merged_runs(spark, root).groupBy("activity_type", "posture", "quality").agg(
        F.sum(F.col("steps") * length).cast("bigint").alias("steps"), F.sum(length).cast("bigint").alias("seconds")
    )


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Accelerometer samples with (id, do) from the file name and the sample instant."""
    s = table(spark, root, "accel_samples")
    id_ = F.nullif(F.regexp_extract("file_name", r"P([0-9]+)", 1), F.lit("")).cast("bigint")
    do = F.nullif(F.regexp_extract("file_name", r"_S([0-9]+)", 1), F.lit("")).cast("bigint")
    # Sample files are machine-written; the zone-less cast alone reads their instants.
    ts = parse_iso_datetime("sample_time", strict=False)
    return s.select("file_name", id_.alias("id"), do.alias("do"), ts.alias("ts"), "x", "y", "z")


def _never_broadcast(seconds: DataFrame) -> DataFrame:
    """Seconds made from runs, joined by sorting. Their size is estimated by the few bytes of the runs, so
    Spark would otherwise collect all of them on the driver to broadcast them."""
    return seconds.hint("merge")


# Seconds of a block in which samples meet the runs that label them: most runs are about as long.
LABEL_BLOCK_S = 16
LABELLED_COLUMNS = ["id", "do", "ts", "x", "y", "z", "posture", "activity_type", "step"]
# An instant, in microseconds, long before any run.
BEFORE_ALL_US = -(2**60)


def _labelled(spark: SparkSession, root: str, runs: DataFrame, block_s: int = LABEL_BLOCK_S) -> DataFrame:
    """Each sample with the labels of the run of merged ground truth that holds it, and its ``block`` of seconds.

    Samples look up their run in their block, so the ground truth is not expanded to seconds,
    most of which have no sample. A block holds at most one run per second, and long sessions have many
    blocks, so a task can keep the runs of its blocks in memory and the samples need no sorting.

    A sample without a session or a readable time gets keys that no run has. Were they null, Spark would
    read names and times twice, once only to leave these samples out before the join.
    """
    unreadable = F.lit(BEFORE_ALL_US) + F.hash("x", "y", "z")  # spread over many blocks
    s = samples(spark, root).select(
        *[F.coalesce(k, F.lit(-1)).alias(k) for k in KEYS], "ts", "x", "y", "z",
        F.coalesce(F.timestamp_diff("MICROSECOND", epoch_zero(), F.col("ts")), unreadable).alias("_us"),
    )
    s = s.withColumn("block", F.floor(F.col("_us") / (block_s * 1_000_000)))
    blocks = F.sequence(F.floor(F.col("start") / block_s), F.floor(F.col("end") / block_s))
    runs = runs.select(*KEYS, "start", "end", "posture", "activity_type", "steps", F.explode(blocks).alias("block"))
    held = (F.col("_us") >= F.col("start") * 1_000_000) & (F.col("_us") < (F.col("end") + 1) * 1_000_000)
    step = F.when(F.col("_us") % 1_000_000 == 0, F.col("steps")).otherwise(F.lit(0)).cast("bigint")
    return s.join(runs.hint("shuffle_hash"), [*KEYS, "block"]).where(held).withColumn("step", step).select(*LABELLED_COLUMNS, "block")


def label_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each sample labelled with its second's merged ground truth; steps only on the whole-second sample."""
    return _labelled(spark, root, merged_runs(spark, root)).select(*LABELLED_COLUMNS)


def training_samples(spark: SparkSession, root: str, block_s: int = LABEL_BLOCK_S) -> DataFrame:
    """The training set with each sample's ``block`` of ``block_s`` seconds, by which, with the session, it is partitioned.

    The session log picks runs, which are far fewer than the samples they label.
    """
    listed = table(spark, root, "session_log").select(*KEYS)
    return _labelled(spark, root, merged_runs(spark, root).join(listed, KEYS, "left_semi"), block_s)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples of the sessions listed in the session log."""
    return training_samples(spark, root).select(*LABELLED_COLUMNS)


def training_views(spark: SparkSession, root: str) -> DataFrame:
    """The training set with every label of each sample's second: the merged ground truth's, and the
    classes of the ground-truth timeline where it has that second."""
    inp = MergeInputs(spark, root)
    classes = truth_plans.timeline_from_segments(inp.truth_segments).select(*KEYS, "ts", "broad_activity_type", "work_type", "sedentary_not", "walking_not")
    labels = merged_full(spark, root, inp).join(_never_broadcast(classes), [*KEYS, "ts"], "left").withColumnRenamed("ts", "date_time")
    listed = table(spark, root, "session_log").select(*KEYS)
    rows = samples(spark, root).where(F.col("ts").isNotNull()).join(listed, KEYS, "left_semi")
    rows = rows.withColumn("date_time", from_epoch_seconds(epoch_seconds("ts"))).join(_never_broadcast(labels), [*KEYS, "date_time"])
    return rows.select(
        *KEYS, "ts", "date_time", F.to_date("date_time").alias("date"), "activity_type", "broad_activity_type", "work_type", "posture",
        "sedentary_not", "walking_not", "activity_intensity", "quality", "x", "y", "z",
        F.when(F.col("ts") == F.col("date_time"), F.col("steps")).otherwise(0).cast("bigint").alias("step"),
    )


def training_set_report(spark: SparkSession, root: str) -> DataFrame:
    """Listed sessions with no sample file, and sample files with no labelled second."""
    listed = table(spark, root, "session_log").select(*KEYS).distinct()
    files = samples(spark, root).select("file_name", *KEYS).distinct()
    no_file = listed.join(files, KEYS, "left_anti").select(
        F.lit("no_sample_file").alias("problem"), *KEYS, F.lit(None).cast("string").alias("file_name")
    )
    labelled = label_samples(spark, root).select(*KEYS).distinct()
    no_labels = files.join(labelled, KEYS, "left_anti").select(F.lit("no_labels").alias("problem"), *KEYS, "file_name")
    return no_file.unionByName(no_labels)


# Independent SQL statement (DuckDB dialect) of the merged ground truth, over the tables
# registered as views by name: the repair, the overlap and the corrections written as
# joins and window aggregates over seconds. The tests compare the job with it.

MERGE_CHAIN_SQL = """
WITH tt AS ({truth}),
cs AS ({steps}),
sr AS (
  SELECT TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[2]) AS BIGINT) AS id,
         TRY_CAST(trim(regexp_split_to_array(trim(observation), '[_-]')[3]) AS BIGINT) AS "do",
         date_time_absolute, {offset} AS offset_s
  FROM step_events WHERE coalesce(lower(trim(behavior)) = 'step', false)
),
anchor AS (
  SELECT id, "do", min(CAST(floor((epoch_us(date_time_absolute) - CAST(round(offset_s * 1000000) AS BIGINT)) / 1000000) AS BIGINT)) AS anchor_s
  FROM sr WHERE offset_s IS NOT NULL AND id IS NOT NULL AND "do" IS NOT NULL GROUP BY id, "do"
),
st AS (
  SELECT cs.id, cs."do", cs.second, make_timestamp((anchor.anchor_s + cs.second) * 1000000) AS ts, cs.steps,
         CASE WHEN cs.quality = 'Non-codeable' AND cs.steps >= 1 THEN 'Codable' ELSE cs.quality END AS quality
  FROM cs JOIN anchor ON cs.id = anchor.id AND cs."do" = anchor."do"
),
ab AS (SELECT id, "do", min(ts) AS a_lo, max(ts) AS a_hi FROM tt GROUP BY id, "do"),
sb AS (SELECT id, "do", min(ts) AS b0 FROM st GROUP BY id, "do"),
shift AS (
  SELECT sb.id, sb."do", coalesce(epoch(ab.a_lo) - epoch(sb.b0) > 40000, false) AS shifted
  FROM sb LEFT JOIN ab ON sb.id = ab.id AND sb."do" = ab."do"
),
fixed AS (
  SELECT st.id, st."do", st.second, CASE WHEN shift.shifted THEN st.ts + INTERVAL 12 HOUR ELSE st.ts END AS ts, st.steps, st.quality
  FROM st JOIN shift ON st.id = shift.id AND st."do" = shift."do"
),
b AS (SELECT id, "do", ts, max(steps) AS steps, arg_min_null(quality, second) AS quality FROM fixed GROUP BY id, "do", ts),
bb AS (SELECT id, "do", min(ts) AS b_lo, max(ts) AS b_hi FROM b GROUP BY id, "do"),
a AS (SELECT * FROM tt WHERE EXISTS (SELECT 1 FROM bb WHERE bb.id = tt.id AND bb."do" = tt."do")),
f AS (
  SELECT coalesce(a.id, b.id) AS id, coalesce(a."do", b."do") AS "do", coalesce(a.ts, b.ts) AS ts, a.ts IS NOT NULL AS in_a,
         a.activity_type, a.posture, a.activity_intensity, b.steps, b.quality
  FROM a FULL OUTER JOIN b ON a.id = b.id AND a."do" = b."do" AND a.ts = b.ts
),
x AS (
  SELECT f.*, coalesce(f.ts BETWEEN greatest(ab.a_lo, bb.b_lo) AND least(ab.a_hi, bb.b_hi), false) AS in_ov
  FROM f JOIN bb ON f.id = bb.id AND f."do" = bb."do" LEFT JOIN ab ON f.id = ab.id AND f."do" = ab."do"
),
kept AS (
  SELECT id, "do", ts, activity_type, posture, activity_intensity,
         CASE WHEN in_ov THEN quality ELSE 'Codable' END AS quality,
         CASE WHEN in_ov THEN steps ELSE 0 END AS steps
  FROM x WHERE in_ov OR in_a
),
z AS (
  SELECT id, "do", ts, activity_type, posture, activity_intensity, quality,
         CASE WHEN quality = 'Codable' THEN coalesce(steps, 0) ELSE 0 END AS steps,
         epoch(ts) - epoch(min(ts) OVER (PARTITION BY id, "do")) AS relative_time
  FROM kept
),
ov AS (
  SELECT z.id, z."do", z.ts, trim(r."column") AS col, arg_max(r.value, (r.priority, r.to_ts, r.value)) AS value
  FROM z JOIN range_overrides r ON r.id = z.id AND r.observation = z."do" AND z.ts BETWEEN r.from_ts AND r.to_ts
  GROUP BY z.id, z."do", z.ts, trim(r."column")
),
mt AS (
SELECT z.id, z."do", z.ts, CAST(z.relative_time AS BIGINT) AS relative_time,
       coalesce(oa.value, z.activity_type) AS activity_type, coalesce(op.value, z.posture) AS posture,
       coalesce(oi.value, z.activity_intensity) AS activity_intensity, coalesce(oq.value, z.quality) AS quality, z.steps
FROM z
LEFT JOIN ov oa ON oa.id = z.id AND oa."do" = z."do" AND oa.ts = z.ts AND oa.col = 'activity_type'
LEFT JOIN ov op ON op.id = z.id AND op."do" = z."do" AND op.ts = z.ts AND op.col = 'posture'
LEFT JOIN ov oi ON oi.id = z.id AND oi."do" = z."do" AND oi.ts = z.ts AND oi.col = 'activity_intensity'
LEFT JOIN ov oq ON oq.id = z.id AND oq."do" = z."do" AND oq.ts = z.ts AND oq.col = 'quality'
)
"""

MERGED_TRUTH_SQL = MERGE_CHAIN_SQL + "SELECT * FROM mt"

STEP_TIMELINE_SQL = MERGE_CHAIN_SQL + 'SELECT id, "do", second, ts, steps, quality FROM st'

REPAIR_HALF_DAY_SHIFT_SQL = MERGE_CHAIN_SQL + """
SELECT st.id, st."do", st.ts, CASE WHEN coalesce(shift.shifted, false) THEN st.ts + INTERVAL 12 HOUR ELSE st.ts END AS ts_fixed,
       coalesce(shift.shifted, false) AS shifted
FROM st LEFT JOIN shift ON st.id = shift.id AND st."do" = shift."do"
"""

COLLAPSE_DUPLICATE_TICKS_SQL = MERGE_CHAIN_SQL + 'SELECT id, "do", ts, steps, quality FROM b'

MERGE_ON_OVERLAP_SQL = MERGE_CHAIN_SQL + """
SELECT id, "do", ts, in_ov AS in_overlap, CASE WHEN in_ov THEN steps ELSE 0 END AS steps,
       CASE WHEN in_ov THEN quality ELSE 'Codable' END AS quality
FROM x WHERE in_ov OR in_a
"""

COMPARE_BOUNDS_SQL = MERGE_CHAIN_SQL + """
, sbe AS (SELECT id, "do", min(ts) AS b_start, max(ts) AS b_end FROM st GROUP BY id, "do")
SELECT coalesce(ab.id, sbe.id) AS id, coalesce(ab."do", sbe."do") AS "do", ab.a_lo AS a_start, ab.a_hi AS a_end,
       sbe.b_start, sbe.b_end,
       CAST(epoch(ab.a_lo) - epoch(sbe.b_start) AS BIGINT) AS start_diff_s, CAST(epoch(ab.a_hi) - epoch(sbe.b_end) AS BIGINT) AS end_diff_s
FROM ab FULL OUTER JOIN sbe ON ab.id = sbe.id AND ab."do" = sbe."do"
"""

STEPS_BY_STATE_SQL = MERGE_CHAIN_SQL + """
SELECT activity_type, posture, quality, sum(steps) AS steps, count(*) AS seconds FROM mt GROUP BY activity_type, posture, quality
"""

RECONCILE_SESSION_LOG_SQL = MERGE_CHAIN_SQL + """
, o AS (SELECT id, "do", min(ts) AS obs_start, max(ts) AS obs_end FROM mt GROUP BY id, "do"),
lg AS ({log})
SELECT coalesce(o.id, lg.id) AS id, coalesce(o."do", lg."do") AS "do", o.obs_start, o.obs_end,
       lg.start_ts AS log_start, lg.stop_ts AS log_stop,
       CAST(epoch(o.obs_start) - epoch(lg.start_ts) AS BIGINT) AS start_diff_s,
       CAST(epoch(o.obs_end) - epoch(lg.stop_ts) AS BIGINT) AS stop_diff_s,
       coalesce(o.obs_start, lg.start_ts) AS new_start, coalesce(o.obs_end, lg.stop_ts) AS new_stop
FROM o FULL OUTER JOIN lg ON o.id = lg.id AND o."do" = lg."do"
"""

LABEL_SAMPLES_SQL = MERGE_CHAIN_SQL + """
, smp AS (
  SELECT TRY_CAST(nullif(regexp_extract(file_name, 'P([0-9]+)', 1), '') AS BIGINT) AS id,
         TRY_CAST(nullif(regexp_extract(file_name, '_S([0-9]+)', 1), '') AS BIGINT) AS "do",
         CAST(try_strptime(trim(sample_time), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS ts, x, y, z
  FROM accel_samples
)
SELECT smp.id, smp."do", smp.ts, smp.x, smp.y, smp.z, mt.posture, mt.activity_type,
       CASE WHEN smp.ts = date_trunc('second', smp.ts) THEN mt.steps ELSE 0 END AS step
FROM smp JOIN mt ON smp.id = mt.id AND smp."do" = mt."do" AND mt.ts = date_trunc('second', smp.ts)
"""

TRAINING_SET_SQL = LABEL_SAMPLES_SQL.replace(
    "FROM smp JOIN mt ON",
    'FROM (SELECT * FROM smp WHERE EXISTS (SELECT 1 FROM session_log l WHERE l.id = smp.id AND l."do" = smp."do")) smp JOIN mt ON',
)

