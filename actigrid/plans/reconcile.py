"""Reconciliation of the cleaned two-track timeline (C) with the delivered ground truth (T).

C is the combined two-track timeline placed on the clock (session start + tick); T is
the coded-seconds table with its text keys typed. All compared columns are handled in
one join, keyed on typed (id, do, ts) columns, never on concatenated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import add_seconds, epoch_seconds, from_epoch_seconds, integer_token, parse_day_and_clock
from actigrid.operators.runs import explode_runs
from actigrid.operators.sessions import attach_session_start, normalize_session_log
from actigrid.plans.common import table
from actigrid.plans.relative import track_segments
from actigrid.session import materialize

KEYS = ["id", "do"]
SECOND_KEYS = ["id", "do", "ts"]
# Compared columns: name, candidate column, ground-truth column.
COMPARED = [
    ("activity_code", "activity_code", "updated_activity"),
    ("posture_code", "posture_code", "primary_posture"),
    ("broad_domain", "broad_domain", "broad_activity"),
]
MISMATCH_SAMPLES = 5


def candidate(spark: SparkSession, root: str) -> DataFrame:
    """C: combined timeline seconds on the clock, sessions without a start skipped."""
    seg = track_segments(spark, root).select(
        *KEYS, "start", "end", "activity_code", "posture_code", F.col("activity_broad_domain").alias("broad_domain")
    )
    log = normalize_session_log(table(spark, root, "session_log"))
    seg = attach_session_start(seg, log).where(F.col("start_ts").isNotNull())
    ticks = explode_runs(seg)
    return ticks.select(*KEYS, add_seconds("start_ts", "tick").alias("ts"), "activity_code", "posture_code", "broad_domain")


def truth(spark: SparkSession, root: str) -> DataFrame:
    """T: the delivered ground-truth seconds with typed keys."""
    cs = table(spark, root, "coded_seconds")
    ts = parse_day_and_clock("day", "actual_time")
    return cs.select(
        integer_token(F.col("id")).alias("id"),
        F.nullif(F.regexp_extract("do_session", r"([0-9]+)", 1), F.lit("")).cast("bigint").alias("do"),
        ts.alias("ts"),
        "updated_activity", "primary_posture", "broad_activity",
    )


def candidate_runs(spark: SparkSession, root: str) -> DataFrame:
    """C as runs: inclusive epoch-second ranges [start, end] with constant codes.

    Every comparison below works on these runs and the ground-truth rows, so a candidate
    second is never generated just to be compared.
    """
    seg = track_segments(spark, root).select(
        *KEYS, "start", "end", "activity_code", "posture_code", F.col("activity_broad_domain").alias("broad_domain")
    )
    log = normalize_session_log(table(spark, root, "session_log"))
    seg = attach_session_start(seg, log).where(F.col("start_ts").isNotNull())
    base = epoch_seconds("start_ts")
    return seg.select(
        *KEYS, (base + F.col("start")).alias("start"), (base + F.col("end")).alias("end"),
        "activity_code", "posture_code", "broad_domain",
    )


def _length() -> F.Column:
    return F.col("end") - F.col("start") + 1


def annotated_truth(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """T rows with ``t`` (epoch second) and the covering C run's codes; ``covered`` tells
    whether a C second exists there.

    An as-of lookup without expansion: C run starts and T rows are merged into one
    stream per session, ordered by time, and each T row takes the latest C run started
    at or before it, which covers it when the run has not ended.
    """
    c = candidate_runs(spark, root) if c is None else c
    t = truth(spark, root).withColumn("t", epoch_seconds("ts"))
    c_side = c.select(
        *KEYS, F.col("start").alias("t"), F.lit(0).alias("_kind"),
        F.struct("end", "activity_code", "posture_code", "broad_domain").alias("_c"),
        *[F.lit(None).cast("string").alias(x) for x in ("updated_activity", "primary_posture", "broad_activity")],
        F.lit(None).cast("timestamp_ntz").alias("ts"),
    )
    t_side = t.select(
        *KEYS, "t", F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<end:bigint,activity_code:string,posture_code:string,broad_domain:string>").alias("_c"),
        "updated_activity", "primary_posture", "broad_activity", "ts",
    )
    w = Window.partitionBy(*KEYS).orderBy(F.col("t").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = c_side.unionByName(t_side).withColumn("_last", F.last("_c", ignorenulls=True).over(w))
    rows = merged.where(F.col("_kind") == 1)
    covered = F.coalesce(F.col("_last.end") >= F.col("t"), F.lit(False))
    return rows.select(
        *KEYS, "ts", "t", covered.alias("covered"),
        *[F.when(covered, F.col(f"_last.{x}")).alias(x) for x in ("activity_code", "posture_code", "broad_domain")],
        "updated_activity", "primary_posture", "broad_activity",
    )


def _pairs(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    return annotated_truth(spark, root, c).where("covered")


def _compared_long(pairs: DataFrame) -> DataFrame:
    cols = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.trim(F.col(cc).cast("string")).alias("c_value"),
            F.trim(F.col(tc).cast("string")).alias("t_value"),
        )
        for name, cc, tc in COMPARED
    ]
    return pairs.select(*SECOND_KEYS, F.explode(F.array(*cols)).alias("_v")).select(*SECOND_KEYS, "_v.*")


def column_agreement(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """Matches and mismatches per compared column on shared seconds."""
    long = _compared_long(_pairs(spark, root, c))
    same = F.col("c_value").eqNullSafe(F.col("t_value"))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(same).cast("bigint").alias("matches")
    )
    return agg.select(
        "column_name", "rows", "matches", (F.col("rows") - F.col("matches")).alias("mismatches"),
        (100.0 * F.col("matches") / F.col("rows")).alias("match_pct"),
    )


def mismatch_samples(spark: SparkSession, root: str) -> DataFrame:
    """The first differing seconds per compared column, with both values.

    Top-k in two steps: at most k candidates per session, then k per column, so no task
    ever holds more than k rows per session.
    """
    long = _compared_long(_pairs(spark, root)).where(~F.col("c_value").eqNullSafe(F.col("t_value")))
    order = [F.col("ts"), F.col("t_value").asc_nulls_first()]
    w1 = Window.partitionBy("column_name", *KEYS).orderBy(*order)
    local = long.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= MISMATCH_SAMPLES)
    w2 = Window.partitionBy("column_name").orderBy("id", "do", *order)
    top = local.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= MISMATCH_SAMPLES)
    return top.select("column_name", *SECOND_KEYS, "c_value", "t_value")


def episodes(differences: DataFrame) -> DataFrame:
    """Seconds that differ in the same way, joined to stretches without a break.

    ``differences`` has column_name, id, do, ts and both values; repeated rows count once.
    """
    same = ["column_name", *KEYS, "c_value", "t_value"]
    at = differences.select(*same, epoch_seconds("ts").alias("t")).distinct()
    # Within a stretch, seconds and row numbers rise together.
    stretch = F.col("t") - F.row_number().over(Window.partitionBy(*same).orderBy("t"))
    found = at.withColumn("_stretch", stretch).groupBy(*same, "_stretch").agg(F.min("t").alias("from"), F.max("t").alias("to"))
    return found.select(
        "column_name", *KEYS, from_epoch_seconds("from").alias("from_ts"), from_epoch_seconds("to").alias("to_ts"),
        "c_value", "t_value", (F.col("to") - F.col("from") + 1).alias("seconds"),
    )


def disagreement_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of time in which timeline and ground truth disagree in the same way: a work
    list for whoever settles the codes."""
    return episodes(_compared_long(_pairs(spark, root)).where(~F.col("c_value").eqNullSafe(F.col("t_value"))))


def _session_rows(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    c = (candidate_runs(spark, root) if c is None else c).groupBy(*KEYS).agg(F.sum(_length()).alias("c_rows"))
    t = truth(spark, root).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("t_rows"))
    return c.join(t, KEYS, "full")


def session_count_diff(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """Rows per session on each side, their difference and presence status."""
    j = _session_rows(spark, root, c)
    status = (
        F.when(F.col("c_rows").isNotNull() & F.col("t_rows").isNotNull(), F.lit("both"))
        .when(F.col("c_rows").isNotNull(), F.lit("c_only"))
        .otherwise(F.lit("t_only"))
    )
    c = F.coalesce("c_rows", F.lit(0)).cast("bigint")
    t = F.coalesce("t_rows", F.lit(0)).cast("bigint")
    diff = c - t
    return j.select(
        *KEYS, c.alias("c_rows"), t.alias("t_rows"), diff.alias("diff"),
        F.bround(100.0 * F.abs(diff) / F.greatest(c, t), 2).alias("pct"), status.alias("status"),
    )


DAY_S = 86400


def _c_only_runs(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """C seconds without a T row, as runs: each C run is cut at the T seconds inside it."""
    c = candidate_runs(spark, root) if c is None else c
    hits = annotated_truth(spark, root, c).where("covered").select(*KEYS, "t").distinct()
    c_ranges = c.select(*KEYS, "start", "end")
    # Each covered T second is attached to its C run by the same as-of merge, keyed by run start.
    marks = c_ranges.select(*KEYS, F.col("start").alias("t"), F.lit(0).alias("_kind"), F.col("start").alias("_run"), "end")
    marks = marks.unionByName(hits.select(*KEYS, "t", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_run"), F.lit(None).cast("bigint").alias("end")))
    w = Window.partitionBy(*KEYS).orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = marks.withColumns({"_run": F.last("_run", ignorenulls=True).over(w), "_end": F.last("end", ignorenulls=True).over(w)})
    points = marks.select(
        *KEYS, "_run", "_end",
        F.when(F.col("_kind") == 0, F.col("t") - 1).otherwise(F.col("t")).alias("p"),
    )
    closes = c_ranges.select(*KEYS, F.col("start").alias("_run"), F.col("end").alias("_end"), (F.col("end") + 1).alias("p"))
    allp = points.unionByName(closes)
    wr = Window.partitionBy(*KEYS, "_run").orderBy("p")
    gaps = allp.withColumn("_next", F.lead("p").over(wr)).where(F.col("_next").isNotNull())
    return gaps.select(*KEYS, (F.col("p") + 1).alias("start"), (F.col("_next") - 1).alias("end")).where(F.col("end") >= F.col("start"))


def _by_day(runs: DataFrame) -> DataFrame:
    """Runs cut at day boundaries, with the day's date."""
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY_S), F.floor(F.col("end") / DAY_S))).alias("_day")
    pieces = runs.select("*", day)
    return pieces.select(
        *[c for c in runs.columns if c not in ("start", "end")],
        F.greatest(F.col("start"), F.col("_day") * DAY_S).alias("start"),
        F.least(F.col("end"), F.col("_day") * DAY_S + DAY_S - 1).alias("end"),
        F.to_date(from_epoch_seconds(F.col("_day") * DAY_S)).alias("date"),
    )


def _run_stats(runs: DataFrame, group: list[str]) -> DataFrame:
    """n, min, max, mean and interpolated median of the integers covered by ``runs``
    (``lo``..``hi`` inclusive, disjoint or repeated) per ``group``, without expanding them."""
    length = F.col("hi") - F.col("lo") + 1
    w = Window.partitionBy(*group).orderBy("lo", "hi")
    whole = Window.partitionBy(*group)
    ranked = runs.withColumns(
        {
            "_len": length,
            "_before": F.coalesce(F.sum(length).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_n": F.sum(length).over(whole),
        }
    )
    r_lo = F.floor((F.col("_n") - 1) / 2)
    r_hi = F.ceil((F.col("_n") - 1) / 2)

    def value_at(rank):
        inside = (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_len"))
        return F.when(inside, F.col("lo") + rank - F.col("_before"))

    series_sum = (F.col("lo") + F.col("hi")) * length / 2.0
    return ranked.groupBy(*group).agg(
        F.sum("_len").cast("bigint").alias("n"),
        F.min("lo").cast("double").alias("min_s"),
        F.max("hi").cast("double").alias("max_s"),
        (F.sum(series_sum) / F.sum("_len")).alias("mean_s"),
        ((F.max(value_at(r_lo)) + F.max(value_at(r_hi))) / 2.0).alias("median_s"),
    )


def unmatched_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """One-sided seconds per side, session and date, with offset statistics.

    Offsets are seconds after the session's first second on that side. Candidate-only
    seconds stay runs throughout: cut at ground-truth seconds and at midnight, their
    count, range, mean and median come from run arithmetic and ranks.
    """
    c = materialize(candidate_runs(spark, root))
    c_first = c.groupBy(*KEYS).agg(F.min("start").alias("_first"))
    c_only = _by_day(_c_only_runs(spark, root, c)).join(c_first, KEYS, "inner")
    c_only = c_only.select(
        F.lit("c").alias("side"), *KEYS, "date",
        (F.col("start") - F.col("_first")).alias("lo"), (F.col("end") - F.col("_first")).alias("hi"),
    )
    at = annotated_truth(spark, root, c).where(F.col("t").isNotNull())
    t_first = Window.partitionBy(*KEYS)
    t_only = at.withColumn("_off", F.col("t") - F.min("t").over(t_first)).where(~F.col("covered"))
    t_only = t_only.select(F.lit("t").alias("side"), *KEYS, F.to_date("ts").alias("date"), F.col("_off").alias("lo"), F.col("_off").alias("hi")).distinct()
    return _run_stats(c_only.unionByName(t_only), ["side", *KEYS, "date"])


def compare_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Posture shares of the candidate and the ground truth side by side."""
    c = candidate_runs(spark, root).select(F.trim("posture_code").alias("value"), _length().alias("c_n"), F.lit(0).alias("t_n"))
    t = truth(spark, root).select(F.trim("primary_posture").alias("value"), F.lit(0).cast("bigint").alias("c_n"), F.lit(1).alias("t_n"))
    counts = c.unionByName(t).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.sum("c_n").alias("c_n"), F.sum("t_n").alias("t_n")
    )
    all_ = Window.partitionBy()
    return counts.select(
        "value",
        F.coalesce(F.try_divide(F.col("c_n"), F.sum("c_n").over(all_)), F.lit(0.0)).alias("c_share"),
        F.coalesce(F.try_divide(F.col("t_n"), F.sum("t_n").over(all_)), F.lit(0.0)).alias("t_share"),
    )


def column_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of every value of the compared columns on each side, missing values included."""

    def side(rows: DataFrame, index: int, n: F.Column, name: str) -> DataFrame:
        values = [F.struct(F.lit(c[0]).alias("column_name"), F.trim(F.col(c[index]).cast("string")).alias("value")) for c in COMPARED]
        other = {"c_n": "t_n", "t_n": "c_n"}[name]
        return rows.select(F.explode(F.array(*values)).alias("_v"), n.cast("bigint").alias(name), F.lit(0).cast("bigint").alias(other)).select("_v.*", "c_n", "t_n")

    both = side(candidate_runs(spark, root), 1, _length(), "c_n").unionByName(side(truth(spark, root), 2, F.lit(1), "t_n"))
    counts = both.groupBy("column_name", "value").agg(F.sum("c_n").alias("c_n"), F.sum("t_n").alias("t_n"))
    totals = counts.groupBy("column_name").agg(F.sum("c_n").alias("c_all"), F.sum("t_n").alias("t_all"))
    return counts.join(totals, "column_name").select(
        "column_name", "value",
        *[F.coalesce(F.try_divide(f"{s}_n", f"{s}_all"), F.lit(0.0)).alias(f"{s}_share") for s in "ct"],
    )


def _second_overlap(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """Per session: candidate seconds, distinct ground-truth seconds, and those shared."""
    t = annotated_truth(spark, root, c).select(*KEYS, "t", "covered").distinct().groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("t_secs"), F.count_if("covered").alias("both_secs")
    )
    c = (candidate_runs(spark, root) if c is None else c).groupBy(*KEYS).agg(F.sum(_length()).alias("c_secs"))
    j = c.join(t, KEYS, "full")
    return j.select(*KEYS, *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("c_secs", "t_secs", "both_secs")],
                    F.col("c_secs").isNotNull().alias("in_c"), F.col("t_secs").isNotNull().alias("in_t"))


def compare_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per-session length and row differences, and hours held by one side only."""
    runs = materialize(candidate_runs(spark, root))
    c = runs.groupBy(*KEYS).agg(
        (F.max("end") - F.min("start")).alias("c_length_s"), F.sum(_length()).alias("c_rows")
    )
    t = truth(spark, root).where(F.col("ts").isNotNull()).groupBy(*KEYS).agg(
        F.timestamp_diff("SECOND", F.min("ts"), F.max("ts")).alias("t_length_s"), F.count(F.lit(1)).alias("t_rows")
    )
    ov = _second_overlap(spark, root, runs).select(
        *KEYS, (F.col("c_secs") + F.col("t_secs") - 2 * F.col("both_secs")).alias("_one")
    )
    j = c.join(t, KEYS, "inner").join(ov, KEYS, "left")
    return j.select(
        *KEYS, F.col("c_length_s").cast("bigint"), F.col("t_length_s").cast("bigint"),
        (F.col("c_length_s") - F.col("t_length_s")).cast("bigint").alias("length_diff_s"),
        (F.col("c_rows") - F.col("t_rows")).cast("bigint").alias("row_diff"),
        (F.coalesce("_one", F.lit(0)) / 3600.0).alias("one_side_hours"),
    )


def compare_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and null counts of the candidate and the ground truth side by side.

    The candidate's profile is counted over its runs, weighting each run by its length.
    """
    def long(agg: DataFrame, cols: list[str], types: dict[str, str], p: str) -> DataFrame:
        return agg.select(
            F.explode(F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(types[c]).alias(f"{p}_type"),
                    F.col(f"_n{i}").cast("bigint").alias(f"{p}_nulls"), F.col("_rows").cast("bigint").alias(f"{p}_rows"),
                )
                for i, c in enumerate(cols)
            ])).alias("_p")
        ).select("_p.*")

    runs = candidate_runs(spark, root)
    c_cols = candidate(spark, root).dtypes
    c_types = dict(c_cols)
    length = _length()
    null_in = {"ts": F.lit(False)}
    c_agg = runs.agg(
        F.sum(length).alias("_rows"),
        *[F.sum(F.when(null_in.get(c, F.col(c).isNull()), length).otherwise(0)).alias(f"_n{i}") for i, (c, _) in enumerate(c_cols)],
    )
    cs = table(spark, root, "coded_seconds")
    t_cols = cs.columns
    t_agg = cs.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(t_cols)])
    c = long(c_agg, [c for c, _ in c_cols], c_types, "c")
    t = long(t_agg, t_cols, dict(cs.dtypes), "t")
    return c.join(t, "column_name", "full")


def key_overlap(spark: SparkSession, root: str, c: DataFrame | None = None) -> DataFrame:
    """Shared and one-sided distinct keys per second and per session."""
    ov = _second_overlap(spark, root, c)
    second = ov.agg(
        F.sum("both_secs").alias("both"), (F.sum("c_secs") - F.sum("both_secs")).alias("c_only"),
        (F.sum("t_secs") - F.sum("both_secs")).alias("t_only"),
        (F.sum("c_secs") + F.sum("t_secs") - F.sum("both_secs")).alias("union_count"),
    ).select(F.lit("second").alias("level"), "*")
    session = ov.agg(
        F.count_if(F.col("in_c") & F.col("in_t")).alias("both"), F.count_if(F.col("in_c") & ~F.col("in_t")).alias("c_only"),
        F.count_if(~F.col("in_c") & F.col("in_t")).alias("t_only"), F.count(F.lit(1)).alias("union_count"),
    ).select(F.lit("session").alias("level"), "*")
    out = second.unionByName(session)
    return out.select("level", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("both", "c_only", "t_only", "union_count")])


def value_domain_diff(spark: SparkSession, root: str) -> DataFrame:
    """Posture and activity values seen on one side only or on both."""
    c = candidate_runs(spark, root).withColumn("_w", _length())
    t = truth(spark, root).withColumn("_w", F.lit(1).cast("bigint"))
    pairs = [("activity", "activity_code", "updated_activity"), ("posture", "posture_code", "primary_posture")]

    def long(df: DataFrame, side: str, source: dict[str, str]) -> DataFrame:
        vals = [F.struct(F.lit(n).alias("column_name"), F.trim(F.col(col)).alias("value")) for n, col in source.items()]
        return (
            df.select("_w", F.explode(F.array(*vals)).alias("_v")).select("_w", "_v.*")
            .where(F.col("value").isNotNull()).withColumn("side", F.lit(side))
        )

    both = long(c, "c", {n: cc for n, cc, _ in pairs}).unionByName(long(t, "t", {n: tc for n, _, tc in pairs}))
    counts = both.groupBy("column_name", "value").agg(
        F.sum(F.when(F.col("side") == "c", F.col("_w")).otherwise(0)).cast("bigint").alias("c_n"),
        F.sum(F.when(F.col("side") == "t", F.col("_w")).otherwise(0)).cast("bigint").alias("t_n"),
    )
    side = (
        F.when((F.col("c_n") > 0) & (F.col("t_n") > 0), F.lit("both"))
        .when(F.col("c_n") > 0, F.lit("c_only"))
        .otherwise(F.lit("t_only"))
    )
    return counts.withColumn("side", side)


def reconcile_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Full comparison as one long table: (check, item, value) from the agreement,
    key-overlap and session-count views."""
    c = materialize(candidate_runs(spark, root))
    agree = column_agreement(spark, root, c).select(
        F.lit("match_pct").alias("check"), F.col("column_name").alias("item"), F.col("match_pct").alias("value")
    )
    overlap = key_overlap(spark, root, c)
    ov = overlap.select(
        F.explode(F.array(*[
            F.struct(F.lit(f"keys_{m}").alias("check"), F.col("level").alias("item"), F.col(m).cast("double").alias("value"))
            for m in ["both", "c_only", "t_only", "union_count"]
        ])).alias("_r")
    ).select("_r.*")
    counts = session_count_diff(spark, root, c).groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("value"))
    cs = counts.select(F.lit("sessions").alias("check"), F.col("status").alias("item"), "value")
    return agree.unionByName(ov).unionByName(cs)
