"""Reports over several sources: what each session has, how the timeline and the ground truth
confuse codes, daily activity per participant, and labels that no codebook knows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, observation_keys
from actigrid.operators.quantiles import quantiles
from actigrid.operators.sessions import normalize_session_log
from actigrid.plans import merge, profile, reconcile, relative
from actigrid.plans.common import table
from actigrid.session import materialize

KEYS = ["id", "do"]
SEDENTARY_CLASSES = ["sedentary", "sed_drive"]
INTENSITIES = {"sedentary_minutes": ["sedentary"], "light_minutes": ["light"], "mvpa_minutes": ["moderate", "vigorous"]}
# Codebook labels that one row of the nearest-label search holds.
LABELS_PER_BLOCK = 500


def session_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each session in every source, the state of its log entry, and whether it has all
    that a training set needs."""
    log = table(spark, root, "session_log")
    step_id, step_do = observation_keys("observation")
    sources = {
        "log_entries": log,
        "events": profile._events(spark, root),
        "step_rows": table(spark, root, "step_events").select(step_id.alias("id"), step_do.alias("do")),
        "samples": merge.samples(spark, root),
        "truth_rows": reconcile.truth(spark, root),
    }
    rows = reduce(DataFrame.unionByName, [df.select(*KEYS, F.lit(name).alias("source")) for name, df in sources.items()])
    counts = rows.where("id IS NOT NULL AND do IS NOT NULL").groupBy(*KEYS).agg(
        *[F.count_if(F.col("source") == name).cast("bigint").alias(name) for name in sources]
    )
    status = (
        F.when(F.col("conflict"), "conflict").when(F.col("start_ts").isNull() | F.col("stop_ts").isNull(), "incomplete").otherwise("ok")
    )
    states = normalize_session_log(log).select(*KEYS, status.alias("log_status"))
    complete = (F.col("log_status") == "ok") & (F.least("events", "step_rows", "samples") > 0)
    return counts.join(states, KEYS, "left").fillna("missing", "log_status").withColumn("trainable", complete)


def coder_confusion(spark: SparkSession, root: str) -> DataFrame:
    """How often each ground-truth value meets each timeline value, with Cohen's kappa per column."""
    pairs = reconcile._compared_long(reconcile._pairs(spark, root))
    cells = materialize(pairs.groupBy("column_name", "t_value", "c_value").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    sides = F.explode(F.array(
        F.struct(F.col("t_value").alias("value"), F.col("n").alias("t_n"), F.lit(0).cast("bigint").alias("c_n")),
        F.struct(F.col("c_value").alias("value"), F.lit(0).cast("bigint").alias("t_n"), F.col("n").alias("c_n")),
    )).alias("side")
    values = cells.select("column_name", sides).groupBy("column_name", "side.value").agg(
        F.sum("side.t_n").cast("double").alias("t_n"), F.sum("side.c_n").cast("double").alias("c_n")
    )
    chance = values.groupBy("column_name").agg((F.sum(F.col("t_n") * F.col("c_n")) / F.sum("t_n") / F.sum("c_n")).alias("pe"))
    same = F.when(F.col("t_value").eqNullSafe(F.col("c_value")), F.col("n")).otherwise(0)
    observed = cells.groupBy("column_name").agg((F.sum(same) / F.sum("n")).alias("po"))
    kappa = F.when(F.col("pe") < 1, F.try_divide(F.col("po") - F.col("pe"), 1 - F.col("pe")))
    columns = observed.join(chance, "column_name").select("column_name", kappa.alias("kappa"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("column_name", "t_value"))
    return cells.withColumn("share", share).join(columns, "column_name")


def participant_day_report(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per intensity, steps and uninterrupted sedentary time per participant and date.

    Works on the timeline's runs, cut at midnight; a bout is a chain of sedentary runs that follow
    each other without a gap within one session and date.
    """
    base = epoch_seconds("start_ts")
    runs = relative.timeline_runs(spark, root).select(
        *KEYS, "intensity", "steps", F.coalesce(F.col("sed_class").isin(SEDENTARY_CLASSES), F.lit(False)).alias("still"),
        F.col("start_ts").isNotNull().alias("placed"),
        (F.coalesce(base, F.lit(0)) + F.col("start")).alias("start"), (F.coalesce(base, F.lit(0)) + F.col("end")).alias("end"),
    )
    placed = reconcile._by_day(runs.where("placed"))
    pieces = placed.unionByName(runs.where("NOT placed").withColumn("date", F.lit(None).cast("date")))
    length = F.col("end") - F.col("start") + 1
    in_time = Window.partitionBy(*KEYS, "date").orderBy("start")
    follows = F.lag("still").over(in_time) & (F.lag("end").over(in_time) + 1 == F.col("start"))
    begins = F.col("still") & ~F.coalesce(follows, F.lit(False))
    bouts = pieces.withColumn("begins", begins.cast("int")).withColumn("bout", F.when(F.col("still"), F.sum("begins").over(in_time)))
    seconds = lambda keep: F.coalesce(F.sum(F.when(keep, length)), F.lit(0)).cast("bigint")
    per_bout = bouts.groupBy(*KEYS, "date", "bout").agg(
        F.sum(length).alias("rows"), F.sum(F.col("steps") * length).alias("steps"),
        *[seconds(F.col("intensity").isin(kinds)).alias(name) for name, kinds in INTENSITIES.items()],
    )
    per_session = per_bout.groupBy(*KEYS, "date").agg(
        *[F.sum(c).alias(c) for c in ("rows", "steps", *INTENSITIES)],
        F.count("bout").alias("bouts"), F.max(F.when(F.col("bout").isNotNull(), F.col("rows"))).alias("longest"),
    )
    return per_session.groupBy("id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"), (F.sum("rows") / 60).alias("coded_minutes"),
        *[(F.sum(c) / 60).alias(c) for c in INTENSITIES],
        F.sum("steps").cast("bigint").alias("steps"), F.sum("bouts").cast("bigint").alias("sedentary_bouts"),
        F.coalesce(F.max("longest"), F.lit(0)).cast("bigint").alias("longest_bout_s"),
    )


def session_spread_summary(spark: SparkSession, root: str) -> DataFrame:
    """How far sessions differ between timeline and ground truth, and how well they are covered."""

    def measured(df: DataFrame, name: str, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("measure"), F.col(value).cast("double").alias("value"))

    values = (
        measured(reconcile.session_count_diff(spark, root), "row_diff", "diff")
        .unionByName(measured(reconcile.compare_coverage(spark, root), "length_diff_s", "length_diff_s"))
        .unionByName(measured(profile.label_coverage(spark, root), "coverage", "coverage"))
    )
    direction = (
        F.when(F.col("measure") == "coverage", "all").when(F.col("value") > 0, "more").when(F.col("value") < 0, "fewer").otherwise("equal")
    )
    groups = ["measure", "direction"]
    sized = materialize(values.select("measure", direction.alias("direction"), F.abs("value").alias("value")))
    stats = sized.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    # Whole seconds and rows share a bucket by the thousand, coverages by the thousandth.
    width = F.when(F.col("measure") == "coverage", 0.001).otherwise(1000.0)
    medians = quantiles(sized, groups, "value", {"median": 0.5}, width)
    kinds = [(m, d) for m in ("row_diff", "length_diff_s") for d in ("more", "fewer", "equal")] + [("coverage", "all")]
    every = spark.createDataFrame(kinds, "measure string, direction string")
    return every.join(stats, groups, "left").join(medians, groups, "left").select(
        *groups, F.coalesce("n", F.lit(0)).cast("bigint").alias("sessions"), "total", "mean", "median", "min", "max"
    )


def _nearest(label: Column, labels: Column) -> Column:
    return F.array_min(F.transform(labels, lambda known: F.struct(F.levenshtein(label, known).alias("distance"), known.alias("label"))))


def suggest_label_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Labels of start events that no codebook entry matches, with the nearest codebook label.

    Only distinct labels are compared. The codebooks' labels lie in blocks of bounded size, and each
    label meets every block, so neither side has to fit into one task.
    """
    books = [table(spark, root, f"{name}_codebook") for name in ("activity", "posture")]
    starts = profile._starts(spark, root).where(F.col("behavior").isNotNull())
    per_session = starts.groupBy("label", "track", *KEYS).agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("id").isNotNull() & F.col("do").isNotNull()
    labels = per_session.groupBy("label", "track").agg(
        F.sum("n").cast("bigint").alias("events"), F.count_if(keyed).cast("bigint").alias("sessions")
    )
    unknown = relative.with_codes(labels, *books).where(F.col("code").isNull()).select("label", "events", "sessions")
    known = books[0].select("label").union(books[1].select("label")).where(F.col("label").isNotNull()).distinct()
    blocks = max(1, -(-known.count() // LABELS_PER_BLOCK))
    block = F.pmod(F.xxhash64("label"), F.lit(blocks)).cast("int").alias("block")
    known = known.groupBy(block).agg(F.collect_list("label").alias("known"))
    tried = unknown.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(known, "block", "left")
    best = tried.groupBy("label", "events", "sessions").agg(F.min(_nearest(F.col("label"), F.col("known"))).alias("best"))
    return best.select("label", "events", "sessions", F.col("best.label").alias("suggestion"), F.col("best.distance").cast("bigint").alias("distance"))
