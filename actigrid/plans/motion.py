"""Movement in the accelerometer samples: windows of features, steps found as peaks, and a
posture model trained on labelled windows."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, from_epoch_seconds
from actigrid.functions.time import epoch_zero
from actigrid.plans import merge
from actigrid.session import materialize

KEYS = ["id", "do"]
WINDOW_S = 10
AXES = ["x", "y", "z"]
FEATURES = [f"{kind}_{c}" for kind in ("mean", "sd") for c in (*AXES, "mag")]
# A step is a peak of squared acceleration above this (in g squared), the highest within the reach.
PEAK_ENERGY, PEAK_REACH_US = 1.44, 250_000
FOLDS = 5
HOUR_US = 3_600_000_000
# Shallow trees with well-filled leaves carry over to other participants.
TREE_DEPTH, LEAST_WINDOWS = 4, 20


def sample_feature_windows(spark: SparkSession, root: str) -> DataFrame:
    """Means and deviations of the labelled samples in ten-second windows, with the commonest
    posture and the steps of each."""
    windows = feature_windows(merge.training_samples(spark, root, WINDOW_S))
    return windows.withColumn("block", from_epoch_seconds(F.col("block") * WINDOW_S)).withColumnRenamed("block", "window_start")


def feature_windows(samples: DataFrame) -> DataFrame:
    """Features of the samples of each session and ``block``.

    Samples are summed up per posture first, in numbers only, which needs no sorting; a window's few
    postures are then put together. Its deviation is that inside the postures and that of their means.
    """
    window, values = [*KEYS, "block"], [*AXES, "mag"]
    samples = samples.withColumn("mag", F.sqrt(sum(F.col(c) * F.col(c) for c in AXES)))
    parts = samples.groupBy(*window, "posture").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("step").alias("step"),
        *[f(c).alias(f"{kind}_{c}") for c in values for kind, f in (("n", F.count), ("sum", F.sum), ("var", F.var_pop))],
    )
    whole = Window.partitionBy(*window)
    parts = parts.withColumns({f"mean_{c}": F.try_divide(F.sum(f"sum_{c}").over(whole), F.sum(f"n_{c}").over(whole)) for c in values})

    def deviation(c: str) -> F.Column:
        apart = F.try_divide(f"sum_{c}", f"n_{c}") - F.col(f"mean_{c}")
        return F.sqrt(F.try_divide(F.sum(F.col(f"n_{c}") * (F.col(f"var_{c}") + apart * apart)), F.sum(f"n_{c}") - 1))

    commonest = F.when(F.col("posture").isNotNull(), F.struct(-F.col("samples"), "posture"))
    return parts.groupBy(*window).agg(
        F.sum("samples").cast("bigint").alias("samples"),
        *[F.first(f"mean_{c}").alias(f"mean_{c}") for c in AXES], *[deviation(c).alias(f"sd_{c}") for c in AXES],
        F.first("mean_mag").alias("mean_mag"), deviation("mag").alias("sd_mag"),
        F.min_by("posture", commonest).alias("posture"), F.sum("step").cast("bigint").alias("step"),
    )


def cutoffs(windows: DataFrame) -> DataFrame:
    """How well each threshold of ``movement`` finds the windows that are ``active``.

    One row per distinct movement, as ``cutoff``: windows that move at least as much are called
    active. ``best`` marks the cutoff with the greatest sum of sensitivity and specificity, the
    smallest of them if several are equal. Windows are counted per movement value before the
    running totals, so these see as many rows as there are values, not windows.
    """
    counts = windows.groupBy(F.col("movement").alias("cutoff")).agg(
        F.count_if("active").alias("active"), F.count_if(~F.col("active")).alias("resting")
    )
    above, every = Window.orderBy(F.desc("cutoff")), Window.partitionBy()
    totals = counts.select(
        "cutoff", F.sum("active").over(above).alias("active_found"), F.sum("resting").over(above).alias("false_alarms"),
        F.sum("active").over(every).alias("all_active"), F.sum("resting").over(every).alias("all_resting"),
    )
    # Both shares over their common denominator: whole numbers, so equal sums are seen as equal.
    whole = [F.col(c).cast("decimal(18,0)") for c in ("active_found", "all_resting", "false_alarms", "all_active")]
    gain = F.when((F.col("all_active") > 0) & (F.col("all_resting") > 0), whole[0] * whole[1] - whole[2] * whole[3])
    first = F.min_by("cutoff", F.struct(-F.col("gain"), "cutoff")).over(every)
    return totals.withColumn("gain", gain).select(
        "cutoff", "active_found", "false_alarms",
        F.try_divide("active_found", "all_active").alias("sensitivity"), (1 - F.try_divide("false_alarms", "all_resting")).alias("specificity"),
        (F.col("gain").isNotNull() & (F.col("cutoff") == first)).alias("best"),
    )


def movement_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """How well each movement threshold separates active from sedentary windows of the samples."""
    windows = sample_feature_windows(spark, root).where("sd_mag IS NOT NULL AND posture IS NOT NULL AND posture <> 'private/not coded'")
    return cutoffs(windows.select(F.round("sd_mag", 4).alias("movement"), (~F.col("posture").rlike("^(sitting|lying|kneeling)")).alias("active")))


def sample_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per sample file: sampling step, missing samples, longest gap, null axes, and the seconds that
    hold samples but none exactly on the second, whose steps a training set leaves out.

    Times are compared within hours first, and hours are then linked by their last times, so a long
    file spreads over many tasks.
    """
    rows = merge.samples(spark, root).withColumn("us", F.timestamp_diff("MICROSECOND", epoch_zero(), F.col("ts")))
    files = rows.groupBy("file_name", *KEYS).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.greatest(*[F.col(c).isNull() for c in AXES])).alias("null_axes"),
        F.count_if(F.col("us").isNull()).alias("unreadable"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    hour = ["file_name", "hour"]
    times = rows.where(F.col("us").isNotNull()).select("file_name", F.floor(F.col("us") / HOUR_US).alias("hour"), "us")
    times = times.withColumn("before", F.lag("us").over(Window.partitionBy(*hour).orderBy("us"))).where("before IS NULL OR before < us")
    second, earlier = F.floor(F.col("us") / 1_000_000), F.floor(F.col("before") / 1_000_000)
    inexact = (F.col("us") % 1_000_000 != 0) & (F.col("before").isNull() | (second > earlier))
    gaps = times.groupBy(*hour, (F.col("us") - F.col("before")).alias("gap")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(inexact).alias("inexact"), F.min("us").alias("first"), F.max("us").alias("last")
    )
    last = F.max("last").over(Window.partitionBy("file_name").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1))
    gaps = gaps.withColumn("gap", F.coalesce("gap", F.col("first") - last)).groupBy("file_name", "gap").agg(F.sum("n").alias("n"), F.sum("inexact").alias("inexact"))
    steps = gaps.groupBy(F.col("file_name").alias("_file")).agg(
        F.max_by("gap", F.when(F.col("gap").isNotNull(), F.struct("n", -F.col("gap")))).alias("step"), F.max("gap").alias("longest"),
        F.sum("n").alias("times"), F.sum("inexact").alias("inexact"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts"))
    expected = F.expr("(2 * span + step) div (2 * step)") + 1  # the nearest whole number of steps, halves up
    return files.join(steps, F.col("file_name").eqNullSafe(F.col("_file")), "left").withColumn("span", span).select(
        "file_name", *KEYS, "samples", "null_axes", "unreadable", "first_ts", "last_ts",
        (F.col("step") / 1e6).alias("step_s"), (F.col("longest") / 1e6).alias("longest_gap_s"),
        F.when(F.col("step").isNotNull(), F.greatest(expected - F.col("times"), F.lit(0))).cast("bigint").alias("missing"),
        F.coalesce("inexact", F.lit(0)).cast("bigint").alias("inexact_seconds"),
    )


def step_detector_error(spark: SparkSession, root: str) -> DataFrame:
    """Per session, peaks of the acceleration against the coded steps of the same codable seconds."""
    energy = F.round(sum(F.col(c) * F.col(c) for c in AXES), 6)
    samples = merge.samples(spark, root).select(
        *KEYS, F.timestamp_diff("MICROSECOND", epoch_zero(), F.col("ts")).alias("us"), epoch_seconds("ts").alias("sec"), energy.alias("energy")
    ).where("id IS NOT NULL AND do IS NOT NULL AND us IS NOT NULL AND energy IS NOT NULL")
    near = Window.partitionBy(*KEYS).orderBy("us")
    highest = F.max("energy").over(near.rangeBetween(-PEAK_REACH_US, PEAK_REACH_US))
    earlier = F.coalesce(F.max("energy").over(near.rangeBetween(-PEAK_REACH_US, -1)), F.lit(-1.0))
    peak = (F.col("energy") > PEAK_ENERGY) & (F.col("energy") == highest) & (F.col("energy") > earlier)
    seconds = samples.withColumn("peak", peak).groupBy(*KEYS, "sec").agg(F.count_if("peak").alias("found"))
    coded = merge.merged_full(spark, root).where("quality = 'Codable'").select(*KEYS, epoch_seconds("ts").alias("sec"), "steps")
    sums = seconds.join(coded, [*KEYS, "sec"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("seconds"), F.sum("steps").cast("bigint").alias("coded_steps"),
        F.sum("found").cast("bigint").alias("detected_steps"),
    )
    error = F.try_divide(100.0 * (F.col("detected_steps") - F.col("coded_steps")), F.col("coded_steps"))
    return sums.withColumn("error_pct", error)


def posture_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Posture of each labelled window as predicted from its movement alone.

    A decision tree is trained for every fold of participants on the windows of the other folds, so
    nobody is judged by a model that knows them. With one participant there is no such model, and
    no prediction.
    """
    windows = sample_feature_windows(spark, root).where(F.col("posture").isNotNull())
    features = [F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURES]
    windows = materialize(windows.select(*KEYS, "window_start", "posture", *features))
    # One row per participant is numbered, so that the folds are even.
    people = windows.select("id").distinct()
    number = F.row_number().over(Window.orderBy("id"))
    folds = materialize(people.select("id", F.pmod(number, F.lit(FOLDS)).cast("bigint").alias("fold")))
    columns = [*KEYS, "window_start", "posture", "fold"]
    rows = windows.join(folds, "id")
    held_out = [r["fold"] for r in folds.select("fold").distinct().collect()]  # at most FOLDS rows
    if len(held_out) < 2:
        return rows.select(*columns, F.lit(None).cast("string").alias("predicted"))
    labels = StringIndexer(inputCol="posture", outputCol="label").fit(rows)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labels.transform(rows))
    name = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, minInstancesPerNode=LEAST_WINDOWS, seed=1)
    judged = [name.transform(tree.fit(rows.where(F.col("fold") != f)).transform(rows.where(F.col("fold") == f))) for f in held_out]
    return reduce(DataFrame.unionByName, [df.select(*columns, "predicted") for df in judged])


# Independent SQL statement (DuckDB dialect) of the audit of sample files: gaps between all times of a file at once.
SAMPLE_FILE_AUDIT_SQL = """
WITH s AS (
  SELECT *, CAST(try_strptime(trim(sample_time), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS ts FROM accel_samples
),
t AS (SELECT DISTINCT file_name, ts, epoch_us(ts) AS us FROM s WHERE ts IS NOT NULL),
g AS (SELECT file_name, us - lag(us) OVER (PARTITION BY file_name ORDER BY us) AS gap FROM t),
c AS (SELECT file_name, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL),
m AS (SELECT file_name, gap AS step, max(gap) OVER (PARTITION BY file_name) AS longest FROM c
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, gap) = 1),
x AS (SELECT file_name, date_trunc('second', ts) AS sec, bool_or(ts = date_trunc('second', ts)) AS exact FROM t GROUP BY ALL),
i AS (SELECT file_name, count(*) FILTER (NOT exact) AS inexact FROM x GROUP BY ALL),
f AS (
  SELECT file_name, count(*) AS samples, count(*) FILTER (x IS NULL OR y IS NULL OR z IS NULL) AS null_axes,
         count(*) FILTER (ts IS NULL) AS unreadable, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS times
  FROM s GROUP BY file_name
)
SELECT f.file_name, TRY_CAST(nullif(regexp_extract(f.file_name, 'P([0-9]+)', 1), '') AS BIGINT) AS id,
       TRY_CAST(nullif(regexp_extract(f.file_name, '_S([0-9]+)', 1), '') AS BIGINT) AS "do",
       samples, null_axes, unreadable, first_ts, last_ts, step / 1e6 AS step_s, longest / 1e6 AS longest_gap_s,
       greatest((2 * (epoch_us(last_ts) - epoch_us(first_ts)) + step) // (2 * step) + 1 - times, 0) AS missing, coalesce(inexact, 0) AS inexact_seconds
FROM f LEFT JOIN m ON f.file_name IS NOT DISTINCT FROM m.file_name LEFT JOIN i ON f.file_name IS NOT DISTINCT FROM i.file_name
"""
