"""Two cycling devices: ingest, alignment on snapped 30-second epochs, bouts and agreement.

Device B arrives as raw text lines. Each file's header line is parsed once and joined
back to its data lines by file name, so columns are picked by name per file without
reading any file whole on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import epoch_seconds, parse_iso_datetime, participant_from_file, snap_to_epoch_ts
from actigrid.plans.common import table
from actigrid.session import materialize

EPOCH_S = 30
# Epochs by which a device's clock may be off.
MOST_LAG = 10
MIN_BOUT = 4
TIME_FIELD = "Time(approx)"
CYCLING_FIELD = "Cycling Time (s)"


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _false(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(False))


def _read_time(text: F.Column) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS' (no fraction) read zone-free; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), parse_iso_datetime(t))


def device_a_epochs(a: DataFrame) -> DataFrame:
    """Participant, instant and cycling seconds (indicator x 30) of each ``device_a_epochs`` row."""
    return a.select(
        participant_from_file("file_name").alias("participant"),
        "file_name",
        _read_time(F.replace(F.col("epoch_time"), F.lit(".500"), F.lit(""))).alias("epoch_ts"),
        (F.col("bicycling") * EPOCH_S).alias("cycle_a"),
    )


def ingest_device_a(spark: SparkSession, root: str) -> DataFrame:
    """Device A epochs: participant, epoch instant and cycling seconds (indicator x 30)."""
    return device_a_epochs(table(spark, root, "device_a_epochs"))


def device_b_headers(lines: DataFrame) -> DataFrame:
    """Per device B file: positions (1-based, 0 when absent) of the time and cycling fields."""
    head = lines.where(F.col("line_no") == 2).select(
        "file_name", F.transform(F.split("line", ";"), lambda x: F.trim(x)).alias("_fields")
    )
    return head.select(
        "file_name",
        F.array_position("_fields", TIME_FIELD).alias("time_pos"),
        F.array_position("_fields", CYCLING_FIELD).alias("cycle_pos"),
    )


def device_b_data(lines: DataFrame) -> DataFrame:
    """Device B data lines (after the preamble and header) with their header positions."""
    return lines.where(F.col("line_no") > 2).join(device_b_headers(lines), "file_name", "inner").withColumn(
        "_fields", F.split("line", ";")
    )


def device_b_epochs(lines: DataFrame) -> DataFrame:
    """Epochs in the lines (``file_name``, ``line_no``, ``line``) of files that name both the time and the cycling field."""
    d = device_b_data(lines).where((F.col("time_pos") > 0) & (F.col("cycle_pos") > 0))
    return d.select(
        participant_from_file("file_name").alias("participant"),
        "file_name", "line_no",
        _read_time(F.get("_fields", F.col("time_pos") - 1)).alias("epoch_ts"),
        F.trim(F.get("_fields", F.col("cycle_pos") - 1)).try_cast("double").alias("cycle_b"),
    )


def ingest_device_b(spark: SparkSession, root: str) -> DataFrame:
    """Device B epochs from files that name both the time and the cycling field."""
    return device_b_epochs(table(spark, root, "device_b_lines"))


def snap_to_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Device B times snapped to the nearest 30-second epoch boundary."""
    d = device_b_data(table(spark, root, "device_b_lines")).where(F.col("time_pos") > 0)
    raw = _read_time(F.get("_fields", F.col("time_pos") - 1))
    return d.select("file_name", "line_no", raw.alias("raw_ts"), snap_to_epoch_ts(raw, EPOCH_S).alias("snapped_ts"))


def align(a: DataFrame, b: DataFrame, snap: bool = True, a_origin: tuple = (), b_origin: tuple = ()) -> DataFrame:
    """Pair the two devices' epochs on participant and (snapped) time; every pair is a row.

    ``a_origin`` and ``b_origin`` are further columns to keep from either side. Epochs compress so well
    that Spark takes millions of them for a small table to broadcast, so they are joined by sorting.
    """
    def key(df):
        return snap_to_epoch_ts(F.col("epoch_ts"), EPOCH_S) if snap else F.col("epoch_ts")

    left = a.select("participant", key(a).alias("epoch_ts"), "cycle_a", *a_origin)
    right = b.select("participant", key(b).alias("epoch_ts"), "cycle_b", *b_origin)
    j = left.hint("merge").join(right, ["participant", "epoch_ts"], "inner")
    return j.where(F.col("cycle_a").isNotNull() & F.col("cycle_b").isNotNull()).select(
        "participant", "epoch_ts", "cycle_a", "cycle_b", *a_origin, *b_origin
    )


def align_devices(spark: SparkSession, root: str) -> DataFrame:
    """The two devices' epochs joined per participant on snapped epoch time."""
    return align(ingest_device_a(spark, root), ingest_device_b(spark, root), snap=True)


def pair_sources(spark: SparkSession, root: str) -> DataFrame:
    """Participants of either device, their presence, and aligned rows without and with snapping."""
    a, b = ingest_device_a(spark, root), ingest_device_b(spark, root)
    pa = a.where(F.col("participant").isNotNull()).select("participant").distinct().withColumn("in_a", F.lit(True))
    pb = b.where(F.col("participant").isNotNull()).select("participant").distinct().withColumn("in_b", F.lit(True))
    exact = align(a, b, snap=False).groupBy("participant").agg(F.count(F.lit(1)).alias("exact_rows"))
    snapped = align(a, b, snap=True).groupBy("participant").agg(F.count(F.lit(1)).alias("snapped_rows"))
    p = pa.join(pb, "participant", "full").join(exact, "participant", "left").join(snapped, "participant", "left")
    return p.select(
        "participant",
        F.coalesce("in_a", F.lit(False)).alias("in_a"), F.coalesce("in_b", F.lit(False)).alias("in_b"),
        F.coalesce("exact_rows", F.lit(0)).cast("bigint").alias("exact_rows"),
        F.coalesce("snapped_rows", F.lit(0)).cast("bigint").alias("snapped_rows"),
    )


def bouts(aligned: DataFrame, min_rows: int = MIN_BOUT) -> DataFrame:
    """Runs of at least ``min_rows`` consecutive positive rows per participant and device.

    Rows are numbered per participant by (epoch_ts, cycle_a, cycle_b) as ``pos``; rows
    that tie are identical, so the numbering is deterministic in every column used.
    A run is a gaps-and-islands group: pos minus the row's rank among positive rows.
    Rows are numbered and ranked within a participant's day and moved on by the totals of
    the days before, so a participant with a large share of all epochs is still spread
    over many tasks. ``aligned`` is read twice.
    """
    days = aligned.withColumn("_day", F.floor(epoch_seconds("epoch_ts") / 86400))
    on = {d: (F.col(f"cycle_{d}") > 0).cast("bigint") for d in ("a", "b")}
    counted = {"pos": F.lit(1), **on}
    earlier = Window.partitionBy("participant").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.groupBy("participant", "_day").agg(*[F.sum(c).alias(name) for name, c in counted.items()])
    before = totals.select("participant", "_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in counted])
    w = Window.partitionBy("participant", "_day").orderBy("epoch_ts", "cycle_a", "cycle_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = days.select("participant", "_day", *[(c > 0).alias(f"_on_{d}") for d, c in on.items()], *[F.sum(c).over(w).alias(name) for name, c in counted.items()])
    numbered = numbered.join(before, ["participant", "_day"]).withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in counted})
    # Each positive row once per device, with its island: the rows before it on which the device was still.
    per_device = F.array(*[F.when(F.col(f"_on_{d}"), F.struct(F.lit(d).alias("device"), (F.col("pos") - F.col(d)).alias("island"))) for d in on])
    return (
        numbered.select("participant", "pos", F.explode(per_device).alias("_d")).where(F.col("_d").isNotNull())
        .groupBy("participant", "_d.device", "_d.island")
        .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") >= min_rows)
        .drop("island")
    )


def detect_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Cycling bouts per participant and device on the snapped alignment."""
    return bouts(align_devices(spark, root))


RANGE = 240  # epochs of a range in which bouts are matched: two hours


def match(bout_rows: DataFrame) -> DataFrame:
    """Pairs of A and B bouts of one participant that share at least one position."""
    a = bout_rows.where(F.col("device") == "a").select("participant", F.col("first_pos").alias("a_first_pos"), F.col("last_pos").alias("a_last_pos"))
    b = bout_rows.where(F.col("device") == "b").select("participant", F.col("first_pos").alias("b_first_pos"), F.col("last_pos").alias("b_last_pos"))
    # Bouts meet in the ranges of positions that they touch, and count in the first shared one.
    a, b = (x.withColumn("_range", F.explode(F.sequence(F.floor(F.col(f"{d}_first_pos") / RANGE), F.floor(F.col(f"{d}_last_pos") / RANGE)))) for x, d in ((a, "a"), (b, "b")))
    j = a.join(b, ["participant", "_range"]).where(
        (F.col("a_first_pos") <= F.col("b_last_pos"))
        & (F.col("b_first_pos") <= F.col("a_last_pos"))
        & (F.col("_range") == F.floor(F.greatest("a_first_pos", "b_first_pos") / RANGE))
    )
    return j.select("participant", "a_first_pos", "b_first_pos")


def match_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of device A and device B bouts that overlap."""
    return match(detect_bouts(spark, root))


def agreement(aligned: DataFrame) -> DataFrame:
    """Per participant with aligned rows: bouts per device, matched and one-sided bouts, seconds.

    The aligned rows and their bouts are read several times, so both are stored first."""
    aligned = materialize(aligned)
    b = materialize(bouts(aligned))
    m = match(b)
    counts = b.groupBy("participant").agg(
        F.count_if(F.col("device") == "a").alias("bouts_a"), F.count_if(F.col("device") == "b").alias("bouts_b")
    )
    matched = m.groupBy("participant").agg(
        F.count_distinct("a_first_pos").alias("matched_a"), F.count_distinct("b_first_pos").alias("matched_b")
    )
    totals = aligned.groupBy("participant").agg(
        F.bround(F.sum("cycle_a"), 0).alias("seconds_a"), F.bround(F.sum("cycle_b"), 0).alias("seconds_b")
    )
    out = totals.join(counts, "participant", "left").join(matched, "participant", "left")
    z = _zero
    return out.select(
        "participant", z("bouts_a").alias("bouts_a"), z("bouts_b").alias("bouts_b"),
        z("matched_a").alias("matched_a"), z("matched_b").alias("matched_b"),
        (z("bouts_a") - z("matched_a")).alias("only_a"), (z("bouts_b") - z("matched_b")).alias("only_b"),
        F.col("seconds_a").cast("double"), F.col("seconds_b").cast("double"),
    )


def bout_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Bout agreement per participant on the snapped alignment."""
    return agreement(align_devices(spark, root))


def device_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Aligned, snapped epochs of participants present in both sources, summarised by bouts."""
    both = pair_sources(spark, root).where(F.col("in_a") & F.col("in_b")).select("participant")
    return agreement(align_devices(spark, root).join(both, "participant", "left_semi"))


def device_clock_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per participant with readings on both devices, the shift of device B in epochs at which the two
    agree best on whether the participant cycled.

    Readings are counted per epoch first, so repeated times multiply as numbers, not as rows.
    """

    def counted(df: DataFrame, value: str, side: str) -> DataFrame:
        known = df.where(F.col("participant").isNotNull() & F.col("epoch_ts").isNotNull() & F.col(value).isNotNull())
        return known.groupBy("participant", (epoch_seconds(snap_to_epoch_ts(F.col("epoch_ts"), EPOCH_S)) / EPOCH_S).cast("bigint").alias("epoch")).agg(
            F.count_if(F.col(value) > 0).alias(f"{side}_on"), F.count_if(F.col(value) <= 0).alias(f"{side}_off")
        )

    a, b = counted(ingest_device_a(spark, root), "cycle_a", "a"), counted(ingest_device_b(spark, root), "cycle_b", "b")
    lags = F.explode(F.sequence(F.lit(-MOST_LAG).cast("bigint"), F.lit(MOST_LAG).cast("bigint"))).alias("lag")
    moved = b.select("participant", "epoch", "b_on", "b_off", lags).withColumn("epoch", F.col("epoch") + F.col("lag"))
    pairs = a.hint("merge").join(moved, ["participant", "epoch"]).select(
        "participant", "lag", ((F.col("a_on") + F.col("a_off")) * (F.col("b_on") + F.col("b_off"))).alias("pairs"),
        (F.col("a_on") * F.col("b_on") + F.col("a_off") * F.col("b_off")).alias("agreeing"),
    )
    both = a.select("participant").distinct().join(b, "participant", "left_semi")
    none = both.select("participant", lags, F.lit(0).cast("bigint").alias("pairs"), F.lit(0).cast("bigint").alias("agreeing"))
    sums = pairs.unionByName(none).groupBy("participant", "lag").agg(F.sum("pairs").alias("pairs"), F.sum("agreeing").alias("agreeing"))
    rank = F.struct("agreeing", (-F.abs("lag")).alias("near"), (-F.col("lag")).alias("back"), "lag", "pairs")
    best = sums.groupBy("participant").agg(
        F.max(rank).alias("best"), F.sum("pairs").alias("all"), F.max(F.when(F.col("lag") == 0, F.col("agreeing"))).alias("agreeing_unmoved")
    )
    return best.select(
        "participant", F.when(F.col("all") > 0, F.col("best.lag")).alias("lag_epochs"), F.col("best.pairs").alias("pairs"),
        F.col("best.agreeing").alias("agreeing"), "agreeing_unmoved",
    )


def device_b_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Device B files that contribute no epochs: no data lines, or a missing named field."""
    lines = table(spark, root, "device_b_lines")
    files = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 2).alias("data_lines"))
    info = files.join(device_b_headers(lines), "file_name", "left")
    missing = ~(F.coalesce(F.col("time_pos"), F.lit(0)) > 0) | ~(F.coalesce(F.col("cycle_pos"), F.lit(0)) > 0)
    return info.select(
        "file_name", participant_from_file("file_name").alias("participant"),
        F.col("data_lines").cast("bigint"), missing.alias("missing_column"),
    ).where((F.col("data_lines") == 0) | F.col("missing_column"))


def diagnose_source_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per participant, why its two device sources do or do not align."""
    a = ingest_device_a(spark, root)
    lines = table(spark, root, "device_b_lines")
    heads = device_b_headers(lines)
    b_files = lines.select("file_name").distinct().withColumn("participant", participant_from_file("file_name"))
    b_data = lines.where(F.col("line_no") > 2).groupBy("file_name").agg(F.count(F.lit(1)).alias("_data"))
    b_file_info = b_files.join(b_data, "file_name", "left").join(heads, "file_name", "left")
    b_sum = b_file_info.groupBy("participant").agg(
        F.count(F.lit(1)).alias("b_files"),
        F.max(F.coalesce(F.col("_data"), F.lit(0))).alias("_max_data"),
        F.max(~(F.coalesce(F.col("time_pos"), F.lit(0)) > 0) | ~(F.coalesce(F.col("cycle_pos"), F.lit(0)) > 0)).alias("b_missing_column"),
    )
    d = device_b_data(lines).where(F.col("time_pos") > 0)
    tfield = F.trim(F.get("_fields", F.col("time_pos") - 1))
    b_times = d.select(
        participant_from_file("file_name").alias("participant"),
        _read_time(tfield).alias("_t"),
        (tfield.rlike(r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$")).alias("_time_only"),
    )
    b_time_sum = b_times.groupBy("participant").agg(
        F.count_distinct("_t").alias("b_times"), F.max("_time_only").alias("b_time_only")
    )
    a_sum = a.groupBy("participant").agg(F.count_distinct("file_name").alias("a_files"), F.count_distinct("epoch_ts").alias("a_times"))
    sa = a.where(F.col("epoch_ts").isNotNull()).select("participant", snap_to_epoch_ts(F.col("epoch_ts")).alias("_s")).distinct()
    sb = b_times.where(F.col("_t").isNotNull()).select("participant", snap_to_epoch_ts(F.col("_t")).alias("_s")).distinct()
    shared = sa.join(sb, ["participant", "_s"], "inner").groupBy("participant").agg(F.count(F.lit(1)).alias("shared_times"))
    named = a.select("participant").unionByName(b_files.select("participant"))  # by a file of either device, readable or not
    out = named.where(F.col("participant").isNotNull()).distinct().join(a_sum, "participant", "left").join(b_sum, "participant", "left").join(b_time_sum, "participant", "left").join(shared, "participant", "left")
    z, f = _zero, _false
    b_empty = z("_max_data") == 0
    status = (
        F.when(z("a_files") == 0, F.lit("missing_a"))
        .when(z("b_files") == 0, F.lit("missing_b"))
        .when(b_empty, F.lit("empty_b"))
        .when(f("b_missing_column"), F.lit("missing_column"))
        .when(f("b_time_only"), F.lit("time_type"))
        .when(z("shared_times") == 0, F.lit("no_overlap"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "participant", z("a_files").alias("a_files"), z("b_files").alias("b_files"),
        b_empty.alias("b_empty"), f("b_missing_column").alias("b_missing_column"), f("b_time_only").alias("b_time_only"),
        z("a_times").alias("a_times"), z("b_times").alias("b_times"), z("shared_times").alias("shared_times"),
        status.alias("status"),
    )


# Independent SQL statement (DuckDB dialect) of device A ingest, over the table
# registered as a view by name; the tests compare the job with it.

INGEST_DEVICE_A_SQL = """
SELECT nullif(regexp_extract(file_name, '(?i)PALS([0-9]{5})', 1), '') AS participant, file_name,
       CAST(try_strptime(trim(replace(epoch_time, '.500', '')), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS epoch_ts,
       bicycling * 30 AS cycle_a
FROM device_a_epochs
"""

# Independent SQL statements (DuckDB dialect) of device B ingest, the snapped alignment,
# the bouts and their agreement, over the tables registered as views by name.

INGEST_DEVICE_B_SQL = """
WITH hdr AS (
  SELECT file_name,
         coalesce(list_position(list_transform(string_split(line, ';'), lambda x: trim(x)), 'Time(approx)'), 0) AS tp,
         coalesce(list_position(list_transform(string_split(line, ';'), lambda x: trim(x)), 'Cycling Time (s)'), 0) AS cp
  FROM device_b_lines WHERE line_no = 2
),
d AS (
  SELECT l.file_name, l.line_no, trim(string_split(l.line, ';')[h.tp]) AS t, trim(string_split(l.line, ';')[h.cp]) AS c
  FROM device_b_lines l JOIN hdr h ON l.file_name = h.file_name
  WHERE l.line_no > 2 AND h.tp > 0 AND h.cp > 0
)
SELECT nullif(regexp_extract(file_name, '(?i)PALS([0-9]{5})', 1), '') AS participant, file_name, line_no,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS epoch_ts,
       TRY_CAST(c AS DOUBLE) AS cycle_b
FROM d
"""

ALIGN_DEVICES_SQL = """
WITH a AS ({device_a}), b AS ({device_b}),
sa AS (SELECT participant, make_timestamp(CAST(floor((epoch_us(epoch_ts) // 1000000 + 15) / 30) * 30 AS BIGINT) * 1000000) AS epoch_ts, cycle_a FROM a),
sb AS (SELECT participant, make_timestamp(CAST(floor((epoch_us(epoch_ts) // 1000000 + 15) / 30) * 30 AS BIGINT) * 1000000) AS epoch_ts, cycle_b FROM b)
SELECT sa.participant, sa.epoch_ts, sa.cycle_a, sb.cycle_b
FROM sa JOIN sb ON sa.participant = sb.participant AND sa.epoch_ts = sb.epoch_ts
WHERE sa.cycle_a IS NOT NULL AND sb.cycle_b IS NOT NULL
"""

DETECT_BOUTS_SQL = """
WITH al AS ({aligned}),
n AS (SELECT *, row_number() OVER (PARTITION BY participant ORDER BY epoch_ts, cycle_a, cycle_b) AS pos FROM al),
d AS (
  SELECT participant, pos, 'a' AS device, cycle_a AS v FROM n
  UNION ALL SELECT participant, pos, 'b', cycle_b FROM n
),
isl AS (
  SELECT participant, device, pos, pos - row_number() OVER (PARTITION BY participant, device ORDER BY pos) AS island
  FROM d WHERE v > 0
)
SELECT participant, device, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n
FROM isl GROUP BY participant, device, island HAVING count(*) >= 4
"""

BOUT_AGREEMENT_SQL = """
WITH al AS ({aligned}),
bt AS ({bouts}),
m AS (
  SELECT a.participant, a.first_pos AS a_first, b.first_pos AS b_first
  FROM bt a JOIN bt b ON a.participant = b.participant AND a.device = 'a' AND b.device = 'b'
   AND a.first_pos <= b.last_pos AND b.first_pos <= a.last_pos
),
tot AS (SELECT participant, round_even(sum(cycle_a), 0) AS seconds_a, round_even(sum(cycle_b), 0) AS seconds_b FROM al GROUP BY participant),
cnt AS (SELECT participant, count(*) FILTER (WHERE device = 'a') AS bouts_a, count(*) FILTER (WHERE device = 'b') AS bouts_b FROM bt GROUP BY participant),
mt AS (SELECT participant, count(DISTINCT a_first) AS matched_a, count(DISTINCT b_first) AS matched_b FROM m GROUP BY participant)
SELECT tot.participant, coalesce(bouts_a, 0) AS bouts_a, coalesce(bouts_b, 0) AS bouts_b,
       coalesce(matched_a, 0) AS matched_a, coalesce(matched_b, 0) AS matched_b,
       coalesce(bouts_a, 0) - coalesce(matched_a, 0) AS only_a, coalesce(bouts_b, 0) - coalesce(matched_b, 0) AS only_b,
       seconds_a, seconds_b
FROM tot LEFT JOIN cnt ON tot.participant = cnt.participant LEFT JOIN mt ON tot.participant = mt.participant
"""
