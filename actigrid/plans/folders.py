"""Device exports read from their folders, each epoch traceable to its file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.functions import participant_from_file
from actigrid.plans.devices import align, device_a_epochs, device_b_epochs, device_b_headers
from actigrid.session import materialize

A_TIME, A_CYCLING = "time", "bicycling"


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files in a folder: ``file_name``, ``line_no`` from 1 and ``line``.

    Spark reads a large file in several pieces. Lines are counted per piece, and numbered from
    where the pieces before it end, so no task needs a whole file.
    """
    # File names arrive with odd characters percent-encoded, but a plus sign as it is.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    lines = materialize(lines)
    pieces = lines.groupBy("file_name", "piece").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("file_name", "piece", "_first", F.coalesce(before, F.lit(0)).alias("before"))
    # A piece's lines are read in a row by one task, so their ids are consecutive.
    number = F.col("before") + F.col("_at") - F.col("_first") + 1
    return lines.join(pieces, ["file_name", "piece"]).select("file_name", number.alias("line_no"), "line")


def _fields(line: F.Column) -> F.Column:
    """The fields of a CSV line without line breaks: quotes removed, trimmed."""
    parts = F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(parts, lambda f: F.trim(F.regexp_replace(F.regexp_replace(f, r'^\s*"|"\s*$', ""), '""', '"')))


def device_a_rows(lines: DataFrame) -> DataFrame:
    """Device A rows from numbered lines; columns are found by the names in each file's first line."""
    names = lines.where("line_no = 1").select("file_name", _fields(F.col("line")).alias("names"))
    places = names.select("file_name", *[F.array_position("names", c).alias(c) for c in (A_TIME, A_CYCLING)])
    rows = lines.where("line_no > 1 and length(line) > 0").join(places, "file_name").where((F.col(A_TIME) > 0) & (F.col(A_CYCLING) > 0))
    rows = rows.withColumn("_f", _fields(F.col("line")))
    return rows.select(
        "file_name", F.get("_f", F.col(A_TIME) - 1).alias("epoch_time"), F.get("_f", F.col(A_CYCLING) - 1).try_cast("double").alias("bicycling")
    )


def align_device_folders(spark: SparkSession, a_folder: str, b_folder: str) -> DataFrame:
    """The two devices' epochs joined on snapped time, with the file of each and device B's line."""
    a = device_a_epochs(device_a_rows(numbered_lines(spark, a_folder))).withColumnRenamed("file_name", "a_file")
    b = device_b_epochs(numbered_lines(spark, b_folder)).withColumnsRenamed({"file_name": "b_file", "line_no": "b_line"})
    return align(a, b, a_origin=("a_file",), b_origin=("b_file", "b_line"))


def silent_files(spark: SparkSession, a_folder: str, b_folder: str) -> DataFrame:
    """Export files that give no epochs, with the reason: no participant in the name, a missing column, or no data lines."""
    a_lines, b_lines = numbered_lines(spark, a_folder), numbered_lines(spark, b_folder)
    names = a_lines.where("line_no = 1").select("file_name", _fields(F.col("line")).alias("f"))
    a_ok = names.select("file_name", (F.array_contains("f", A_TIME) & F.array_contains("f", A_CYCLING)).alias("named"))
    b_ok = device_b_headers(b_lines).select("file_name", ((F.col("time_pos") > 0) & (F.col("cycle_pos") > 0)).alias("named"))

    def report(lines: DataFrame, heads: DataFrame, device: str, first: int) -> DataFrame:
        files = lines.groupBy("file_name").agg(F.count_if((F.col("line_no") >= first) & (F.length("line") > 0)).alias("data")).join(heads, "file_name", "left")
        reason = (
            F.when(participant_from_file("file_name").isNull(), "no participant").when(~F.coalesce("named", F.lit(False)), "missing column")
            .when(F.col("data") == 0, "no data lines")
        )
        return files.select(F.lit(device).alias("device"), "file_name", reason.alias("reason")).where("reason is not null")

    return report(a_lines, a_ok, "a", 2).unionByName(report(b_lines, b_ok, "b", 3))
