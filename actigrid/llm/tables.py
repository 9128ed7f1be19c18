"""Storing intermediate tables and handing whole groups of rows to numpy code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.words import blocks
from actigrid.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a fresh folder in the folder that driver and executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the written table.

    Several steps can then read it without computing it again, and a lost executor costs
    only the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with :func:`new_folder` and no longer reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def numbered(df: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``_row``, written so that it stays the same."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), "rows")


def filtered(df: DataFrame, text_col: str, decide) -> DataFrame:
    """The whole rows whose text ``decide`` (from an Arrow array to a numpy mask) keeps."""

    def run(batches):
        for batch in blocks(batches, text_col):
            yield batch.filter(pa.array(decide(batch.column(text_col))))

    return df.mapInArrow(run, df.schema)


def in_blocks(members: DataFrame, key: str, member: str, blocks: Column) -> DataFrame:
    """Deal groups out to tasks so that any two members of a group meet in some task.

    A group with ``blocks`` = 1 is one task. A larger one is cut into that many blocks by the
    member's hash, and every pair of blocks is a task: no task holds more than two blocks.
    Adds ``task``; rows arrive partitioned and sorted by it.
    """
    n = F.greatest(F.lit(1), blocks.cast("int"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return (
        members.withColumn("_blocks", n)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("task", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other")
        .repartition("task")
        .sortWithinPartitions("task", member)
    )


def whole_groups(batches, key: str, rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Join and cut sorted batches so that each one yielded holds whole groups of ``key``.

    Each has about ``rows`` rows, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = table.column(key)[-1]
        cut = pc.index(table.column(key), last).as_py() if last.is_valid else 0  # the last group may go on; null is the first
        if cut:
            yield from table.slice(0, cut).to_batches()
        held = table.slice(cut).to_batches()
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def joined_up(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links i-j: the smallest node that each one is connected with."""
    label = np.arange(n)
    while len(i):
        a, b = label[i], label[j]
        if (a == b).all():
            break
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label, nxt := label[label]):
            label = nxt
    return label
