"""Near-duplicate documents by b-bit MinHash.

A document's shingle set is summed up by the minima of 224 hash functions. Groups of minima
(bands) bring together documents that may be alike; of each minimum only the two lowest bits are
kept, packed into bit planes, and counting equal bits estimates the similarity after correction
for chance agreement. Documents that stay together are confirmed on their full shingle sets.

* Documents with equal sets are one class from the start; only its smallest id goes on.
* Buckets and candidate groups too large for a task are cut into blocks, and pairs of blocks are
  compared in different tasks. Tasks return the links that connect their rows, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.components import components
from actigrid.llm.tables import in_blocks, joined_up, numbered, stored, whole_groups
from actigrid.llm.words import Words, blocks, distinct_shingles, mix

HASHES = 224
MISS = 2e-5  # chance that a pair exactly at the threshold shares no band
BUCKET_ROWS = 1000  # rows compared with each other in a task
GROUP_SHINGLES = 1_000_000  # shingles of a block of a candidate group
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1 << 31, size=HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(1 << 32, size=HASHES, dtype=np.uint64).astype(np.uint32)


def band_width(similarity: float) -> int:
    """The most minima per band for which a pair at the threshold still meets almost surely."""
    return max(r for r in range(1, 13) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= MISS)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each (non-empty) set."""
    at = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out, hashed = np.empty((len(sets), HASHES), np.uint32), np.empty_like(values)
    for k in range(HASHES):
        np.multiply(values, _FACTORS[k], out=hashed)
        hashed += _SHIFTS[k]
        out[:, k] = np.minimum.reduceat(hashed, at)
    return out


def _sketcher(width: int, size: int):
    def sketch(batches):
        for batch in blocks(batches, "text"):
            sets = distinct_shingles(Words.of(batch.column("text")), size)
            n = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(n)
            bands = pa.array([None] * len(n), pa.list_(pa.int64()))
            bits = pa.array([None] * len(n), pa.binary())
            sums = np.zeros((2, len(n)), np.uint64)
            if len(full):
                kept = [sets[i] for i in full]
                low = minima(kept)
                count = HASHES // width
                keys = np.arange(count, dtype=np.uint64) + np.zeros((len(full), 1), np.uint64)
                for k in range(width):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, k : count * width : width])
                planes = np.concatenate([np.packbits((low >> b) & 1, axis=1) for b in (0, 1)], axis=1)
                row = np.cumsum(n > 0) - 1
                take = pa.array(np.where(n > 0, row, 0), mask=n == 0)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, count, dtype=np.int32), keys.view(np.int64).ravel()).take(take)
                bits = pa.array([p.tobytes() for p in planes], pa.binary()).take(take)
                at, values = np.cumsum([0] + [len(s) for s in kept[:-1]]), np.concatenate(kept)
                sums[0, full] = np.add.reduceat(mix(values + np.uint64(1)), at)
                sums[1, full] = np.add.reduceat(mix(values + np.uint64(2)), at)
            yield pa.record_batch(
                [batch.column("id"), n, sums[0].view(np.int64), sums[1].view(np.int64), bands, bits],
                ["id", "n_shingles", "set_a", "set_b", "bands", "bits"],
            )

    return sketch


def _alike(least: float):
    """Links between rows of a bucket whose estimated similarity is ``least`` or more."""

    def compare(batches):
        for batch in whole_groups(batches, "task"):
            task, ids = batch.column("task").to_numpy(), batch.column("id").to_numpy()
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(ids), 2, -1)
            bits = np.ascontiguousarray(bits).view(np.uint32)
            at, step, found = np.arange(len(ids)), 0, []
            while len(at):
                step += 1
                at = at[at + step < len(ids)]
                at = at[task[at] == task[at + step]]
                differ = bits[at] ^ bits[at + step]
                equal = 1 - np.bitwise_count(differ[:, 0] | differ[:, 1]).sum(1, dtype=np.int64) / HASHES
                found.append(at[(equal - 0.25) / 0.75 >= least])  # a quarter agree by chance
            low = np.concatenate(found) if found else at
            high = np.concatenate([f + k + 1 for k, f in enumerate(found)]) if found else at
            yield _tied(ids, joined_up(len(ids), low, high))

    return compare


def _confirmed(percent: int, size: int):
    """Links between texts of a task whose full sets reach the similarity."""

    def confirm(batches):
        for batch in whole_groups(batches, "task", rows=1):
            task, ids = batch.column("task").to_numpy(), batch.column("id").to_numpy()
            cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
            sets = [s for b in blocks([batch], "text") for s in distinct_shingles(Words.of(b.column("text")), size)]
            for a, b in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
                shared, n = intersections(sets[a:b]), np.array([len(s) for s in sets[a:b]])
                i, j = np.nonzero(np.triu(100 * shared >= percent * (n[:, None] + n - shared), 1))
                yield _tied(ids[a:b], joined_up(b - a, i, j))

    return confirm


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    common = np.bincount(column) > 1  # the others are in one set only
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    out = np.diag([len(s) for s in sets]).astype(np.int64)
    part = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        part += has @ has.T
    np.fill_diagonal(part, 0)
    return out + part.astype(np.int64)


def _tied(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.record_batch([ids[moved], ids[label[moved]]], ["node", "low"])


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked if their sets of ``size``-word shingles have an intersection of at
    least ``percent`` / 100 of their union. Returns a row per input row: the id, n_shingles,
    component_id (the smallest id reachable over links) and kept (whether that is its own id).

    Texts that are null or without words have no shingles and are linked with nothing. Rows that
    repeat an id are one document: they are linked through any of their texts. A row without an
    id is linked with nothing and kept; its component is null. Other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        source.mapInArrow(_sketcher(band_width(percent / 100), size), "id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"),
        "sketches",
    )
    sets = ["set_a", "set_b"]
    taking_part = sketches.where("n_shingles > 0 and id is not null")
    classes = taking_part.groupBy(*sets).agg(F.min("id").alias("first_id"))
    firsts = stored(classes, "classes")
    lead = taking_part.join(firsts.withColumnRenamed("first_id", "id"), [*sets, "id"], "left_semi")

    banded = lead.select("id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(buckets, "bucket").join(lead.select("id", "bits"), "id")
    maybe = in_blocks(members, "bucket", "id", F.ceil(F.col("n") / BUCKET_ROWS))
    # Six standard errors of the estimate below the threshold: no link is lost to it.
    groups = components(maybe.select("task", "id", "bits").mapInArrow(_alike(percent / 100 - 0.17), "node long, low long"))

    groups = groups.withColumnRenamed("node", "id").join(lead.select("id", "n_shingles"), "id")
    groups = stored(groups.groupBy("id", "component").agg(F.max("n_shingles").alias("n_shingles")), "groups")
    sizes = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BUCKET_ROWS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).alias("blocks")
    )
    texts = source.join(groups.join(sizes, "component").drop("n_shingles"), "id")
    tasks = in_blocks(texts, "component", "id", F.col("blocks")).select("task", "id", "text")
    links = tasks.mapInArrow(_confirmed(percent, size), "node long, low long")
    # An id that repeats with other texts belongs to several classes; it connects them.
    repeated = taking_part.join(firsts, sets).where("id > first_id").select(F.col("id").alias("node"), F.col("first_id").alias("low"))
    shared = repeated.groupBy("node").agg(F.min("low").alias("low"), F.countDistinct("low").alias("n"))
    shared = repeated.join(shared.where("n > 1").select("node"), "node")
    found = components(links.unionByName(shared)).withColumnRenamed("node", "first_id")

    named = firsts.join(found, "first_id", "left").select(*sets, F.coalesce("component", "first_id").alias("component"))
    out = sketches.join(named, sets, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group, with all its columns.

    Every row is a document of its own, also if its id is null or repeats; null comes after all ids.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, percent, "_row", text_col).select("_row", "component_id")
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "_row")
    firsts = groups.join(rows.select("_row", id_col), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(firsts.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
