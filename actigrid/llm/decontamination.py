"""Benchmark items hidden in documents, found by containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so the search asks
what share of the item's word shingles the document contains. Items are partitioned by size; the
MinHash sketch of an item, its smallest shingle hashes, has just so many values for its size
class that a document with the asked share of the item's shingles must contain one of them.
Documents that contain a sketch value are verified by counting all shared shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import numbered, stored
from actigrid.llm.words import Words, blocks, distinct, distinct_shingles, shingles

SLOTS = 1 << 22  # bits of the filters that tasks test shingles against; their size never grows


def sketch_size(n: int, percent: int) -> int:
    """How many of the smallest hashes an item of ``n`` shingles needs.

    Sizes are rounded up to a size class, each a quarter larger than the one before. Of that many
    shingles, a document with ``percent`` of them lacks one fewer than the sketch has.
    """
    upper = 1
    while upper < n:
        upper = max(upper + 1, upper * 5 // 4)
    return min(n, upper * (100 - percent) // 100 + 1)


def _item_shingles(percent: int, size: int):
    def find(batches):
        for batch in blocks(batches, "text"):
            words = Words.of(batch.column("text"))
            sets = distinct_shingles(words, size)
            n = np.array([len(s) for s in sets], np.int64)
            order = np.concatenate([np.arange(k) for k in n.tolist()] or [n])
            sketch = np.array([sketch_size(k, percent) if k else 0 for k in n.tolist()], np.int64)
            values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            ids = batch.column("item").take(pa.array(np.repeat(np.arange(len(n)), n)))
            length = np.repeat(np.minimum(np.diff(words.first), size), n)
            yield pa.record_batch([ids, values, order < np.repeat(sketch, n), length], ["item", "shingle", "in_sketch", "words"])

    return find


def _slots(shingle_rows: DataFrame) -> np.ndarray:
    """A bit for each slot that a shingle falls in; at most ``SLOTS`` numbers reach the driver."""
    rows = shingle_rows.select(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    bits = np.zeros(SLOTS, bool)
    bits[rows.column("slot").to_numpy()] = True
    return np.packbits(bits)


def _hits(sketch_bits: np.ndarray, all_bits: np.ndarray, sizes: list[int]):
    """Shingles of the given sizes that items may have, of the texts that may contain a sketch value."""

    def find(batches):
        sketch, every = np.unpackbits(sketch_bits).view(bool), np.unpackbits(all_bits).view(bool)
        for batch in blocks(batches, "text"):
            words, found, rows = Words.of(batch.column("text")), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for size in sizes:
                values, at = shingles(words, size)
                near = np.flatnonzero(every[(values & np.uint64(SLOTS - 1)).astype(np.int32)])
                found.append(values[near])
                rows.append(np.searchsorted(at, near, side="right") - 1)
            values, row = np.concatenate(found), np.concatenate(rows)
            order = np.argsort(row, kind="stable")
            values, row = values[order], row[order]
            maybe = np.zeros(batch.num_rows, bool)
            maybe[row[sketch[(values & np.uint64(SLOTS - 1)).astype(np.int32)]]] = True
            values, row = values[maybe[row]], row[maybe[row]]
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
            sets = [distinct(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            ids = batch.column("doc").take(pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets])))
            yield pa.record_batch([ids, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)], ["doc", "shingle"])

    return find


def contained_items(
    docs: DataFrame, items: DataFrame, percent: int = 80, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", size: int = 5
) -> DataFrame:
    """Pairs of a document and an item of whose ``size``-word shingles it has ``percent`` or more.

    Returns the two ids, item_shingles, shared_shingles and containment (their ratio); a pair
    appears once, however often its rows repeat. Rows that repeat an id are read as one text set.
    Texts that are null or without words and items without an id take no part. An item of fewer than ``size`` words is one
    shingle as a whole, which is looked up among the document's sequences of as many words. Other
    columns are not read.
    """
    ids = dict(doc=docs.schema[id_col].dataType.simpleString(), item=items.schema[item_col].dataType.simpleString())
    known = stored(
        items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
        .mapInArrow(_item_shingles(percent, size), f"item {ids['item']}, shingle long, in_sketch boolean, words long")
        .groupBy("item", "shingle").agg(F.max("in_sketch").alias("in_sketch"), F.max("words").alias("words")),
        "items",
    )
    sizes = sorted(r.words for r in known.select("words").distinct().collect())
    find = _hits(_slots(known.where("in_sketch")), _slots(known), sizes)
    hits = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(find, f"doc {ids['doc']}, shingle long")
    return (
        hits.join(known, "shingle")
        .groupBy("doc", "item")
        .agg(F.countDistinct("shingle").alias("shared_shingles"), F.max("in_sketch").alias("candidate"))
        .where("candidate")
        .join(known.groupBy("item").agg(F.count("*").alias("item_shingles")), "item")
        .where(100 * F.col("shared_shingles") >= percent * F.col("item_shingles"))
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias(item_col),
            "item_shingles",
            "shared_shingles",
            (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
        )
    )


def without_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows, with all their columns, whose text contains none of the items; ids play no part."""
    rows = numbered(docs)
    leaks = contained_items(rows, numbered(items.select("text")).withColumnRenamed("_row", "_item"), percent, "_row", "_item").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it contains."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
