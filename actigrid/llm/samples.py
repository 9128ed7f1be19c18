"""Bounded labelled samples for classifiers that are fitted on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000  # labelled texts that a classifier is fitted on, at most
SAMPLE_BYTES = 60_000_000  # of text, at most
LONGEST_TEXT = 1_000_000  # bytes; a longer text is left out, since a few of them would fill the sample


def fold(id_col: str, folds: int) -> Column:
    """The CRC-32 of the id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)), F.lit(0))


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, rows: int = SAMPLE_ROWS, labels: DataFrame | None = None, label: Column | None = None):
    """An Arrow table of (text, label): the rows with the lowest hashes, so the same on each run.

    ``label`` is an expression (the column ``label`` if not given) over the columns of ``docs``
    without the texts and those of ``labels``, a table of one row per id. Rows are chosen by id and
    length alone; only the chosen texts, at most ``rows``, leave their files. Rows with a null id or
    label and texts of more than ``LONGEST_TEXT`` bytes take no part.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0))
    known = docs.withColumn("_size", size).drop(text_col).where(F.col(id_col).isNotNull() & (F.col("_size") <= LONGEST_TEXT))
    known = known if labels is None else known.join(labels, id_col)
    known = known.select(F.col(id_col).alias("_id"), "_size", F.xxhash64(F.lit(11), id_col).alias("_order"), (F.col("label") if label is None else label).alias("label"))
    chosen = known.where(F.col("label").isNotNull()).orderBy("_order", "_id").limit(rows).toArrow()
    chosen = chosen.slice(0, int((np.cumsum(chosen.column("_size").to_numpy()) <= SAMPLE_BYTES).sum()))
    if not len(chosen):
        return pa.table({"text": pa.array([], pa.string()), "label": chosen.column("label")})
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    ids = docs.sparkSession.createDataFrame(chosen.select(["_id"])).distinct()  # at most ``rows`` ids
    texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_TEXT).join(F.broadcast(ids), "_id").limit(len(chosen)).toArrow()
    own = dict(zip(chosen.column("_id").to_pylist(), chosen.column("label").to_pylist(), strict=True))
    place = {k: n for n, k in enumerate(own)}
    found = texts.column("_id").to_pylist()
    order = sorted(range(len(found)), key=lambda n: place[found[n]])
    labels_found = pa.array([own[found[n]] for n in order], chosen.schema.field("label").type)
    return pa.table({"text": texts.column("text").take(pa.array(order, pa.int64())), "label": labels_found})


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scaling(margin: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(a, b) for which sigmoid(a * margin + b) fits the labels best (Newton steps, smoothed labels)."""
    if not len(label) or label.min() == label.max():
        return 1.0, 0.0
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x, w = np.stack([margin / (margin.std() + 1e-9), np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w -= np.clip(step, -2, 2)
    return float(w[0] / (margin.std() + 1e-9)), float(w[1])


def best_cut(logit: np.ndarray, label: np.ndarray, otherwise: float) -> float:
    """The middle of the widest gap among those that part the classes with the least mean error.

    With a single class there is nothing to part, and ``otherwise`` is the answer.
    """
    if not len(label) or label.min() == label.max():
        return otherwise
    order = np.argsort(logit)
    ends, good = logit[order], label[order] == 1
    lost, passed = np.cumsum(good)[:-1] / good.sum(), 1 - np.cumsum(~good)[:-1] / (~good).sum()
    errors, gaps = np.round(lost + passed, 9), np.diff(ends)
    best = min(range(len(gaps)), key=lambda k: (errors[k], -gaps[k]))
    return float(ends[best] + gaps[best] / 2)
