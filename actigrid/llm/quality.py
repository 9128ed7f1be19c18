"""Text quality by naive Bayes support vectors.

Indicators of character n-grams and of repeated words are scaled by the log ratio of how often the
two classes have them; a linear hinge-loss model is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.ngrams import gram_flags
from actigrid.llm.samples import best_cut, fold, labelled_sample, scaling, sigmoid
from actigrid.llm.tables import filtered
from actigrid.llm.words import Words, blocks

LONGEST, BITS = 4, 13
REPEATS = (0.0, 0.02, 0.1, 0.3)  # shares of words that repeat the word before, each with an indicator
FOLDS = 5
KEEP_SCORE = 0.3


def indicators(texts: pa.Array) -> np.ndarray:
    """Each text's n-gram slots, and whether more than the given shares of its words are repeats."""
    words = Words.of(texts)
    hashes, first = words.hashes(), words.first
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    again[first[:-1][first[:-1] < len(again)]] = False
    share = np.diff(np.append(0, np.cumsum(again))[first]) / np.maximum(np.diff(first), 1)
    return np.concatenate([gram_flags(texts, LONGEST, BITS), share[:, None] > np.array(REPEATS)], 1, dtype=np.float32)


@dataclass
class QualityModel:
    weight: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        flags = indicators(texts)
        size = np.sqrt(flags.sum(1))  # a long text has more n-grams, not more quality
        return flags @ self.weight / np.maximum(size, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts).astype(float) + self.shift)


def hinge_weights(x: np.ndarray, y: np.ndarray, cost: np.ndarray, passes: int = 20) -> np.ndarray:
    """Weights of least L2-regularised hinge loss, by coordinate descent on the dual.

    ``y`` is -1 or 1, ``cost`` bounds each row's dual variable.
    """
    order = np.random.default_rng(5)
    w, dual, norm = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), np.einsum("ij,ij->i", x, x)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            if norm[i] == 0:
                continue
            new = min(max(dual[i] - (y[i] * float(w @ x[i]) - 1) / norm[i], 0.0), cost[i])
            if new != dual[i]:
                w += np.float32((new - dual[i]) * y[i]) * x[i]
                dual[i] = new
    return w


def fit_quality(sample: pa.Table) -> QualityModel:
    """Fit on a table of (text, label 0 or 1); with a single class, every score is that class's."""
    label = sample.column("label").to_numpy().astype(int) if len(sample) else np.zeros(0, int)
    if not len(label) or label.min() == label.max():
        return QualityModel(np.zeros((1 << BITS) + len(REPEATS), np.float32), shift=3.0 * (2 * label[0] - 1) if len(label) else 0.0)
    x = np.concatenate([indicators(b.column("text")) for b in blocks(sample.to_batches(), "text")])
    train = np.arange(len(x)) % 5 > 0  # the rest calibrates
    share = [(1 + x[train & (label == k)].sum(0)) / (2 + (train & (label == k)).sum()) for k in (0, 1)]
    ratio = np.log(share[1] / share[0]).astype(np.float32)
    size = np.maximum(np.sqrt(x.sum(1, keepdims=True)), 1)
    x *= ratio
    x /= size
    cost = np.where(label == 1, 1.0, max(1.0, label.sum() / max(1, (label == 0).sum())))
    weight = hinge_weights(x[train], np.where(label[train] == 1, 1, -1), cost[train])
    margin, label = (x[~train] @ weight).astype(float), label[~train]
    slope, shift = scaling(margin, label)
    # The score from which texts are kept belongs where the classes part best.
    keep = np.log(KEEP_SCORE / (1 - KEEP_SCORE))
    return QualityModel(ratio * weight, slope, shift + keep - best_cut(slope * margin + shift, label, keep))


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model fitted on at most ``SAMPLE_ROWS`` labelled documents outside the held-out fold."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(id_col).agg(F.max("quality").alias("label"))
    learnt = docs.select(id_col, text_col).where(fold(id_col, FOLDS) != 0)
    return fit_quality(labelled_sample(learnt, id_col, text_col, labels=known))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each whole text's quality.

    Returns a row per input row: the id, held_out (whether labels of its fold were never learnt
    from), score (0 to 1, higher is better) and predicted (1 from ``KEEP_SCORE`` on). Null texts
    score as empty ones. Ids may be null or repeat; other columns are not read.
    """

    def score(batches):
        for batch in blocks(batches, "text"):
            yield pa.record_batch([batch.column("id"), model.scores(batch.column("text"))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
    return scored.select(
        F.col("id").alias(id_col), (fold("id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores ``KEEP_SCORE`` or more."""
    model = quality_model(docs, labels, id_col, text_col)
    return filtered(docs, text_col, lambda texts: model.scores(texts) >= KEEP_SCORE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from ``labels.quality``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_scores(docs, quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
