"""Toxic text detection by a small convolutional network, trained and applied in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first bytes, so inflected
and unseen forms of a word stay close. Filters over one, two and three words run over the whole
text; the strongest response of each filter decides. Texts of different languages get different
thresholds, and the language is guessed from the words alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.samples import best_cut, fold, labelled_sample, scaling, sigmoid
from actigrid.llm.words import Words, blocks

FOLDS = 5
HEADS = (4, 5, 7)  # bytes of a word's beginnings that have embeddings of their own
BITS, DIM, WIDTHS, FILTERS = 15, 12, (1, 2, 3), 8
PASSES, BATCH, RATE = 8, 32, 0.02
SAMPLE_ROWS = 5000


@dataclass
class Text:
    """Embedding slots of a text's words, and where in the block its words begin and end."""

    slots: np.ndarray
    first: np.ndarray


def word_slots(texts: pa.Array) -> Text:
    words = Words.of(texts)
    shift = np.uint64(64 - BITS)
    slots = [words.hashes() >> shift] + [words.hashes(head) >> shift for head in HEADS]
    return Text(np.stack(slots, 1).astype(np.int32), words.first)


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, DIM, FILTERS)
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    language: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS, 1), np.float32))
    offset: np.ndarray = field(default_factory=lambda: np.zeros(1))  # of each language's logit

    def responses(self, text: Text) -> list[np.ndarray]:
        """Every filter at every word; windows may reach past a text's end only into zeros."""
        vector = self.embedding[text.slots].sum(1)
        left = np.repeat(text.first[1:], np.diff(text.first)) - np.arange(len(vector))
        out = []
        for kernel in self.filters:
            r = vector @ kernel[0]
            for k in range(1, len(kernel)):
                part = vector[k:] @ kernel[k]
                part[left[:-k] <= k] = 0
                r[:-k] += part
            out.append(r)
        return out

    def strongest(self, text: Text) -> np.ndarray:
        out = np.zeros((len(text.first) - 1, len(WIDTHS) * FILTERS), np.float32)
        full = np.flatnonzero(np.diff(text.first))
        if len(full):
            out[full] = np.maximum(np.maximum.reduceat(np.concatenate(self.responses(text), 1), text.first[full]), 0)
        return out

    def languages(self, text: Text) -> np.ndarray:
        """The likeliest language of each text, as a number."""
        out = np.zeros((len(text.first) - 1, self.language.shape[1]))
        full = np.flatnonzero(np.diff(text.first))
        if len(full):
            out[full] = np.add.reduceat(self.language[text.slots[:, 0]], text.first[full])
        return out.argmax(1)

    def logits(self, text: Text) -> np.ndarray:
        return self.slope * (self.strongest(text) @ self.output + self.bias) + self.shift

    def scores(self, texts: pa.Array) -> np.ndarray:
        text = word_slots(texts)
        return sigmoid((self.logits(text) - self.offset[self.languages(text)]).astype(float))


class _Adam:
    """Adaptive steps for arrays of which a batch touches some rows only."""

    def __init__(self):
        self.state: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, key: int, value: np.ndarray, rows, grad: np.ndarray) -> None:
        mean, square = self.state.setdefault(key, (np.zeros_like(value), np.zeros_like(value)))
        mean[rows] = 0.9 * mean[rows] + 0.1 * grad
        square[rows] = 0.99 * square[rows] + 0.01 * grad * grad
        value[rows] -= RATE * mean[rows] / (np.sqrt(square[rows]) + 1e-6)


def train(model: ToxicityModel, texts: list[Text], label: np.ndarray) -> None:
    """Minimise weighted log loss; only the words under a filter's maximum get gradients."""
    adam, order = _Adam(), np.random.default_rng(2)
    weight = np.where(label == 1, min(8.0, (label == 0).sum() / max(1, label.sum())), 1.0)
    for _ in range(PASSES):
        for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // BATCH)):
            picked = [texts[i].slots for i in rows]
            text = Text(np.concatenate(picked), np.cumsum([0] + [len(p) for p in picked]))
            full = np.flatnonzero(np.diff(text.first))
            if not len(full):
                continue
            response = np.concatenate(model.responses(text), 1)
            top = np.stack([text.first[k] + response[text.first[k] : text.first[k + 1]].argmax(0) for k in full])
            value = np.maximum(np.take_along_axis(response, top, 0), 0)
            error = (sigmoid(value @ model.output + model.bias) - label[rows][full]) * weight[rows][full] / len(full)
            back = error[:, None] * model.output * (value > 0)
            adam.step(0, model.output, slice(None), (error @ value + 1e-4 * model.output).astype(np.float32))
            model.bias -= RATE * float(error.sum())
            touched, grads = [], []
            end = np.repeat(text.first[full + 1], FILTERS).reshape(-1, FILTERS)
            for j, kernel in enumerate(model.filters):
                part = slice(j * FILTERS, (j + 1) * FILTERS)
                grad = np.zeros_like(kernel)
                for k in range(len(kernel)):
                    at, g = top[:, part] + k, back[:, part].copy()
                    g[at >= end] = 0
                    slots = text.slots[np.minimum(at, len(text.slots) - 1)]
                    grad[k] = np.einsum("tfd,tf->df", model.embedding[slots].sum(2), g)
                    touched.append(slots.reshape(-1, slots.shape[-1]))
                    grads.append((g[:, :, None] * kernel[k].T).reshape(-1, DIM))
                adam.step(1 + j, kernel, slice(None), grad)
            slots, grads = np.concatenate(touched), np.concatenate(grads)
            on = np.abs(grads).sum(1) > 0
            if not on.any():
                continue
            distinct, back_to = np.unique(slots[on], return_inverse=True)
            by_slot = np.argsort(back_to.ravel(), kind="stable")
            starts = np.searchsorted(back_to.ravel()[by_slot], np.arange(len(distinct)))
            adam.step(-1, model.embedding, distinct, np.add.reduceat(grads[on][by_slot // slots.shape[1]], starts))


def fit_toxicity(sample: pa.Table) -> ToxicityModel:
    """Fit on a table of (text, label struct of toxic and lang)."""
    random = np.random.default_rng(1)
    filters = [(random.normal(size=(w, DIM, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS]
    model = ToxicityModel((random.normal(size=(1 << BITS, DIM)) * 0.05).astype(np.float32), filters, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32))
    labels = sample.column("label").to_pylist()
    label = np.array([row["toxic"] for row in labels], int)
    if not len(label) or label.min() == label.max():
        model.output[:] = 0
        model.shift = 3.0 * (2 * label[0] - 1) if len(label) else -3.0
        return model
    texts = []
    for batch in blocks(sample.to_batches(), "text"):
        whole = word_slots(batch.column("text"))
        texts += [Text(whole.slots[a:b], np.array([0, b - a])) for a, b in zip(whole.first[:-1], whole.first[1:], strict=True)]
    aside = np.arange(len(texts)) % 5 == 0  # calibrates
    train(model, [t for t, a in zip(texts, aside, strict=True) if not a], label[~aside])

    names = sorted({row["lang"] or "" for row in labels})
    own = np.array([names.index(row["lang"] or "") for row in labels])
    counts = np.stack([np.bincount(np.concatenate([texts[i].slots[:, 0] for i in np.flatnonzero(own == k)]), minlength=1 << BITS) for k in range(len(names))], 1)
    model.language = np.log((counts + 0.1) / (counts.sum(0) + 1)).astype(np.float32)
    whole = [model.logits(t)[0] for t, a in zip(texts, aside, strict=True) if a]
    model.slope, model.shift = scaling(np.array(whole), label[aside])
    logit = model.slope * np.array(whole) + model.shift
    guess = np.array([model.languages(t)[0] for t, a in zip(texts, aside, strict=True) if a])
    model.offset = np.array([best_cut(logit[guess == k], label[aside][guess == k], 0.0) for k in range(len(names))])
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ToxicityModel:
    """A model fitted on at most ``SAMPLE_ROWS`` labelled documents outside the held-out fold."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    learnt = docs.select(id_col, text_col, F.col(lang_col).alias("lang")).where(fold(id_col, FOLDS) != 0)
    return fit_toxicity(labelled_sample(learnt, id_col, text_col, SAMPLE_ROWS, known, F.struct("toxic", "lang")))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How toxic each whole text is.

    Returns a row per input row: the id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Null texts score as empty ones. Ids may be null or repeat; other columns are not read.
    """

    def score(batches):
        for batch in blocks(batches, "text"):
            yield pa.record_batch([batch.column("id"), model.scores(batch.column("text"))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), (fold("id", FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels.toxic``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return toxicity_scores(docs, toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
