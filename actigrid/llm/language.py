"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. Training follows the regularised leader
with an elastic net, which leaves most weights at zero; a temperature fitted on texts kept aside
makes the probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.ngrams import gram_counts
from actigrid.llm.samples import fold, labelled_sample
from actigrid.llm.tables import filtered
from actigrid.llm.words import blocks

LONGEST, BITS = 3, 12
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
SURE = 0.4  # probability from which a corpus keeps a text
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.001


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weight: np.ndarray  # slot by language
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> np.ndarray:
        return tf_idf(gram_counts(texts, LONGEST, BITS), self.idf)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(x @ self.weight / self.temperature)


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    np.log1p(counts, out=counts)
    counts *= idf
    counts /= np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-9)[:, None]
    return counts


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(x: np.ndarray, label: np.ndarray, classes: int, passes: int = 3) -> np.ndarray:
    """Weights after online steps over the rows, each the regularised optimum of all gradients so far."""
    z, n, w = (np.zeros((x.shape[1], classes), np.float32) for _ in range(3))
    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            on = np.flatnonzero(x[i])
            zi, ni = z[on], n[on]
            wi = np.where(np.abs(zi) > L1, -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(ni)) / ALPHA + L2), 0)
            error = softmax(x[i, on] @ wi)
            error[label[i]] -= 1
            g = np.outer(x[i, on], error)
            z[on] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * wi
            n[on] += g * g
    np.copyto(w, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2), where=np.abs(z) > L1)
    return w


def fit_language(sample: pa.Table, idf: np.ndarray) -> LanguageModel:
    """Fit on a table of (text, label); without rows, the model knows only the unknown language."""
    names = sample.column("label").to_pylist()
    languages = sorted(set(names)) or [UNKNOWN]
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, len(languages)), np.float32))
    if len(languages) < 2:
        return model
    label = np.array([languages.index(name) for name in names])
    x = np.concatenate([model.features(b.column("text")) for b in blocks(sample.to_batches(), "text")])
    train = np.arange(len(x)) % 5 > 0
    model.weight = follow_the_leader(x[train], label[train], len(languages))
    logits, own = x[~train] @ model.weight, label[~train]
    heat = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(own)), own] + 1e-12).mean() for t in heat]
    model.temperature = float(heat[int(np.argmin(loss))])
    return model


def text_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many of all the texts each n-gram slot occurs, and how many texts there are."""

    def count(batches):
        total, texts = np.zeros(1 << BITS, np.int64), 0
        for batch in blocks(batches, "text"):
            total += (gram_counts(batch.column("text"), LONGEST, BITS) > 0).sum(0)
            texts += batch.num_rows
        yield pa.record_batch([np.arange(-1, 1 << BITS), np.append(texts, total)], ["slot", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros((1 << BITS) + 1, np.int64)
    n[rows.column("slot").to_numpy() + 1] = rows.column("n").to_numpy()
    return n[1:], int(n[0])


def language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages in ``lang_col``, learnt outside the held-out fold.

    Inverse document frequencies count all those documents; the regression is fitted on at most
    ``SAMPLE_ROWS`` of them.
    """
    learnt = docs.select(id_col, text_col, F.col(lang_col).alias("label")).where((fold(id_col, FOLDS) != HELD_OUT) & F.col(lang_col).isNotNull())
    n, texts = text_frequencies(learnt, text_col)
    return fit_language(labelled_sample(learnt, id_col, text_col), np.log((1 + texts) / (1 + n)).astype(np.float32) + 1)


def predicted_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns a row per input row: the id, held_out, lang_pred and score (its probability). Texts
    that are null or hold no letter are ``und`` with score 0. Ids may be null or repeat; other
    columns are not read.
    """

    def predict(batches):
        for batch in blocks(batches, "text"):
            p = model.probabilities(model.features(batch.column("text")))
            names = pa.array(model.languages).take(pa.array(p.argmax(1)))
            yield pa.record_batch([batch.column("id"), batch.column("letters"), names, p.max(1).astype(float)], ["id", "letters", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    source = docs.select(F.col(id_col).alias("id"), letters.alias("letters"), F.col(text_col).alias("text"))
    found = source.mapInArrow(predict, f"id {kind}, letters boolean, lang string, score double")
    return found.select(
        F.col("id").alias(id_col),
        (fold("id", FOLDS) == HELD_OUT).alias("held_out"),
        F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def documents_in_known_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows, with all their columns, whose text has letters and one clearly likeliest language."""
    model = language_model(docs, id_col, text_col, lang_col)
    lettered = docs.where(F.col(text_col).rlike(r"\p{L}"))
    return filtered(lettered, text_col, lambda texts: model.probabilities(model.features(texts)).max(1) >= SURE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the ``lang`` column."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predicted_languages(docs, language_model(docs))
