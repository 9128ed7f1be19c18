"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from its neighbours on both sides by a small neural network. The network
has one size for every corpus: it knows a word by two digits of its hash and predicts the first
digit, then the second with the first known. It starts from how often each digit pair occurs in the
corpus, so what it learns is what the neighbours tell. Words that share both digits share their
probability by their exact counts, which Spark keeps in a table that grows with the vocabulary.
The probabilities sum to 1 over all words of the corpus.

Training starts with a fixed number of places from a small sample. Then every text is learned once,
by one copy of the network per task, and the copies are averaged by how much each has learned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import stored
from actigrid.llm.words import Words, blocks

DIGITS = 64  # values of each of the two digits
OUTSIDE = DIGITS * DIGITS  # what stands before and after a text
REACH = 2  # neighbours on each side
DIM, HIDDEN = 8, 16
BATCH, RATE = 4096, 0.2  # places learned at once, and how fast
START_PLACES, SAMPLE_WORDS = 2_000_000, 500_000  # learned at the start, from a sample of about so many words
TASK_WORDS = 4_000_000  # words that a copy learns at least, where the corpus has them
LISTED = 1 << 20  # a word with at least this share of all words is listed in memory, so no more than this many are
COUNTED = 1 << 22  # words of a task that are counted at once
PART = 4096  # rows of a parameter table that are averaged together
SIDES = [k for k in range(-REACH, REACH + 1) if k]


def codes(hashes: np.ndarray) -> np.ndarray:
    """Both digits of each word as one number."""
    return (hashes % np.uint64(OUTSIDE)).astype(np.int32)


def sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' codes with room outside the texts around them, and each word's place."""
    text = np.repeat(np.arange(1, len(words.first)), np.diff(words.first))
    place = np.arange(len(text)) + REACH * text
    out = np.full(len(text) + REACH * len(words.first), OUTSIDE, np.int32)
    out[place] = codes(words.hashes())
    return out, place


def _summed(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each key from 0 to ``size`` - 1."""
    width = rows.shape[1]
    cells = (keys.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), size * width).astype(np.float32).reshape(size, width)


def _chances(scores: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place. The scores are near logarithms of shares, so none is too large."""
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    scores *= (1 / (scores @ np.ones(DIGITS, np.float32)))[:, None]
    return scores


class Network:
    """Embeddings of the neighbours, a hidden layer, and a vector for each value of each digit.

    The first digit's gate weighs the hidden layer before the second digit is predicted.
    ``squares`` sums up the squared gradients of each table's rows, which set their step sizes.
    """

    def __init__(self, counts: np.ndarray, tables: list[np.ndarray] | None = None, squares: list[np.ndarray] | None = None):
        random, inputs = np.random.default_rng(4), len(SIDES) * DIM + 1
        self.counts = counts.reshape(DIGITS, DIGITS)
        self.usual = [np.log(np.maximum(c / np.maximum(c.sum(-1, keepdims=True), 1), 1e-17)).astype(np.float32) for c in (self.counts.sum(1), self.counts)]
        self.tables = tables or [
            random.standard_normal((OUTSIDE + 1, DIM), np.float32) * 0.3,
            random.standard_normal((inputs, HIDDEN), np.float32) * inputs**-0.5,
            np.zeros((DIGITS, HIDDEN), np.float32),
            1 + random.standard_normal((DIGITS, HIDDEN), np.float32),
            np.zeros((DIGITS, HIDDEN), np.float32),
        ]
        self.squares = squares or [np.full(len(t), 1e-6, np.float32) for t in self.tables]

    def copy(self) -> Network:
        return Network(self.counts, [t.copy() for t in self.tables], [s.copy() for s in self.squares])

    def run(self, near: np.ndarray, learn: bool) -> np.ndarray:
        """Log-probability of every word in ``near`` but the outermost, which are only neighbours.

        It is 0 at places outside the texts.
        """
        embedding, layer, first, gate, second = self.tables
        n, own = len(near) - 2 * REACH, near[REACH:-REACH]
        inside, row = own != OUTSIDE, np.arange(n)
        one, two = np.divmod(np.where(inside, own, 0), DIGITS)
        vectors = embedding.take(near, 0)
        x = np.concatenate([*(vectors[REACH + k : REACH + k + n] for k in SIDES), np.ones((n, 1), np.float32)], 1)
        hidden = np.tanh(x @ layer)
        hidden[:, 0] = 1  # so that each value has a constant of its own
        gates = gate.take(one, 0)
        gated = hidden * gates
        chance_one = _chances(hidden @ first.T + self.usual[0])
        chance_two = _chances(gated @ second.T + self.usual[1].take(one, 0))
        if not learn:
            return np.where(inside, np.log(np.maximum(chance_one[row, one].astype(float) * chance_two[row, two], 1e-300)), 0)

        chance_one[row, one] -= 1
        chance_two[row, two] -= 1
        chance_one[~inside] = chance_two[~inside] = 0
        back_two = chance_two @ second
        back = chance_one @ first + back_two * gates
        back *= 1 - hidden * hidden  # nothing for the constant
        spread, pull = back @ layer.T, np.zeros_like(vectors)
        for side, k in enumerate(SIDES):
            pull[REACH + k : REACH + k + n] += spread[:, side * DIM : (side + 1) * DIM]
        gradients = [_summed(near, pull, OUTSIDE + 1), x.T @ back, chance_one.T @ hidden, _summed(one, back_two * hidden, DIGITS), chance_two.T @ gated]
        for table, squares, gradient in zip(self.tables, self.squares, gradients, strict=True):
            squares += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            table -= gradient * (RATE / np.sqrt(squares))[:, None]
        return np.zeros(n)

    def over(self, places: np.ndarray, learn: bool) -> np.ndarray:
        """Run over a sequence of any length, batch by batch."""
        padded = np.pad(places, REACH, constant_values=OUTSIDE)
        found = [self.run(padded[k : k + BATCH + 2 * REACH], learn) for k in range(0, len(places), BATCH)]
        return np.concatenate([np.zeros(0), *found])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, told by its hash, comes up in all texts, and its code."""

    def count(batches):
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([found.view(np.int64), codes(found), n], ["word", "code", "n"])

        for batch in blocks(batches, "text"):
            held.append(Words.of(batch.column("text")).hashes())
            size += len(held[-1])
            if size >= COUNTED:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    found = texts.mapInArrow(count, "word long, code int, n long")
    return found.groupBy("word").agg(F.first("code").alias("code"), F.sum("n").alias("n"))


def _started(texts: DataFrame, counts: np.ndarray) -> Network:
    """A network that has learned ``START_PLACES`` places of a small sample of the texts, however few there are."""

    def places(batches):
        for batch in blocks(batches, "text"):
            found = sequence(Words.of(batch.column("text")))[0][:SAMPLE_WORDS]
            yield pa.record_batch([[found.tobytes()]], ["places"])

    network, share = Network(counts), SAMPLE_WORDS / max(counts.sum(), 1)
    sample = texts.sample(share, seed=4) if share < 1 else texts
    found = np.frombuffer(b"".join(r.places for r in sample.mapInArrow(places, "places binary").toLocalIterator()), np.int32)
    learned = 0
    while len(found) and learned < START_PLACES:
        network.over(found[: START_PLACES - learned], True)
        learned += max(len(found), BATCH)
    return network


def _averaged(network: Network, copies: DataFrame) -> Network:
    """The mean of the trained copies; a row counts as much as a copy has learned about it."""

    def add(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key, values = (row["number"], row["start"]), np.frombuffer(row["rows"], np.float32)
                sums[key] = sums[key] + values if key in sums else values
        yield pa.record_batch([[k for k, _ in sums], [s for _, s in sums], pa.array([v.tobytes() for v in sums.values()], pa.binary())], schema=schema)

    schema = pa.schema([("number", pa.int32()), ("start", pa.int64()), ("rows", pa.binary())])
    dealt = copies.withColumn("copy", F.spark_partition_id()).repartition("number", "start").sortWithinPartitions("number", "start", "copy")
    out = network.copy()
    for row in dealt.mapInArrow(add, "number int, start long, rows binary").collect():
        values = np.frombuffer(row.rows, np.float32).reshape(-1, out.tables[row.number].shape[1] + 1)
        moved = np.flatnonzero(values[:, -1] > 0)
        out.tables[row.number][row.start + moved] = values[moved, :-1] / values[moved, -1:]
    return out


def trained(texts: DataFrame, counts: np.ndarray) -> Network:
    """A network that has learned every text; ``counts`` are those of the codes."""
    network = _started(texts, counts)
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def learn(batches):
        own = shared.value.copy()
        for batch in blocks(batches, "text"):
            own.over(sequence(Words.of(batch.column("text")))[0], True)
        for k, table in enumerate(own.tables):
            learned = (own.squares[k] - shared.value.squares[k])[:, None]
            for start in range(0, len(table), PART):
                part = slice(start, start + PART)
                rows = np.append(table[part] * learned[part], learned[part], 1)
                yield pa.record_batch([pa.array([k], pa.int32()), [start], [rows.tobytes()]], ["number", "start", "rows"])

    tasks = texts.coalesce(int(counts.sum()) // TASK_WORDS + 1)
    return _averaged(network, tasks.mapInArrow(learn, "number int, start long, rows binary"))


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is under a model of all texts.

    Returns a row per input row: the id, n_words, log_prob (the sum over its words) and
    mean_log_prob. Texts that are null or without words have a log_prob of 0 and no mean. Ids may
    be null or repeat; other columns are not read.
    """
    kind, context = docs.schema[id_col].dataType.simpleString(), docs.sparkSession.sparkContext
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = stored(word_counts(source.select("text")), "word_counts")
    by_code = np.zeros(OUTSIDE, np.int64)
    for row in counts.groupBy("code").agg(F.sum("n").alias("n")).collect():
        by_code[row.code] = row.n
    often = F.col("n") >= F.lit(int(by_code.sum()) / LISTED)
    listed = counts.where(often).select("word", "n").toArrow().sort_by("word")
    known = context.broadcast((listed.column("word").to_numpy(), np.log(listed.column("n").to_numpy())))
    network = context.broadcast(trained(source.select("text"), by_code))

    def score(batches):
        listed_words, log_n = known.value
        log_code = np.log(np.maximum(by_code, 1))
        for batch in blocks(batches, "text"):
            words = Words.of(batch.column("text"))
            places, at = sequence(words)
            hashes = words.hashes().view(np.int64)
            found = np.minimum(np.searchsorted(listed_words, hashes), max(len(listed_words) - 1, 0))
            is_rare = listed_words[found] != hashes if len(listed_words) else np.ones(len(hashes), bool)
            log_p = network.value.over(places, False)[at] - log_code[places[at]]
            log_p[~is_rare] += log_n[found[~is_rare]]  # the other words' own counts are multiplied in below
            sums, cuts = np.append(0, np.cumsum(log_p)), np.append(0, np.cumsum(is_rare))[words.first]
            rare = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), hashes[is_rare])
            yield pa.record_batch([batch.column("id"), np.diff(words.first), np.diff(sums[words.first]), rare], ["id", "n_words", "log_prob", "rare"])

    scored = source.mapInArrow(score, f"id {kind}, n_words long, log_prob double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    repeated = counts.where(~often & (F.col("n") > 1)).select("word", "n")
    shares = scored.select("row", F.explode("rare").alias("word")).join(repeated, "word").groupBy("row").agg(F.sum(F.log("n")).alias("share"))
    log_prob = F.col("log_prob") + F.coalesce("share", F.lit(0.0))
    mean = F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words"))
    out = scored.drop("rare").join(shares, "row", "left").withColumn("log_prob", log_prob)
    return out.select(F.col("id").alias(id_col), "n_words", "log_prob", mean.alias("mean_log_prob"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all documents."""
    return pseudo_likelihood(spark.read.parquet(f"{folder}/documents.parquet"))
