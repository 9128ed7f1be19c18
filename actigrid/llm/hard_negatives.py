"""Hard negatives: rows of another label that score nearly as high as an anchor's best matches.

Scores are exact inner products of whole-number vectors, computed with fast float32 matrix
products: every component is reduced modulo a few primes, small enough that no sum leaves the
whole numbers float32 can hold, and the remainders of the products are put together again by the
Chinese remainder theorem.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.llm.tables import stored
from actigrid.llm.vector_search import best

POINTS, ANCHORS = 16_384, 4096  # vectors in a packed block
ANCHORS_AT_ONCE = 128  # anchors whose scores against a block are held at a time
FLOAT_WHOLE = 1 << 24  # float32 holds every whole number up to this
DIMENSIONS = 1024  # multiplied at once, so that the primes stay large whatever the vectors' length


def primes_below(limit: int) -> list[int]:
    """Odd primes up to ``limit``, the largest first."""
    sieve = np.ones(limit + 1, bool)
    sieve[:2] = False
    for n in range(2, int(limit**0.5) + 1):
        if sieve[n]:
            sieve[n * n :: n] = False
    return np.flatnonzero(sieve)[:0:-1].tolist()


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    half = prime // 2
    return (values + half) % prime - half


class Residues:
    """Primes for exact products of vectors of ``length`` components whose scores stay within ``reach``."""

    def __init__(self, length: int, reach: int):
        part = max(1, min(length, DIMENSIONS))
        primes = primes_below(2 * int((FLOAT_WHOLE / part) ** 0.5))
        self.primes, product = [], 1
        while product <= 2 * max(1, reach):
            self.primes.append(primes[len(self.primes)])
            product *= self.primes[-1]

    def of(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_centred(vectors, p).astype(np.float32) for p in self.primes]

    def scores(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Exact inner products of the rows of two matrices, given their remainders.

        The remainders become digits of a number system whose place values are the products of the
        primes. Digits lie around zero, so the digits of a negative score add up to it directly.
        """
        digits, place = [], 1
        score = np.zeros((len(a[0]), len(b[0])), np.int64)
        for prime, left, right in zip(self.primes, a, b, strict=True):
            digit = np.zeros(score.shape, np.int32)
            for d in range(0, left.shape[1], DIMENSIONS):
                digit = _centred(digit + (left[:, d : d + DIMENSIONS] @ right[:, d : d + DIMENSIONS].T).astype(np.int32), prime)
            step = 1
            for earlier, p in zip(digits, self.primes, strict=False):  # less what the earlier digits stand for
                digit -= earlier * np.int32(step)
                step = step * p % prime
            digits.append(_centred(_centred(digit, prime) * np.int32(pow(step, -1, prime)), prime))
            # Scores fit 64 bits, so what overflows on the way cancels out.
            score += digits[-1] * np.int64((place + 2**63) % 2**64 - 2**63)
            place *= prime
        return score


def _packed(df: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` rows whose vectors have equal length, each as an Arrow stream."""

    def run(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = pc.list_value_length(table.column("vector"))
        for n in pc.unique(lengths).to_pylist():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
                out.write_table(table.filter(pc.equal(lengths, n)))
            yield pa.record_batch([pa.array([n], pa.int64()), pa.array([sink.getvalue().to_pybytes()])], ["n", "rows"])

    return df.repartition(max(1, -(-df.count() // size))).mapInArrow(run, "n long, rows binary")


def _scored(points: DataFrame, anchors: DataFrame, choose, schema: str) -> DataFrame:
    """What ``choose`` takes from the scores of each anchor against each block of points.

    Every block of anchors meets every block of points of the same vector length. Copies of the
    anchors let the points spread over as many tasks; no pair of blocks is sorted or stored.
    """
    copies = 2 * points.sparkSession.sparkContext.defaultParallelism
    ours = _packed(points, POINTS).withColumn("copy", F.pmod(F.xxhash64("rows"), F.lit(copies)))
    theirs = _packed(anchors, ANCHORS).select("n", F.col("rows").alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))

    def unpack(stream: bytes) -> tuple[pa.Table, np.ndarray]:
        table = pa.ipc.open_stream(stream).read_all().combine_chunks()
        values = table.column("vector").combine_chunks().flatten().to_numpy()
        return table, values.reshape(len(table), -1)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                (near, a), (all_rows, b) = (unpack(batch.column(c)[row].as_py()) for c in ("anchors", "rows"))
                reach = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
                residues = Residues(a.shape[1], reach)
                ids, labels, right = all_rows.column("id").to_numpy(), all_rows.column("label").to_numpy(), residues.of(b)
                for start in range(0, len(near), ANCHORS_AT_ONCE):
                    part = near.slice(start, ANCHORS_AT_ONCE).to_pylist()
                    scores = residues.scores(residues.of(a[start : start + ANCHORS_AT_ONCE]), right)
                    yield from choose(part, scores, ids, labels)

    pairs = ours.join(theirs, ["n", "copy"]).select("anchors", "rows")
    return pairs.mapInArrow(run, schema)


def _first(df: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """Each group's ``count`` rows of highest score, ties to the smaller id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mined_negatives(
    points: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels within a window.

    An anchor's positives are its ``positives`` highest-scoring other rows of the same label. A
    row of another label is a negative for a positive if its score lies within ``window`` percent of
    the positive's. Higher scores come first, ties to the smaller id; where there are fewer, all are
    taken. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Vectors are arrays of whole numbers whose products fit 64 bits, and meet those of equal length.
    Rows whose id, label or vector is null or whose vector holds a null take no part. A point that
    repeats counts as often as it does, a repeated anchor once. Other columns are not read.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"))
        return df.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")

    points, anchors = usable(points), usable(anchors).dropDuplicates(["id"])
    low, high = window

    def matches(part: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        found = []
        for anchor, score in zip(part, scores, strict=True):
            at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
            at = at[best(score[at], ids[at], positives)]
            found.append((np.full(len(at), anchor["id"]), ids[at], score[at]))
        yield pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], ["anchor_id", "positive_id", "positive_score"])

    def near_misses(part: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        found = []
        for anchor, score in zip(part, scores, strict=True):
            others = np.flatnonzero(labels != anchor["label"])
            for match in anchor["matches"]:
                goal = match["positive_score"]
                # Whole-number bounds of the window, so that nothing overflows: low% and high% of the goal.
                at = others[(score[others] >= -(-low * goal // 100)) & (score[others] <= high * goal // 100)]
                at = at[best(score[at], ids[at], negatives)]
                same = [np.full(len(at), v) for v in (anchor["id"], match["positive_id"], goal)]
                found.append((*same, ids[at], score[at]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], names)

    scored = _scored(points, anchors, matches, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(scored, ["anchor_id"], "positive_score", "positive_id", positives)
    match = F.struct("positive_id", "positive_score")
    chosen = stored(chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(match).alias("matches")), "matches")
    scored = _scored(
        points, anchors.join(chosen, "id"), near_misses,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = _first(scored, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
