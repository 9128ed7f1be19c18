"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are packed into blocks stored dimension by dimension. For each query, products are
summed up one group of dimensions after another; candidates whose sum can no longer reach the
query's k-th best score, even if the rest of both vectors pointed the same way, drop out and the
survivors are compacted. The answer is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTS, QUERIES = 16_384, 1024  # vectors in a packed block
DIMENSIONS = 16  # summed up between two prunings


def _packer(size: int):
    """Blocks of vectors of equal length: their ids, and a dimension-by-vector matrix."""

    def pack(batches):
        held: dict[int, list] = {}

        def block(n: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(part) for part in zip(*held.pop(n), strict=True))
            if values.size:
                small = np.promote_types(np.min_scalar_type(values.min()), np.min_scalar_type(-1 - values.max()))
                values = values.astype(small)
            return pa.record_batch([[n], [ids.tobytes()], [values.dtype.str], [np.ascontiguousarray(values.T).tobytes()]], ["n", "ids", "kind", "vectors"])

        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            ids = batch.column("id").to_numpy()
            for n in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == n)
                values = batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), n)
                for at in range(0, len(rows), size):
                    held.setdefault(n, []).append((ids[rows[at : at + size]], values[at : at + size]))
                    if sum(len(i) for i, _ in held[n]) >= size:
                        yield block(n)
        for n in list(held):
            yield block(n)

    return pack


_BLOCK = "n long, ids binary, kind string, vectors binary"


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{side}_vectors"], row[f"{side}_kind"]).reshape(row["n"], len(ids))


def best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores in order, ties by smaller id."""
    at = np.arange(len(score))
    if len(score) > k:
        cut = np.partition(score, len(score) - k)[len(score) - k]
        above, equal = np.flatnonzero(score > cut), np.flatnonzero(score == cut)
        need = k - len(above)
        at = np.append(above, equal[np.argpartition(ids[equal], need - 1)[:need]])
    return at[np.lexsort((ids[at], -score[at]))]


def _rest(matrix: np.ndarray) -> np.ndarray:
    """Length of each vector's part from every dimension group on (one row per group)."""
    squares = [np.square(matrix[d : d + DIMENSIONS]).sum(0) for d in range(0, len(matrix), DIMENSIONS)]
    return np.sqrt(np.cumsum(squares[::-1], 0)[::-1])


def _search(k: int):
    def search(batches):
        key, found = None, []  # the query block at hand and each of its queries' best so far

        def results() -> pa.RecordBatch:
            n = [len(s) for s, _ in found]
            scores = np.concatenate([s for s, _ in found]).astype(np.int64)
            return pa.record_batch([np.repeat(query_ids, n), np.concatenate([i for _, i in found]), scores], ["query_id", "id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                ids, points = _unpack(row, "point")
                if row["query_ids"] != key:
                    if key is not None:
                        yield results()
                    key = row["query_ids"]
                    query_ids, queries = _unpack(row, "query")
                    found = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
                for i, better in enumerate(_against(points, ids, queries, query_ids, found, k)):
                    found[i] = better
        if key is not None:
            yield results()

    return search


def _against(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, found: list, k: int):
    """Each query's best k of those found before and a block of points."""
    reach = float(np.abs(points).astype(float).max(initial=0) * np.abs(queries).astype(float).max(initial=0)) * max(1, len(points))
    exact = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    points, queries = points.astype(exact), queries.astype(exact)
    point_rest, query_rest = _rest(points.astype(float)), _rest(queries.astype(float))
    for start in range(0, len(query_ids), 64):
        part = slice(start, start + 64)
        first = queries[:DIMENSIONS, part].T @ points[:DIMENSIONS]
        for i in range(start, min(start + 64, len(query_ids))):
            score, at = first[i - start], np.arange(len(ids))
            known, known_ids = found[i]
            if len(known) < k and len(ids) > 4 * k:  # the true scores of a few likely points are a first bound
                likely = np.argpartition(score, len(ids) - 2 * k)[-2 * k :]
                likely = likely[ids[likely] != query_ids[i]]
                sample = queries[:, i] @ points[:, likely]
                bound = np.partition(sample, len(sample) - k)[len(sample) - k] if len(sample) >= k else -np.inf
            else:
                bound = known[-1] if len(known) >= k else -np.inf
            for group in range(1, len(point_rest)):
                # A hair's breadth of slack covers rounding in the lengths.
                alive = score + point_rest[group][at] * (query_rest[group][i] * (1 + 1e-6)) + 1e-6 >= bound
                score, at = score[alive], at[alive]
                dims = slice(group * DIMENSIONS, (group + 1) * DIMENSIONS)
                score = score + queries[dims, i] @ (points[dims] if len(at) == len(ids) else points[dims][:, at])
            own = ids[at] != query_ids[i]
            score, near = np.append(known, score[own]), np.append(known_ids, ids[at[own]])
            order = best(score, near, k)
            yield score[order], near[order]


def top_k(points: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's k points of highest inner product, ties to the smaller id.

    Vectors are arrays of whole numbers. Returns query_id, rank (from 1), the point's id and score;
    a query's own id is no candidate for it, and a query with fewer candidates gets them all. Rows
    whose id or vector is null or whose vector holds a null take no part, and vectors only meet
    those of equal length. A point that repeats counts as often as it does; a repeated query
    counts once. Other columns are not read.
    """
    spark = points.sparkSession

    def packed(df: DataFrame, size: int, side: str) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
        df = df.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        df = df.dropDuplicates(["id"]) if side == "query" else df
        return df.mapInArrow(_packer(size), _BLOCK).select("n", *(F.col(c).alias(f"{side}_{c}") for c in ("ids", "kind", "vectors")))

    # Every point block meets every query block. Copies of the query blocks let the points of one
    # length spread over as many tasks.
    copies = 2 * spark.sparkContext.defaultParallelism
    ours = packed(points, POINTS, "point").withColumn("copy", F.pmod(F.xxhash64("point_ids"), F.lit(copies)))
    theirs = packed(queries, QUERIES, "query").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    pairs = ours.join(theirs, ["n", "copy"]).sortWithinPartitions(F.xxhash64("query_ids"))
    scored = pairs.mapInArrow(_search(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def whole_parts(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if one of them is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_parts(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


#: What ``nearest_embeddings`` returns (DuckDB dialect).
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, p.vec_id, list_inner_product(q.v, p.v)::BIGINT AS score
    FROM vectors q JOIN vectors p ON q.vec_id % 20 = 0 AND p.vec_id != q.vec_id AND len(p.v) = len(q.v)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
