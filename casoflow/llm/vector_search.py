"""Exact top-k inner-product search that rules candidates out with a table of pivot distances.

Vectors are integers. For a query q and a candidate v, every pivot p gives |d(q,p) - d(v,p)| as a
lower bound of d(q,v), and so an upper bound of their inner product,
(|q|^2 + |v|^2 - d(q,v)^2) / 2. Candidates are scored in the order of their best bound until no
remaining bound can reach the k-th score found. Nothing is approximated.

Queries and candidates are put into blocks of bounded size, and each query block meets each
candidate block in one task; what a block yields are its k best per query. Vectors of different
length are compared as if the shorter one went on with zeros. Vectors that are null or hold a null
or non-finite component take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
PIVOTS = 16
_STEP = 256


def integer_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """df without vectors that can't be compared; components become floor(scale * component)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(vector).isNotNull() & finite).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def _rows(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; shorter vectors are filled up with zeros."""
    fields = block.values
    ids, vectors = fields.field(0).to_numpy(zero_copy_only=False), fields.field(1)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(ids), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids, matrix


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows, points = matrix.astype(float), pivots.astype(float)
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def block_top(queries, candidates, pivots: np.ndarray, k: int):
    """(query id, candidate id, score) of each query's k best in a block; ties to the smaller id."""
    (query_ids, q), (ids, v) = queries, candidates
    width = max(q.shape[1], v.shape[1], pivots.shape[1])
    q, v, pivots = _widened(q, width), _widened(v, width), _widened(pivots, width)
    from_pivots, to_pivots = _distances(q, pivots), np.ascontiguousarray(_distances(v, pivots).T)
    squares, query_squares = (v.astype(float) ** 2).sum(1), (q.astype(float) ** 2).sum(1)
    for row, query_id in enumerate(query_ids):
        nearest = np.abs(to_pivots - from_pivots[row][:, None]).max(0, initial=0)
        most = (query_squares[row] + squares - nearest**2) / 2
        most += 1e-6 * (query_squares[row] + squares) + 0.5  # more than rounding can take away
        most[ids == query_id] = -np.inf
        order = np.argsort(-most)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for first in range(0, len(order), _STEP):
            some = order[first : first + _STEP]
            some = some[most[some] > -np.inf]
            if not len(some) or len(best) == k and most[some[0]] < best[-1]:
                break
            best_ids, best = np.append(best_ids, ids[some]), np.append(best, v[some] @ q[row])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        yield query_id, best_ids, best


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id, score: the k highest inner products of each query with the other rows.

    Both tables hold integer vectors (see integer_vectors) under unique ids.
    """
    spark = candidates.sparkSession
    first = [r[0] for r in candidates.select(vector).limit(PIVOTS).collect()]
    pivots = np.zeros((len(first), max(map(len, first), default=0)), np.int64)
    for row, values in enumerate(first):
        pivots[row, : len(values)] = values
    shared = spark.sparkContext.broadcast(pivots)

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        count = -(-df.count() // size) or 1
        numbered = df.select(F.pmod(F.xxhash64(vector_id), F.lit(count)).alias(name), F.struct(vector_id, vector).alias("row"))
        return numbered.groupBy(name).agg(F.collect_list("row").alias(f"{name}_rows")), count

    query_blocks, query_count = blocks(queries, QUERY_BLOCK, "q")
    candidate_blocks, candidate_count = blocks(candidates, CANDIDATE_BLOCK, "c")

    def every(name: str, count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)

    met = query_blocks.select("*", every("c", candidate_count)).join(
        candidate_blocks.select("*", every("q", query_count)), ["q", "c"]
    )

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [_rows(batch.column(n)[row]) for n in ("q_rows", "c_rows")]
                found = list(block_top(*sides, shared.value, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[2] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    best = met.select("q_rows", "c_rows").mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding with all others, in 64ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    vectors = integer_vectors(table, "embedding", 64)
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)
