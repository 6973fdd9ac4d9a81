"""Exact top-k search by inner product over an impact-ordered index.

The vectors are whole numbers. Query and candidate blocks meet in a grid of
tasks. In a task, the candidates' components are the postings, put in segments
by the size of their value (its number of bits). Segments are processed from
the greatest impact down. After each, what the others can still add to a score
is bounded by the lengths of the query and of the vector's remaining part. Once
these bounds prove that most candidates can't be among a query's best, the few
that may be are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
#: Go on to exact scores when this share of the pairs is still possible.
FEW = 0.02
_FOUND = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1).astype(np.int64)


def segments(vectors: np.ndarray) -> list[np.ndarray]:
    """The postings by descending impact: each segment has the components of
    one number of bits, and 0 elsewhere."""
    bits = np.frexp(np.abs(vectors).astype(float))[1]
    return [np.where(bits == b, vectors, 0) for b in np.unique(bits)[::-1] if b]


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, index: list[np.ndarray], vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates: query rows, vector rows, exact scores."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float32 if exact < 2**24 else np.float64 if exact < 2**53 else np.int64
    known = np.zeros((len(queries), len(vectors)), kind)
    length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    rest = (vectors.astype(float) ** 2).sum(axis=1)
    other = query_ids[:, None] != ids[None, :]
    possible = other
    for segment in index:
        known += queries.astype(kind) @ segment.T.astype(kind)
        rest = np.maximum(rest - (segment.astype(float) ** 2).sum(axis=1), 0)
        if len(vectors) <= k + 1:
            continue
        slack = length[:, None] * np.sqrt(rest)[None, :] * (1 + 1e-6) + 1e-3
        surely = np.where(other, known - slack, -np.inf)
        least = np.partition(surely, -k, axis=1)[:, -k]
        possible = other & (known + slack >= least[:, None])
        if possible.mean() <= FEW:
            break
    q, v = np.nonzero(possible)
    scores = np.empty(len(q), np.int64)
    for lo in range(0, len(q), 1 << 17):
        at = slice(lo, lo + (1 << 17))
        scores[at] = np.einsum("ij,ij->i", queries[q[at]], vectors[v[at]])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], v[keep], scores[keep]


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x).

    Vectors that are NULL, or hold a NULL or a value that isn't finite, and rows
    without an id are left out. Of a repeated id the smallest vector counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    x = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), x.alias("vector")).where("vec_id is not null and vector is not null")
    rows = rows.where(F.forall("vector", finite)).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_scores(queries: DataFrame, vectors: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` candidates with the greatest inner product: query_id,
    rank (from 1), vec_id, score.

    Both tables are results of :func:`whole_vectors`. A query isn't its own
    candidate; of equal scores the smaller ``vec_id`` comes first; fewer than
    ``k`` candidates are all returned. Only vectors of the same number of
    components are compared.
    """
    rows, columns = (max(1, -(-table.count() // block)) for table in (queries, vectors))

    def placed(table: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        # Both tables need the same types here: cogroup deals keys out by their hash, which differs between int and long.
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1))), "size": F.size("vector")})

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(held) and len(asked["vector"][0]):
            query_ids, wanted = _matrix(asked.select(["vec_id", "vector"]))
            ids, known = _matrix(held.select(["vec_id", "vector"]))
            index = segments(known)
            for lo in range(0, len(wanted), 256):
                q, v, scores = best_pairs(wanted[lo : lo + 256], query_ids[lo : lo + 256], index, known, ids, k)
                parts.append(pa.table({"query_id": query_ids[lo + q], "vec_id": ids[v], "score": scores}))
        return pa.concat_tables(parts) if parts else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})

    cell = ("row", "column", "size")
    found = (
        placed(queries, "row", rows, "column", columns).groupBy(*cell)
        .cogroup(placed(vectors, "column", columns, "row", rows).groupBy(*cell)).applyInArrow(search, _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
