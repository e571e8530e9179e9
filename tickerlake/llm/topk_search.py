"""Exact search for the vectors with the highest inner products.

Vectors lie in columns, one row of a matrix for each dimension. A query's products with a block
of candidates are added up a few dimensions at a time, those where the query is largest first. What
is still to come is at most the product of the remaining norms, so candidates that can't reach the
query's k-th best any more are dropped, and the columns of the others moved together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows
from tickerlake.session import load

QUERY_BLOCK = 256
#: Candidates in a block, at least. Every block gets all queries, so there are about BLOCKS of them until one holds BLOCK_NUMBERS.
CANDIDATE_BLOCK = 4096
BLOCKS = 64
BLOCK_NUMBERS = 4_000_000
DIMENSIONS_AT_ONCE = 16
#: Sums of whole numbers are exact in doubles up to here.
_EXACT = 2.0**53
_LEAST, _MOST = -(2**63), 2**63 - 1


def promising(
    query: np.ndarray, vectors: np.ndarray, squares: np.ndarray, left: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Those of the columns ``left`` that can be among the ``k`` best, and their products with ``query``."""
    order = np.argsort(-np.abs(query), kind="stable")
    scores, rest = np.zeros(len(left)), squares[:, left].sum(axis=0)
    slack = 1e-12 * rest
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        some, later = order[at:at + DIMENSIONS_AT_ONCE], order[at + DIMENSIONS_AT_ONCE:]
        part = np.ix_(some, left)
        scores += query[some] @ vectors[part]
        if len(later) and len(left) > k:
            rest -= squares[part].sum(axis=0)
            near = left[np.argpartition(-scores, k - 1)[:k]]
            bound = (query @ vectors[:, near]).min()  # k candidates reach it
            to_come = np.linalg.norm(query[later]) * np.sqrt(np.maximum(rest, 0) + slack)
            alive = scores + to_come * (1 + 1e-9) + 1e-6 >= bound
            left, scores, rest, slack = left[alive], scores[alive], rest[alive], slack[alive]
    return left, scores


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """``(query_id, id, product)`` of each query's ``k`` best among the columns of
    ``vectors``, itself left out; ties go to the smaller id. Components are whole numbers.

    Products are exact. Those beyond 64 bits count as the largest or smallest 64-bit integer.
    """
    squares, found = vectors ** 2, []
    norms = np.sqrt(squares.sum(axis=0))
    for query, query_id in zip(queries.T, query_ids.tolist()):
        small = np.linalg.norm(query) * norms < _EXACT / 2
        left, scores = promising(query, vectors, squares, np.flatnonzero(small & (ids != query_id)), k)
        best = np.lexsort((ids[left], -scores))[:k]
        near = [(-int(scores[i]), int(ids[left[i]])) for i in best]
        if not small.all():
            whole = [int(x) for x in query]
            for i in np.flatnonzero(~small & (ids != query_id)).tolist():
                product = sum(x * int(y) for x, y in zip(whole, vectors[:, i]))
                near.append((-max(_LEAST, min(_MOST, product)), int(ids[i])))
        found += [(query_id, vec_id, -score) for score, vec_id in sorted(near)[:k]]
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``vectors`` that are queries.

    ``vectors`` has vec_id (long) and ``vector``, whole numbers as doubles; shorter vectors count as filled
    up with zeros. Rows are dealt to blocks of candidates. Each block gets all queries, also in blocks, and
    finds the best ``k`` of its own rows; the best of these are the result. Rows that repeat a vec_id are
    candidates of their own, but not for queries with that id. An empty table gives an empty result.
    """
    rows, queries, size = vectors.agg(
        F.count(F.lit(1)), F.count_if(is_query), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    per_block = max(CANDIDATE_BLOCK, min(rows // BLOCKS, BLOCK_NUMBERS // max(1, size)))
    blocks, query_blocks = -(-rows // per_block) or 1, -(-queries // QUERY_BLOCK) or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(1, size)) - F.size("vector")))
    vectors = vectors.withColumn("vector", filled)

    def packed(rows: DataFrame, count: int, name: str) -> DataFrame:
        dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)))
        return dealt.groupBy(name).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
            name, F.col("rows.vec_id").alias(name + "_ids"), F.flatten("rows.vector").alias(name + "_vectors"))

    asked = packed(vectors.where(is_query), query_blocks, "query").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # Queries are small until they are repeated for each block; they must not be collected and broadcast then.
    met = asked.hint("merge").join(packed(vectors, blocks, "block"), "block")

    def compare(batches):
        for b in batches:
            for parts in zip(*(b[c] for c in ("query_vectors", "query_ids", "block_vectors", "block_ids"))):
                queries, query_ids, candidates, ids = (p.values.to_numpy() for p in parts)
                found = best_products(queries.reshape(len(query_ids), -1).T, query_ids,
                                      candidates.reshape(len(ids), -1).T, ids, k)
                if found:
                    yield zip(*found)

    found = map_rows(met.select("query_vectors", "query_ids", "block_vectors", "block_ids"), compare,
                     "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # k rows a block at most
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down. Rows without an id or a
    vector, and vectors with null or non-finite components, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"))


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search(whole_vectors(load(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)
