"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each block of candidates keeps one sorted list per dimension.  A query reads the
lists from the end that raises its score, looks up the full score of every
candidate it meets, and stops as soon as the bound on all candidates not yet met
can't beat its kth best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task, on average.
CANDIDATES_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, parts): every component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or non-finite component, are
    left out, and so are rows without an id.
    """
    parts = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    return usable.select(F.col(key).cast("long").alias("id"), parts.alias("parts"))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, candidate, score) arrays: every query's best ``k`` among the candidates,
    ties to the smaller id; a candidate with the query's own id takes no part.

    Doubles are faster and exact while no score can reach 2^53; larger ones are summed
    as integers.
    """
    greatest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if greatest < 2**53 else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    lists = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, lists, axis=0)
    n = len(ids)
    out = []
    for query_id, query in zip(query_ids, queries):
        used = np.flatnonzero(query)
        met = np.zeros(n, dtype=bool)
        best, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=kind)
        read, depth = 0, min(n, 4 * k)
        while read < n:
            rows = np.arange(read, depth)
            rows = np.where(query[used] > 0, n - 1 - rows[:, None], rows[:, None])
            fresh = np.unique(lists[rows, used]) if len(used) else np.arange(read, depth)
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            fresh = fresh[ids[fresh] != query_id]
            best, scores = np.concatenate([best, fresh]), np.concatenate([scores, vectors[fresh] @ query])
            keep = np.lexsort((best, -scores))[:k]
            best, scores = best[keep], scores[keep]
            bound = ranked[rows[-1], used] @ query[used]
            if len(used) and len(scores) == k and bound < scores[-1]:
                break
            read, depth = depth, min(n, 2 * depth)
        out.append((np.full(len(best), query_id), ids[best], scores.astype(np.int64)))
    return [np.concatenate(columns) for columns in zip(*out)]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` candidates of highest integer inner product.

    Both tables hold (id, parts), the integer vectors of ``quantised``.  Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id and
    fewer rows when there are fewer candidates.  A row never finds its own id; rows that
    repeat an id are candidates of their own.
    Only vectors of the same length meet.  Every candidate counts for every query:
    the two tables are cut into blocks, each pair of blocks is one group, and the
    blocks' results are merged.
    """
    candidate_blocks = max(1, -(-candidates.count() // CANDIDATES_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
        return rows.select("id", "parts", F.size("parts").alias("width"), block.alias(own), everywhere.alias(other))

    blocks = ["candidate_block", "query_block", "width"]
    left = dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks).groupBy(blocks)
    right = dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).groupBy(blocks)

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        parts = table["parts"].combine_chunks().flatten().to_numpy()
        return table["id"].to_numpy(), parts.reshape(table.num_rows, -1)

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not found.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        return pa.table(search_block(*arrays(found), *arrays(asked), k), names=names)

    best = left.cogroup(right).applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
