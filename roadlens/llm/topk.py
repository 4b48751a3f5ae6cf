"""Exact top-k search by inner product with Fagin's threshold algorithm.

For each dimension the candidates are listed by their value in it. A query reads
its lists from the good end, all in step, and scores each candidate it meets in
full. No candidate that it hasn't met can score more than the values just read,
so it stops once that bound falls below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
FIRST_DEPTH = 8
#: Sums below this are exact in double precision.
EXACT = 1 << 53


class SortedLists:
    """Candidates with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.vectors, self.lists.T, axis=0).T

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best, ties to the smaller id; ``own_id`` is left out."""
        n, used = len(self.ids), np.flatnonzero(query)
        rising, falling = used[query[used] > 0], used[query[used] < 0]
        met = np.zeros(n, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        start, depth = 0, min(FIRST_DEPTH, n)
        while True:
            new = np.zeros(n, bool)
            new[self.lists[rising, n - depth:n - start].ravel()] = True
            new[self.lists[falling, start:depth].ravel()] = True
            if not len(used):
                new[:] = True
            fresh = np.flatnonzero(new & ~met)
            met |= new
            fresh = fresh[self.ids[fresh] != own_id]
            best = np.concatenate([best, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            bound = query[rising] @ self.values[rising, n - depth] + query[falling] @ self.values[falling, depth - 1]
            if depth == n or not len(used) or (len(best) == k and bound < scores[-1]):
                return best, scores
            start, depth = depth, min(4 * depth, n)


def _matrix(column: pd.Series) -> np.ndarray:
    """Integer vectors as doubles while every inner product is exact in them, else as 64-bit integers."""
    rows = np.stack(column.to_numpy())
    return rows.astype(np.float64) if float(np.abs(rows.astype(float)).max()) ** 2 * rows.shape[1] < EXACT else rows


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down, for vectors without gaps."""
    x = F.transform("embedding", lambda e: e.cast("double"))
    gap = lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(x, gap))
            .select("vec_id", F.transform(x, lambda e: F.floor(e * scale)).alias("v")))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of every query by inner product.

    Both tables have ``vec_id`` and ``v`` (array of long); other columns are
    ignored. Candidates and queries are dealt into blocks, and each block of
    candidates builds its lists and answers each block of queries; then the best
    over all blocks are ranked. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``. Ties go to the smaller id; a query's own id is no candidate;
    repeated candidates each take a rank, while a repeated query is answered once,
    and one id with several vectors gets ``k`` ranks for each. Vectors of another length than the
    query's are skipped, and a query without candidates has no row.
    """
    vectors, queries = vectors.select("vec_id", "v"), queries.select("vec_id", "v").distinct()
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("v").alias("length")
    left = vectors.select("*", length, deal(blocks).alias("block"), each(groups).alias("group"))
    right = queries.select("*", F.xxhash64("v").alias("query"), length, deal(groups).alias("group"), each(blocks).alias("block"))

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts: list[pd.DataFrame] = []
        if len(candidates) and len(asked):
            lists = SortedLists(candidates["vec_id"].to_numpy(), _matrix(candidates["v"]))
            for own_id, key, query in zip(asked["vec_id"], asked["query"], _matrix(asked["v"])):
                if lists.vectors.dtype != query.dtype:
                    lists = SortedLists(lists.ids, lists.vectors.astype(np.int64))
                    query = query.astype(np.int64)
                found, scores = lists.search(own_id, query, k)
                parts.append(pd.DataFrame({"query_id": own_id, "query": key, "vec_id": lists.ids[found], "score": scores.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}, dtype=np.int64)

    keys = ["block", "group", "length"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
