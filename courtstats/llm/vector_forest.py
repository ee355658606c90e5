"""Nearest neighbours by largest inner product, from forests of sorted hash strings.

The indexed vectors are dealt into blocks. A block keeps several trees, each a sorted array of long bit
strings (one bit per random hyperplane). A query descends every tree to its longest matching prefix and then
ascends all trees together, one bit at a time, until the strings that share the prefix give enough
candidates; those are ranked by their exact inner products. The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
BLOCK_ROWS = 8192  # most vectors in a block, on average
LEAST_BLOCKS = 16  # so that a small table is searched by several tasks
QUERY_ROWS = 8192  # most queries that meet a block in one task, on average
QUERIES_AT_ONCE = 256  # whose scores are in memory together
ROUNDING = 1e-9  # near ties of products multiplied together are ranked by exact products


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, nothing null or non-finite in it, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 10, share: float = 1.2,
            seed: int = 7) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of ``vectors`` for every row of ``queries``.

    Both tables hold ``vec_id`` and ``embedding``; a query never finds its own ``vec_id``. ``score`` is the
    inner product in double precision, ranked from 1, ties to the smaller ``vec_id``. Vectors that are not
    ``usable`` take no part, vectors of different lengths never meet, and a query that meets fewer than ``k``
    others gets all that the trees reach. Repeated rows are found as often as they occur. The trees are ascended
    until they offer ``share`` times the block's rows together, with repetitions: larger finds more of the true
    neighbours and costs more.
    """
    keep = lambda df: df.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors, queries = keep(vectors), keep(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    asked = queries.count()
    if not rows or not asked:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0.0).alias("score")).where(F.lit(False))
    blocks, rounds = max(LEAST_BLOCKS, -(-rows // BLOCK_ROWS)), -(-asked // QUERY_ROWS)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    key = ["dim", "block", "round"]
    index = vectors.select(F.size("embedding").alias("dim"), dealt(blocks).alias("block"), every(rounds).alias("round"),
                           "vec_id", "embedding")
    asking = queries.select(F.size("embedding").alias("dim"), every(blocks).alias("block"), dealt(rounds).alias("round"),
                            "vec_id", "embedding")

    def search(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if there.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(there, asked, k, trees, share, longest, seed)

    found = index.groupBy(*key).cogroup(asking.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_block(there: pd.DataFrame, asked: pd.DataFrame, k: int, trees: int, share: float, longest: float,
                 seed: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query."""
    there = there.sort_values("vec_id", kind="stable")
    ids, x, q = there.vec_id.to_numpy(), np.stack(there.embedding), np.stack(asked.embedding)
    low, high, order = Forest(x, trees, longest, seed).ranges(q, int(share * len(ids)) + 4 * k)
    out = []
    for first in range(0, len(q), QUERIES_AT_ONCE):
        part = slice(first, first + QUERIES_AT_ONCE)
        scores = candidate_scores(x, q[part], low[:, part], high[:, part], order)
        for query_id, vector, row in zip(asked.vec_id.iloc[part], q[part], scores):
            row[ids == query_id] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            found = np.flatnonzero((row > -np.inf) & (row >= least - ROUNDING * abs(least)))
            exact = (x[found] * vector).sum(1)
            best = np.lexsort((ids[found], -exact))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], exact[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def candidate_scores(x: np.ndarray, q: np.ndarray, low: np.ndarray, high: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Inner products of queries with their candidates, minus infinity elsewhere.

    Queries that share a prefix in a tree share its candidates there, so they are multiplied together.
    """
    scores = np.full((len(q), len(x)), -np.inf)
    for tree in range(len(order)):
        spans, member = np.unique(np.stack([low[tree], high[tree]]), axis=1, return_inverse=True)
        for g, (a, b) in enumerate(spans.T):
            rows, asking = order[tree, a:b], np.flatnonzero(member.ravel() == g)
            scores[np.ix_(asking, rows)] = q[asking] @ x[rows].T
    return scores


class Forest:
    """Sorted arrays of ``BITS``-bit strings, one per tree, over the rows of ``x``.

    Largest inner product becomes smallest angle by one more component that brings every indexed vector to
    the length ``longest``; a query has 0 there.
    """

    def __init__(self, x: np.ndarray, trees: int, longest: float, seed: int):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, x.shape[1] + 1, BITS))
        rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))
        strings = self.strings(np.column_stack([x, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, x: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((x @ p > 0) * weights).sum(1, dtype=np.uint64) for p in self.planes])

    def ranges(self, q: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per tree and query, the sorted places that share the longest prefix which gives ``wanted`` places
        over all trees together."""
        strings = self.strings(np.column_stack([q, np.zeros(len(q))]))
        low, high = np.zeros(strings.shape, int), np.full(strings.shape, self.sorted.shape[1])
        for bits in range(1, BITS + 1):
            tail = np.uint64((1 << (BITS - bits)) - 1)
            a = np.stack([np.searchsorted(s, v & ~tail, "left") for s, v in zip(self.sorted, strings)])
            b = np.stack([np.searchsorted(s, v | tail, "right") for s, v in zip(self.sorted, strings)])
            enough = (b - a).sum(0) >= wanted
            if not enough.any():
                break
            low[:, enough], high[:, enough] = a[:, enough], b[:, enough]
        return low, high, self.order
