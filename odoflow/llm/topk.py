"""Exact top-k search by inner product with an impact-ordered index.

The vectors are dealt into blocks. A block keeps, for every dimension, its
vectors in segments of similar value. A query walks the segments of all
dimensions in the order of their possible contribution, score at a time, and
stops once a bound proves that only a few vectors can still reach its top k.
Those are scored exactly. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LEVELS = 8
BLOCK_ROWS = 20_000
QUERY_ROWS = 1_000


class ImpactIndex:
    """Posting segments of the integer vectors ``rows``, by dimension and quantised value."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low, self.high = rows.min(axis=0), rows.max(axis=0)
        self.orders = [np.argsort(rows[:, d], kind="stable") for d in range(rows.shape[1])]
        self.values = [rows[order, d] for d, order in enumerate(self.orders)]
        step = (self.high - self.low) / LEVELS
        self.edges = np.ceil(self.low + step * np.arange(LEVELS + 1)[:, None]).astype(np.int64).T
        self.edges[:, -1] = self.high + 1
        self.cuts = np.array([np.searchsorted(values, self.edges[d]) for d, values in enumerate(self.values)]).tolist()

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all vectors that may be among the ``k`` with the highest product, ties included."""
        n, dims = self.rows.shape
        if n <= k:
            return np.arange(n)
        # Counted from each dimension's least product, every contribution is positive.
        worst = np.where(query >= 0, self.low, self.high)
        levels = np.arange(LEVELS)
        best_edge = np.where(query[:, None] >= 0, self.edges[:, 1:] - 1, self.edges[:, :-1])
        impact = query[:, None] * (best_edge - worst[:, None])
        order = np.argsort(-impact, axis=None, kind="stable")
        scores = np.zeros(n, dtype=np.int64)
        rest = np.maximum(impact.max(axis=1), 0)
        for done, segment in enumerate(order.tolist(), 1):
            d, level = divmod(segment, len(levels))
            span = slice(self.cuts[d][level], self.cuts[d][level + 1])
            scores[self.orders[d][span]] += query[d] * (self.values[d][span] - worst[d])
            below = level - 1 if query[d] >= 0 else level + 1
            rest[d] = max(impact[d, below], 0) if 0 <= below < LEVELS else 0
            if done % (2 * dims) == 0:
                reached = np.partition(scores, n - k)[n - k]
                members = np.flatnonzero(scores + rest.sum() >= reached)
                if len(members) <= max(4 * k, n // 16):
                    return members
        return np.flatnonzero(scores >= np.partition(scores, n - k)[n - k])


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        values = table["vector"].combine_chunks()
        lengths = np.diff(values.offsets.to_numpy())
        vectors = np.zeros((len(ids), int(lengths.max())), dtype=np.int64)
        vectors[np.repeat(np.arange(len(ids)), lengths), np.concatenate([np.arange(n) for n in lengths])] = values.flatten().to_numpy()
        queries, rows, row_ids = np.flatnonzero(asks), vectors[~asks], ids[~asks]
        found = []
        if len(rows) and rows.shape[1]:
            index = ImpactIndex(rows)
            for query in queries:
                members = index.possible(vectors[query], k + np.count_nonzero(row_ids == ids[query]))
                members = members[row_ids[members] != ids[query]]
                scores = rows[members] @ vectors[query]
                best = np.lexsort((row_ids[members], -scores))[:k]
                found.append((np.full(len(best), ids[query]), row_ids[members][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x). Rows where ``is_query`` holds are compared with all rows
    but their own, ties to the smaller ``vec_id``. Rows without an id, and vectors that
    are null or hold a null, NaN or infinite component, take no part; a shorter
    vector counts as filled up with zeros. Rows that repeat a ``vec_id`` are
    candidates of their own, but not for a query of that id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n_rows, n_queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    # The stated queries meet all rows block by block.
    own = lambda n, salt: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = usable.withColumn("asks", F.lit(False)).withColumns({"block": own(blocks, 0), "part": every(query_blocks)})
    queries = usable.where("asks").dropDuplicates(["vec_id"]).withColumns({"part": own(query_blocks, 1), "block": every(blocks)})
    found = rows.unionByName(queries).groupBy("block", "part").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
