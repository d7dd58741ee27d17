"""Nearest vectors by largest inner product, through a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random plane, and keeps the strings
sorted.  A query goes down each tree to the vectors that share its longest prefix.  All trees then
give up one bit at a time together, until their matches are enough; the fewer bits are shared, the
more vectors match.  Rows and queries meet in blocks of bounded size, each with a forest of its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Trees of a forest, and bits of their strings.
TREES, BITS = 24, 24
#: Matches that all trees together must find, as a share of the rows and at least so many.
SHARE, LEAST = 1.0, 20_000
#: Rows and queries in a block, on average.
ROWS, QUERIES = 32_768, 4_096


@lru_cache(maxsize=4)
def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((TREES, BITS, size))


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The bits of each vector in one tree, as a number."""
    return ((vectors @ planes.T) > 0) @ (1 << np.arange(BITS)[::-1])


def _with_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so that the largest products have the smallest angles."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of all rows but those with ``most`` smaller ids of the same vector; no query returns these."""
    order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].ravel()))
    new = np.r_[True, np.any(vectors[order[1:]] != vectors[order[:-1]], axis=1)]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < most]


def forest_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Query ids, ids and scores of up to ``k`` found neighbours of each query, none of them itself."""
    kept = _first_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    planes = _planes(vectors.shape[1] + 1)
    longer = _with_length(vectors, np.sqrt((vectors**2).sum(axis=1).max()))
    asked = np.hstack([queries, np.zeros((len(queries), 1))])
    trees = []
    for tree in planes:
        strings = _strings(longer, tree)
        order = np.argsort(strings, kind="stable")
        trees.append((strings[order], order, _strings(asked, tree)))
    enough = min(max(LEAST, SHARE * len(ids)), TREES * len(ids))
    depth = np.full(len(queries), -1)
    ranges = np.zeros((TREES, 2, len(queries)), int)
    for bits in range(BITS, -1, -1):
        todo = np.flatnonzero(depth < 0)
        if not len(todo):
            break
        free = (1 << (BITS - bits)) - 1
        found = np.array([[np.searchsorted(s, own[todo] & ~free), np.searchsorted(s, own[todo] | free, "right")] for s, _, own in trees])
        full = (found[:, 1] - found[:, 0]).sum(axis=0) >= enough
        depth[todo[full]] = bits
        ranges[:, :, todo[full]] = found[:, :, full]
    best = np.full((len(queries), TREES, k + 1), -1)
    for t, (_, order, _) in enumerate(trees):
        in_order = vectors[order]
        # Queries with the same matches are compared in one product.
        spans, group = np.unique(ranges[t], axis=1, return_inverse=True)
        members = np.split(np.argsort(group.ravel(), kind="stable"), np.cumsum(np.bincount(group.ravel()))[:-1])
        for (low, high), asking in zip(spans.T, members):
            if high > low:
                scores = queries[asking] @ in_order[low:high].T
                top = np.argpartition(-scores, min(k, high - low - 1), axis=1)[:, : k + 1]
                best[asking, t, : top.shape[1]] = order[low + top]
    out = []
    for own, query, places in zip(query_ids, queries, best.reshape(len(queries), -1)):
        places = np.unique(places)
        places = places[(places >= 0)]
        places = places[ids[places] != own]
        scores = (vectors[places] * query).sum(axis=1)  # the same for equal vectors, which products of blocks are not
        first = np.lexsort((ids[places], -scores))[:k]
        out.append((np.full(len(first), own), ids[places][first], scores[first]))
    return [np.concatenate(c) for c in zip(*out)]


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not only zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found rows of each row that ``queries`` picks, among all rows but itself.

    Returns query_id, rank (from 1), ``key`` and score: the inner product in double precision, largest
    first, ties to the smaller key.  Keys are integers that name one row each; rows without one,
    and vectors that are null, zero or have null or non-finite components take no part.  Vectors
    of different lengths never meet.  Repeated rows are found once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("size", F.size("v"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    # Every block of rows meets every block of queries once.
    row_blocks, query_blocks = -(-n // ROWS) or 1, -(-asking // QUERIES) or 1
    block = lambda seed, blocks: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = rows.select("size", block(1, row_blocks).alias("r"), each(query_blocks).alias("q"), "id", "v")
    asked = rows.where("asks").select("size", each(row_blocks).alias("r"), block(2, query_blocks).alias("q"), "id", "v")

    def search(some: pa.Table, queries: pa.Table) -> pa.Table:
        matrix = lambda t: np.asarray(t["v"].combine_chunks().flatten()).reshape(len(t), -1)
        found = [[], [], []]
        if len(some) and len(queries):
            found = forest_search(np.asarray(some["id"]), matrix(some), np.asarray(queries["id"]), matrix(queries), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    met = own.groupBy("size", "r", "q").cogroup(asked.groupBy("size", "r", "q")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
