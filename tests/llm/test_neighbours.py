"""Nearest vectors against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import neighbours


def brute_force(ids, vectors, asking, k):
    out = {}
    for q in np.flatnonzero(asking):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        out[int(ids[q])] = [int(ids[i]) for i in order]
    return out


def test_recall_against_all_pairs():
    rng = np.random.default_rng(3)
    for n, lengths in ((300, 1), (40_000, 1), (30_000, rng.uniform(0.5, 2, (30_000, 1)))):
        vectors = rng.standard_normal((n, 64))
        vectors *= lengths / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        ids, asking = np.arange(n), np.arange(n) % (n // 100) == 0
        found = neighbours.forest_search(ids, vectors, ids[asking], vectors[asking], 20)
        exact = brute_force(ids, vectors, asking, 20)
        hits = sum(i in exact[q] for q, i in zip(found[0].tolist(), found[1].tolist()))
        assert hits >= 0.92 * sum(map(len, exact.values())), (n, hits)


def test_blocks_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 8)).astype("float32").astype(float)
    vectors[100:300] = vectors[100]  # half of all rows are one vector
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [1.0] * 7 + [None]), (1003, [math.nan] * 8), (1004, [math.inf] * 8), (None, [9.0] * 8), (1020, [1.0, 2.0]), (1021, [3.0, 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 id", "2 rank")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    exact = brute_force(np.arange(400), vectors, np.arange(400) % 20 == 0, 20)
    found = {q: [r.vec_id for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert found == exact | {1020: [1021]}
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12 for r in got if r.query_id < 400)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.col("vec_id") % 20 == 0).collect() == []
