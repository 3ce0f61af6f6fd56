"""Outward search over the pivot-distance index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import vector_search


def _brute_force(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for q in queries:
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


def test_clustered_vectors_are_mostly_skipped(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "RING_ROWS", 64)
    monkeypatch.setattr(vector_search, "QUERY_PART", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    centres *= 2000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = {i: np.floor(centres[i % 20] + rng.normal(size=16) * 10) for i in range(6000)}
    vectors |= {i: vectors[7] for i in range(6000, 6200)}  # a group of copies larger than a ring
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    index = vector_search.build_index(frame)
    asked = frame.where("vec_id % 97 = 7")
    queries = sorted(r.vec_id for r in asked.collect())
    assert {tuple(r) for r in vector_search.search(index, asked).collect()} == _brute_force(vectors, queries, 5)
    reached = vector_search.visits(index, vector_search.place_queries(index, asked, 5))
    compared = reached.agg(F.sum("n_rows")).first()[0]
    assert compared < 0.2 * len(queries) * len(vectors)


def test_fewer_rows_than_matches(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, None), (None, [1.0])], "vec_id long, vector array<double>")
    index = vector_search.build_index(frame)
    got = {tuple(r) for r in vector_search.search(index, frame).collect()}
    assert got == {(0, 1, 1, 3), (1, 1, 0, 3)}
