"""Bounded k-means gives the codes and codebooks of comparing every part with every entry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cadence.llm.vector_codes import compress, hex_code
from cadence.llm.vector_search import quantized


def _plain(vectors, parts, entries, rounds):
    n, width = len(vectors), vectors.shape[1] // parts
    cut = vectors.reshape(n, parts, width).astype(np.int64)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        squares = np.stack([((cut[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)], 1)
        own = squares.argmin(2)
        if r < rounds:
            for p in range(parts):
                for e in np.unique(own[:, p]):
                    mine = cut[own[:, p] == e, p]
                    books[p, e] = mine.sum(0) // len(mine)
    return own, squares.min(2).sum(1), books


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-400, 400, (12, 16))
    vectors = np.vstack([centres[rng.integers(0, 12, 1500)] + rng.integers(-60, 60, (1500, 16)),
                         np.tile(centres[0], (200, 1)), rng.integers(-2, 2, (300, 16))])  # copies and many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    for entries, rounds in ((64, 5), (7, 3)):
        found = compress(spark.createDataFrame(rows, "vec_id long, vector array<double>"), 4, entries, rounds)
        own, error, books = _plain(vectors, 4, entries, rounds)
        assert np.array_equal(found.codebooks, books)
        for r in found.rows.collect():
            assert (r.codes, r.error) == (own[r.vec_id].tolist(), error[r.vec_id])
        if entries == 64:
            # Later rounds measure a small part of the distances of the first.
            assert found.measured[0] == 2000 * 4 * 64 and found.measured[-1] < found.measured[0] / 4


def test_odd_vectors(spark):
    rows = [(5, [0.5, -0.5, 1.0, 2.0]), (6, None), (7, [None, 1.0, 1.0, 1.0]), (8, [float("nan")] * 4), (9, []), (4, [0.5, -0.5, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", quantized(F.col("e"), 4).alias("vector"))
    found = compress(df)
    assert {r.vec_id: (r.code, r.error) for r in found.rows.select("vec_id", "error", hex_code(F.col("codes")).alias("code")).collect()} \
        == {4: ("00000000", 0), 5: ("00000001", 0)}
    assert compress(df.limit(0)) is None
