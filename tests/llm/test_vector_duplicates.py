"""Links and groups of similar vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from cadence.llm import vector_duplicates

SCHEMA = "vec_id long, vector array<float>"


def _brute_force(ids, vectors, similarity=0.9):
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= similarity
    group = np.arange(len(ids))
    for _ in range(len(ids)):
        new = np.where(linked, group[None, :], len(ids)).min(1)
        if (new == group).all():
            break
        group = new
    return {int(i): (int(linked[k].sum()) - 1, int(ids[group[k]])) for k, i in enumerate(ids)}


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    crowd = rng.standard_normal(24)
    parts = [rng.standard_normal((700, 24)), crowd + rng.standard_normal((300, 24)) * 0.05,  # one tight crowd
             np.tile(rng.standard_normal(24), (150, 1))]  # and equal vectors
    for spread in (0.1, 0.2, 0.3):  # groups with members further out than half the angle
        parts += [rng.standard_normal(24) + rng.standard_normal((40, 24)) * spread for _ in range(5)]
    vectors = np.vstack(parts) * rng.uniform(0.01, 100, (sum(map(len, parts)), 1))
    ids = rng.permutation(5 * len(vectors))[:len(vectors)]
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    want = _brute_force(ids, vectors)
    # Small leaves give many levels and blocks from few rows.
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), leaf=60)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert got.keys() == want.keys()
    wrong = [i for i in want if got[i] != want[i]]
    assert all(got[i][0] <= want[i][0] for i in want)  # never a link below the bound
    assert len(wrong) <= 0.005 * len(want), len(wrong)


def test_odd_vectors(spark):
    rows = [(3, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (9, [1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [None, 1.0]),
            (8, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (None, [1.0, 0.0]), (11, [1e-38, 0.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.near_duplicate_vectors(df).collect()}
    assert {i: got.pop(i) for i in (2, 3, 9, 11)} == {2: (3, 2, True), 3: (3, 2, False), 9: (3, 2, False), 11: (3, 2, False)}
    assert got == {i: (0, i, True) for i in (4, 5, 6, 7, 8, 10, None)}
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0
    assert vector_duplicates.near_duplicate_vectors(df.where("vec_id = 4")).count() == 1
