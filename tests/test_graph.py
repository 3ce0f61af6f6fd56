"""Follow-graph algorithms against plain-Python versions on small made-up graphs."""

from __future__ import annotations

import numpy as np

from cadence.operators import graph
from tests.helpers import FOLLOWS, ts

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (1, 2), (6, 7), (7, 6), (8, 9)]


def _follows(spark, edges=EDGES):
    return spark.createDataFrame([(a, b, None, ts(2024, 1, 1)) for a, b in edges], FOLLOWS)


def _pagerank(edges, d=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    distinct = {(a, b) for a, b in edges if a != b}
    out = np.zeros(n)
    for a, _ in distinct:
        out[idx[a]] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for a, b in distinct:
            c[idx[b]] += r[idx[a]] / out[idx[a]]
        r = (1 - d) / n + d * (c + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    got = {r.id: r.rank for r in graph.pagerank(_follows(spark)).collect()}
    want = _pagerank(EDGES)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_mutual_and_degrees(spark):
    f = _follows(spark)
    assert sorted((r.a_id, r.b_id) for r in graph.mutual_follows(f).collect()) == [(6, 7)]
    deg = {r.id: (r.n_followers, r.n_friends) for r in graph.follow_degrees(f).collect()}
    assert deg[4] == (1, 0) and deg[1] == (2, 1) and deg[9] == (1, 0)


def test_components_match_union_find(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "id bigint")
    edges = spark.createDataFrame([(2, 1), (3, 2), (9, 8), (5, 9), (10, 10)], "src bigint, dst bigint")
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 5, 9: 5, 10: 10}


def test_long_chain_is_one_component(spark):
    n = 500
    nodes = spark.range(1, n + 1)
    edges = nodes.where(f"id < {n}").selectExpr("id as src", "id + 1 as dst")
    got = graph.connected_components(nodes, edges).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in got] == [(1, n)]
