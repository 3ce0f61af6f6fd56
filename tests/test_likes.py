"""Shared-like pairs against brute force, on sets dominated by a few very popular posts."""

from __future__ import annotations

import random

import pytest

from cadence.operators import likes
from cadence.operators.likes import shared_like_pairs


def _brute(rows, t):
    sets = {}
    for liker, post, _ in rows:
        sets.setdefault(liker, set()).add(post)
    out = {}
    ls = sorted(sets)
    for i, a in enumerate(ls):
        for b in ls[i + 1:]:
            c = len(sets[a] & sets[b])
            if c >= t:
                out[(a, b)] = (c, c / (len(sets[a]) + len(sets[b]) - c))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("t", [1, 3, 5])
def test_prefix_filtered_pairs_are_exact(spark, seed, t):
    rnd = random.Random(seed)
    rows = []
    for liker in range(50):
        for _ in range(rnd.randint(0, 25)):
            # Half the likes go to three very popular posts.
            post = rnd.choice([1, 2, 3]) if rnd.random() < 0.5 else rnd.randint(1, 40)
            rows.append((liker, post, len(rows)))
    df = spark.createDataFrame(rows, "liker_id bigint, id bigint, like_id bigint")
    got = {(r.a_id, r.b_id): (r.n_common, r.jaccard) for r in shared_like_pairs(df, t).collect()}
    want = _brute(rows, t)
    assert got.keys() == want.keys()
    for k, (n, j) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(j, abs=1e-12)


def test_pairs_of_much_liked_posts_are_not_moved(spark, monkeypatch):
    # 300 made-up accounts like the same four posts; some share rarely liked ones too.
    monkeypatch.setattr(likes, "BLOCK_LIKERS", 40)
    rows = [(liker, post, 0) for liker in range(300) for post in range(4)]
    rows += [(liker, 100 + liker // 2, 0) for liker in range(100)]
    df = spark.createDataFrame(rows, "liker_id bigint, id bigint, like_id bigint")
    moved = []
    monkeypatch.setattr(likes, "stored", lambda step, purpose: moved.append(step.cache()) or moved[-1])
    found = {(r.a_id, r.b_id): (r.n_common, r.jaccard) for r in shared_like_pairs(df, 3).collect()}
    assert found == _brute(rows, 3) and len(found) == 300 * 299 // 2
    assert max(step.count() for step in moved) == len(rows)
