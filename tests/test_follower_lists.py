"""Follower periods from whole downloads, added in any order, and deletions in the stores."""

from __future__ import annotations

import random

from cadence.plans import follower_lists
from cadence.sinks import stores
from tests.helpers import ts

LISTS = "followee_id bigint, follower_id bigint, fetched_at timestamp"


def _periods(rows):
    """Brute force: walk each followee's downloads in order."""
    found = set()
    for followee in {r[0] for r in rows}:
        times = sorted({r[2] for r in rows if r[0] == followee})
        for follower in {r[1] for r in rows if r[0] == followee}:
            run = []
            for t in [*times, None]:
                if t is not None and (followee, follower, t) in rows:
                    run.append(t)
                elif run:
                    found.add((followee, follower, run[0], run[-1], t))
                    run = []
    return found


def _plain(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return {tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in rows}


def test_downloads_in_any_order_give_the_same_periods(spark, tmp_path):
    draw = random.Random(5)
    rows = {(followee, follower, ts(2024, 1, day).replace(tzinfo=None)) for followee in (1, 2) for follower in range(12)
            for day in range(1, 10) if draw.random() < 0.6}
    downloads = sorted({(r[0], r[2]) for r in rows})
    draw.shuffle(downloads)
    target, so_far = str(tmp_path / "lists"), set()
    for batch in (downloads[:5], downloads[5:9], downloads[3:7], downloads[9:]):  # the third has been added before
        new = {r for r in rows if (r[0], r[2]) in batch}
        so_far |= new
        got = follower_lists.sync_follower_lists(spark, spark.createDataFrame(sorted(new) * 2, LISTS), target)
        assert _plain(got) == _periods(so_far)
        current = stores.read_store(spark, f"{target}/{follower_lists.CURRENT}")
        assert _plain(current) == {p for p in _periods(so_far) if p[4] is None}


POSTS = "account string, id bigint, createdAt string, user struct<id: bigint, screenName: string>, fetched_at timestamp"
LIKES = POSTS + ", liker_id bigint, liked_at timestamp, like_id bigint"
PROFILES = "id bigint, account string, screenName string, isVerified boolean, createdAt string, fetched_at timestamp"
