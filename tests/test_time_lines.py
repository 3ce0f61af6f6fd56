"""Synchronized posting, sessions, profiles as of a request and like bursts against plain loops, with hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from cadence.operators import learning, ranges, synchrony
from tests.helpers import POSTS, UTC, dump_text, posts_at, ts

LIKES = "like_id bigint, id bigint, liker_id bigint, liked_at timestamp"


def _posts(spark, times: dict):
    return spark.createDataFrame([(k, a, dump_text(t), ts(2024, 1, 1)) for a, own in times.items() for k, t in enumerate(own)], POSTS)


def _near(one, other, seconds=5):
    return sum(any(abs((t - u).total_seconds()) <= seconds for u in other) for t in set(one))


def test_pairs_match_all_comparisons_despite_crowded_seconds(spark, monkeypatch):
    monkeypatch.setattr(synchrony, "BLOCK_TIMES", 10)
    rng, start = random.Random(4), ts(2024, 3, 1)
    times = {f"n{i}": [start + dt.timedelta(seconds=rng.randrange(4000)) for _ in range(12)] for i in range(40)}
    for i, own in enumerate(times.values()):
        own += [start, start + dt.timedelta(seconds=900)]  # all of them post at two times ...
        own += [start + dt.timedelta(seconds=1800 + i % 3)] * (i % 2)  # ... and half of them at a third
    found = {(r.a, r.b): r for r in synchrony.synchronized_posting(_posts(spark, times)).collect()}
    want = {(a, b): (_near(x, y), _near(y, x)) for a, x in times.items() for b, y in times.items()
            if a < b and min(_near(x, y), _near(y, x)) >= 3}
    assert {k: (r.n_a, r.n_b) for k, r in found.items()} == want and len(want) > 100
    assert all(abs(r.share_a - r.n_a / len(set(times[a]))) < 1e-12 for (a, _), r in found.items())


def test_no_task_holds_all_pairs_of_a_crowded_second(spark):
    times = spark.range(30_000).select(F.concat(F.lit("n"), F.col("id")).alias("account"), F.lit(1_700_000_000).alias("s"))
    sides = synchrony.time_blocks(times.union(times.withColumn("s", F.col("s") + 900)).union(times.withColumn("s", F.col("s") + 1800)), 5, 3)
    for side in sides:
        largest = side.groupBy("cell", "one", "two").count().agg(F.max("count")).first()[0]
        assert largest is None or largest < 2 * synchrony.BLOCK_TIMES
    # An account may leave out two of its three crowded times, so only a third is looked up.
    assert sides[0].select("account", "s").distinct().count() == 30_000


def test_only_meetings_are_moved_and_midnight_splits_none(spark):
    # Two made-up accounts with 500 posts each meet around one midnight only: three times of one near two of the other.
    midnight, window = 1_700_006_400, 5
    one = [midnight - 3, midnight, midnight + 3] + [midnight + 1_000 * k for k in range(1, 498)]
    two = [midnight - 1, midnight + 1] + [midnight + 1_000 * k + 500 for k in range(1, 499)]
    times = spark.createDataFrame([(0, s) for s in one] + [(1, s) for s in two], "account bigint, s bigint")
    blocks = synchrony.time_blocks(synchrony.with_previous(times, window), window, 1)
    found = synchrony.matches(*blocks, ["cell", "one", "two"], window)
    assert found.count() == 6
    assert found.agg(F.sum("n_a"), F.sum("n_b")).first()[:] == (3, 2)


def test_sessions_cross_midnights_and_follow_the_gap(spark):
    day = ts(2024, 2, 28, 22)
    steady = [day + dt.timedelta(minutes=59 * k) for k in range(120)]  # five days without a break, over a leap day
    exact = [ts(2024, 5, 1), ts(2024, 5, 1, 1), ts(2024, 5, 1, 2, 0, 1), ts(2023, 12, 31, 23, 30), ts(2024, 1, 1, 0, 10)]
    posts = posts_at(spark, "Ann", steady).union(posts_at(spark, "bo", exact)).union(posts_at(spark, "BO", exact)).union(posts_at(spark, "bo", [None]))
    got = sorted((r.account, r.started.replace(tzinfo=UTC), r.ended.replace(tzinfo=UTC), r.length_s, r.n_posts) for r in ranges.posting_sessions(posts).collect())
    assert got == [("ann", steady[0], steady[-1], 119 * 59 * 60, 120), ("bo", exact[3], exact[4], 2400, 2),
                   ("bo", exact[0], exact[1], 3600, 2), ("bo", exact[2], exact[2], 0, 1)]


def test_snapshot_known_at_a_time_matches_a_loop(spark):
    rng, start = random.Random(9), ts(2024, 1, 1)
    snapshots = [(rng.choice("abc"), start + dt.timedelta(days=rng.randrange(0, 300, 7)), i, i % 5) for i in range(120)]
    asked = [(i, rng.choice(["a", "b", "c", "d", None]), start + dt.timedelta(days=rng.randrange(-40, 340, 7)) if i % 9 else None) for i in range(300)]
    found = ranges.latest_before(spark.createDataFrame(asked, "n bigint, who string, at timestamp"),
                                 spark.createDataFrame(snapshots, "who string, taken timestamp, v bigint, w bigint"), "who", "at", "taken", ["v"])
    got = {r.n: r.snapshot and (r.snapshot.taken.replace(tzinfo=UTC), r.snapshot.v, r.snapshot.w) for r in found.collect()}
    assert got == {n: max([s[1:] for s in snapshots if who == s[0] and at and s[1] <= at], default=None) for n, who, at in asked}


def test_bursts_match_a_loop(spark):
    rng, start = random.Random(3), ts(2024, 6, 1)
    likes = []
    for post in range(12):
        for _ in range(5 + 40 * (post == 0)):
            likes.append((0, post, rng.randrange(30), start + dt.timedelta(seconds=rng.choice([0, 60, 61, 30.5, rng.randrange(900)]))))
    found = ranges.like_bursts(spark.createDataFrame(likes, LIKES), spark.createDataFrame(likes[::3], LIKES))
    for r in found.collect():
        times = sorted(t for _, _, t in {like[1:] for like in likes if like[1] == r.id})
        best = [(sum(0 <= (u - t).total_seconds() <= 60 for u in times), t) for t in times]
        most = max(n for n, _ in best)
        assert (r.n_likes, r.n_burst, r.burst_started.replace(tzinfo=UTC)) == (len(times), most, min(t for n, t in best if n == most))


def _stretches(rows, length):
    """A loop over each account's distinct posts: account, stretch, first and last time, number of posts and share of minutes."""
    out = []
    for account in {a.lower() for _, a, _ in rows if a}:
        own = sorted({(t, k is not None, k or 0) for k, a, t in rows if t and (a or "").lower() == account})
        for i in range(0, len(own), length):
            times = [t for t, *_ in own[i:i + length]]
            most = sorted(Counter(t.minute for t in times).values(), reverse=True)[:len(times) // 100]
            out.append((account, i // length + 1, times[0], times[-1], len(times), sum(most) / len(times)))
    return sorted(out)


def test_stretches_match_a_loop_and_read_the_posts_once(spark, tmp_path):
    # Made-up posts: copies, names in other cases, missing names, ids and times, a crowded week, and years without posts.
    rng, start = random.Random(6), ts(1969, 12, 20)
    rows = [(rng.choice([None, *range(900)]), rng.choice(["Ann", "ann", "bo", None]), start + dt.timedelta(hours=rng.randrange(700))) for _ in range(900)]
    rows += [(k, "ann", ts(2024, 2, 26, 12, k % 7, k % 60)) for k in range(450)] + [(1, "cy", None), (2, "bo", None), (None, "dee", start)]
    rows += rows[::3]
    posts = spark.createDataFrame([(k, a, t and dump_text(t), ts(2024, 3, 1)) for k, a, t in rows], POSTS)
    posts.repartition(3).write.parquet(str(tmp_path / "posts"))
    found = ranges.score_history(spark.read.parquet(str(tmp_path / "posts")))
    got = sorted((r.account, r.stretch, r.started.replace(tzinfo=UTC), r.ended.replace(tzinfo=UTC), r.n_posts, r.p_minute) for r in found.collect())
    assert got == _stretches(rows, 200)
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1


def test_thresholds_count_ties_together_and_need_no_bots(spark):
    scores = [("a", 0.0), ("b", 0.0), ("c", 0.5), ("d", 1.0), ("e", 0.501), ("f", None)]
    profiles = spark.createDataFrame([(i, n, n, False, ts(2024, 1, 1)) for i, (n, _) in enumerate(scores)],
                                     "id bigint, account string, screenName string, isVerified boolean, fetched_at timestamp")

    def report(bots):
        reviews = spark.createDataFrame([(i, i, "bot" if n in bots else "human", ts(2024, 1, 1)) for i, (n, _) in enumerate(scores)],
                                        "review_id bigint, account_id bigint, verdict string, reviewed_at timestamp")
        found = learning.score_threshold_report(spark.createDataFrame(scores, "account string, score double"), profiles, reviews)
        return {r.threshold: (r.n_bots, r.n_humans, r.precision, r.recall) for r in found.collect()}

    assert report("acd") == {1.0: (1, 0, 1.0, 1 / 3), 0.501: (1, 1, 0.5, 1 / 3), 0.5: (2, 1, 2 / 3, 2 / 3), 0.0: (3, 2, 0.6, 1.0)}
    assert report("") == {1.0: (0, 1, 0.0, None), 0.501: (0, 2, 0.0, None), 0.5: (0, 3, 0.0, None), 0.0: (0, 5, 0.0, None)}
