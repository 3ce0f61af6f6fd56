"""Learned views on the test tables: classifier quality, calibration, clusters, approximations."""

from __future__ import annotations

import random

import numpy as np

from cadence.operators import learning, timing
from cadence.plans import jobs
from tests.helpers import POSTS, dump_text, ts


def _auc(labels, scores):
    y, s = np.asarray(labels), np.asarray(scores)
    pos, neg = s[y == 1], s[y == 0]
    return (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))


def _pav(xs, ys):
    """Plain pool-adjacent-violators over values pooled by equal x."""
    order = sorted(set(xs))
    blocks = [[sum(y for x, y in zip(xs, ys) if x == v), sum(1 for x in xs if x == v), [v]] for v in order]
    i = 0
    while i < len(blocks) - 1:
        if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
            a, b = blocks[i], blocks.pop(i + 1)
            blocks[i] = [a[0] + b[0], a[1] + b[1], a[2] + b[2]]
            i = max(i - 1, 0)
        else:
            i += 1
    return {v: blk[0] / blk[1] for blk in blocks for v in blk[2]}


def test_classifier_held_out_auc(spark, sf001):
    pred = {r.id: r.p_bot for r in jobs.bot_classifier(spark, sf001).collect()}
    assert all(0.0 <= p <= 1.0 for p in pred.values())
    def t(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    n = timing.timed_rows(t("posts")).groupBy("account").count().join(learning.account_ids(t("profiles")), "account")
    lab = learning.latest_verdicts(t("bot_reviews")).join(n, "id").filter("count >= 100").collect()
    assert _auc([r.label for r in lab], [pred[r.id] for r in lab]) >= 0.8


def test_calibration_is_isotonic_fit(spark, sf001):
    got = {r.score: r.p_bot for r in jobs.score_calibration(spark, sf001).collect()}
    def t(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    scores = timing.automation_score(t("posts"), t("profiles")).filter("status = 'scored'")
    lab = (scores.join(learning.account_ids(t("profiles")), "account")
           .join(learning.latest_verdicts(t("bot_reviews")), "id").collect())
    want = _pav([r.score for r in lab], [r.label for r in lab])
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_clusters_cover_all_accounts(spark, sf001):
    rows = jobs.timing_pattern_clusters(spark, sf001).collect()
    counts = {r.account: r.n_posts for r in jobs.post_count(spark, sf001).collect()}
    assert {r.account for r in rows} == set(counts)
    sizes = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(sizes[r.cluster] == r.cluster_size for r in rows)


def test_shared_schedules_are_found_whatever_their_number(spark):
    """Twelve made-up schedules of five accounts each; one account of each has few posts."""
    rng = random.Random(3)
    rows = [(f"s{s}_{a}", dump_text(ts(2023, 1 + rng.randrange(12), 1 + rng.randrange(28), rng.randrange(24), 5 * s + rng.randrange(2), 5 * s)))
            for s in range(12) for a in range(5) for _ in range(20 if a == 0 else 150)]
    posts = spark.createDataFrame([(i, a, t, ts(2024, 1, 1)) for i, (a, t) in enumerate(rows)], POSTS)
    clusters = {}
    for r in learning.timing_pattern_clusters(posts).collect():
        clusters.setdefault(r.cluster, set()).add(r.account)
    assert sum(map(len, clusters.values())) == 60
    assert len(clusters) == 12 and all(len({a.split("_")[0] for a in c}) == 1 for c in clusters.values())


def test_accounts_without_a_schedule_stay_alone(spark):
    # Made-up accounts: two post at any time, two on the first of the month, one only once.
    rng = random.Random(6)
    times = {a: [ts(2023, 1 + rng.randrange(12), 1 if a[0] == "m" else 1 + rng.randrange(28), rng.randrange(24), rng.randrange(60), rng.randrange(60))
                 for _ in range(1 if a == "once" else 200)] for a in ("any1", "any2", "m1", "m2", "once")}
    posts = spark.createDataFrame([(1, a, dump_text(t), ts(2024, 1, 1)) for a, own in times.items() for t in own] + [(1, "bad", "junk", ts(2024, 1, 1))], POSTS)
    got = {r.account: (r.cluster, r.cluster_size, [(p.unit, p.bucket, p.share) for p in r.peaks]) for r in learning.timing_pattern_clusters(posts).collect()}
    assert got == {"any1": ("any1", 1, []), "any2": ("any2", 1, []), "once": ("once", 1, []), "bad": ("bad", 1, []),
                   "m1": ("m1", 2, [("day", 1, 1.0)]), "m2": ("m1", 2, [("day", 1, 1.0)])}


def test_approximations_within_bounds(spark, odd):
    exact = {r.day: r.n_accounts for r in jobs.requests_per_day(spark, odd).collect()}
    for r in jobs.approx_distinct_accounts_per_day(spark, odd).collect():
        assert abs(r.n_accounts_est - exact[r.day]) <= 0.05 * exact[r.day]
    likers = {}
    for r in spark.read.parquet(f"{odd}/likes.parquet").select("id", "liker_id").distinct().collect():
        likers[r.id] = likers.get(r.id, 0) + 1
    for r in jobs.approx_distinct_likers_per_post(spark, odd).collect():
        assert abs(r.n_likers_est - likers[r.id]) <= 0.05 * likers[r.id]
    scored = sorted(r.score for r in jobs.automation_score(spark, odd).collect() if r.status == "scored")
    for r in jobs.approx_score_quantiles(spark, odd).collect():
        below, upto = (sum(map(test, scored)) / len(scored) for test in (r.score.__gt__, r.score.__ge__))
        assert r.score in scored and below - 0.01 <= r.q <= upto + 0.01
