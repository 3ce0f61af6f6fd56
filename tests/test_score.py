"""The automation score on hand-made timelines, and its properties."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.operators import timing
from tests.helpers import posts_at, profile, ts

T0 = ts(2020, 1, 1)


def spread(i: int, days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=i % days, seconds=61 * (i % 60))


# (name, times, expected score, expected shares (minute, second, day) as counts)
CASES = [
    ("tiny", [T0 + dt.timedelta(hours=i) for i in range(99)], 0.0, (0, 0, 0)),
    ("burst", [T0] * 100, 1.0, (100, 100, 100)),
    ("edge199", [spread(i, 30) for i in range(199)], None, (4, 4, 7)),
    ("hourly", [T0 + dt.timedelta(hours=i) for i in range(200)], None, (200, 200, 48)),
    ("spread", [spread(i, 30) for i in range(300)], None, (15, 15, 30)),
    ("daycap", [spread(i, 31) for i in range(3100)], 0.68, (1612, 1612, 3100)),
    ("saturated", [spread(i, 30) for i in range(6000)], 1.0, (6000, 6000, 6000)),
    ("nulls", [None] * 60 + [spread(i, 30) for i in range(40)], 0.6, (60, 60, 60)),
]


@pytest.mark.parametrize("name,times,score,tops", CASES, ids=[c[0] for c in CASES])
def test_hand_made(spark, name, times, score, tops):
    posts = posts_at(spark, name, times)
    prof = profile(spark, [(1, name, False, ts(2024, 1, 1))])
    row = timing.automation_score(posts, prof).collect()[0]
    n = len(times)
    assert row.n_posts == n
    assert (row.p_minute, row.p_second, row.p_day) == tuple(t / n for t in tops)
    expected = (tops[2] / n + tops[0] / n + tops[1] / n) / 3
    assert row.score == expected
    if score is not None:
        assert row.score == pytest.approx(score)
    assert row.status == ("too_few_posts" if n < 100 else "scored")


def test_outcomes(spark):
    burst = [T0] * 100
    posts = (posts_at(spark, "Ver", burst).unionByName(posts_at(spark, "nullver", burst, 1000))
             .unionByName(posts_at(spark, "oneid", burst, 5000, same_id=True))
             .unionByName(posts_at(spark, "noprofile", burst, 9000)))
    prof = profile(spark, [(1, "ver", True, ts(2024, 1, 1)), (2, "nullver", None, ts(2024, 1, 1)),
                           (3, "oneid", False, ts(2024, 1, 1)), (4, "quiet", False, ts(2024, 1, 1))])
    got = {r.account: r for r in timing.automation_score(posts, prof).collect()}
    assert (got["ver"].status, got["ver"].score, got["ver"].n_posts) == ("verified", 0.0, None)
    assert (got["nullver"].status, got["nullver"].score) == ("scored", 1.0)
    assert (got["oneid"].status, got["oneid"].score) == ("scored", 1.0)
    assert (got["quiet"].status, got["quiet"].score, got["quiet"].n_posts) == ("no_posts", None, 0)
    assert (got["noprofile"].status, got["noprofile"].score) == ("no_profile", None)


def test_latest_snapshot_decides_verified(spark):
    posts = posts_at(spark, "ann", [T0] * 100)
    prof = profile(spark, [(1, "Ann", True, ts(2024, 1, 1)), (1, "Ann", False, ts(2024, 2, 1))])
    assert timing.automation_score(posts, prof).collect()[0].status == "scored"


def brute_force(times):
    n = len(times)
    k = n // 100
    if n == 0:
        return None
    shares = []
    for key in (lambda t: t and t.minute, lambda t: t and t.second, lambda t: t and t.day):
        counts = {}
        for t in times:
            b = None if t is None else key(t)
            counts[b] = counts.get(b, 0) + 1
        shares.append(sum(sorted(counts.values(), reverse=True)[:k]) / n)
    return (shares[2] + shares[0] + shares[1]) / 3


times_strategy = st.lists(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2024, 6, 30))
              .map(lambda d: d.replace(microsecond=0, tzinfo=dt.timezone.utc))),
    min_size=1, max_size=400)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=times_strategy, parts=st.integers(min_value=1, max_value=5))
def test_score_matches_formula_and_ignores_partitioning(spark, times, parts):
    posts = posts_at(spark, "acc", times).repartition(parts)
    other = posts_at(spark, "other", [T0] * 150, 100000)
    prof = profile(spark, [(1, "acc", False, ts(2024, 1, 1))])
    rows = {r.account: r for r in timing.automation_score(posts.unionByName(other), prof).collect()}
    got = rows["acc"]
    assert 0.0 <= got.score <= 1.0
    assert got.score == pytest.approx(brute_force(times), abs=1e-12)


def test_one_scan_of_posts(spark, tmp_path):
    posts = posts_at(spark, "a", [T0] * 120)
    path = str(tmp_path / ("a-rather-long-folder-name" * 4) / "timeline")
    posts.write.parquet(path)
    prof = profile(spark, [(1, "a", False, ts(2024, 1, 1))])
    plan = timing.automation_score(spark.read.parquet(path), prof)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1  # the profiles of this test come from memory


def test_score_is_deterministic_sql(spark):
    df = timing.automation_score(posts_at(spark, "a", [T0] * 120), profile(spark, [(1, "a", False, ts(2024, 1, 1))]))
    assert df.select(F.max("score")).collect()[0][0] == 1.0
