"""The recent-request window and the order of requested accounts."""

from __future__ import annotations

from cadence.operators import watchlist as wl
from cadence.sources import tables as wl_source
from tests.helpers import WATCHLIST, ts

ROWS = [
    (1, "bo", ts(2020, 1, 1, 0, 0, 0)),
    (2, "Ann", ts(2020, 1, 1, 8, 0, 0)),
    (3, "ann", ts(2020, 1, 1, 23, 59, 59)),
    (4, "cy", ts(2020, 1, 2, 0, 0, 0)),
    (5, "di", ts(2019, 12, 31, 23, 59, 59)),
    (6, "ed", None),
    (7, None, ts(2020, 1, 1, 9, 0, 0)),
]


def _watchlist(spark):
    return spark.createDataFrame([(i, n, c, ts(2020, 1, 3), "web") for i, n, c in ROWS], WATCHLIST)


def test_window_bounds(spark):
    kept = {r.request_id for r in wl.recent_watchlist(_watchlist(spark), "2020-01-02 00:00:00").collect()}
    assert kept == {1, 2, 3, 7}


def test_distinct_accounts_and_recency(spark):
    w = wl.recent_watchlist(_watchlist(spark), "2020-01-02")
    assert sorted(r.account for r in wl.distinct_accounts(w).collect()) == ["ann", "bo"]
    order = [r.account for r in wl.watchlist_by_recency(w).collect()]
    assert order == ["ann", "bo"]


def test_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "w")
    _watchlist(spark).write.parquet(path)
    plan = wl.recent_watchlist(spark.read.parquet(path), "2020-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created), GreaterThanOrEqual(created" in plan


def test_scan_watchlist_by_format(spark, tmp_path):
    path = str(tmp_path / "requests")
    _watchlist(spark).write.parquet(path)
    df = wl_source.scan_watchlist(spark, path)
    assert df.count() == len(ROWS)
    csv = str(tmp_path / "requests_csv")
    _watchlist(spark).select("request_id", "screen_name").write.option("header", "true").csv(csv)
    assert wl_source.scan_watchlist(spark, csv, "csv", {"header": "true"}).count() == len(ROWS)
