"""Requests come back the same from every format."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators import watchlist
from cadence.plans import jobs
from cadence.sources.tables import WATCHLIST, scan_watchlist

EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV = {**EXACT, "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.mark.parametrize("name, written", [("parquet", {}), ("json", EXACT), ("csv", CSV), ("orc", {})])
def test_requests_survive_any_format(spark, tmp_path, name, written):
    # Made-up names that text formats tend to lose.
    names = [None, "", " ", "Ann", " ann ", "@ann", 'say "hi"', '"', "a,b", "two\nlines", "cr\r\nlf", "José 🙂", "back\\slash\\", '\\"', "null", "#x", "'"]
    at = dt.datetime(2024, 6, 1, 12, 0, 0, 123456)
    rows = [(2 ** 53 + 1 + i, n, at if i % 3 else None, at + dt.timedelta(microseconds=i), None if i % 2 else "") for i, n in enumerate(names)]
    requests = spark.createDataFrame(rows, WATCHLIST)
    requests.coalesce(1).write.format(name).options(**written).save(str(tmp_path / name))
    found = scan_watchlist(spark, str(tmp_path / name), name)
    assert found.schema == WATCHLIST
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == rows
    # A job takes them instead of its table.
    days = {r.day: r.n_requests for r in jobs.requests_per_day(spark, "no such folder", requests=found).collect()}
    assert days == {r.day: r.n_requests for r in watchlist.requests_per_day(requests).collect()}
