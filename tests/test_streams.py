"""Streaming jobs: results equal the batch answer, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.streaming import jobs as streams
from tests.helpers import WATCHLIST, ts


def _requests(spark):
    # Made-up requests: a copy, a late arrival, a NULL name and case variants.
    rows = [(1, "Ann", ts(2024, 6, 1, 9), ts(2024, 6, 1, 9, 1), "web"),
            (1, "Ann", ts(2024, 6, 1, 9), ts(2024, 6, 1, 9, 1), "web"),
            (2, "ann", ts(2024, 6, 1, 11), ts(2024, 6, 1, 11, 0, 5), "api"),
            (3, "ANN", ts(2024, 6, 2, 8), ts(2024, 6, 2, 8, 0, 1), "web"),
            (4, "bo", ts(2024, 6, 1, 23), ts(2024, 6, 4, 10), "batch"),
            (5, None, ts(2024, 6, 2, 1), ts(2024, 6, 2, 1), "web")]
    return spark.createDataFrame(rows, WATCHLIST)


def test_request_days_across_restarts(spark, tmp_path):
    src = tmp_path / "incoming"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    data = _requests(spark)
    schema = data.schema
    data.filter(F.col("request_id") <= 2).write.parquet(str(src / "part1"))
    stream = spark.readStream.schema(schema).parquet(str(src / "*"))
    streams.stream_request_days(stream, out, ckpt)
    # Second arrival, then a restart with nothing new.
    data.filter(F.col("request_id") > 2).write.parquet(str(src / "part2"))
    streams.stream_request_days(spark.readStream.schema(schema).parquet(str(src / "*")), out, ckpt)
    streams.stream_request_days(spark.readStream.schema(schema).parquet(str(src / "*")), out, ckpt)
    got = sorted((r.account, r.day, r.n_requests, r.first_created) for r in
                 streams.read_request_days(spark, out).collect())
    assert got == [("ann", dt.date(2024, 6, 1), 2, dt.datetime(2024, 6, 1, 9)),
                   ("ann", dt.date(2024, 6, 2), 1, dt.datetime(2024, 6, 2, 8)),
                   ("bo", dt.date(2024, 6, 1), 1, dt.datetime(2024, 6, 1, 23))]


def test_profile_store_newest_wins_whatever_the_order(spark, tmp_path):
    schema = "id bigint, account string, screenName string, isVerified boolean, createdAt string, fetched_at timestamp"
    newer = [(1, "a", "A", True, "Jan 5, 2020 3:04:05 PM", ts(2024, 6, 3))]
    older = [(1, "a", "A_old", False, None, ts(2024, 6, 1)), (2, "b", "B", None, "bad", ts(2024, 6, 1))]
    src = tmp_path / "in"
    spark.createDataFrame(newer, schema).write.parquet(str(src / "p1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    sch = spark.createDataFrame(newer, schema).schema
    streams.stream_profile_store(spark.readStream.schema(sch).parquet(str(src / "*")), out, ckpt)
    spark.createDataFrame(older, schema).write.parquet(str(src / "p2"))
    streams.stream_profile_store(spark.readStream.schema(sch).parquet(str(src / "*")), out, ckpt)
    got = {r.id: (r.screenName, r.created) for r in streams.read_profile_store(spark, out).collect()}
    assert got == {1: ("A", "2020-01-05T15:04:05+0000"), 2: ("B", None)}


def test_requests_that_arrive_in_reverse_order_all_count(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    data = _requests(spark)
    for part, ids in enumerate([[4], [3, 5], [1, 2]]):
        data.filter(F.col("request_id").isin(ids)).write.parquet(str(src / f"part{part}"))
        streams.stream_request_days(spark.readStream.schema(data.schema).parquet(str(src / "*")), out, ckpt)
    got = {(r.account, r.day.day): r.n_requests for r in streams.read_request_days(spark, out).collect()}
    assert got == {("ann", 1): 2, ("ann", 2): 1, ("bo", 1): 1}


def test_new_checkpoint_on_an_old_target_keeps_its_rows(spark, tmp_path):
    out, data = str(tmp_path / "out"), _requests(spark)
    for part, ids in enumerate([[1, 2, 3], [4, 5]]):
        src = str(tmp_path / f"in{part}")
        data.filter(F.col("request_id").isin(ids)).write.parquet(src)
        streams.stream_request_days(spark.readStream.schema(data.schema).parquet(src), out, str(tmp_path / f"ckpt{part}"))
    got = {(r.account, r.day.day): r.n_requests for r in streams.read_request_days(spark, out).collect()}
    assert got == {("ann", 1): 2, ("ann", 2): 1, ("bo", 1): 1}
