"""Small builders for hand-made test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc

POSTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("account", T.StringType()),
    T.StructField("createdAt", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
])
PROFILES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("account", T.StringType()),
    T.StructField("screenName", T.StringType()), T.StructField("isVerified", T.BooleanType()),
    T.StructField("followersCount", T.IntegerType()), T.StructField("createdAt", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
WATCHLIST = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("screen_name", T.StringType()),
    T.StructField("created", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])
FOLLOWS = T.StructType([
    T.StructField("follower_id", T.LongType()), T.StructField("followee_id", T.LongType()),
    T.StructField("followed_at", T.TimestampType()), T.StructField("fetched_at", T.TimestampType()),
])


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def dump_text(t: dt.datetime) -> str:
    """A time in the dump format, e.g. 'Jan 5, 2020 3:04:05 PM'."""
    hour = t.hour % 12 or 12
    return f"{t.strftime('%b')} {t.day}, {t.year} {hour}:{t.minute:02d}:{t.second:02d} {'AM' if t.hour < 12 else 'PM'}"


def posts_at(spark, account: str, times, first_id: int = 1, same_id: bool = False):
    fetched = ts(2024, 1, 1)
    rows = [(first_id if same_id else first_id + i, account, None if t is None else dump_text(t), fetched)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, POSTS)


def profile(spark, rows):
    """rows: (id, screenName, isVerified, fetched_at)."""
    return spark.createDataFrame([(i, n, n, v, 1, "Jan 1, 2010 1:00:00 AM", f) for i, n, v, f in rows], PROFILES)
