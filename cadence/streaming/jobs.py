"""Structured Streaming jobs over arriving requests, posts, likes and profiles.

Every job reads a streaming DataFrame, keeps its aggregation state in the
query's checkpoint and upserts each micro-batch's changed rows into the store at
``target`` (see ``epochs``), so stopping and restarting from the same checkpoint
neither loses nor repeats rows. Files may arrive in any order and any number of
days late, so there is no watermark: the state holds every request or like id
seen, next to the result keys themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import add_created, parse_post_time, utc_date
from cadence.sinks.stores import read_store
from cadence.streaming import epochs
from cadence.functions.timestamps import duckdb_post_time
from cadence.sinks.records import STORE_PROFILES_SQL


def request_days_stream(watchlist: DataFrame) -> DataFrame:
    """Streaming ``(account, day, n_requests, first_created)`` in update mode."""
    valid = watchlist.filter(F.col("screen_name").isNotNull() & F.col("created").isNotNull())
    once = valid.dropDuplicates(["request_id"])
    return (once.groupBy(account_key("screen_name").alias("account"), utc_date(F.col("created")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.min("created").alias("first_created")))


def stream_request_days(watchlist: DataFrame, target: str, checkpoint: str) -> None:
    epochs.upsert_to_end(request_days_stream(watchlist), target, checkpoint, ["account", "day"])


def read_request_days(spark: SparkSession, target: str) -> DataFrame:
    return read_store(spark, target).select(
        "account", "day", "n_requests", "first_created")


def bucket_histograms_stream(posts: DataFrame) -> DataFrame:
    """Streaming ``(account, unit, bucket, n)``: every arriving row counts once per unit."""
    ts = parse_post_time("createdAt")
    rows = posts.select(account_key("account").alias("account"), F.minute(ts).alias("minute"),
                        F.second(ts).alias("second"), F.dayofmonth(ts).alias("day"))
    long = rows.unpivot(["account"], ["minute", "second", "day"], "unit", "bucket")
    return long.groupBy("account", "unit", "bucket").agg(F.count(F.lit(1)).alias("n"))


def stream_bucket_histograms(posts: DataFrame, target: str, checkpoint: str) -> None:
    epochs.upsert_to_end(bucket_histograms_stream(posts), target, checkpoint, ["account", "unit", "bucket"], nullable=("bucket",))


def read_bucket_histograms(spark: SparkSession, target: str) -> DataFrame:
    return read_store(spark, target).select("account", "unit", "bucket", "n")


def like_counts_stream(likes: DataFrame) -> DataFrame:
    """Streaming ``(account, day, n_likes)`` by day of ``liked_at``; late likes still count."""
    once = likes.dropDuplicates(["like_id"])
    return (once.groupBy(account_key("account").alias("account"), utc_date(F.col("liked_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_likes")))


def stream_like_counts(likes: DataFrame, target: str, checkpoint: str) -> None:
    epochs.upsert_to_end(like_counts_stream(likes), target, checkpoint, ["account", "day"])


def read_like_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_store(spark, target).select("account", "day", "n_likes")


def profile_store_stream(profiles: DataFrame) -> DataFrame:
    """Streaming newest snapshot per id (state: one snapshot per id), with ``created`` added."""
    cols = [c for c in profiles.columns if c != "id"]
    best = profiles.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_s"))
    flat = best.select("id", *[F.col(f"_s.{c}").alias(c) for c in cols])
    return add_created(flat)


def stream_profile_store(profiles: DataFrame, target: str, checkpoint: str) -> None:
    epochs.upsert_to_end(profile_store_stream(profiles), target, checkpoint, ["id"], ["fetched_at"])


def read_profile_store(spark: SparkSession, target: str) -> DataFrame:
    """The store: per id the snapshot with the greatest ``fetched_at``."""
    return read_store(spark, target)


# --- expected results in DuckDB SQL (final state after the whole table is read) ---


STREAM_REQUEST_DAYS_SQL = """
SELECT lower(screen_name) AS account, CAST(timezone('UTC', created) AS DATE) AS day,
       count(DISTINCT request_id) AS n_requests, timezone('UTC', min(created)) AS first_created
FROM watchlist WHERE screen_name IS NOT NULL AND created IS NOT NULL GROUP BY 1, 2
"""

STREAM_BUCKET_HISTOGRAMS_SQL = f"""
WITH p AS (SELECT lower(account) AS account, {duckdb_post_time('createdAt')} AS ts FROM posts)
SELECT account, 'minute' AS unit, CAST(minute(ts) AS INTEGER) AS bucket, count(*) AS n FROM p GROUP BY ALL
UNION ALL SELECT account, 'second', CAST(second(ts) AS INTEGER), count(*) FROM p GROUP BY ALL
UNION ALL SELECT account, 'day', CAST(day(ts) AS INTEGER), count(*) FROM p GROUP BY ALL
"""

STREAM_LIKE_COUNTS_SQL = """
SELECT lower(account) AS account, CAST(timezone('UTC', liked_at) AS DATE) AS day, count(DISTINCT like_id) AS n_likes
FROM likes GROUP BY 1, 2
"""

STREAM_PROFILE_STORE_SQL = STORE_PROFILES_SQL
