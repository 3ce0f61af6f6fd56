"""Per-account posting activity: volumes, first and last posts, repeats and unreadable times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import parse_post_time, utc_date
from cadence.operators.timing import POSTS_CTE


def _rows(posts: DataFrame) -> DataFrame:
    return posts.withColumn("account", account_key("account"))


def post_count(posts: DataFrame) -> DataFrame:
    """Rows per account: exact copies, re-downloads and unreadable times all count."""
    return _rows(posts).groupBy("account").agg(F.count(F.lit(1)).alias("n_posts"))


def latest_post(posts: DataFrame) -> DataFrame:
    """Epoch seconds of each account's newest readable post time."""
    ts = parse_post_time("createdAt")
    return (_rows(posts).select("account", ts.alias("ts")).filter(F.col("ts").isNotNull())
            .groupBy("account").agg(F.max(F.unix_timestamp("ts")).alias("latest_epoch")))


def account_activity_summary(posts: DataFrame) -> DataFrame:
    """Rows, distinct posts, first and last post, active days and posts per active day."""
    ts = parse_post_time("createdAt")
    agg = (_rows(posts).select("account", "id", ts.alias("ts"))
           .groupBy("account")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_posts"),
                F.min("ts").alias("first_post"), F.max("ts").alias("last_post"),
                F.count_distinct(utc_date(F.col("ts"))).alias("active_days")))
    per_day = F.when(F.col("active_days") > 0, F.col("n_posts") / F.col("active_days"))
    return agg.withColumn("posts_per_active_day", per_day.cast("double"))


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """``(account, id)`` held by two or more rows, with their download times."""
    return (_rows(posts).groupBy("account", "id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fetched_at").alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
            .filter(F.col("n_rows") >= 2))


def timestamp_parse_failures(posts: DataFrame) -> DataFrame:
    """Per account: rows, rows whose time is NULL or unreadable, and their share."""
    bad = parse_post_time("createdAt").isNull()
    return (_rows(posts).groupBy("account")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count(F.when(bad, 1)).alias("n_bad"))
            .withColumn("bad_share", F.col("n_bad") / F.col("n_posts")))


def approx_heavy_posters(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts producing at least ``min_share`` of all timeline rows, with their share.

    Counting per account is a map-side combined aggregation and the total is a
    scalar subquery over the same counts, so the shares are exact (an estimate
    with zero error) at the cost of one small shuffle of per-account counts.
    """
    counts = post_count(posts)
    total = counts.select(F.sum("n_posts")).scalar()
    return (counts.select("account", (F.col("n_posts") / total).alias("est_share"))
            .filter(F.col("est_share") >= min_share))


# --- expected results in DuckDB SQL ---


LATEST_POST_SQL = f"""
WITH {POSTS_CTE}
SELECT account, max(epoch_us(ts) // 1000000) AS latest_epoch FROM p WHERE ts IS NOT NULL GROUP BY account
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {POSTS_CTE}
SELECT account, count(*) AS n_rows, count(DISTINCT id) AS n_posts, min(ts) AS first_post, max(ts) AS last_post,
       count(DISTINCT CAST(ts AS DATE)) AS active_days,
       CASE WHEN count(DISTINCT CAST(ts AS DATE)) > 0
            THEN count(DISTINCT id) / count(DISTINCT CAST(ts AS DATE)) END AS posts_per_active_day
FROM p GROUP BY account
"""

DUPLICATE_POSTS_SQL = """
SELECT lower(account) AS account, id, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_versions,
       timezone('UTC', min(fetched_at)) AS first_fetched, timezone('UTC', max(fetched_at)) AS last_fetched
FROM posts GROUP BY 1, 2 HAVING count(*) >= 2
"""

TIMESTAMP_PARSE_FAILURES_SQL = f"""
WITH {POSTS_CTE}
SELECT account, count(*) AS n_posts, count(*) FILTER (WHERE ts IS NULL) AS n_bad,
       count(*) FILTER (WHERE ts IS NULL) / count(*) AS bad_share
FROM p GROUP BY account
"""

APPROX_HEAVY_POSTERS_SQL = """
WITH c AS (SELECT lower(account) AS account, count(*) AS n FROM posts GROUP BY 1)
SELECT account, n / (SELECT sum(n) FROM c) AS est_share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""
