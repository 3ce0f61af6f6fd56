"""Analysis requests: the recent window, distinct accounts, validation and volumes.

A request names an account by screen name; the account key is its lower-cased
form with nothing trimmed. Requests may be repeated as exact copies (same
``request_id``) and may arrive days after they were made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import utc_date

DAY_SECONDS = 86_400


def as_timestamp(as_of: str | dt.datetime) -> dt.datetime:
    """A run time given as text (``'2024-06-16'`` or ``'2024-06-16 00:00:00'``) or datetime, in UTC."""
    if isinstance(as_of, dt.datetime):
        t = as_of
    else:
        t = dt.datetime.fromisoformat(str(as_of))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t


def recent_watchlist(watchlist: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Requests with ``as_of - hours <= created < as_of``.

    The bounds are literals, so the filter reaches the Parquet scan as
    pushed-down predicates and skips row groups outside the window.
    """
    hi = as_timestamp(as_of)
    lo = hi - dt.timedelta(hours=hours)
    return watchlist.filter((F.col("created") >= F.lit(lo)) & (F.col("created") < F.lit(hi)))


def distinct_accounts(watchlist: DataFrame) -> DataFrame:
    """One row per requested account; NULL names are dropped, order is not kept."""
    return (watchlist.filter(F.col("screen_name").isNotNull())
            .select(account_key("screen_name").alias("account"))
            .distinct())


def requested_accounts(watchlist: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Accounts requested in the ``hours`` before ``as_of``."""
    return distinct_accounts(recent_watchlist(watchlist, as_of, hours))


def _valid(watchlist: DataFrame) -> DataFrame:
    return watchlist.filter(F.col("screen_name").isNotNull() & F.col("created").isNotNull())


def watchlist_by_recency(watchlist: DataFrame) -> DataFrame:
    """Accounts by their most recent request, newest first (then by name)."""
    return (_valid(watchlist)
            .groupBy(account_key("screen_name").alias("account"))
            .agg(F.max("created").alias("last_requested"), F.count_distinct("request_id").alias("n_requests"))
            .orderBy(F.col("last_requested").desc(), F.col("account").asc()))


def request_days(watchlist: DataFrame) -> DataFrame:
    """``(account, run_date)`` pairs: each account once per UTC day it was requested."""
    return (_valid(watchlist)
            .select(account_key("screen_name").alias("account"), utc_date(F.col("created")).alias("run_date"))
            .distinct())


def validate_watchlist(watchlist: DataFrame) -> DataFrame:
    """One row per request id with its account, day, lateness and a rejection reason (NULL if valid)."""
    late = F.when(F.col("created").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.unix_micros("ingested_at") - F.unix_micros("created")) > F.lit(DAY_SECONDS * 1_000_000))
    reason = (F.when(F.col("screen_name").isNull(), "null_name")
              .when(F.col("screen_name").rlike(r"^\s*$"), "blank_name")
              .when(F.col("created").isNull(), "null_created"))
    return (watchlist.dropDuplicates(["request_id"])
            .select("request_id", account_key("screen_name").alias("account"),
                    utc_date(F.col("created")).alias("day"), late.alias("late"), reason.alias("reason")))


def requests_per_day(watchlist: DataFrame) -> DataFrame:
    """Per UTC day of ``created``: distinct requests, distinct accounts and late arrivals."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("created")) > F.lit(DAY_SECONDS * 1_000_000)
    return (watchlist.filter(F.col("created").isNotNull())
            .groupBy(utc_date(F.col("created")).alias("day"))
            .agg(F.count_distinct("request_id").alias("n_requests"),
                 F.count_distinct(account_key("screen_name")).alias("n_accounts"),
                 F.count_distinct(F.when(late, F.col("request_id"))).alias("n_late")))


def repeat_requests(watchlist: DataFrame) -> DataFrame:
    """Accounts requested on two or more distinct UTC days."""
    days = request_days(watchlist)
    return (days.groupBy("account")
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("run_date").alias("first_day"),
                 F.max("run_date").alias("last_day"))
            .filter(F.col("n_days") >= 2))


def request_latency(watchlist: DataFrame) -> DataFrame:
    """Per channel (NULL its own group): arrival delay of distinct requests in seconds."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("created")) / 1_000_000
    return (watchlist.filter(F.col("created").isNotNull())
            .dropDuplicates(["request_id"])
            .select("channel", delay.alias("delay"))
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.avg("delay").alias("mean_delay_s"),
                 F.max("delay").cast("bigint").alias("max_delay_s"),
                 F.count(F.when(F.col("delay") > DAY_SECONDS, 1)).alias("n_late")))


def approx_distinct_accounts_per_day(watchlist: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts requested per UTC day.

    Sketches merge map-side, so the shuffle carries one small sketch per day
    and task whatever the request volume. ``rsd`` 0.01 keeps the error well
    inside 5 %.
    """
    return (_valid(watchlist)
            .groupBy(utc_date(F.col("created")).alias("day"))
            .agg(F.approx_count_distinct(account_key("screen_name"), rsd).cast("double").alias("n_accounts_est")))


# --- expected results in DuckDB SQL (as_of 2024-06-16 00:00 UTC, 24 hours) ---

RECENT_WINDOW_SQL = ("created >= TIMESTAMPTZ '2024-06-15 00:00:00+00' "
                     "AND created < TIMESTAMPTZ '2024-06-16 00:00:00+00'")
REQUESTED_ACCOUNTS_CTE = (f"acc AS (SELECT DISTINCT lower(screen_name) AS account FROM watchlist "
                          f"WHERE screen_name IS NOT NULL AND {RECENT_WINDOW_SQL})")

RECENT_WATCHLIST_SQL = f"""
SELECT request_id, screen_name, timezone('UTC', created) AS created,
       timezone('UTC', ingested_at) AS ingested_at, channel
FROM watchlist WHERE {RECENT_WINDOW_SQL}
"""

DISTINCT_ACCOUNTS_SQL = f"WITH {REQUESTED_ACCOUNTS_CTE} SELECT account FROM acc"

WATCHLIST_BY_RECENCY_SQL = """
SELECT lower(screen_name) AS account, timezone('UTC', max(created)) AS last_requested,
       count(DISTINCT request_id) AS n_requests
FROM watchlist WHERE screen_name IS NOT NULL AND created IS NOT NULL
GROUP BY 1 ORDER BY last_requested DESC, account ASC
"""

VALIDATE_WATCHLIST_SQL = r"""
SELECT DISTINCT request_id, lower(screen_name) AS account, CAST(timezone('UTC', created) AS DATE) AS day,
       CASE WHEN created IS NULL THEN NULL ELSE epoch_us(ingested_at) - epoch_us(created) > 86400000000 END AS late,
       CASE WHEN screen_name IS NULL THEN 'null_name'
            WHEN regexp_full_match(screen_name, '\s*') THEN 'blank_name'
            WHEN created IS NULL THEN 'null_created' END AS reason
FROM watchlist
"""

REQUESTS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', created) AS DATE) AS day, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT lower(screen_name)) AS n_accounts,
       count(DISTINCT CASE WHEN epoch_us(ingested_at) - epoch_us(created) > 86400000000 THEN request_id END) AS n_late
FROM watchlist WHERE created IS NOT NULL GROUP BY 1
"""

REPEAT_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT lower(screen_name) AS account, CAST(timezone('UTC', created) AS DATE) AS day
           FROM watchlist WHERE screen_name IS NOT NULL AND created IS NOT NULL)
SELECT account, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM d GROUP BY account HAVING count(*) >= 2
"""

REQUEST_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT request_id, channel,
                  epoch_us(ingested_at) // 1000000 - epoch_us(created) // 1000000 AS delay
           FROM watchlist WHERE created IS NOT NULL)
SELECT channel, count(*) AS n_requests, avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (WHERE delay > 86400) AS n_late
FROM r GROUP BY channel
"""
