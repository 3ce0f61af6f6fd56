"""Timing histograms and the automation score.

For each account the posts are counted per minute of the hour, second of the
minute and day of the month (all months pooled); unreadable times form one
more, NULL, bucket. With ``n`` posts and ``k = n div 100``, the share of a unit
is the sum of its ``k`` largest bucket counts over ``n``. The score is the plain
mean of the three shares; verified accounts score 0.

Plan shape: one scan of the posts, an ``unpivot`` into the three units and a
single hash aggregation by ``(account, unit, bucket)`` that is combined
map-side, so at most 154 rows per account and task reach the shuffle however
skewed the accounts are. Everything after that runs on the histogram, never on
raw posts: one more aggregation per account gathers its at most 154 bucket
counts (a bounded array) and ranks them with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import parse_post_time
from cadence.functions.timestamps import duckdb_post_time
from cadence.operators.profiles import LATEST_BY_ACCOUNT_CTE, latest_profile_per_account

UNITS = ("minute", "second", "day")
POSTS_PER_BUCKET = 100
SCORE_COLUMNS = ["account", "n_posts", "p_minute", "p_second", "p_day", "score", "status"]


def timed_rows(df: DataFrame, account_col: str = "account", time_text: str | None = "createdAt",
               ts_col: str | None = None) -> DataFrame:
    """``(account, ts)`` rows: the lower-cased owner and the parsed (or given) time."""
    ts = parse_post_time(time_text) if ts_col is None else F.col(ts_col)
    return df.select(account_key(account_col).alias("account"), ts.alias("ts"))


def bucket_histograms(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """``(account, unit, bucket, n)`` for the three units from ``(account, ts)`` rows.

    With ``weight`` each row stands for that many rows (pre-aggregated counts).
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    buckets = rows.select(
        "account",
        w.alias("_w"),
        F.minute("ts").alias("minute"),
        F.second("ts").alias("second"),
        F.dayofmonth("ts").alias("day"),
    )
    long = buckets.unpivot(["account", "_w"], list(UNITS), "unit", "bucket")
    n = F.sum("_w") if weight else F.count(F.lit(1))
    return long.groupBy("account", "unit", "bucket").agg(n.alias("n"))


def unit_histogram(rows: DataFrame, unit: str) -> DataFrame:
    """``(account, bucket, n)`` for one unit."""
    extract = {"minute": F.minute, "second": F.second, "day": F.dayofmonth}[unit]
    return (rows.groupBy("account", extract("ts").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_sum(counts: Column, k: Column) -> Column:
    """Sum of the ``k`` largest values of an array of counts (``k`` may exceed its size)."""
    ranked = F.sort_array(counts, asc=False)
    kept = F.slice(ranked, 1, F.least(k, F.size(ranked)).cast("int"))
    return F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def concentration(hist: DataFrame, units=UNITS) -> DataFrame:
    """``(account, n_posts, p_<unit>...)`` from ``bucket_histograms`` rows.

    ``n_posts`` is the sum of any one unit's counts (every row lands in exactly
    one bucket per unit). The shares are exact integer sums divided once.
    """
    per_account = hist.groupBy("account").agg(
        *[F.collect_list(F.when(F.col("unit") == u, F.col("n"))).alias(f"_c_{u}") for u in units]
    )
    n = F.aggregate(F.col(f"_c_{units[0]}"), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    with_n = per_account.select("*", n.alias("n_posts"))
    k = F.expr(f"n_posts div {POSTS_PER_BUCKET}")
    return with_n.select("account", "n_posts",
                         *[(top_sum(F.col(f"_c_{u}"), k) / F.col("n_posts")).alias(f"p_{u}") for u in units])


def timing_score(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """``(account, n_posts, p_minute, p_second, p_day, score)`` from ``(account, ts)`` rows.

    Accounts under 100 rows get ``k = 0``, hence shares and score 0.0.
    """
    c = concentration(bucket_histograms(rows, weight))
    score = (F.col("p_day") + F.col("p_minute") + F.col("p_second")) / F.lit(3.0)
    return c.select("*", score.alias("score"))


def top_buckets(rows: DataFrame) -> DataFrame:
    """Each account's ``k`` fullest buckets per unit, ranked 1, 2, 3 (NULL bucket last on ties)."""
    hist = bucket_histograms(rows)
    of_unit = Window.partitionBy("account", "unit")
    ranked = (hist.withColumn("n_posts", F.sum("n").over(of_unit))
              .withColumn("rank", F.row_number().over(of_unit.orderBy(F.col("n").desc(), F.col("bucket").asc_nulls_last()))))
    return (ranked.filter(F.col("rank") <= F.expr(f"n_posts div {POSTS_PER_BUCKET}"))
            .select("account", "unit", "rank", "bucket", "n"))


def _named_outcome(j: DataFrame) -> DataFrame:
    """Score rows from joined ``(account, has_profile, is_verified, n_posts, p_*, score)``."""
    n = F.coalesce(F.col("n_posts"), F.lit(0).cast("bigint"))
    status = (F.when(~F.col("has_profile"), "no_profile")
              .when(F.col("is_verified"), "verified")
              .when(n == 0, "no_posts")
              .when(n < POSTS_PER_BUCKET, "too_few_posts")
              .otherwise("scored"))
    j = j.select("*", status.alias("status"))
    shares_visible = F.col("status").isin("too_few_posts", "scored")

    def share(c: str) -> Column:
        return F.when(shares_visible, F.col(c)).cast("double").alias(c)

    return j.select(
        "account",
        F.when(F.col("status").isin("no_posts", "too_few_posts", "scored"), n).cast("bigint").alias("n_posts"),
        share("p_minute"), share("p_second"), share("p_day"),
        F.when(F.col("status") == "verified", F.lit(0.0))
        .when(shares_visible, F.col("score")).cast("double").alias("score"),
        "status",
    )


def with_status(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach scores to ``(account, has_profile, is_verified)`` rows and name the outcome.

    First match wins: ``no_profile``, ``verified`` (score 0.0), ``no_posts``,
    ``too_few_posts`` (under 100 posts, score 0.0), ``scored``.
    """
    return _named_outcome(candidates.join(scores, "account", "left"))


def profile_flags(profiles: DataFrame) -> DataFrame:
    """``(account, has_profile, is_verified)`` from each account's latest snapshot."""
    latest = latest_profile_per_account(profiles.select("id", "account", "screenName", "isVerified", "fetched_at"))
    return latest.select("account", F.lit(True).alias("has_profile"),
                         F.coalesce("isVerified", F.lit(False)).alias("is_verified"))


def automation_score(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score every account that has posts or a profile.

    Posts are scanned once and histogrammed for every account (the histogram
    aggregation is combined map-side, so no raw post is shuffled by account);
    the per-account results are then full-joined with the latest profile
    flags, which decide ``verified`` and ``no_profile``.
    """
    flags = profile_flags(profiles)
    scores = timing_score(timed_rows(posts))
    joined = flags.join(scores, "account", "full").withColumns({
        "has_profile": F.coalesce("has_profile", F.lit(False)),
        "is_verified": F.coalesce("is_verified", F.lit(False))})
    return _named_outcome(joined)


# --- expected results in DuckDB SQL ---


POSTS_CTE = f"p AS (SELECT lower(account) AS account, id, {duckdb_post_time('createdAt')} AS ts FROM posts)"
_UNIT_SQL = {"minute": "minute(ts)", "second": "second(ts)", "day": "day(ts)"}


def duckdb_histograms(rows: str = "p") -> str:
    """CTE ``h(account, unit, b, n)`` over an ``(account, ts)`` relation."""
    parts = [f"SELECT account, '{u}' AS unit, CAST({e} AS INTEGER) AS b, count(*) AS n FROM {rows} GROUP BY ALL"
             for u, e in _UNIT_SQL.items()]
    return "h AS (" + " UNION ALL ".join(parts) + ")"


def duckdb_shares(rows: str = "p") -> str:
    """CTEs ending in ``sh(account, n_posts, p_minute, p_second, p_day, score)``."""
    share = ", ".join(
        f"CAST(sum(CASE WHEN unit = '{u}' AND rk <= n_posts // 100 THEN n ELSE 0 END) AS BIGINT) "
        f"/ CAST(any_value(n_posts) AS DOUBLE) AS p_{u}" for u in UNITS)
    return f"""{duckdb_histograms(rows)},
tot AS (SELECT account, CAST(sum(n) AS BIGINT) AS n_posts FROM h WHERE unit = 'minute' GROUP BY account),
rk AS (SELECT h.*, tot.n_posts,
              row_number() OVER (PARTITION BY h.account, h.unit ORDER BY h.n DESC, h.b ASC NULLS LAST) AS rk
       FROM h JOIN tot USING (account)),
sh0 AS (SELECT account, any_value(n_posts) AS n_posts, {share} FROM rk GROUP BY account),
sh AS (SELECT *, (p_day + p_minute + p_second) / 3.0 AS score FROM sh0)"""


def duckdb_status(flags: str = "flags", shares: str = "sh") -> str:
    """Score rows from ``flags(account, has_profile, is_verified)`` and the shares CTE."""
    return f"""SELECT account,
  CASE WHEN st IN ('no_posts', 'too_few_posts', 'scored') THEN coalesce(n_posts, 0) END AS n_posts,
  CASE WHEN st IN ('too_few_posts', 'scored') THEN p_minute END AS p_minute,
  CASE WHEN st IN ('too_few_posts', 'scored') THEN p_second END AS p_second,
  CASE WHEN st IN ('too_few_posts', 'scored') THEN p_day END AS p_day,
  CASE WHEN st = 'verified' THEN 0.0 WHEN st IN ('too_few_posts', 'scored') THEN score END AS score,
  st AS status
FROM (SELECT f.account, s.n_posts, s.p_minute, s.p_second, s.p_day, s.score,
        CASE WHEN NOT f.has_profile THEN 'no_profile' WHEN f.is_verified THEN 'verified'
             WHEN coalesce(s.n_posts, 0) = 0 THEN 'no_posts' WHEN s.n_posts < 100 THEN 'too_few_posts'
             ELSE 'scored' END AS st
      FROM {flags} f LEFT JOIN {shares} s USING (account))"""


AUTOMATION_SCORE_CTES = f"""{POSTS_CTE},
{LATEST_BY_ACCOUNT_CTE},
{duckdb_shares('p')},
flags AS (SELECT coalesce(l.acct, a.account) AS account, l.acct IS NOT NULL AS has_profile,
                 coalesce(l.isVerified, false) AS is_verified
          FROM (SELECT DISTINCT account FROM p) a FULL JOIN latest l ON l.acct = a.account),
scores AS ({duckdb_status()})"""

AUTOMATION_SCORE_SQL = f"WITH {AUTOMATION_SCORE_CTES} SELECT * FROM scores"

POST_COUNT_SQL = "SELECT lower(account) AS account, count(*) AS n_posts FROM posts GROUP BY 1"


def _histogram_sql(unit: str) -> str:
    return (f"WITH {POSTS_CTE} SELECT account, CAST({_UNIT_SQL[unit]} AS INTEGER) AS bucket, count(*) AS n "
            f"FROM p GROUP BY ALL")


MINUTE_HISTOGRAM_SQL = _histogram_sql("minute")
SECOND_HISTOGRAM_SQL = _histogram_sql("second")
DAY_HISTOGRAM_SQL = _histogram_sql("day")


def _concentration_sql(unit: str) -> str:
    return f"WITH {POSTS_CTE}, {duckdb_shares('p')} SELECT account, n_posts, p_{unit} FROM sh"


MINUTE_CONCENTRATION_SQL = _concentration_sql("minute")
SECOND_CONCENTRATION_SQL = _concentration_sql("second")
DAY_CONCENTRATION_SQL = _concentration_sql("day")

TOP_BUCKETS_SQL = f"""
WITH {POSTS_CTE}, {duckdb_histograms('p')},
tot AS (SELECT account, sum(n) AS n_posts FROM h WHERE unit = 'minute' GROUP BY account),
rk AS (SELECT h.*, tot.n_posts,
              row_number() OVER (PARTITION BY h.account, h.unit ORDER BY h.n DESC, h.b ASC NULLS LAST) AS rk
       FROM h JOIN tot USING (account))
SELECT account, unit, CAST(rk AS INTEGER) AS rank, b AS bucket, n FROM rk WHERE rk <= n_posts // 100
"""
