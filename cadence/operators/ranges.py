"""Work along each key's time line that is cut into ranges, so that a hot key spreads over tasks.

A window over all rows of a key would put the busiest account or post into one task.
Here rows are ordered only within a key's time ranges. What has to cross a border, an
open session or the latest snapshot, is carried on a table with one row per key and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import duckdb_post_time, parse_post_time
from cadence.operators.timing import POSTS_PER_BUCKET, UNITS, duckdb_shares, top_sum

DAY = 86_400


def time_range(ts: Column, seconds: int) -> Column:
    """Number of the range of ``seconds`` that a time lies in."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def posting_sessions(posts: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Sessions of each account: ``(account, started, ended, length_s, n_posts)``.

    A session goes on while no more than ``gap_minutes`` pass between one readable post
    time and the next. ``n_posts`` counts its distinct post ids.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    rows = (posts.select(account_key("account").alias("account"), "id", parse_post_time("createdAt").alias("ts"))
            .where("ts is not null").distinct()
            .withColumn("range", time_range(F.col("ts"), max(DAY, gap_minutes * 60))))
    in_range = Window.partitionBy("account", "range").orderBy("ts")
    us = F.unix_micros("ts")
    fresh = F.coalesce(us - F.lag(us).over(in_range) > gap, F.lit(True))
    begun = F.max(F.when(F.col("_fresh"), F.col("ts"))).over(in_range)
    parts = rows.withColumn("_fresh", fresh).withColumn("begun", begun)

    # One row per account and range: does its first part continue the last one before, and where did that begin?
    ranges = parts.groupBy("account", "range").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("begun").alias("last_begun"))
    along = Window.partitionBy("account").orderBy("range")
    joined = F.coalesce(F.unix_micros("first") - F.unix_micros(F.lag("last").over(along)) <= gap, F.lit(False))
    passes_through = F.col("joined") & (F.col("last_begun") == F.col("first"))
    carried = F.last(F.when(~passes_through, F.col("last_begun")), ignorenulls=True).over(along)
    borders = (ranges.withColumn("joined", joined).withColumn("_carried", carried)
               .withColumn("carried", F.lag("_carried").over(along)).where("joined").select("account", "range", "first", "carried"))

    started = F.when(F.col("begun") == F.col("first"), F.col("carried")).otherwise(F.col("begun"))
    return (parts.join(borders, ["account", "range"], "left").withColumn("started", F.coalesce(started, "begun"))
            .groupBy("account", "started").agg(F.max("ts").alias("ended"), F.count_distinct("id").alias("n_posts"))
            .select("account", "started", "ended", (F.unix_timestamp("ended") - F.unix_timestamp("started")).alias("length_s"), "n_posts"))


def score_history(posts: DataFrame, length: int = 200) -> DataFrame:
    """The automation score of each account over successive stretches of ``length`` posts, oldest first.

    ``(account, stretch, started, ended, n_posts, p_minute, p_second, p_day, score)``. Copies of a post
    count once and unreadable times not at all. Posts are numbered within each week of an account, after
    a running total of its earlier weeks, so a long timeline is never sorted in one task.
    """
    # Both filters stand below the window, so that the posts and the totals of each week share one shuffle.
    rows = (posts.select(account_key("account").alias("account"), "id", parse_post_time("createdAt").alias("ts"))
            .withColumn("range", time_range(F.col("ts"), 7 * DAY)).where("account is not null and range is not null"))
    in_range = Window.partitionBy("account", "range").orderBy("ts", "id")
    # Copies of a post come next to each other and have the same place. The last place is the number of posts.
    copy = F.col("ts").eqNullSafe(F.lag("ts").over(in_range)) & F.col("id").eqNullSafe(F.lag("id").over(in_range))
    placed = rows.select("*", F.dense_rank().over(in_range).alias("place"), copy.alias("copy"),
                         F.lead("range").over(in_range).isNull().alias("last"))
    earlier = Window.partitionBy("account").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.where("last").select("account", "range", F.coalesce(F.sum("place").over(earlier), F.lit(0)).alias("before"))
    numbered = (placed.where("not copy").join(offsets, ["account", "range"])
                .withColumn("stretch", F.floor((F.col("before") + F.col("place") - 1) / length) + 1))
    parts = {"minute": F.minute("ts"), "second": F.second("ts"), "day": F.dayofmonth("ts")}
    # A stretch has few posts, so its buckets are counted within one row. Their numbers fit in a byte each.
    found = numbered.groupBy("account", "stretch").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("n_posts"),
        *[F.collect_list(parts[u].cast("tinyint")).alias(u) for u in UNITS])
    k = F.floor(F.col("n_posts") / POSTS_PER_BUCKET)

    def share(unit: str) -> Column:
        counts = F.transform(F.array_distinct(unit), lambda b: F.size(F.filter(unit, lambda x: x == b)).cast("bigint"))
        return (top_sum(counts, k) / F.col("n_posts")).alias(f"p_{unit}")

    shares = found.select("account", "stretch", "started", "ended", "n_posts", *[share(u) for u in UNITS])
    return shares.withColumn("score", (F.col("p_day") + F.col("p_minute") + F.col("p_second")) / F.lit(3.0))


def latest_before(rows: DataFrame, snapshots: DataFrame, key: str, at: str, taken: str, order: list[str], range_days: int = 30) -> DataFrame:
    """``rows`` with ``snapshot``: of the snapshots with the same key, the newest at or before the row's time.

    ``at`` is the time column of ``rows`` and ``taken`` that of ``snapshots``; of equally
    new snapshots the one with the greatest ``order`` counts. ``snapshot`` is a struct of all columns of
    ``snapshots`` but the key, and null where there is none yet. Null keys and times match nothing.
    """
    values = [taken, *order, *[c for c in snapshots.columns if c not in (key, taken, *order)]]
    found = snapshots.where(F.col(taken).isNotNull()).select(
        F.col(key).alias("_key"), F.col(taken).alias("_at"), F.struct(*values).alias("_snapshot"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    events = (asked.unionByName(found, allowMissingColumns=True)
              .withColumn("_range", time_range(F.col("_at"), range_days * DAY)))
    # Snapshots of the same time come first, the greatest last.
    in_range = (Window.partitionBy("_key", "_range").orderBy("_at", F.col("_row").isNotNull(), "_snapshot")
                .rowsBetween(Window.unboundedPreceding, 0))
    so_far = events.withColumn("_inside", F.last("_snapshot", ignorenulls=True).over(in_range)).where("_row is not null")
    ranges = events.groupBy("_key", "_range").agg(F.max("_snapshot").alias("_newest"))
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranges.withColumn("_carried", F.last("_newest", ignorenulls=True).over(before))
               .where("_carried is not null").select("_key", "_range", "_carried"))
    snapshot = F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.coalesce("_inside", "_carried"))
    return so_far.join(carried, ["_key", "_range"], "left").select("_row.*", snapshot.alias("snapshot"))


def profile_at_request(watchlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request with the profile as it was known then: ``(request_id, account, created, id, isVerified, ...)``.

    Requests made before an account's first snapshot, and for unknown names, keep NULLs.
    """
    requests = (watchlist.where("screen_name is not null and created is not null")
                .select("request_id", account_key("screen_name").alias("account"), "created").dropDuplicates(["request_id"]))
    snapshots = profiles.select(account_key("screenName").alias("account"), "fetched_at", "id", "isVerified", "followersCount")
    found = latest_before(requests, snapshots, "account", "created", "fetched_at", ["id"])
    return found.select("request_id", "account", "created", *[F.col(f"snapshot.{c}").alias(c) for c in ("id", "isVerified", "followersCount", "fetched_at")])


def like_bursts(*tables: DataFrame, window_seconds: int = 60) -> DataFrame:
    """The most likes each post got within ``window_seconds``: ``(id, n_likes, n_burst, burst_started)``.

    Likes equal in post, liker and time count once. They are counted per exact time
    first. A post's time line is cut into ranges as long as the window, and each range also sees the
    next one, which is as far as a window that starts in it reaches.
    """
    likes = [t.select("id", "liker_id", "liked_at") for t in tables]
    every = likes[0]
    for more in likes[1:]:
        every = every.union(more)
    counts = (every.where("id is not null and liked_at is not null").distinct()
              .groupBy("id", F.unix_micros("liked_at").alias("us")).agg(F.count(F.lit(1)).alias("n")))
    width = window_seconds * 1_000_000
    own = F.floor(F.col("us") / width)
    seen = counts.select("id", "us", "n", F.explode(F.array(F.struct(own.alias("range"), F.lit(True).alias("starts")),
                                                             F.struct((own - 1).alias("range"), F.lit(False).alias("starts")))).alias("_r"))
    ahead = Window.partitionBy("id", "_r.range").orderBy("us").rangeBetween(0, width)
    best = F.max(F.struct(F.col("burst").alias("n"), (-F.col("us")).alias("us")))
    return (seen.withColumn("burst", F.sum("n").over(ahead)).where("_r.starts").groupBy("id")
            .agg(F.sum("n").alias("n_likes"), best.alias("_b"))
            .select("id", "n_likes", F.col("_b.n").alias("n_burst"), F.timestamp_micros(-F.col("_b.us")).alias("burst_started")))


# --- expected results in DuckDB SQL ---

POSTING_SESSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT lower(account) AS account, id, {duckdb_post_time('createdAt')} AS ts FROM posts),
t AS (SELECT DISTINCT account, ts FROM p WHERE ts IS NOT NULL),
f AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY account ORDER BY ts) > INTERVAL 60 MINUTE, true) AS fresh FROM t),
s AS (SELECT account, ts, sum(fresh::INT) OVER (PARTITION BY account ORDER BY ts) AS k FROM f)
SELECT account, min(ts) AS started, max(ts) AS ended, date_diff('second', min(ts), max(ts)) AS length_s, count(DISTINCT id) AS n_posts
FROM s JOIN p USING (account, ts) GROUP BY account, k
"""

SCORE_HISTORY_SQL = f"""
WITH q AS (SELECT DISTINCT lower(account) AS name, id, {duckdb_post_time('createdAt')} AS ts FROM posts),
p AS (SELECT {{'name': name, 'stretch': (row_number() OVER (PARTITION BY name ORDER BY ts, id) - 1) // 200 + 1}} AS account, ts
      FROM q WHERE ts IS NOT NULL),
{duckdb_shares('p')},
ends AS (SELECT account, min(ts) AS started, max(ts) AS ended FROM p GROUP BY account)
SELECT account.name AS account, account.stretch AS stretch, started, ended, n_posts, p_minute, p_second, p_day, score
FROM sh JOIN ends USING (account)
"""

PROFILE_AT_REQUEST_SQL = """
WITH r AS (SELECT DISTINCT request_id, lower(screen_name) AS account, created FROM watchlist
           WHERE screen_name IS NOT NULL AND created IS NOT NULL)
SELECT request_id, r.account, timezone('UTC', created) AS created, id, isVerified, followersCount,
       timezone('UTC', fetched_at) AS fetched_at
FROM r LEFT JOIN profiles p ON lower(p.screenName) = r.account AND fetched_at <= created
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC NULLS LAST, id DESC) = 1
"""

LIKE_BURSTS_SQL = """
WITH l AS (SELECT DISTINCT id, liker_id, liked_at FROM (SELECT id, liker_id, liked_at FROM likes
                                                        UNION ALL SELECT id, liker_id, liked_at FROM sweep_likes)),
b AS (SELECT id, liked_at, count(*) OVER (PARTITION BY id ORDER BY liked_at
                                          RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECOND FOLLOWING) AS n FROM l)
SELECT id, count(*) AS n_likes, max(n) AS n_burst, timezone('UTC', min(liked_at) FILTER (n = m)) AS burst_started
FROM (SELECT *, max(n) OVER (PARTITION BY id) AS m FROM b) GROUP BY id
"""
