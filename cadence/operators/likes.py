"""Likes: daily volumes, posts liked by many accounts, and accounts that like alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import duckdb_post_time, parse_post_time, utc_date
from cadence.operators import timing
from cadence.operators.timing import duckdb_shares
from cadence.session import stored

#: Posts whose likers are kept as the bits of a bigint.
HOT_POSTS = 64
#: Likers of a post that one side of a group compares (on average).
BLOCK_LIKERS = 2_000


def likes_per_day(likes: DataFrame) -> DataFrame:
    """Per UTC day of ``liked_at``: distinct likes, liking accounts and liked posts."""
    return (likes.groupBy(utc_date(F.col("liked_at")).alias("day"))
            .agg(F.count_distinct("like_id").alias("n_likes"), F.count_distinct("liker_id").alias("n_likers"),
                 F.count_distinct("id").alias("n_posts")))


def coordinated_likes(likes: DataFrame, min_likers: int = 5) -> DataFrame:
    """Posts liked by at least ``min_likers`` distinct accounts, with the first and last like."""
    return (likes.groupBy("id")
            .agg(F.count_distinct("liker_id").alias("n_likers"), F.min("liked_at").alias("first_liked"),
                 F.max("liked_at").alias("last_liked"))
            .filter(F.col("n_likers") >= min_likers))


def approx_distinct_likers_per_post(likes: DataFrame) -> DataFrame:
    """Distinct likers per liked post, as an estimate without error.

    Most posts have a handful of likers, so counting distinct pairs moves less
    data than a sketch for every post would.
    """
    return likes.groupBy("id").agg(F.count_distinct("liker_id").cast("double").alias("n_likers_est"))


def favorites_timing_score(likes: DataFrame) -> DataFrame:
    """The timing-concentration score applied to the times each account likes posts."""
    rows = likes.select(account_key("account").alias("account"), F.col("liked_at").alias("ts"))
    s = timing.timing_score(rows)
    return s.select("account", F.col("n_posts").alias("n_likes"), "p_minute", "p_second", "p_day", "score")


def like_reaction_speed(likes: DataFrame, fast_seconds: int = 60) -> DataFrame:
    """How fast each account likes posts after they are published.

    Automated accounts often like a post within seconds of its publication.
    Per account (lower-cased folder name), over like rows whose liked post's
    time reads: ``n_likes`` rows, ``n_fast`` likes within ``fast_seconds`` of
    publication (0 <= delay <= fast_seconds), their share, and the mean delay
    in seconds. Exact copies of a like count once.
    """
    once = likes.dropDuplicates(["like_id"])
    delay = F.unix_timestamp("liked_at") - F.unix_timestamp(parse_post_time("createdAt"))
    rows = once.select(account_key("account").alias("account"), delay.alias("_d")).filter(F.col("_d").isNotNull())
    fast = (F.col("_d") >= 0) & (F.col("_d") <= fast_seconds)
    return (rows.groupBy("account")
            .agg(F.count(F.lit(1)).alias("n_likes"), F.count(F.when(fast, 1)).alias("n_fast"),
                 F.avg("_d").alias("mean_delay_s"))
            .select("account", "n_likes", "n_fast", (F.col("n_fast") / F.col("n_likes")).alias("fast_share"),
                    "mean_delay_s"))


def _met(rows: DataFrame, likers: str) -> tuple[DataFrame, DataFrame]:
    """Two sides of ``rows`` that bring each two likers of a post together once, by ``(id, one, two)``.

    A post with many likers (their number is ``likers``) is cut into blocks of likers, and every
    two blocks meet in a group of their own, so no task holds all pairs of a post. Within a
    block both orders meet: see ``_once``.
    """
    blocks = F.ceil(F.col(likers) / BLOCK_LIKERS)
    cut = rows.withColumn("_own", F.pmod(F.xxhash64("liker_id"), blocks))
    x = cut.withColumn("two", F.explode(F.sequence(F.col("_own"), blocks - 1))).withColumnRenamed("_own", "one")
    y = cut.withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_own")))).withColumnRenamed("_own", "two")
    return x.alias("x"), y.alias("y")


def _once() -> Column:
    return (F.col("one") < F.col("two")) | (F.col("x.liker_id") < F.col("y.liker_id"))


def shared_like_pairs(likes: DataFrame, min_common: int = 3) -> DataFrame:
    """Pairs of likers with at least ``min_common`` liked posts in common, and their Jaccard index.

    Exact, and pairs are moved only for posts that few accounts like. Which of the
    ``HOT_POSTS`` most liked posts an account likes is kept as bits of one number, so two
    accounts' common ones are counted where the accounts meet. They meet at each common post
    but count only at the least liked of them; as ``min_common - 1`` more liked ones must be
    common too, an account isn't looked up at its ``min_common - 1`` most liked posts. Common
    posts of the other kind are counted pair by pair and added.
    """
    t = min_common
    sets = stored(likes.select("liker_id", "id").distinct(), "liked-posts")
    popularity = sets.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1")
    hottest = popularity.orderBy(F.desc("_m"), "id").limit(HOT_POSTS)
    hot = stored(hottest.withColumn("_bit", F.row_number().over(Window.orderBy(F.desc("_m"), "id")) - 1), "hot-posts")

    bits = F.coalesce(F.bit_or(F.expr("shiftleft(1L, _bit)")), F.lit(0).cast("long"))
    likers = stored(sets.join(hot, "id", "left").groupBy("liker_id").agg(F.count(F.lit(1)).alias("_s"), bits.alias("_bits")), "likers")
    others = sets.join(popularity, "id").join(hot.select("id"), "id", "left_anti")
    x, y = _met(others, "_m")
    few = (x.join(y, ["id", "one", "two"]).where(_once())
           .select(F.least("x.liker_id", "y.liker_id").alias("a_id"), F.greatest("x.liker_id", "y.liker_id").alias("b_id"))
           .groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("_few")))
    few = stored(few, "like-pairs")

    at_posts = likers.join(hot, F.expr(f"getbit(_bits, _bit) = 1 AND bit_count(_bits & ~shiftleft(-1L, _bit)) >= {t - 1}"))
    x, y = _met(at_posts, "_m")
    n_hot = F.bit_count(F.col("x._bits").bitwiseAND(F.col("y._bits")))
    least_liked = F.expr("shiftrightunsigned(x._bits & y._bits, x._bit) = 1")
    many = (x.join(y, ["id", "one", "two"]).where(_once() & least_liked & (n_hot >= t))
            .select(F.least("x.liker_id", "y.liker_id").alias("a_id"), F.greatest("x.liker_id", "y.liker_id").alias("b_id"),
                    n_hot.alias("_hot"), (F.col("x._s") + F.col("y._s")).alias("_both"))
            .join(few, ["a_id", "b_id"], "left")
            .select("a_id", "b_id", (F.col("_hot") + F.coalesce("_few", F.lit(0))).alias("n_common"), "_both"))

    a, b = likers.toDF("a_id", "_sa", "_bits_a"), likers.toDF("b_id", "_sb", "_bits_b")
    n_hot = F.bit_count(F.col("_bits_a").bitwiseAND(F.col("_bits_b")))
    rest = (few.join(a, "a_id").join(b, "b_id").where((n_hot < t) & (n_hot + F.col("_few") >= t))
            .select("a_id", "b_id", (n_hot + F.col("_few")).alias("n_common"), (F.col("_sa") + F.col("_sb")).alias("_both")))
    return many.union(rest).select("a_id", "b_id", "n_common", (F.col("n_common") / (F.col("_both") - F.col("n_common"))).alias("jaccard"))


# --- expected results in DuckDB SQL ---


LIKES_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', liked_at) AS DATE) AS day, count(DISTINCT like_id) AS n_likes,
       count(DISTINCT liker_id) AS n_likers, count(DISTINCT id) AS n_posts
FROM likes GROUP BY 1
"""

COORDINATED_LIKES_SQL = """
SELECT id, count(DISTINCT liker_id) AS n_likers, timezone('UTC', min(liked_at)) AS first_liked,
       timezone('UTC', max(liked_at)) AS last_liked
FROM likes GROUP BY id HAVING count(DISTINCT liker_id) >= 5
"""

SHARED_LIKE_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT liker_id, id FROM likes),
n AS (SELECT liker_id, count(*) AS n FROM s GROUP BY liker_id),
pr AS (SELECT a.liker_id AS a_id, b.liker_id AS b_id, count(*) AS n_common
       FROM s a JOIN s b ON a.id = b.id AND a.liker_id < b.liker_id GROUP BY ALL HAVING count(*) >= 3)
SELECT pr.a_id, pr.b_id, pr.n_common, pr.n_common / (na.n + nb.n - pr.n_common) AS jaccard
FROM pr JOIN n na ON na.liker_id = pr.a_id JOIN n nb ON nb.liker_id = pr.b_id
"""

FAVORITES_TIMING_SCORE_SQL = f"""
WITH q AS (SELECT lower(account) AS account, timezone('UTC', liked_at) AS ts FROM likes),
{duckdb_shares('q')}
SELECT account, n_posts AS n_likes, p_minute, p_second, p_day, score FROM sh
"""

LIKE_REACTION_SPEED_SQL = f"""
WITH once AS (SELECT DISTINCT ON (like_id) * FROM likes),
d AS (SELECT lower(account) AS account,
             epoch_us(liked_at) // 1000000 - epoch_us({duckdb_post_time('createdAt')}) // 1000000 AS dl FROM once)
SELECT account, count(*) AS n_likes, count(*) FILTER (WHERE dl BETWEEN 0 AND 60) AS n_fast,
       count(*) FILTER (WHERE dl BETWEEN 0 AND 60) / count(*) AS fast_share, avg(dl) AS mean_delay_s
FROM d WHERE dl IS NOT NULL GROUP BY account
"""
