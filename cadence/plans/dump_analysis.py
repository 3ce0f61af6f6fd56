"""From raw download folders to scores and stored records in one job.

The lines are scanned and parsed once, into typed tables and a quarantine. Every account is
then scored from its whole timeline, and its records are upserted into the stores that the
daily job keeps, so records of accounts that aren't in this input stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import add_created, duckdb_post_time
from cadence.operators import timing
from cadence.operators.timing import duckdb_shares, duckdb_status
from cadence.plans.daily import FAVORITES_STORE, PROFILE_STORE, TIMELINE_STORE
from cadence.sinks.deletions import without_deleted
from cadence.sinks.stores import upsert_by_key, upsert_store
from cadence.sources import dumps

COLUMNS = ["account", "id", "n_posts", "p_minute", "p_second", "p_day", "score", "status", "n_posts_stored", "n_likes_stored", "n_malformed"]


def _records(spark: SparkSession, ingested: str, table: str) -> DataFrame:
    rows = dumps.ingested_table(spark, ingested, table).drop("kind")
    return rows.withColumn("folder", F.col("account")).withColumn("account", account_key("account"))


def analyze_account_dumps(spark: SparkSession, dump_lines: DataFrame, ingested: str, target: str) -> DataFrame:
    """Score and store every account of ``dump_lines`` (path, line_no, line); one row per account.

    ``ingested`` is a new folder for the typed tables and the quarantine of this input, and
    ``target`` the folder of the stores. An account's profile is its first valid one by path and line. Verified accounts
    and those without a profile store no posts or likes. Of records that repeat an id the last one counts.
    """
    dumps.ingest_account_dumps(dump_lines, ingested)
    profiles, posts, likes = (_records(spark, ingested, t) for t in dumps.TABLES.values())
    fields = [c for c in profiles.columns if c != "account"]
    first = profiles.groupBy("account").agg(F.min_by(F.struct(*fields), F.struct("path", "line_no")).alias("_p"))
    profiles = first.select("account", "_p.*").persist()
    unverified = profiles.where(~F.coalesce("isVerified", F.lit(False))).select("account")

    def upsert(store: str, rows: DataFrame, keys: list[str]) -> None:
        last = upsert_by_key(None, rows, keys, ["path", "line_no"]).drop("path", "line_no", "folder")
        upsert_store(spark, f"{target}/{store}", without_deleted(spark, target, store, add_created(last)), keys, [])

    upsert(PROFILE_STORE, profiles, ["id"])
    upsert(TIMELINE_STORE, posts.join(unverified, "account", "left_semi"), ["account", "id"])
    upsert(FAVORITES_STORE, likes.join(unverified, "account", "left_semi"), ["account", "id"])

    bad = _records(spark, ingested, dumps.QUARANTINE).groupBy("account").agg(F.count(F.lit(1)).alias("n_malformed"))
    named = [t.select("account") for t in (profiles, posts, likes, bad, _records(spark, ingested, dumps.BLANK))]
    accounts = named[0]
    for more in named[1:]:
        accounts = accounts.union(more)
    flags = (accounts.where("account != ''").distinct().join(profiles.select("account", "id", F.lit(True).alias("_known"), "isVerified"), "account", "left")
             .select("account", "id", F.coalesce("_known", F.lit(False)).alias("has_profile"), F.coalesce("isVerified", F.lit(False)).alias("is_verified")))
    scores = timing.with_status(flags.drop("id"), timing.timing_score(timing.timed_rows(posts)))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(unverified, "account", "left_semi").groupBy("account").agg(F.count_distinct("id").alias(name))

    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COLUMNS[-3:]]
    return (scores.join(flags.select("account", "id"), "account").join(stored(posts, "n_posts_stored"), "account", "left")
            .join(stored(likes, "n_likes_stored"), "account", "left").join(bad, "account", "left").select(*COLUMNS[:-3], *counts))


# --- expected result in DuckDB SQL ---

ANALYZE_ACCOUNT_DUMPS_SQL = f"""
WITH {dumps.DUCKDB_LINES_CTE},
v AS (SELECT lower(account) AS account, path, kind, line_no, line FROM d WHERE NOT corrupt AND kind <> ''),
pr AS (SELECT account, CAST(line->>'$.id' AS BIGINT) AS id, coalesce(CAST(line->>'$.isVerified' AS BOOLEAN), false) AS is_verified
       FROM v WHERE kind = 'info' QUALIFY row_number() OVER (PARTITION BY account ORDER BY path, line_no) = 1),
p AS (SELECT account, {duckdb_post_time("(line->>'$.createdAt')")} AS ts FROM v WHERE kind = 'timeline'),
{duckdb_shares('p')},
acc AS (SELECT DISTINCT lower(split_part(path, '/', -2)) AS account FROM dump_lines),
flags AS (SELECT account, pr.account IS NOT NULL AS has_profile, coalesce(is_verified, false) AS is_verified FROM acc LEFT JOIN pr USING (account)),
scores AS ({duckdb_status()}),
n AS (SELECT account, count(DISTINCT CAST(line->>'$.id' AS BIGINT)) FILTER (kind = 'timeline') AS posts,
             count(DISTINCT CAST(line->>'$.id' AS BIGINT)) FILTER (kind = 'favorites') AS likes
      FROM v WHERE account IN (SELECT account FROM pr WHERE NOT is_verified) GROUP BY account),
bad AS (SELECT lower(account) AS account, count(*) AS n FROM d WHERE corrupt GROUP BY 1)
SELECT s.account, pr.id, s.n_posts, p_minute, p_second, p_day, score, status, coalesce(n.posts, 0) AS n_posts_stored,
       coalesce(n.likes, 0) AS n_likes_stored, coalesce(bad.n, 0) AS n_malformed
FROM scores s LEFT JOIN pr USING (account) LEFT JOIN n USING (account) LEFT JOIN bad USING (account)
"""
