"""Profile snapshots: the latest one per account or id, and what changed between them.

A profile is downloaded once per analysis, so an account has several snapshots.
The current one is the snapshot with the greatest ``fetched_at``. Picking it is a
``max_by`` aggregation, which Spark combines map-side before the shuffle, so
no window has to sort every snapshot of an id together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import duckdb_post_time, parse_post_time


def _latest_by(profiles: DataFrame, key_name: str, key) -> DataFrame:
    cols = [c for c in profiles.columns]
    # Ties in fetched_at are broken by id so the choice is stable.
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "id"))
    return (profiles.groupBy(key.alias(key_name))
            .agg(latest.alias("_p"))
            .select(key_name, *[F.col(f"_p.{c}").alias(c) for c in cols if c != key_name]))


def latest_snapshot_per_id(profiles: DataFrame) -> DataFrame:
    """One row per ``id``: its snapshot with the greatest ``fetched_at``, all columns kept."""
    return _latest_by(profiles, "id", F.col("id"))


def latest_profile_per_account(profiles: DataFrame) -> DataFrame:
    """One row per account (lower-cased ``screenName``): the newest matching snapshot.

    ``account`` is the lower-cased screen name; the dump folder name of the
    snapshot is kept as ``folder``.
    """
    p = profiles.withColumnRenamed("account", "folder")
    return _latest_by(p, "account", account_key("screenName"))


def verified_gate(profiles: DataFrame) -> DataFrame:
    """Each id's account name and verified flag from its latest snapshot; NULL reads as false."""
    latest = latest_snapshot_per_id(profiles.select("id", "screenName", "isVerified", "fetched_at"))
    return latest.select(
        "id",
        account_key("screenName").alias("account"),
        F.coalesce(F.col("isVerified"), F.lit(False)).alias("is_verified"),
    )


def lookup_profiles(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Resolve each requested account to its latest profile; unresolved names keep a NULL row."""
    latest = latest_profile_per_account(
        profiles.select("id", "account", "screenName", "isVerified", "followersCount", "fetched_at"))
    return (accounts.select("account")
            .join(latest, "account", "left")
            .select("account", "id", "screenName", "isVerified", "followersCount", "fetched_at"))


def profile_change_history(profiles: DataFrame) -> DataFrame:
    """Snapshots whose verified flag or screen name differ from the id's previous snapshot.

    NULL is a value of its own (``<=>``), so NULL to false counts as a change.
    The window is per id: an id has only as many snapshots as downloads.
    """
    w = Window.partitionBy("id").orderBy("fetched_at")
    prev = (profiles.select("id", "fetched_at", "isVerified", "screenName")
            .withColumn("_n", F.row_number().over(w))
            .withColumn("prev_verified", F.lag("isVerified").over(w))
            .withColumn("prev_screen_name", F.lag("screenName").over(w)))
    changed = ~F.col("isVerified").eqNullSafe(F.col("prev_verified")) | \
        ~F.col("screenName").eqNullSafe(F.col("prev_screen_name"))
    return (prev.filter((F.col("_n") > 1) & changed)
            .select("id", "fetched_at", "prev_verified", F.col("isVerified").alias("verified"),
                    "prev_screen_name", F.col("screenName").alias("screen_name")))


def unresolved_requests(watchlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requested names that match no profile snapshot, with request counts and times."""
    known = profiles.select(account_key("screenName").alias("account")).distinct()
    return (watchlist.filter(F.col("screen_name").isNotNull())
            .select(account_key("screen_name").alias("account"), "request_id", "created")
            .join(known, "account", "left_anti")
            .groupBy("account")
            .agg(F.count_distinct("request_id").alias("n_requests"),
                 F.min("created").alias("first_requested"),
                 F.max("created").alias("last_requested")))


def account_age_at_request(watchlist: DataFrame, profiles: DataFrame) -> DataFrame:
    """Age in whole days of each requested account at request time.

    Requests are deduplicated by ``request_id`` and matched to the latest
    snapshot of their account; an unreadable creation text gives NULL.
    """
    latest = latest_profile_per_account(profiles.select("id", "account", "screenName", "createdAt", "fetched_at"))
    requests = (watchlist.filter(F.col("screen_name").isNotNull() & F.col("created").isNotNull())
                .select("request_id", account_key("screen_name").alias("account"), "created")
                .dropDuplicates(["request_id"]))
    born = parse_post_time(F.col("createdAt"))
    micros = F.unix_micros("created") - F.unix_micros(born)
    return (requests.join(latest.select("account", "id", "createdAt"), "account")
            .select("request_id", "account", "id",
                    F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("age_days")))


# --- expected results in DuckDB SQL ---

# Latest snapshot per account name (ties on fetched_at broken by the greater id).
LATEST_BY_ACCOUNT_CTE = """latest AS (
  SELECT *, lower(screenName) AS acct FROM profiles
  QUALIFY row_number() OVER (PARTITION BY lower(screenName) ORDER BY fetched_at DESC, id DESC) = 1)"""

LATEST_BY_ID_CTE = """latest_id AS (
  SELECT *, lower(screenName) AS acct FROM profiles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

VERIFIED_GATE_SQL = f"""
WITH {LATEST_BY_ID_CTE}
SELECT id, acct AS account, coalesce(isVerified, false) AS is_verified FROM latest_id
"""

PROFILE_CHANGE_HISTORY_SQL = """
WITH s AS (
  SELECT id, fetched_at, isVerified, screenName,
         lag(isVerified) OVER w AS pv, lag(screenName) OVER w AS ps, row_number() OVER w AS rn
  FROM profiles WINDOW w AS (PARTITION BY id ORDER BY fetched_at))
SELECT id, timezone('UTC', fetched_at) AS fetched_at, pv AS prev_verified, isVerified AS verified,
       ps AS prev_screen_name, screenName AS screen_name
FROM s WHERE rn > 1 AND (isVerified IS DISTINCT FROM pv OR screenName IS DISTINCT FROM ps)
"""

UNRESOLVED_REQUESTS_SQL = """
SELECT lower(screen_name) AS account, count(DISTINCT request_id) AS n_requests,
       timezone('UTC', min(created)) AS first_requested, timezone('UTC', max(created)) AS last_requested
FROM watchlist
WHERE screen_name IS NOT NULL AND lower(screen_name) NOT IN (SELECT lower(screenName) FROM profiles)
GROUP BY 1
"""

ACCOUNT_AGE_AT_REQUEST_SQL = f"""
WITH {LATEST_BY_ACCOUNT_CTE},
r AS (SELECT DISTINCT request_id, lower(screen_name) AS account, created FROM watchlist
      WHERE screen_name IS NOT NULL AND created IS NOT NULL)
SELECT r.request_id, r.account, l.id,
       CAST(floor((epoch_us(r.created) - epoch_us({duckdb_post_time('l.createdAt')})) / 86400000000.0) AS BIGINT) AS age_days
FROM r JOIN latest l ON l.acct = r.account
"""

LOOKUP_PROFILES_SQL = f"""
WITH acc AS (SELECT DISTINCT lower(screen_name) AS account FROM watchlist
             WHERE screen_name IS NOT NULL AND created >= TIMESTAMPTZ '2024-06-15 00:00:00+00'
               AND created < TIMESTAMPTZ '2024-06-16 00:00:00+00'),
{LATEST_BY_ACCOUNT_CTE}
SELECT acc.account, l.id, l.screenName, l.isVerified, l.followersCount, timezone('UTC', l.fetched_at) AS fetched_at
FROM acc LEFT JOIN latest l ON l.acct = acc.account
"""
