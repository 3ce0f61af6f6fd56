"""Stored records: profiles, timelines and favorites, their collections, and per-account exports.

Each store keeps one row per key, the newest download winning, with the ISO
text ``created`` added. Timelines and favorites are stored only for accounts
whose latest profile is not verified; profiles are stored for every account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.names import account_key
from cadence.functions.timestamps import add_created
from cadence.operators.profiles import latest_profile_per_account
from cadence.sinks import stores
from cadence.functions.timestamps import duckdb_iso, duckdb_post_time
from cadence.operators.profiles import LATEST_BY_ACCOUNT_CTE

PROFILE_KEY, PROFILE_ORDER = ["id"], ["fetched_at"]
TIMELINE_KEY, TIMELINE_ORDER = ["account", "id"], ["fetched_at"]
FAVORITE_KEY, FAVORITE_ORDER = ["account", "id"], ["fetched_at", "liked_at", "like_id"]


def unverified_accounts(profiles: DataFrame) -> DataFrame:
    """Accounts whose latest snapshot (matched on the lower-cased screen name) is not verified."""
    latest = latest_profile_per_account(profiles.select("id", "account", "screenName", "isVerified", "fetched_at"))
    return latest.filter(~F.coalesce(F.col("isVerified"), F.lit(False))).select("account")


def profile_records(profiles: DataFrame) -> DataFrame:
    return add_created(profiles)


def timeline_records(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = posts.withColumn("account", account_key("account"))
    return add_created(rows.join(unverified_accounts(profiles), "account", "left_semi"))


def favorite_records(likes: DataFrame, profiles: DataFrame) -> DataFrame:
    rows = likes.withColumn("account", account_key("account"))
    return add_created(rows.join(unverified_accounts(profiles), "account", "left_semi"))


def store_profiles(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """Upsert every snapshot by id (newest ``fetched_at`` wins) and return the stored table."""
    stores.upsert_store(spark, root, profile_records(profiles), PROFILE_KEY, PROFILE_ORDER)
    return stores.read_store(spark, root)


def store_timelines(spark: SparkSession, posts: DataFrame, profiles: DataFrame, root: str) -> DataFrame:
    """Upsert unverified accounts' posts by ``(account, id)`` and return the stored table."""
    stores.upsert_store(spark, root, timeline_records(posts, profiles), TIMELINE_KEY, TIMELINE_ORDER)
    return stores.read_store(spark, root)


def store_favorites(spark: SparkSession, likes: DataFrame, profiles: DataFrame, root: str) -> DataFrame:
    """Upsert unverified accounts' liked posts by ``(account, id)`` and return the stored table."""
    stores.upsert_store(spark, root, favorite_records(likes, profiles), FAVORITE_KEY, FAVORITE_ORDER)
    return stores.read_store(spark, root)


def route_collections(posts: DataFrame, likes: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(kind, account, collection, n_rows)`` for every account's records of each kind."""
    def per(kind: str, df: DataFrame, name_col: str) -> DataFrame:
        counts = df.groupBy(account_key(name_col).alias("account")).agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.select(F.lit(kind).alias("kind"), "account",
                             stores.collection_name(kind, F.col("account")).alias("collection"), "n_rows")

    return (per("timeline", posts, "account")
            .unionByName(per("favorites", likes, "account"))
            .unionByName(per("profile", profiles, "screenName")))


def collection_sizes(timelines: DataFrame, favorites: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """Records per destination collection, from the built stores."""
    t = timelines.select(stores.collection_name("timeline", F.col("account")).alias("collection"))
    f = favorites.select(stores.collection_name("favorites", F.col("account")).alias("collection"))
    p = stored_profiles.select(stores.collection_name("profile", None).alias("collection"))
    return t.unionByName(f).unionByName(p).groupBy("collection").agg(F.count(F.lit(1)).alias("n_records"))


def export_schema(stored: DataFrame) -> T.StructType:
    """Schema to read an export back: the stored columns with ``account`` as a string partition."""
    fields = [f for f in stored.schema.fields if f.name != "account"]
    return T.StructType(fields + [T.StructField("account", T.StringType())])


def export_account_dumps(spark: SparkSession, stored_timelines: DataFrame, root: str) -> DataFrame:
    """Export stored timeline records as JSON Lines, one folder per account, and read them back."""
    stores.write_account_dumps(stored_timelines, root)
    return stores.read_account_dumps(spark, root, export_schema(stored_timelines))


# --- expected results in DuckDB SQL ---


_CREATED = duckdb_iso(duckdb_post_time("createdAt"))
UNVERIFIED_CTE = f"{LATEST_BY_ACCOUNT_CTE}, unv AS (SELECT acct FROM latest WHERE NOT coalesce(isVerified, false))"

STORED_PROFILES_CTE = f"""sp AS (
  SELECT id, screenName, isVerified, followersCount, createdAt, {_CREATED} AS created,
         timezone('UTC', fetched_at) AS fetched_at
  FROM profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""

STORED_TIMELINES_CTE = f"""st AS (
  SELECT lower(account) AS account, id, createdAt, {_CREATED} AS created, text, retweetCount,
         timezone('UTC', fetched_at) AS fetched_at
  FROM posts WHERE lower(account) IN (SELECT acct FROM unv)
  QUALIFY row_number() OVER (PARTITION BY lower(account), id ORDER BY fetched_at DESC) = 1)"""

STORED_FAVORITES_CTE = f"""sf AS (
  SELECT lower(account) AS account, id, like_id, timezone('UTC', liked_at) AS liked_at, createdAt,
         {_CREATED} AS created
  FROM likes WHERE lower(account) IN (SELECT acct FROM unv)
  QUALIFY row_number() OVER (PARTITION BY lower(account), id ORDER BY fetched_at DESC, liked_at DESC, like_id DESC) = 1)"""

STORE_PROFILES_SQL = f"WITH {STORED_PROFILES_CTE} SELECT * FROM sp"
STORE_TIMELINES_SQL = f"WITH {UNVERIFIED_CTE}, {STORED_TIMELINES_CTE} SELECT * FROM st"
STORE_FAVORITES_SQL = f"WITH {UNVERIFIED_CTE}, {STORED_FAVORITES_CTE} SELECT * FROM sf"
EXPORT_ACCOUNT_DUMPS_SQL = f"WITH {UNVERIFIED_CTE}, {STORED_TIMELINES_CTE} SELECT account, id, createdAt, text FROM st"

COLLECTION_SIZES_SQL = f"""
WITH {UNVERIFIED_CTE}, {STORED_TIMELINES_CTE}, {STORED_FAVORITES_CTE}, {STORED_PROFILES_CTE}
SELECT collection, count(*) AS n_records FROM (
  SELECT account || '-time-line/' || account || '-time-line' AS collection FROM st
  UNION ALL SELECT account || '-favorites/' || account || '-favorites-type' FROM sf
  UNION ALL SELECT 'users-extract/users-extract-type' FROM sp) GROUP BY collection
"""

ROUTE_COLLECTIONS_SQL = """
SELECT 'timeline' AS kind, lower(account) AS account,
       lower(account) || '-time-line/' || lower(account) || '-time-line' AS collection, count(*) AS n_rows
FROM posts GROUP BY ALL
UNION ALL
SELECT 'favorites', lower(account), lower(account) || '-favorites/' || lower(account) || '-favorites-type', count(*)
FROM likes GROUP BY ALL
UNION ALL
SELECT 'profile', lower(screenName), 'users-extract/users-extract-type', count(*) FROM profiles GROUP BY ALL
"""
