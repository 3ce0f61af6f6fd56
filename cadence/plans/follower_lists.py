"""Follower lists kept current from repeated whole downloads.

Each download holds an account's whole follower list at that time, so who is missing has
left. Instead of every download, the stores under a target keep, per follower, the periods
in which it was on the list::

    periods      (followee_id, follower_id, first_seen, last_seen, lost_by)
    current      the same for followers who are still there
    downloads    (followee_id, fetched_at)

Downloads may be added in any order, also ones older than those known, and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sinks import stores

PERIODS, CURRENT, DOWNLOADS = "periods", "current", "downloads"
PAIR = ["followee_id", "follower_id"]


def follow_periods(rows: DataFrame, periods: DataFrame | None = None, downloads: DataFrame | None = None) -> DataFrame:
    """Periods of every followee in ``rows``, given those and the downloads that are known already.

    A period is a longest run of successive downloads that all hold the follower. A known
    period is cut at each new download within it; where that download holds the follower
    too, its own row closes the gap again. So known downloads needn't be read once more.
    """
    times = rows.select("followee_id", "fetched_at", F.lit(True).alias("new"))
    pieces = rows.select(*PAIR, F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"))
    if periods is not None and downloads is not None:
        touched = rows.select("followee_id").distinct()
        known = periods.join(touched, "followee_id", "left_semi").select(*PAIR, "first_seen", "last_seen")
        times = times.unionByName(downloads.join(touched, "followee_id", "left_semi").withColumn("new", F.lit(False)))
        pieces = pieces.unionByName(known)
    # One row per followee. Its arrays grow with the number of its downloads, not with its followers.
    lists = (times.groupBy("followee_id", "fetched_at").agg(F.min("new").alias("new")).groupBy("followee_id")
             .agg(F.sort_array(F.collect_list(F.struct("fetched_at", "new"))).alias("_all")))
    placed = (pieces.join(lists, "followee_id")
              .select(*PAIR, F.array_position("_all.fetched_at", F.col("first_seen")).alias("a"),
                      F.array_position("_all.fetched_at", F.col("last_seen")).alias("b"), "_all"))
    cuts = F.filter(F.sequence("a", "b"), lambda i: (i > F.col("a")) & (i < F.col("b")) & F.element_at("_all.new", i.cast("int")))
    cut = placed.select(*PAIR, "a", "b", cuts.alias("cuts"))
    runs = F.arrays_zip(F.concat(F.array("a"), F.transform("cuts", lambda i: i + 1)).alias("a"),
                        F.concat(F.transform("cuts", lambda i: i - 1), F.array("b")).alias("b"))
    whole = cut.select(*PAIR, F.explode(runs).alias("r")).select(*PAIR, F.col("r.a").alias("a"), F.col("r.b").alias("b")).where("a <= b")

    along = Window.partitionBy(*PAIR).orderBy("a", "b")
    reached = F.max("b").over(along.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("a") <= F.col("reached") + 1, 0).otherwise(1)).over(along.rowsBetween(Window.unboundedPreceding, 0))
    merged = (whole.withColumn("reached", reached).withColumn("island", island)
              .groupBy(*PAIR, "island").agg(F.min("a").alias("a"), F.max("b").alias("b")))

    def time(i) -> F.Column:
        return F.get("_all.fetched_at", (i - 1).cast("int"))

    return merged.join(lists, "followee_id").select(
        *PAIR, time(F.col("a")).alias("first_seen"), time(F.col("b")).alias("last_seen"), time(F.col("b") + 1).alias("lost_by"))


def sync_follower_lists(spark: SparkSession, follower_lists: DataFrame, target: str) -> DataFrame:
    """Add downloads (followee_id, follower_id, fetched_at) to the stores under ``target``; returns all periods.

    The downloads are noted last. If a run breaks off before, add the same downloads again.
    """
    rows = follower_lists.select(*PAIR, "fetched_at").distinct()
    found = follow_periods(rows, stores.read_store(spark, f"{target}/{PERIODS}"), stores.read_store(spark, f"{target}/{DOWNLOADS}"))
    # Both stores take the same periods, so they are worked out once.
    folder = fresh_folder(spark, "follow-periods")
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    stores.upsert_store(spark, f"{target}/{CURRENT}", found.where("lost_by is null"), PAIR, [], whole_groups=True)
    stores.upsert_store(spark, f"{target}/{PERIODS}", found, [*PAIR, "first_seen"], [], whole_groups=True)
    stores.upsert_store(spark, f"{target}/{DOWNLOADS}", rows.select("followee_id", "fetched_at"), ["followee_id", "fetched_at"], [])
    return stores.read_store(spark, f"{target}/{PERIODS}")


#: Expected result in DuckDB SQL.
SYNC_FOLLOWER_LISTS_SQL = """
WITH d AS (SELECT *, row_number() OVER w AS r, lead(fetched_at) OVER w AS later
           FROM (SELECT DISTINCT followee_id, fetched_at FROM follower_lists) WINDOW w AS (PARTITION BY followee_id ORDER BY fetched_at)),
s AS (SELECT DISTINCT followee_id, follower_id, fetched_at, r, later FROM follower_lists JOIN d USING (followee_id, fetched_at)),
g AS (SELECT *, r - row_number() OVER (PARTITION BY followee_id, follower_id ORDER BY r) AS island FROM s)
SELECT followee_id, follower_id, timezone('UTC', min(fetched_at)) AS first_seen, timezone('UTC', max(fetched_at)) AS last_seen,
       timezone('UTC', last(later ORDER BY r)) AS lost_by
FROM g GROUP BY followee_id, follower_id, island
"""
