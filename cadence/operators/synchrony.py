"""Accounts that keep posting within seconds of each other.

Every time of one account that lies near a time of another is a match. Matches are added
up per pair of accounts where they are found, so only sums are moved. Comparing every two
accounts that ever met would be quadratic in how crowded a second is. Two rules avoid that
and lose nothing:

- A pair counts only if several times of an account have a partner, so each account may
  leave out all but that many of its most crowded times when partners are looked for.
- The times left out are compared afterwards, only for the pairs that they can complete.

Seconds that stay crowded are cut into blocks, so that no task holds all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import duckdb_post_time, parse_post_time
from cadence.session import checkpoint_root, stored

WINDOW_SECONDS, MIN_TIMES = 5, 3
#: Times that one side of a task compares at most (on average); also what counts as crowded.
BLOCK_TIMES = 1_000
DAY_SECONDS = 86_400


def posting_times(*tables: DataFrame) -> DataFrame:
    """Distinct ``(account, s)``: the readable post times, in epoch seconds, of all ``tables`` together."""
    rows = [t.select(account_key("account").alias("account"), F.unix_timestamp(parse_post_time("createdAt")).alias("s")) for t in tables]
    every = rows[0]
    for more in rows[1:]:
        every = every.union(more)
    return every.where("s is not null").distinct()


def _cells_around(cell: Column) -> Column:
    return F.explode(F.array(cell - 1, cell, cell + 1))


def _cell(s: str, window: int) -> Column:
    return F.floor(F.col(s) / max(window, 1))


def crowded_cells(times: DataFrame, window: int) -> DataFrame:
    """``(cell, _near, _blocks)`` of the cells with more than ``BLOCK_TIMES`` times in and beside them."""
    sizes = times.groupBy(_cell("s", window).alias("cell")).agg(F.count(F.lit(1)).alias("_n"))
    near = sizes.select(_cells_around(F.col("cell")).alias("cell"), "_n").groupBy("cell").agg(F.sum("_n").alias("_near"))
    return near.where(F.col("_near") > BLOCK_TIMES).select("cell", "_near", F.ceil(F.col("_near") / BLOCK_TIMES).alias("_blocks")).checkpoint()


def left_out_times(times: DataFrame, crowded: DataFrame, window: int, min_times: int) -> DataFrame:
    """Each account's ``min_times - 1`` most crowded times, as far as they are crowded at all."""
    order = Window.partitionBy("account").orderBy(F.desc("_near"), "s")
    return (times.withColumn("cell", _cell("s", window)).join(crowded, "cell").withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") < min_times).select(*times.columns))


def time_blocks(times: DataFrame, window: int, min_times: int, crowded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The two sides of the search for partners: ``(cell, one, two)`` and the columns of ``times`` each.

    Times within ``window`` seconds lie in the same cell or in neighbouring ones. The first
    side lacks the ``left_out_times``: of ``min_times`` matches at least one is left.
    """
    crowded = crowded_cells(times, window) if crowded is None else crowded
    placed = times.withColumn("cell", _cell("s", window))
    probes = placed.join(left_out_times(times, crowded, window, min_times).select("account", "s"), ["account", "s"], "left_anti")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        blocks = F.coalesce("_blocks", F.lit(1))
        return (rows.join(crowded, "cell", "left")
                .select("cell", *times.columns, F.pmod(F.xxhash64("account"), blocks).alias(own), F.sequence(F.lit(0).cast("long"), blocks - 1).alias("_all"))
                .withColumn(other, F.explode("_all")).select("cell", "one", "two", *times.columns))

    everywhere = placed.withColumn("cell", _cells_around(F.col("cell")))
    return dealt(probes, "one", "two"), dealt(everywhere, "two", "one")


def with_previous(times: DataFrame, window: int) -> DataFrame:
    """``times`` with ``gap``: seconds since the account's time before, NULL if more than ``2 * window``.

    Works within days of an account, so that a busy one spreads over tasks; the last
    times of a day are looked up from the next day too.
    """
    reach = 2 * window
    day = F.floor(F.col("s") / DAY_SECONDS)
    next_day = F.floor((F.col("s") + reach) / DAY_SECONDS)
    rows = times.withColumn("_day", F.explode(F.sequence(day, next_day)))
    gap = F.col("s") - F.lag("s").over(Window.partitionBy("account", "_day").orderBy("s"))
    return rows.withColumn("gap", F.when(gap <= reach, gap).cast("int")).where(F.col("_day") == day).drop("_day")


def matches(x: DataFrame, y: DataFrame, on: list[str], window: int) -> DataFrame:
    """Per pair ``(a, b)`` met in ``x`` and ``y``: ``n_a`` times of ``a`` whose first partner is here, and ``n_b`` of ``b``.

    A time may have several partners close together; it counts with the earliest of them only.
    """
    x, y = x.alias("x"), y.alias("y")
    ahead = F.col("y.s") - F.col("x.s")
    first_of_a = F.col("y.gap").isNull() | (ahead - F.col("y.gap") < -window)
    first_of_b = F.col("x.gap").isNull() | (-ahead - F.col("x.gap") < -window)
    return (x.join(y, on).where((F.col("x.account") < F.col("y.account")) & (F.abs(ahead) <= window))
            .select(F.col("x.account").alias("a"), F.col("y.account").alias("b"), first_of_a.cast("long").alias("n_a"), first_of_b.cast("long").alias("n_b")))


def _added(matches: DataFrame) -> DataFrame:
    return matches.groupBy("a", "b").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))


def synchronized_posting(*tables: DataFrame, window: int = WINDOW_SECONDS, min_times: int = MIN_TIMES) -> DataFrame:
    """Pairs ``a < b`` of accounts with at least ``min_times`` post times of each near one of the other.

    Near means at most ``window`` seconds apart. ``n_a`` counts the distinct times of
    ``a`` near one of ``b`` and ``share_a`` is their share of all its times. Repeated rows
    and unreadable times add nothing.
    """
    checkpoint_root(tables[0].sparkSession)
    named = stored(posting_times(*tables), "posting-times")
    # Numbers stand for the names until the pairs are found.
    accounts = stored(named.groupBy("account").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_times)
                      .select(F.monotonically_increasing_id().alias("n"), "account", "size"), "posting-accounts")
    numbered = named.join(accounts, "account").select(F.col("n").alias("account"), "s")
    times = stored(with_previous(numbered, window), "numbered-times")

    crowded = crowded_cells(times, window)
    pairs = _added(matches(*time_blocks(times, window, min_times, crowded), ["cell", "one", "two"], window))
    if not crowded.isEmpty():
        pairs = stored(pairs, "posting-pairs")
        left_out = left_out_times(times, crowded, window, min_times)
        n_left = left_out.groupBy("account").agg(F.count(F.lit(1)).alias("_left"))
        open_pairs = pairs.join(n_left.withColumnRenamed("account", "a"), "a").where(F.col("n_a") + F.col("_left") >= min_times)
        ours = (open_pairs.select("a", F.col("b").alias("partner")).join(left_out.withColumnRenamed("account", "a"), "a")
                .select(F.col("a").alias("account"), "partner", "s", "gap", _cells_around(_cell("s", window)).alias("cell")))
        theirs = times.select("account", F.col("account").alias("partner"), "s", "gap", _cell("s", window).alias("cell"))
        pairs = _added(pairs.union(matches(ours, theirs, ["partner", "cell"], window)))

    pairs = pairs.where((F.col("n_a") >= min_times) & (F.col("n_b") >= min_times))
    both = pairs.join(accounts.toDF("a", "name_a", "size_a"), "a").join(accounts.toDF("b", "name_b", "size_b"), "b")
    one = F.struct(F.col("name_a").alias("name"), F.col("n_a").alias("n"), (F.col("n_a") / F.col("size_a")).alias("share"))
    two = F.struct(F.col("name_b").alias("name"), F.col("n_b").alias("n"), (F.col("n_b") / F.col("size_b")).alias("share"))
    return (both.select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y"))
            .select(F.col("x.name").alias("a"), F.col("y.name").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"),
                    F.col("x.share").alias("share_a"), F.col("y.share").alias("share_b")))


# --- expected result in DuckDB SQL ---

SYNCHRONIZED_POSTING_SQL = f"""
WITH t AS (SELECT DISTINCT lower(account) AS account, CAST(epoch({duckdb_post_time('createdAt')}) AS BIGINT) AS s
           FROM (SELECT account, createdAt FROM posts UNION ALL SELECT account, createdAt FROM sweep_posts)
           WHERE {duckdb_post_time('createdAt')} IS NOT NULL),
near AS (SELECT account, s, unnest([s // 5 - 1, s // 5, s // 5 + 1]) AS cell FROM t),
m AS (SELECT x.account AS a, y.account AS b, x.s AS s, y.s AS t
      FROM t x JOIN near y ON x.s // 5 = y.cell AND x.account < y.account AND abs(x.s - y.s) <= 5),
n AS (SELECT account, count(*) AS n FROM t GROUP BY account)
SELECT a, b, count(DISTINCT s) AS n_a, count(DISTINCT t) AS n_b,
       count(DISTINCT s) / any_value(na.n) AS share_a, count(DISTINCT t) / any_value(nb.n) AS share_b
FROM m JOIN n na ON na.account = a JOIN n nb ON nb.account = b
GROUP BY a, b HAVING count(DISTINCT s) >= 3 AND count(DISTINCT t) >= 3
"""
