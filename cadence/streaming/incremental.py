"""Incremental analysis: analyze each requested account once per request day as requests arrive.

The request stream is reduced to ``(account, run_date)`` pairs; each
micro-batch analyzes its pairs against the profile and post tables (taken
whole, as the daily job takes them), upserts the stores the daily job keeps
and its report rows on ``(account, run_date)``. A pair seen again (a late copy, a
batch replayed after a restart, or a new checkpoint on the same target) replaces its
row instead of adding one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.names import account_key
from cadence.functions.timestamps import utc_date
from cadence.operators import timing
from cadence.plans import daily
from cadence.session import stored
from cadence.sinks.stores import read_store, upsert_store
from cadence.streaming import epochs

REPORT = "report"
STORES = "stores"


def request_pairs_stream(watchlist: DataFrame) -> DataFrame:
    """Each requested ``(account, run_date)`` once, however late or often its requests arrive."""
    valid = watchlist.filter(F.col("screen_name").isNotNull() & F.col("created").isNotNull())
    pairs = valid.select(account_key("screen_name").alias("account"),
                         utc_date(F.col("created")).alias("run_date"))
    return pairs.dropDuplicates(["account", "run_date"])


def incremental_analysis(watchlist: DataFrame, profiles: DataFrame, posts: DataFrame, likes: DataFrame,
                         target: str, checkpoint: str, store: bool = True) -> None:
    """Run the stream to the end of the available requests (restartable from ``checkpoint``)."""

    def handle(batch: DataFrame, _: int) -> None:
        # Every use of a batch runs the stream's deduplication again, so its few pairs are kept first.
        pairs = stored(batch.select("account", "run_date").distinct(), "request-pairs")
        accounts = pairs.select("account").distinct()
        if store:
            scores, release = daily.analyze_and_store(batch.sparkSession, f"{target}/{STORES}", accounts, profiles,
                                                      posts, likes)
        else:
            scores, release = daily.analyze(accounts, profiles, posts), (lambda: None)
        rows = pairs.join(scores, "account").select("run_date", *timing.SCORE_COLUMNS)
        upsert_store(batch.sparkSession, f"{target}/{REPORT}", rows, ["account", "run_date"], [], ["run_date"])
        release()

    epochs.run_to_end(request_pairs_stream(watchlist), handle, checkpoint, output_mode="append")


def read_incremental_report(spark: SparkSession, target: str) -> DataFrame:
    return read_store(spark, f"{target}/{REPORT}").select("run_date", *timing.SCORE_COLUMNS)
