"""The daily analysis with stores, and its streaming form, on made-up tables."""

from __future__ import annotations

import datetime as dt
from cadence.sinks import stores
from cadence.streaming import epochs, incremental
from tests.helpers import WATCHLIST, dump_text, profile, ts

T0 = ts(2024, 6, 1)
LIKES = ("like_id bigint, liker_id bigint, account string, liked_at timestamp, id bigint, createdAt string, "
         "text string, fetched_at timestamp")
POSTS = "id bigint, account string, createdAt string, text string, fetched_at timestamp"


def _tables(spark):
    # Made-up accounts: 'bot' posts every hour on the hour, 'ver' is verified, 'ghost' has no profile.
    watch = spark.createDataFrame([
        (1, "Bot", ts(2024, 6, 15, 9), ts(2024, 6, 15, 9), "web"),
        (2, "ver", ts(2024, 6, 15, 10), ts(2024, 6, 15, 10), "web"),
        (3, "ghost", ts(2024, 6, 15, 11), ts(2024, 6, 15, 11), "api"),
        (4, "bot", ts(2024, 6, 16, 1), ts(2024, 6, 16, 1), "web")], WATCHLIST)
    prof = profile(spark, [(1, "bot", False, ts(2024, 6, 10)), (2, "ver", True, ts(2024, 6, 10))])
    posts = [(100 + i, "BOT", dump_text(T0 - dt.timedelta(hours=i)), "t", ts(2024, 6, 10)) for i in range(150)]
    posts += [(100, "BOT", dump_text(T0), "newer copy", ts(2024, 6, 11))]
    posts += [(900 + i, "ver", dump_text(T0 - dt.timedelta(minutes=i)), "v", ts(2024, 6, 10)) for i in range(120)]
    likes = [(5000 + i, 1, "bot", T0 - dt.timedelta(days=i), 77 + i, "Jan 4, 2024 12:30:00 PM", "x", ts(2024, 6, 10))
             for i in range(30)]
    likes += [(6000, 2, "ver", T0, 1, None, "y", ts(2024, 6, 10))]
    return (watch, prof, spark.createDataFrame(posts, POSTS), spark.createDataFrame(likes, LIKES))


def test_incremental_deduplicates_each_request_once(spark, tmp_path, monkeypatch):
    w, p, po, lk = _tables(spark)
    w.write.parquet(str(tmp_path / "requests"))
    queries, run_to_end = [], epochs.run_to_end
    monkeypatch.setattr(epochs, "run_to_end", lambda *args, **options: queries.append(run_to_end(*args, **options)))
    stream = spark.readStream.schema(w.schema).parquet(str(tmp_path / "requests"))
    incremental.incremental_analysis(stream, p, po, lk, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sum(state["numRowsUpdated"] for run in queries[0].recentProgress for state in run["stateOperators"]) == 4
