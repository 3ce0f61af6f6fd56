"""The job catalog: each job reads the input tables under ``root`` and returns its result.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding one Parquet dataset per table, and returns a DataFrame. Jobs that
store data write under a fresh folder in the session's checkpoint root (the
shared folder named by ``spark.checkpoint.dir``) and return what they read
back from the store. Jobs that take analysis requests accept them as ``requests``
too, from any source that ``cadence.sources.tables.scan_watchlist`` reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import timestamps
from cadence.operators import activity, extract, graph, learning, ranges, reports, synchrony, timing
from cadence.operators import likes as lk
from cadence.operators import profiles as prof
from cadence.operators import watchlist as wl
from cadence.plans import daily, dump_analysis, follower_lists
from cadence.session import fresh_folder, use_utc
from cadence.sinks import deletions, records
from cadence.sources import dumps
from cadence.sources.tables import read_table, scan_watchlist, stream_table, table_path
from cadence.streaming import incremental
from cadence.streaming import jobs as streams

DEFAULT_AS_OF = "2024-06-16 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _requests(spark: SparkSession, root: str, requests: DataFrame | None) -> DataFrame:
    """The given requests (from ``scan_watchlist``, say), or else those of the tables under ``root``."""
    use_utc(spark)
    return scan_watchlist(spark, table_path(root, "watchlist")) if requests is None else requests


# --- timestamps -------------------------------------------------------------

def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    posts = _t(spark, root, "posts").select("id", "account", "createdAt", "fetched_at")
    return timestamps.normalize_timestamps(posts)


def add_created(spark: SparkSession, root: str) -> DataFrame:
    posts = _t(spark, root, "posts").select("id", "account", "createdAt")
    return timestamps.add_created(posts)


def add_created_legacy(spark: SparkSession, root: str) -> DataFrame:
    posts = _t(spark, root, "posts").select("id", "account", "createdAt")
    return timestamps.add_created(posts, legacy_noon_shift=True)


# --- watchlist --------------------------------------------------------------

def recent_watchlist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 24, requests: DataFrame | None = None) -> DataFrame:
    return wl.recent_watchlist(_requests(spark, root, requests), as_of, hours)


def distinct_accounts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, requests: DataFrame | None = None) -> DataFrame:
    return wl.requested_accounts(_requests(spark, root, requests), as_of)


def watchlist_by_recency(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return wl.watchlist_by_recency(_requests(spark, root, requests))


def validate_watchlist(spark: SparkSession, root: str, target: str | None = None, requests: DataFrame | None = None) -> DataFrame:
    """Write valid requests and quarantined ones to folders of their own under ``target`` and return both."""
    target = target or fresh_folder(spark, "requests")
    checked = wl.validate_watchlist(_requests(spark, root, requests))
    state = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    checked.withColumn("state", state).write.partitionBy("state").parquet(target)
    return spark.read.schema(checked.schema).parquet(target).select(*checked.columns)


def requests_per_day(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return wl.requests_per_day(_requests(spark, root, requests))


def repeat_requests(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return wl.repeat_requests(_requests(spark, root, requests))


def request_latency(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return wl.request_latency(_requests(spark, root, requests))


def approx_distinct_accounts_per_day(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return wl.approx_distinct_accounts_per_day(_requests(spark, root, requests))


# --- profiles ---------------------------------------------------------------

def verified_gate(spark: SparkSession, root: str) -> DataFrame:
    return prof.verified_gate(_t(spark, root, "profiles"))


def lookup_profiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, requests: DataFrame | None = None) -> DataFrame:
    accounts = wl.requested_accounts(_requests(spark, root, requests), as_of)
    return prof.lookup_profiles(accounts, _t(spark, root, "profiles"))


def profile_change_history(spark: SparkSession, root: str) -> DataFrame:
    return prof.profile_change_history(_t(spark, root, "profiles"))


def unresolved_requests(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return prof.unresolved_requests(_requests(spark, root, requests), _t(spark, root, "profiles"))


def account_age_at_request(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return prof.account_age_at_request(_requests(spark, root, requests), _t(spark, root, "profiles"))


def profile_at_request(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return ranges.profile_at_request(_requests(spark, root, requests), _t(spark, root, "profiles"))


# --- timing histograms and scores ------------------------------------------

def _post_rows(spark: SparkSession, root: str) -> DataFrame:
    return timing.timed_rows(_t(spark, root, "posts"))


def post_count(spark: SparkSession, root: str) -> DataFrame:
    return activity.post_count(_t(spark, root, "posts"))


def minute_histogram(spark: SparkSession, root: str) -> DataFrame:
    return timing.unit_histogram(_post_rows(spark, root), "minute")


def second_histogram(spark: SparkSession, root: str) -> DataFrame:
    return timing.unit_histogram(_post_rows(spark, root), "second")


def day_histogram(spark: SparkSession, root: str) -> DataFrame:
    return timing.unit_histogram(_post_rows(spark, root), "day")


def _concentration(spark: SparkSession, root: str, unit: str) -> DataFrame:
    hist = timing.bucket_histograms(_post_rows(spark, root)).filter(F.col("unit") == unit)
    return timing.concentration(hist, units=(unit,))


def minute_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _concentration(spark, root, "minute")


def second_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _concentration(spark, root, "second")


def day_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _concentration(spark, root, "day")


def top_buckets(spark: SparkSession, root: str) -> DataFrame:
    return timing.top_buckets(_post_rows(spark, root))


def automation_score(spark: SparkSession, root: str) -> DataFrame:
    return timing.automation_score(_t(spark, root, "posts"), _t(spark, root, "profiles"))


# --- extraction -------------------------------------------------------------

def _accounts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, requests: DataFrame | None = None) -> DataFrame:
    return wl.requested_accounts(_requests(spark, root, requests), as_of)


def extract_timelines(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, requests: DataFrame | None = None) -> DataFrame:
    return extract.extract_timelines(_accounts(spark, root, as_of, requests), _t(spark, root, "posts"))


def extract_favorites(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, requests: DataFrame | None = None) -> DataFrame:
    return extract.extract_favorites(_accounts(spark, root, as_of, requests), _t(spark, root, "profiles"),
                                     _t(spark, root, "likes"))


def extract_followers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit: int | None = None, requests: DataFrame | None = None) -> DataFrame:
    return extract.extract_followers(_accounts(spark, root, as_of, requests), _t(spark, root, "profiles"),
                                     _t(spark, root, "follows"), limit)


def extract_friends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit: int | None = None, requests: DataFrame | None = None) -> DataFrame:
    return extract.extract_friends(_accounts(spark, root, as_of, requests), _t(spark, root, "profiles"),
                                   _t(spark, root, "follows"), limit)


def capped_accounts(spark: SparkSession, root: str) -> DataFrame:
    return extract.capped_accounts(_t(spark, root, "posts"))


# --- daily analysis ----------------------------------------------------------

def daily_account_analysis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, requests: DataFrame | None = None) -> DataFrame:
    target = target or fresh_folder(spark, "daily")
    return daily.daily_account_analysis(_requests(spark, root, requests), _t(spark, root, "profiles"),
                                        _t(spark, root, "posts"), _t(spark, root, "likes"), as_of, target)


def daily_store_growth(spark: SparkSession, root: str, target: str | None = None, requests: DataFrame | None = None) -> DataFrame:
    return daily.daily_store_growth(spark, _requests(spark, root, requests), _t(spark, root, "profiles"), _t(spark, root, "posts"),
                                    _t(spark, root, "likes"), target or fresh_folder(spark, "growth"))


def analysis_backfill(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return daily.analysis_backfill(_requests(spark, root, requests), _t(spark, root, "profiles"),
                                   _t(spark, root, "posts"))


def daily_status_counts(spark: SparkSession, root: str, requests: DataFrame | None = None) -> DataFrame:
    return daily.daily_status_counts(analysis_backfill(spark, root, requests))


def score_report(spark: SparkSession, root: str, first: str = "2024-06-02", last: str = "2024-07-01", requests: DataFrame | None = None) -> DataFrame:
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    as_ofs = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    run_dates = [d - dt.timedelta(days=1) for d in as_ofs]
    target = fresh_folder(spark, "score-report")
    return daily.score_report(spark, _requests(spark, root, requests), _t(spark, root, "profiles"),
                              _t(spark, root, "posts"), run_dates, target)


# --- activity ---------------------------------------------------------------



def latest_post(spark: SparkSession, root: str) -> DataFrame:
    return activity.latest_post(_t(spark, root, "posts"))


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.account_activity_summary(_t(spark, root, "posts"))


def duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    return activity.duplicate_posts(_t(spark, root, "posts"))


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return activity.timestamp_parse_failures(_t(spark, root, "posts"))


def approx_heavy_posters(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_heavy_posters(_t(spark, root, "posts"))


def synchronized_posting(spark: SparkSession, root: str) -> DataFrame:
    return synchrony.synchronized_posting(_t(spark, root, "posts"), _t(spark, root, "sweep_posts"))


def posting_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ranges.posting_sessions(_t(spark, root, "posts"))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    return ranges.score_history(_t(spark, root, "posts"))


# --- likes ------------------------------------------------------------------

def like_bursts(spark: SparkSession, root: str) -> DataFrame:
    return ranges.like_bursts(_t(spark, root, "likes"), _t(spark, root, "sweep_likes"))


def likes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return lk.likes_per_day(_t(spark, root, "likes"))


def coordinated_likes(spark: SparkSession, root: str, min_likers: int = 5) -> DataFrame:
    return lk.coordinated_likes(_t(spark, root, "likes"), min_likers)


def shared_like_pairs(spark: SparkSession, root: str, min_common: int = 3) -> DataFrame:
    return lk.shared_like_pairs(_t(spark, root, "likes"), min_common)


def approx_distinct_likers_per_post(spark: SparkSession, root: str) -> DataFrame:
    return lk.approx_distinct_likers_per_post(_t(spark, root, "likes"))


def like_reaction_speed(spark: SparkSession, root: str) -> DataFrame:
    return lk.like_reaction_speed(_t(spark, root, "likes"))


def favorites_timing_score(spark: SparkSession, root: str) -> DataFrame:
    return lk.favorites_timing_score(_t(spark, root, "likes"))


# --- score summaries --------------------------------------------------------

def _scores(spark: SparkSession, root: str) -> DataFrame:
    return timing.automation_score(_t(spark, root, "posts"), _t(spark, root, "profiles"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_counts(_scores(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_distribution(_scores(spark, root))


def top_suspicious_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_suspicious_accounts(_scores(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_score_quantiles(_scores(spark, root))


# --- follow graph -----------------------------------------------------------

def follow_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.follow_degrees(_t(spark, root, "follows"))


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    return graph.mutual_follows(_t(spark, root, "follows"))


def follow_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.pagerank(_t(spark, root, "follows"))


def suspicious_reach(spark: SparkSession, root: str) -> DataFrame:
    return graph.suspicious_reach(_t(spark, root, "follows"), _t(spark, root, "profiles"), _scores(spark, root))


def follower_mean_score(spark: SparkSession, root: str) -> DataFrame:
    return graph.follower_mean_score(_t(spark, root, "follows"), _t(spark, root, "profiles"), _scores(spark, root))


def friend_mean_score(spark: SparkSession, root: str) -> DataFrame:
    return graph.friend_mean_score(_t(spark, root, "follows"), _t(spark, root, "profiles"), _scores(spark, root))


def suspicious_follow_components(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return graph.suspicious_follow_components(_t(spark, root, "follows"), _t(spark, root, "profiles"),
                                              _scores(spark, root), threshold)


def suspicion_propagation(spark: SparkSession, root: str) -> DataFrame:
    return graph.suspicion_propagation(_t(spark, root, "follows"), _t(spark, root, "profiles"), _scores(spark, root))


def sync_follower_lists(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return follower_lists.sync_follower_lists(spark, _t(spark, root, "follower_lists"), target or fresh_folder(spark, "follower-lists"))


# --- learned views ----------------------------------------------------------

def bot_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.bot_classifier(_t(spark, root, "posts"), _t(spark, root, "profiles"),
                                   _t(spark, root, "bot_reviews"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    return learning.score_calibration(_scores(spark, root), _t(spark, root, "profiles"),
                                      _t(spark, root, "bot_reviews"))


def score_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    return learning.score_threshold_report(_scores(spark, root), _t(spark, root, "profiles"), _t(spark, root, "bot_reviews"))


def timing_pattern_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.timing_pattern_clusters(_t(spark, root, "posts"))


# --- dumps ------------------------------------------------------------------

def parse_profile_dumps(spark: SparkSession, root: str) -> DataFrame:
    return dumps.parse_profile_dumps(_t(spark, root, "dump_lines"))


def parse_timeline_dumps(spark: SparkSession, root: str) -> DataFrame:
    return dumps.parse_timeline_dumps(_t(spark, root, "dump_lines"))


def parse_favorite_dumps(spark: SparkSession, root: str) -> DataFrame:
    return dumps.parse_favorite_dumps(_t(spark, root, "dump_lines"))


def quarantine_bad_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_folder(spark, "quarantine")
    dumps.quarantine_bad_dump_lines(_t(spark, root, "dump_lines")).write.parquet(target)
    return spark.read.parquet(target)


def ingest_account_dumps(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_folder(spark, "ingest")
    dumps.ingest_account_dumps(_t(spark, root, "dump_lines"), target)
    return dumps.ingested_records(spark, target)


def analyze_account_dumps(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return dump_analysis.analyze_account_dumps(spark, _t(spark, root, "dump_lines"), fresh_folder(spark, "ingest"),
                                               target or fresh_folder(spark, "dump-stores"))


# --- stores -----------------------------------------------------------------

def store_profiles(spark: SparkSession, root: str) -> DataFrame:
    stored = records.store_profiles(spark, _t(spark, root, "profiles"), fresh_folder(spark, "profile-store"))
    return stored.select("id", "screenName", "isVerified", "followersCount", "createdAt", "created", "fetched_at")


def store_timelines(spark: SparkSession, root: str) -> DataFrame:
    stored = records.store_timelines(spark, _t(spark, root, "posts"), _t(spark, root, "profiles"),
                                     fresh_folder(spark, "timeline-store"))
    return stored.select("account", "id", "createdAt", "created", "text", "retweetCount", "fetched_at")


def store_favorites(spark: SparkSession, root: str) -> DataFrame:
    stored = records.store_favorites(spark, _t(spark, root, "likes"), _t(spark, root, "profiles"),
                                     fresh_folder(spark, "favorite-store"))
    return stored.select("account", "id", "like_id", "liked_at", "createdAt", "created")


def route_collections(spark: SparkSession, root: str) -> DataFrame:
    return records.route_collections(_t(spark, root, "posts"), _t(spark, root, "likes"), _t(spark, root, "profiles"))


def collection_sizes(spark: SparkSession, root: str) -> DataFrame:
    profiles = _t(spark, root, "profiles")
    t = records.store_timelines(spark, _t(spark, root, "posts"), profiles, fresh_folder(spark, "timeline-store"))
    f = records.store_favorites(spark, _t(spark, root, "likes"), profiles, fresh_folder(spark, "favorite-store"))
    p = records.store_profiles(spark, profiles, fresh_folder(spark, "profile-store"))
    return records.collection_sizes(t, f, p)


def apply_deletions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the downloads under ``target``, without what was deleted before, then apply the deletions."""
    target = target or fresh_folder(spark, "stores")
    deletions.store_downloads(spark, _t(spark, root, "profiles"), _t(spark, root, "posts"), _t(spark, root, "likes"), target)
    return deletions.apply_deletions(spark, _t(spark, root, "deletions"), target)


def export_account_dumps(spark: SparkSession, root: str) -> DataFrame:
    stored = records.store_timelines(spark, _t(spark, root, "posts"), _t(spark, root, "profiles"),
                                     fresh_folder(spark, "timeline-store"))
    back = records.export_account_dumps(spark, stored, fresh_folder(spark, "export"))
    return back.select("account", "id", "createdAt", "text")


# --- streams ----------------------------------------------------------------

def _stream_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = fresh_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_request_days(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "request-days")
    use_utc(spark)
    streams.stream_request_days(stream_table(spark, root, "watchlist"), out, ckpt)
    return streams.read_request_days(spark, out)


def stream_bucket_histograms(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "bucket-histograms")
    use_utc(spark)
    streams.stream_bucket_histograms(stream_table(spark, root, "posts"), out, ckpt)
    return streams.read_bucket_histograms(spark, out)


def stream_like_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "like-counts")
    use_utc(spark)
    streams.stream_like_counts(stream_table(spark, root, "likes"), out, ckpt)
    return streams.read_like_counts(spark, out)


def stream_profile_store(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "profile-store")
    use_utc(spark)
    streams.stream_profile_store(stream_table(spark, root, "profiles"), out, ckpt)
    return streams.read_profile_store(spark, out).select(
        "id", "screenName", "isVerified", "followersCount", "createdAt", "created", "fetched_at")


def incremental_analysis(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_folders(spark, "incremental")
    use_utc(spark)
    incremental.incremental_analysis(stream_table(spark, root, "watchlist"), _t(spark, root, "profiles"),
                                     _t(spark, root, "posts"), _t(spark, root, "likes"), out, ckpt)
    return incremental.read_incremental_report(spark, out)
