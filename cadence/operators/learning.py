"""Learned views of posting times: a bot classifier, score calibration and schedule clusters.

Features come from each account's timing histograms (the same single-scan
aggregation as the automation score), so a model sees a fixed-width vector per
account however many posts it has. Models are fitted from statistics Spark
aggregates over the labeled accounts (the classifier), or with Spark ML
(isotonic regression). Schedules are compared by their busiest buckets.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators import timing
from cadence.operators.graph import connected_components
from cadence.operators.profiles import LATEST_BY_ID_CTE
from cadence.operators.timing import AUTOMATION_SCORE_CTES
from cadence.session import checkpoint_root
from cadence.operators.profiles import verified_gate

# The classifier's inputs: the shares of posts in the busiest minutes and
# seconds. With a few dozen noisy reviews, wider feature sets overfit.
CLASSIFIER_FEATURES = ["p_minute", "p_second"]

#: The least share of an account's posts, and number of them, that makes a bucket part of its schedule.
PEAK_SHARE, PEAK_POSTS = 0.2, 5


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """``(id, label)``: the latest non-NULL verdict of each reviewed id, bot = 1, human = 0."""
    valid = reviews.filter(F.col("verdict").isin("bot", "human"))
    latest = valid.groupBy("account_id").agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("v"))
    return latest.select(F.col("account_id").alias("id"),
                         F.when(F.col("v") == "bot", 1.0).otherwise(0.0).alias("label"))


def account_ids(profiles: DataFrame) -> DataFrame:
    """``(account, id)``, one row per id: the name in its latest snapshot."""
    return verified_gate(profiles).select("account", "id")


def _sufficient_stats(data: DataFrame, features: list[str]) -> DataFrame:
    """Per ``(_fold, label)``: count, feature sums and sums of pairwise products.

    One aggregation whatever the number of accounts; its result has
    ``2 * folds`` rows of ``1 + d + d^2`` numbers.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(f)).alias(f"s_{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"q_{i}_{j}")
             for i, a in enumerate(features) for j, b in enumerate(features)]
    return data.groupBy("_fold", "label").agg(*aggs)


def _lda(stats: list, d: int, shrink: float) -> tuple[list[float], float]:
    """Two-class linear discriminant from summed statistics: weights and bias of the log-odds."""
    import numpy as np

    acc = {0.0: [0, np.zeros(d), np.zeros((d, d))], 1.0: [0, np.zeros(d), np.zeros((d, d))]}
    for r in stats:
        a = acc[float(r["label"])]
        a[0] += r["n"]
        a[1] += np.array([r[f"s_{i}"] for i in range(d)], dtype=float)
        a[2] += np.array([[r[f"q_{i}_{j}"] for j in range(d)] for i in range(d)], dtype=float)
    (n0, s0, q0), (n1, s1, q1) = acc[0.0], acc[1.0]
    if n0 == 0 or n1 == 0:
        return [0.0] * d, float(np.log((n1 + 1.0) / (n0 + 1.0)))
    m0, m1 = s0 / n0, s1 / n1
    scatter = (q0 - n0 * np.outer(m0, m0)) + (q1 - n1 * np.outer(m1, m1))
    cov = scatter / max(n0 + n1 - 2, 1)
    diag = np.diag(np.diag(cov))
    cov = (1.0 - shrink) * cov + shrink * diag + 1e-9 * np.eye(d)
    w = np.linalg.solve(cov, m1 - m0)
    b = -0.5 * (m0 + m1) @ w + np.log(n1 / n0)
    return [float(x) for x in w], float(b)


def _probability(weights: list[float], bias: float, features: list[str]) -> F.Column:
    z = F.lit(bias)
    for w, f in zip(weights, features):
        z = z + F.lit(w) * F.col(f)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def bot_classifier(posts: DataFrame, profiles: DataFrame, reviews: DataFrame, folds: int = 3,
                   shrink: float = 0.5, features: list[str] | None = None) -> DataFrame:
    """``(id, p_bot)`` for every profile id with posts.

    A linear discriminant on the timing features with a logistic link,
    fitted from sufficient statistics that Spark aggregates per
    ``(fold, label)``; only those few numbers reach the driver. Labeled ids get
    their probability from the model fitted without their own fold
    (cross-fitting by a hash of the id), so their scores are held-out
    estimates; unlabeled ids use the model fitted on all labels. The
    covariance is shrunk toward its diagonal (``shrink``) so that few labels
    still give a stable model.
    """
    features = features or CLASSIFIER_FEATURES
    feats = timing.timing_score(timing.timed_rows(posts)).join(account_ids(profiles), "account")
    labels = latest_verdicts(reviews)
    data = (feats.join(labels, "id", "left")
            .withColumn("_fold", F.pmod(F.xxhash64("id"), F.lit(folds))).cache())
    stats = _sufficient_stats(data.filter(F.col("label").isNotNull()), features).collect()
    d = len(features)
    prob = _probability(*_lda(stats, d, shrink), features)
    for f in range(folds):
        w, b = _lda([r for r in stats if r["_fold"] != f], d, shrink)
        prob = F.when(F.col("label").isNotNull() & (F.col("_fold") == f), _probability(w, b, features)).otherwise(prob)
    return data.select("id", prob.alias("p_bot"))


def score_calibration(scores: DataFrame, profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Isotonic (non-decreasing) fit of the review label on the automation score.

    One row per distinct score among labeled, scored accounts: the fitted bot
    rate and the number of accounts with that score.
    """
    ids = account_ids(profiles)
    labeled = (scores.filter(F.col("status") == "scored").select("account", "score")
               .join(ids, "account").join(latest_verdicts(reviews), "id"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="p_bot",
                               isotonic=True).fit(labeled)
    per_score = labeled.groupBy("score").agg(F.count(F.lit(1)).alias("n_accounts"))
    return model.transform(per_score).select("score", "p_bot", "n_accounts")


def score_threshold_report(scores: DataFrame, profiles: DataFrame, reviews: DataFrame, ranges: int = 256) -> DataFrame:
    """How many reviewed bots and humans each cut of the automation score would flag.

    One row per distinct score of a reviewed account, as ``threshold``: the reviewed
    accounts at or above it by label, its precision, and its recall of all reviewed bots.
    The running totals are made within ``ranges`` equal ranges of the score; what lies in
    higher ranges is added from their totals, so no task orders all scores.
    """
    labeled = (scores.where("score is not null").select("account", "score")
               .join(account_ids(profiles), "account").join(latest_verdicts(reviews), "id"))
    counts = (labeled.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("bots"), F.count_if(F.col("label") == 0).alias("humans"))
              .withColumn("range", F.least(F.floor(F.col("score") * ranges), F.lit(ranges - 1)).cast("int")))
    totals = counts.groupBy("range").agg(F.sum("bots").alias("bots"), F.sum("humans").alias("humans"))
    above = (totals.where("range > 0").select(F.explode(F.sequence(F.lit(0), F.col("range") - 1)).alias("range"), "bots", "humans")
             .groupBy("range").agg(F.sum("bots").alias("_bots"), F.sum("humans").alias("_humans")))
    down = Window.partitionBy("range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    flagged = (counts.join(above, "range", "left")
               .select(F.col("score").alias("threshold"),
                       (F.sum("bots").over(down) + F.coalesce("_bots", F.lit(0))).alias("n_bots"),
                       (F.sum("humans").over(down) + F.coalesce("_humans", F.lit(0))).alias("n_humans")))
    all_bots = totals.select(F.sum("bots")).scalar()
    return flagged.select("*", (F.col("n_bots") / (F.col("n_bots") + F.col("n_humans"))).alias("precision"),
                          F.try_divide(F.col("n_bots"), all_bots).alias("recall"))


def busy_buckets(posts: DataFrame) -> DataFrame:
    """``(account, n_posts, peaks)``: the minutes, seconds and days of the month that an account keeps to.

    A peak holds at least ``PEAK_SHARE`` of the account's posts, and at least ``PEAK_POSTS``.
    An account has few peaks, however much it posts.
    """
    hist = timing.bucket_histograms(timing.timed_rows(posts)).where("bucket is not null or unit = 'minute'")
    of_account = hist.groupBy("account").agg(
        F.sum(F.when(F.col("unit") == "minute", F.col("n"))).alias("n_posts"),
        F.array_sort(F.collect_list(F.struct("unit", "bucket", "n"))).alias("_all"))  # at most 152 entries
    kept = F.filter("_all", lambda e: e["bucket"].isNotNull() & (e["n"] >= PEAK_POSTS) & (e["n"] >= PEAK_SHARE * F.col("n_posts")))
    return of_account.select("account", "n_posts", F.transform(kept, lambda e: F.struct(
        e["unit"].alias("unit"), e["bucket"].alias("bucket"), (e["n"] / F.col("n_posts")).alias("share"))).alias("peaks"))


def _likeness(a: Column, b: Column) -> Column:
    """Cosine of two arrays of peaks."""
    def product(one: Column, other: Column) -> Column:
        shared = F.transform(one, lambda p: p["share"] * F.aggregate(
            F.filter(other, lambda q: (q["unit"] == p["unit"]) & (q["bucket"] == p["bucket"])), F.lit(0.0), lambda t, q: t + q["share"]))
        return F.aggregate(shared, F.lit(0.0), lambda t, x: t + x)

    return product(a, b) / F.sqrt(product(a, a) * product(b, b))


def timing_pattern_clusters(posts: DataFrame, alike: float = 0.8) -> DataFrame:
    """Group accounts that keep to the same minutes, seconds and days of the month.

    Accounts that share a peak, or two, meet under that key. Under each key all are
    compared with the one that posts most, so the cost grows with the number of accounts, and
    those whose peaks are at least ``alike`` (as a cosine) are joined into groups.
    Columns: ``account``, ``cluster`` (the first account of its group by name), ``n_posts``,
    ``cluster_size`` and ``peaks`` with their shares. Accounts without a peak follow no
    schedule and stay alone.
    """
    checkpoint_root(posts.sparkSession)
    accounts = busy_buckets(posts).checkpoint()
    names = F.transform("peaks", lambda p: F.concat(p["unit"], p["bucket"].cast("string")))
    pairs = F.flatten(F.transform("_names", lambda p: F.transform(F.filter("_names", lambda q: q > p), lambda q: F.concat(p, F.lit(" "), q))))
    keyed = accounts.where(F.size("peaks") > 0).withColumn("_names", names).withColumn("key", F.explode(F.concat("_names", pairs)))
    leaders = keyed.groupBy("key").agg(F.max(F.struct("n_posts", "account", "peaks")).alias("_leader"))
    links = (keyed.join(leaders, "key").where((F.col("account") != F.col("_leader.account")) & (_likeness(F.col("peaks"), F.col("_leader.peaks")) >= alike))
             .select(F.col("account").alias("src"), F.col("_leader.account").alias("dst")).distinct())
    groups = connected_components(accounts.select(F.col("account").alias("id")), links).toDF("account", "cluster")
    sizes = groups.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return accounts.join(groups.join(sizes, "cluster"), "account").select("account", "cluster", "n_posts", "cluster_size", "peaks")


# --- expected results in DuckDB SQL ---

SCORE_THRESHOLD_REPORT_SQL = f"""
WITH {AUTOMATION_SCORE_CTES}, {LATEST_BY_ID_CTE},
v AS (SELECT account_id, verdict = 'bot' AS bot FROM bot_reviews WHERE verdict IN ('bot', 'human')
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
r AS (SELECT s.score, v.bot FROM latest_id i JOIN scores s ON s.account = i.acct JOIN v ON v.account_id = i.id
      WHERE s.score IS NOT NULL)
SELECT t.score AS threshold, count(*) FILTER (r.bot) AS n_bots, count(*) FILTER (NOT r.bot) AS n_humans,
       count(*) FILTER (r.bot) / count(*) AS precision,
       count(*) FILTER (r.bot) / nullif((SELECT count(*) FROM r WHERE bot), 0) AS recall
FROM (SELECT DISTINCT score FROM r) t JOIN r ON r.score >= t.score GROUP BY t.score
"""
