"""Summaries of the automation scores: outcomes, distribution, top accounts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from cadence.operators.timing import AUTOMATION_SCORE_CTES


def status_counts(scores: DataFrame) -> DataFrame:
    """Accounts and mean score per analysis outcome."""
    return scores.groupBy("status").agg(F.count(F.lit(1)).alias("n_accounts"), F.avg("score").alias("mean_score"))


def _scored(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("status") == "scored")


def score_distribution(scores: DataFrame) -> DataFrame:
    """Scored accounts per tenth of the score; 1.0 falls in the top bin, 0.9."""
    b = F.least(F.floor(F.col("score") * 10), F.lit(9)) / F.lit(10.0)
    return _scored(scores).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_accounts"))


def top_suspicious_accounts(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` scored accounts with the highest scores (then most posts, then name).

    A global top-n: Spark plans it as a per-partition top-n followed by a
    single merge of at most ``n`` rows per partition, never a full sort.
    """
    top = (_scored(scores).orderBy(F.col("score").desc(), F.col("n_posts").desc(), F.col("account").asc())
           .limit(n))
    w = Window.orderBy(F.col("score").desc(), F.col("n_posts").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).alias("rank"), "account", "score", "n_posts")


def approx_score_quantiles(scores: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of the scores of scored accounts (``percentile_approx``).

    The estimate is always one of the observed scores; with ``accuracy``
    10^5 its rank error is at most 1e-5 of the count.
    """
    agg = _scored(scores).agg(F.percentile_approx("score", list(qs), accuracy).alias("_q"))
    rows = agg.select(F.posexplode_outer(F.col("_q")).alias("_i", "score"))
    qcol = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
    filled = rows.select(qcol.alias("q"), "score")
    # When no account is scored the sketch is NULL: still one row per q, with NULL.
    grid = scores.sparkSession.createDataFrame([(float(q),) for q in qs], "q double")
    return grid.join(filled, "q", "left").select("q", "score")


# --- expected results in DuckDB SQL ---


STATUS_COUNTS_SQL = f"""
WITH {AUTOMATION_SCORE_CTES}
SELECT status, count(*) AS n_accounts, avg(score) AS mean_score FROM scores GROUP BY status
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH {AUTOMATION_SCORE_CTES}
SELECT least(floor(score * 10), 9) / 10.0 AS bin, count(*) AS n_accounts
FROM scores WHERE status = 'scored' GROUP BY 1
"""

TOP_SUSPICIOUS_ACCOUNTS_SQL = f"""
WITH {AUTOMATION_SCORE_CTES}
SELECT CAST(row_number() OVER (ORDER BY score DESC, n_posts DESC, account ASC) AS INTEGER) AS rank,
       account, score, n_posts
FROM scores WHERE status = 'scored'
ORDER BY rank LIMIT 100
"""
