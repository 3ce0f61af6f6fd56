"""URL filter: host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small labelled URL table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import read_pages
from cadence.llm.url_labels import LABELLED_URLS

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
#: (verdict, host, path): a rule fits the host and its subdomains where the path starts with the rule's.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for texts without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1], r[2]))
    fits = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in ordered]
    return F.coalesce(*fits)


def grams(text: Column, mark: str) -> Column:
    """Character n-grams of ``text``, marked so that those of host and path stay apart."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*[of_length(n) for n in GRAM_LENGTHS])


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_grams", F.concat(grams(F.concat(F.lit("."), F.col("host"), F.lit(".")), "h:"), grams(F.col("path"), "p:")))


def labelled_urls(spark: SparkSession, lines: str = LABELLED_URLS) -> DataFrame:
    """The labelled table as rows (url, label) from lines of ``label url``; label 1 means block."""
    rows = spark.range(1).select(F.explode(F.split(F.lit(lines.strip()), r"\s*\n\s*")).alias("line"))
    return rows.select(F.split("line", r"\s+")[1].alias("url"), (F.split("line", r"\s+")[0] == "block").cast("double").alias("label"))


def fit(labelled: DataFrame) -> PipelineModel:
    """Train on rows (url, label); the table is meant to be small."""
    host, path = url_parts(F.col("url"))
    urls = _with_grams(labelled.select("label", host.alias("host"), path.alias("path"))).coalesce(1)
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_p", rawPredictionCol="_raw",
                                    predictionCol="_prediction", regParam=0.003, maxIter=60, standardization=False)
    return Pipeline(stages=[hashed, regression]).fit(urls)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = RULES,
               threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (allow or block).

    The longest fitting rule decides; without one, score does, the probability
    that the URL is unwanted. Null and unreadable URLs have an empty host and
    path and are allowed. Columns of these names that ``pages`` already has are replaced.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.withColumn("host", host).withColumn("path", path)
    ruled = parted.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(_with_grams(ruled)).withColumn("score", vector_to_array("_p")[1])
    learned = F.when((F.col("score") >= threshold) & (F.col("host") != ""), "block").otherwise("allow")
    return (scored.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce(F.col("_rule.verdict"), learned))
            .drop("_rule", "_grams", "_features", "_raw", "_p", "_prediction"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = judge_urls(read_pages(spark, root).select("page_id", "url"), fit(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
