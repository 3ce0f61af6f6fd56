"""Toxicity scores from subword-bag embeddings.

A word is the mean of its character n-gram vectors, a text the scaled mean of
its distinct words, and a linear softmax on top tells toxic from other texts.
Vectors and softmax are trained together. A misspelt or newly inflected insult
shares most n-grams with the known ones and so scores like them.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import broadcast_small, crc_bucket, read_documents, stored

TOKEN = re.compile(r"\w+")
GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17
#: Training takes about this many texts of each label (twice as many of label 0), of at most MAX_CHARS.
TRAIN_TEXTS = 2000
MAX_CHARS = 50_000
MAX_CACHED_WORDS = 400_000
THRESHOLD = 0.7


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams of every ``<word>``, and the place in ``words`` that each belongs to.

    The brackets mark a word's ends, so the shortest word has an n-gram too.
    """
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    grams, owners = [], []
    for n in GRAM_LENGTHS:
        places = max(len(codes) - n + 1, 0)
        key = np.full(places, n, np.uint64)
        for k in range(n):
            key = (key ^ codes[k:k + places]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        inside = word[:places] == word[n - 1:n - 1 + places]
        grams.append((key[inside] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[:places][inside])
    return np.concatenate(grams), np.concatenate(owners)


@dataclass(frozen=True)
class ToxicityModel:
    """What training leaves of the vectors and the softmax: one log-odds weight per n-gram bucket, and the bias."""

    gram_weights: np.ndarray
    bias: float


def train(texts: list[str], labels: list[int], dims: int = 4, steps: int = 90, rate: float = 0.05) -> ToxicityModel:
    """Fit n-gram vectors and softmax jointly by full-batch Adam; both labels weigh the same.

    Without texts of both labels nothing can be learned: every text then scores 0.
    """
    y = np.array(labels, dtype=np.float64)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    words: dict[str, int] = {}
    doc_at, word_at = [], []
    for k, text in enumerate(texts):
        for w in sorted(set(TOKEN.findall(text.lower()))):
            doc_at.append(k)
            word_at.append(words.setdefault(w, len(words)))
    if not words:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    doc_at, word_at = np.array(doc_at, np.int32), np.array(word_at, np.int32)
    grams, word_of_gram = word_grams(list(words))
    lengths = np.bincount(word_of_gram)
    scale = 1 / np.sqrt(np.maximum(np.bincount(doc_at, minlength=len(y)), 1))[doc_at]
    weight = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())

    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.1 / dims ** 0.5, (dims, BUCKETS)), rng.normal(0, 1, (dims, 2)), np.zeros(2)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    # The larger damping of the vectors keeps n-grams of one or two texts from being learned by heart.
    damping = [0.01 / min(y.sum(), (1 - y).sum()) ** 0.5, 1e-8, 1e-8]
    for step in range(1, steps + 1):
        vectors, softmax, bias = params
        # With two labels only the difference of the softmax columns matters, and every gradient
        # follows from one pass of the texts' errors back to the n-grams.
        direction = softmax[:, 1] - softmax[:, 0]
        of_word = np.bincount(word_of_gram, (direction @ vectors)[grams]) / lengths
        logits = np.bincount(doc_at, scale * of_word[word_at], len(y)) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - y) * weight
        of_gram = np.bincount(grams, (np.bincount(word_at, scale * error[doc_at], len(words)) / lengths)[word_of_gram], BUCKETS)
        slopes = [np.outer(direction, of_gram), np.outer(vectors @ of_gram, [-1, 1]), error.sum() * np.array([-1, 1])]
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            params[k] = params[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + damping[k])
    vectors, softmax, bias = params
    return ToxicityModel((vectors.T @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(model: ToxicityModel, texts, cache: dict[str, float]) -> list[float]:
    """Probability of label 1 per text; ``cache`` keeps word weights between calls, up to a fixed number."""
    scores = []
    for text in texts:
        found = set(TOKEN.findall(text.lower())) if text else set()
        if new := [w for w in found if w not in cache]:
            if len(cache) + len(new) > MAX_CACHED_WORDS:
                cache.clear()
                new = list(found)
            grams, owner = word_grams(new)
            cache.update(zip(new, (np.bincount(owner, model.gram_weights[grams]) / np.bincount(owner)).tolist()))
        total = math.fsum(map(cache.__getitem__, found))
        logit = model.bias + total / max(len(found), 1) ** 0.5
        scores.append(float(1 / (1 + np.exp(-np.clip(logit, -50, 50)))))
    return scores


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score column; null and empty texts get the score of a text without words."""
    cache: dict[str, float] = {}

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, (t.as_py() for t in batch), cache), pa.float64())

    return score(text)


def fit(docs: DataFrame, labels: DataFrame, train_texts: int = TRAIN_TEXTS) -> ToxicityModel:
    """Train on a bounded sample of labelled documents: at most about ``train_texts`` toxic and twice as many others.

    The sample is drawn by a hash of the id at a rate set from the label counts,
    so it doesn't grow with the corpus. Rows with a null id, text or label are
    not learned from.
    """
    marks = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    wanted = {1: train_texts, 0: 2 * train_texts}
    counts = {r["toxic"]: r["count"] for r in marks.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, wanted[1] / max(counts.get(1, 0), 1)).otherwise(wanted[0] / max(counts.get(0, 0), 1))
    chosen = stored(marks.where("toxic in (0, 1)").where(draw < share).dropDuplicates(), "toxicity-sample")
    sample = (docs.select("doc_id", "text").where(F.char_length("text") <= MAX_CHARS)
              .join(broadcast_small(chosen, 8 * train_texts), "doc_id").select("text", "toxic", "doc_id"))
    rows = sorted(((r["doc_id"], r["text"], r["toxic"]) for r in sample.collect()))
    return train([r[1] for r in rows], [r[2] for r in rows])


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on); the text alone decides.

    Columns of these names that ``docs`` already has are replaced.
    """
    scored = docs.withColumn("score", toxicity_score(model, F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def learning_rows(labels: DataFrame) -> DataFrame:
    """The labels to learn from: two thirds by crc32 of the id; the rest is held out for measuring."""
    return labels.where(crc_bucket(F.col("doc_id"), 3) != 1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with a mark on those whose labels were held out."""
    docs = read_documents(spark, root).select("doc_id", "text")
    model = fit(docs, learning_rows(spark.read.parquet(f"{root}/labels.parquet")))
    held_out = (crc_bucket(F.col("doc_id"), 3) == 1).alias("held_out")
    return score_documents(docs, model).select("doc_id", held_out, "score", "predicted")
