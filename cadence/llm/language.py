"""Language identification by rank order of character n-grams.

A language's profile is the list of its most frequent n-grams. A document gets
such a list too, and the language whose list orders the n-grams most alike wins:
the out-of-place distance sums how far each n-gram stands from its place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.tables import broadcast_small, crc_bucket, read_documents, stored

PROFILE_SIZE = 400
#: Profiles are learned from about this many documents of each language.
TRAIN_TEXTS = 3000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters in ``text`` and their counts.

    Letters count in lower case, all else is a word break. Three code points of
    21 bits fill an integer, so n-grams are exact, not hashed.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.int64)
    codes = np.concatenate([[32], codes, [32]])
    codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)]
    letter = codes != 32
    pairs = (codes[:-1] << 21 | codes[1:])[letter[:-1] | letter[1:]]
    triples = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[letter[1:-1]]
    return np.unique(np.concatenate([codes[letter], pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


class Profiles:
    """Rank-order profiles of several languages, laid out for lookups of many n-grams at once."""

    def __init__(self, ranks: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size = size
        self.names = sorted(ranks)
        self.grams = [np.sort(np.array(ranks[n], np.int64)) for n in self.names]
        self.places = [np.argsort(np.array(ranks[n], np.int64), kind="stable") for n in self.names]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and similarity (0 to 1); ``und`` and 0 without letters or profiles. Ties go to the first name."""
        if not text or not self.names:
            return UNKNOWN, 0.0
        grams, counts = gram_counts(text)
        if not len(grams):
            return UNKNOWN, 0.0
        mine = ranked(grams, counts, self.size)
        own = np.arange(len(mine))
        distances = []
        for known, places in zip(self.grams, self.places):
            at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
            distances.append(int(np.where(known[at] == mine, np.abs(places[at] - own), self.size).sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (self.size * len(mine))


def learn_profiles(docs: DataFrame, train_texts: int = TRAIN_TEXTS, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages named in ``docs.lang``, from about ``train_texts`` documents of each.

    The sample is drawn by a hash of the id at a rate set from each language's
    row count, so rare languages are learned from all they have. Rows with a
    null text or lang are not learned from.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = stored(known.groupBy("lang").count(), "language-counts")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(broadcast_small(counts, 10_000), "lang").where(draw * F.col("count") < train_texts).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                text = "\n".join(batch["text"].take(pa.array(np.flatnonzero(langs == lang))).to_pylist())
                grams, n = gram_counts(text)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n})

    summed = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = summed.withColumn("place", order).where(F.col("place") <= size).select("lang", "place", "gram").collect()
    ranks: dict[str, list[int]] = {}
    for r in sorted(top):
        ranks.setdefault(r["lang"], []).append(r["gram"])
    return Profiles(ranks, size)


def language_of(profiles: Profiles, text: Column) -> Column:
    """Struct column (lang, score) of the closest profile."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batch: pa.Array) -> pa.Array:
        found = [profiles.predict(t.as_py()) for t in batch]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with lang_pred and score; the text alone decides. Columns of these names are replaced."""
    found = docs.withColumn("_found", language_of(profiles, F.col("text")))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, root).select("doc_id", "text", "lang")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.drop("lang"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
