"""Prepare a text corpus for training: clean, filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it
kept and ``root`` the folder of the input tables, and returns a DataFrame. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, mixing, near_duplicates, quality, toxicity
from cadence.llm.tables import read_documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean_and_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules; the others lose their failed lines."""
    kept = quality.clean_lines(docs).where("kept")
    return kept.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones among them, marks."""
    model = toxicity.fit(docs, toxicity.learning_rows(spark.read.parquet(f"{root}/labels.parquet")))
    return toxicity.score_documents(docs, model).where("predicted = 0").select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin documents until each source has its share of the words."""
    return mixing.mix(docs).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.default_vocabulary()).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", clean_and_filter),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each one stored before the next reads it."""
    docs = read_documents(spark, root)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
