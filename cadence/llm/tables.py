"""Helpers shared by the text operators: stored steps and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import session

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

stored = session.stored


def broadcast_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` as it is.

    ``df`` should be stored, so that counting it costs next to nothing.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it.

    Without this the optimizer may put the value's expression in each place, even
    inside a loop over its own elements.
    """
    return F.transform(F.array(value), body)[0]


def crc_bucket(key: Column, buckets: int) -> Column:
    """crc32 of the key as text, modulo ``buckets``: a split that never changes between runs."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/pages.parquet")
