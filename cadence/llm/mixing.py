"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of a word budget by its weight, at most ``max_repeats``
times what it holds. A document is then taken floor(rate) times, plus once more
with a probability equal to the rate's fraction, drawn from a hash of its id. A few
seeds of that hash are tried per source, and the one that comes nearest to its target is
taken, so that sources of few or very unequal documents are not left to chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.tables import WORD, broadcast_small, read_documents, stored

#: Sources beyond this number are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_SOURCES = 200_000
#: Seeds tried per source.
SEEDS = 32


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: float) -> DataFrame:
    """Target words and repetition rate per source, from rows of (source, source_size).

    Sources take the weights in turn, ordered by code point with null last. A
    source whose share exceeds ``max_repeats`` times its size is held there and
    the excess is shared among the others by weight, until no source is above.
    That fixed point is found directly: sources ordered by how soon they fill up
    are held one after the other, and the last level that fits holds for the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    so_far = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * F.lit(float(budget))
    levels = (sizes.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("total", total)
              .withColumn("held", F.coalesce(F.sum("limit").over(so_far), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0)))
              .withColumn("level", (F.col("total") - F.col("held")) / F.col("open_weight")))
    # The first source that doesn't fill up at its level sets the level of all after it.
    settled = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(whole)["level"]
    target = F.least(F.col("limit"), F.coalesce(settled * F.col("weight"), F.col("limit")))
    return (levels.withColumn("target", target)
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .select("source", "source_size", "target", "rate"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
             max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target, rate and copies: how often the mix takes each row.

    A null text has no words; sources without words have target 0 and their
    documents are taken 0 times. Null is a source of its own. Rows equal in
    doc_id draw alike; rows without an id draw by their text. Columns of these
    names that ``docs`` already has are replaced. The sizes are summed per
    source before any shuffle, so a hot source costs one row per task.
    """
    added = ["size", "source_size", "target", "rate", "copies"]
    docs = docs.drop(*added).withColumn("size", n_words(F.col("text")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = stored(source_targets(sizes, weights, budget, max_repeats), "mix-rates")
    rates = rates.withColumnRenamed("source", "_source")

    def copies(tried: Column | int) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(seed) + tried, F.coalesce(F.col("doc_id").cast("string"), F.col("text"))), F.lit(1 << 40)) / float(1 << 40)
        whole = F.floor("rate")
        return (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")

    def placed(rates: DataFrame) -> DataFrame:
        return docs.join(broadcast_small(rates, MAX_BROADCAST_SOURCES), docs["source"].eqNullSafe(F.col("_source")), "left")

    taken = placed(rates).groupBy("_source").agg(*[F.sum(F.col("size") * copies(k)).alias(f"_{k}") for k in range(SEEDS)])
    rates = rates.join(taken.withColumnRenamed("_source", "_own"), F.col("_source").eqNullSafe(F.col("_own"))).drop("_own")
    off = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("by"), F.lit(k).alias("tried")) for k in range(SEEDS)]))
    rates = stored(rates.select("_source", "source_size", "target", "rate", off["tried"].alias("_tried")), "mix-seeds")
    return placed(rates).withColumn("copies", copies(F.col("_tried"))).drop("_source", "_tried")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as its plan says, with the columns of ``docs``."""
    planned = plan_mix(docs, **options)
    repeated = planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.where("copies > 0").select(*docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    planned = plan_mix(read_documents(spark, root).select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))
