"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Documents with equal shingle sets are folded into one representative first.
Representatives that agree on a band of their signatures meet in a bucket, where
every one is compared with the bucket's least id. Buckets whose members then
still belong to different groups are compared in full, in blocks, and only one
link per pair of groups leaves a block. So no link between different texts is
lost, and no group's pairs are ever listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.shingles import band_keys, shingle_set, similar, superminhash
from cadence.llm.tables import broadcast_small, read_documents, stored
from cadence.operators.graph import connected_components

SIMILAR_PERCENT = 75
#: 32 bands of 4 values: two texts at the similarity bound miss each other once in 190,000 times.
BANDS, BAND_ROWS = 32, 4
#: Elements whose signatures are worked out together; bounds a task's memory.
ELEMENTS_AT_ONCE = 200_000
#: Shingles and rows that one side of a block comparison may hold; memory grows with the square of the rows.
BLOCK_SHINGLES, BLOCK_ROWS = 150_000, 1_500
MAX_BROADCAST_IDS = 1_000_000


def _features(text: Column) -> Column:
    """Struct of set size, fingerprint of the whole set and band keys."""

    @F.arrow_udf("struct<n_shingles: long, fingerprint: binary, bands: array<long>>")
    def features(batch: pa.Array) -> pa.Array:
        import hashlib

        sizes, prints, keys, waiting, held = [], [], [], [], 0

        def flush():
            nonlocal waiting, held
            if waiting:
                keys.append(band_keys(superminhash(waiting, BANDS * BAND_ROWS), BAND_ROWS))
            waiting, held = [], 0

        for value in batch:
            found = shingle_set(value.as_py())
            sizes.append(len(found))
            prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            waiting.append(found)
            held += len(found)
            if held >= ELEMENTS_AT_ONCE:
                flush()
        flush()
        values = np.concatenate(keys).astype(np.int64).ravel() if keys else np.empty(0, np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(values))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), bands],
                                          ["n_shingles", "fingerprint", "bands"])

    return features(text)


def _similar_texts(a: Column, b: Column, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similar(shingle_set(x.as_py()), shingle_set(y.as_py()), percent) for x, y in zip(a, b)], pa.bool_())

    return verify(a, b)


def joining_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs of similar sets that join different groups, one for each merge (union-find).

    Only sets outside the largest group are compared with all others, by counting
    shared elements as a product of 0/1 matrices, some thousand elements at a time.
    """
    names, group = np.unique(groups, return_inverse=True)
    minor = np.flatnonzero(group != np.bincount(group).argmax())
    sizes = np.array([len(s) for s in sets])
    elements, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.cumsum(count > 1) - 1
    of_shared = count[column] > 1
    column, owner = shared[column[of_shared]], owner[of_shared]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    overlap, width = np.zeros((len(minor), len(sets))), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[at], column[at] - start] = 1
        overlap += present[minor] @ present.T
    linked = (100 * overlap >= percent * (sizes[minor][:, None] + sizes[None, :] - overlap)) & (overlap > 0)
    parent = list(range(len(names)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for i, j in zip(*np.nonzero(linked & (group[minor][:, None] != group[None, :]))):
        a, b = root(group[minor[i]]), root(group[j])
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((int(minor[i]), int(j)))
    return links


def comparison_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (key, one, two, id, component): who is compared with whom in buckets that hold several groups.

    Rows that were compared with everyone already, the bucket's pivot, stay out.
    A bucket is cut into blocks of bounded text and rows, and each pair of blocks
    is a task of its own, so any two rows of a bucket meet.
    """
    others = members.where("id != pivot").join(components, "id").select("key", "id", "component", "n_shingles")
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_ROWS))
    mixed = (others.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), blocks.alias("_blocks"))
             .where("_a != _b").select("key", "_blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    return (others.join(mixed, "key").withColumn("_block", block)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select("key", F.least("_block", "_other").alias("one"), F.greatest("_block", "_other").alias("two"),
                    "id", "component"))


def _remaining_links(members: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between groups that still share a bucket, by comparing the bucket's members in full."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        if rows["component"].nunique() < 2:
            return pd.DataFrame({"src": ids[:0], "dst": ids[:0]})
        links = joining_links(rows["component"].to_numpy(), [shingle_set(t) for t in rows["text"]], percent)
        return pd.DataFrame({"src": ids[[a for a, _ in links]], "dst": ids[[b for _, b in links]]})

    return comparison_blocks(members, components).join(texts, "id").groupBy("key", "one", "two").applyInPandas(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their shingle sets share ``percent`` per cent of
    their union (75 or more: the bands are laid out for that). component_id is
    the least doc_id reachable over links, and kept marks the document that bears
    it. Documents without words are linked with nothing. Rows of one doc_id count
    as one document and are kept or dropped together; rows without an id have no
    component and are kept.
    """
    docs = docs.select("doc_id", "text")
    features = stored(docs.withColumn("_f", _features(F.col("text"))).select("doc_id", "_f.*"), "shingle-features")
    folded = stored(features.where("n_shingles > 0 and doc_id is not null").groupBy("fingerprint")
                    .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("_r"))
                    .select("fingerprint", F.col("_r.doc_id").alias("id"), "_r.n_shingles", "_r.bands"), "shingle-sets")
    keys = folded.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    members = stored(keys.join(shared, "key"), "shingle-buckets")
    involved = members.select("id").distinct()
    texts = stored(docs.withColumnRenamed("doc_id", "id")
                   .join(broadcast_small(stored(involved, "shingle-involved"), MAX_BROADCAST_IDS), "id", "left_semi"),
                   "shingle-texts")
    pairs = members.where("id != pivot").select("id", "pivot").distinct()
    links = stored(pairs.join(texts, "id").withColumnRenamed("text", "_text")
                   .join(texts.select(F.col("id").alias("pivot"), "text"), "pivot")
                   .where(_similar_texts(F.col("_text"), F.col("text"), percent))
                   .select(F.col("id").alias("src"), F.col("pivot").alias("dst")), "shingle-links")
    found = stored(connected_components(texts.select("id").distinct(), links), "shingle-components")
    # Between the groups found so far only: their own members are settled.
    more = stored(_remaining_links(members, found, texts, percent), "shingle-more-links")
    group = found.select(F.col("id").alias("src"), F.col("component").alias("_src"))
    between = (more.join(group, "src").join(group.toDF("dst", "_dst"), "dst")
               .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    merged = connected_components(found.select(F.col("component").alias("id")).distinct(), between)
    final = found.join(merged.toDF("component", "_least"), "component").select("id", F.col("_least").alias("component"))
    classes = folded.select("fingerprint", "id").join(final, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("_class"))
    return (features.select("doc_id", "n_shingles", "fingerprint").join(classes, "fingerprint", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("_class")).otherwise(F.col("doc_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` without the documents that near_duplicates doesn't keep."""
    dropped = stored(near_duplicates(docs, percent).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct(),
                     "near-duplicates")
    return docs.join(broadcast_small(dropped, MAX_BROADCAST_IDS), docs["doc_id"] == F.col("_dropped"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of each group to keep."""
    return near_duplicates(read_documents(spark, root))
