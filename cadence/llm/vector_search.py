"""Exact top-k inner-product search over a pivot-distance index.

Vectors get one more component that brings all to the same length, which turns
the largest inner product into the smallest distance. Each vector is keyed by its
nearest pivot and its distance from it. Sorted by that key, the rows are cut into
rings around the pivots. A query searches outward: by the triangle inequality a
ring holds nothing nearer than the gap between its distances and the query's, so the
rings with small gaps come first, and it stops where the gap exceeds the distance
of its k-th best match. Queries stay distributed and are joined to the rings they reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.tables import stored

PIVOTS = 32
#: Pivots are placed by, and queries first compared with, about this many vectors.
SAMPLE_VECTORS = 4096
#: Most rows of a ring.
RING_ROWS = 4096
#: How far each step searches, as a share of the distance of a query's k-th best match so far. The last must be 1.
STEPS = (0.5, 1.0)
#: Rings are compared with about this many queries in one task, and copied for more.
QUERY_PART = 50_000
#: Queries that are multiplied with a ring at once.
QUERY_ROWS = 512


@dataclass(frozen=True)
class Index:
    """Rows (ring, vec_id, vector), rings (ring, pivot, near, far, n_rows), and what a search has to know of them."""

    rows: DataFrame
    rings: DataFrame
    pivots: np.ndarray
    length2: float
    sample_ids: np.ndarray
    sample: np.ndarray


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; missing components are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None, :] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, length2: float) -> np.ndarray:
    return np.hstack([vectors, np.sqrt(np.maximum(length2 - (vectors ** 2).sum(1, keepdims=True), 0))])


def _place_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """A few rounds of k-means over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(5):
        nearest = _distances(points, centres).argmin(1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(0)
    return centres


def build_index(vectors: DataFrame, pivots: int = PIVOTS) -> Index | None:
    """Index every row of ``vectors`` (vec_id, vector) without a null; None if there is no such row.

    Components must be whole numbers small enough for exact sums in double
    precision. Shorter vectors count as filled up with zeros. Equal vectors may
    share a ring of any size: the sort key ends with the id, so they still spread over tasks.
    """
    vectors = stored(vectors.where("vec_id is not null and vector is not null"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, length2, n = vectors.agg(F.max(F.size("vector")), F.max(square), F.count(F.lit(1))).first()
    if not n:
        return None
    draw = F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(1 << 30)) * float(n) < float(SAMPLE_VECTORS << 30)
    chosen = vectors.where(draw).toArrow().sort_by("vec_id") if n > SAMPLE_VECTORS else vectors.toArrow().sort_by("vec_id")
    sample = _matrix(chosen["vector"].combine_chunks(), width)
    centres = _place_pivots(_lifted(sample, length2), pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(_lifted(_matrix(batch["vector"], width), length2), centres)
            nearest = distances.argmin(1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(nearest.astype(np.int32)),
                                              pa.array(distances[np.arange(len(nearest)), nearest])],
                                             ["vec_id", "vector", "pivot", "distance"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            row = np.arange(len(batch))
            starts = np.diff(batch["pivot"].to_numpy(), prepend=-1) != 0
            rings = first + np.cumsum(starts | (row % RING_ROWS == 0))
            first = rings[-1] if len(rings) else first
            yield pa.RecordBatch.from_arrays([pa.array(rings), *batch.columns], ["ring", *batch.schema.names])

    columns = "vec_id long, vector array<double>, pivot int, distance double"
    keyed = vectors.mapInArrow(key, columns)
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    rows = stored(ordered.mapInArrow(cut, f"ring long, {columns}"), "vector-index")
    rings = rows.groupBy("ring", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count(F.lit(1)).alias("n_rows"))
    return Index(rows.select("ring", "vec_id", "vector"), stored(rings, "vector-rings"), centres, length2, chosen["vec_id"].to_numpy(), sample)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best matches of each query: score descending, then id ascending."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[keep], score[keep]


def place_queries(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """Each query with its distances from the pivots and, from the sample, a floor for its k-th best score."""
    sample_ids, sample, pivots = index.sample_ids, index.sample, index.pivots

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"], sample.shape[1])
                scores = vectors @ sample.T
                scores[ids[:, None] == sample_ids[None, :]] = -np.inf
                floor = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                away = _distances(np.hstack([vectors, np.zeros((len(ids), 1))]), pivots)
                yield pa.RecordBatch.from_pydict({"query_id": ids, "vector": batch["vector"], "length2": (vectors ** 2).sum(1),
                                                  "away": list(away), "floor": floor, "searched": np.full(len(ids), -1.0)})

    placed = queries.select("vec_id", "vector").mapInArrow(
        place, "query_id long, vector array<double>, length2 double, away array<double>, floor double, searched double")
    return stored(placed, "vector-queries")


def _radius(index: Index) -> Column:
    """No match better than the floor is farther away than this; the slack covers rounding."""
    square = F.greatest(F.col("length2") + index.length2 - 2 * F.col("floor"), F.lit(0.0))
    return F.sqrt(square * (1 + 1e-9) + 1e-3)


def visits(index: Index, queries: DataFrame, share: float = 1.0) -> DataFrame:
    """Queries with each ring that they reach within ``share`` of their radius and have not searched yet."""
    gap = F.greatest(F.col("at") - F.col("far"), F.col("near") - F.col("at"), F.lit(0.0))
    return (queries.select("query_id", "vector", "floor", "searched", (_radius(index) * share).alias("radius"), F.posexplode("away").alias("pivot", "at"))
            .join(index.rings, "pivot").where((gap > F.col("searched")) & (gap <= F.col("radius")))
            .select("ring", "n_rows", "query_id", "vector", "floor"))


def _matches(index: Index, reached: DataFrame, parts: int, k: int) -> DataFrame:
    """The k best matches of each query in each ring that it reaches, if they attain its floor."""
    width = index.sample.shape[1]
    asked = reached.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    rows = index.rows.join(asked.select("ring", "part").distinct(), "ring")
    both = (rows.select("ring", "part", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vector", F.lit(0.0).alias("floor"))
            .union(asked.select("ring", "part", F.lit(True), "query_id", "vector", "floor")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A ring's rows come before its queries, so only the ring is held.
        current, ids, vectors = None, np.empty(0, np.int64), np.empty((0, width))
        for batch in batches:
            keys = np.stack([batch["ring"].to_numpy(), batch["part"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)], 1)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start == end:
                    continue
                ring, part, asks = keys[start]
                some = batch.slice(start, end - start)
                if not asks:
                    more = some["id"].to_numpy(), _matrix(some["vector"], width)
                    same = current == (ring, part)
                    ids, vectors = (np.concatenate([ids, more[0]]), np.vstack([vectors, more[1]])) if same else more
                    current = ring, part
                    continue
                for first in range(0, len(some), QUERY_ROWS):
                    queries = some.slice(first, QUERY_ROWS)
                    query_ids, floor = queries["id"].to_numpy(), queries["floor"].to_numpy()
                    scores = _matrix(queries["vector"], width) @ vectors.T
                    query, row = np.nonzero(scores >= floor[:, None])
                    other = ids[row] != query_ids[query]
                    query, row = query[other], row[other]
                    query, found, score = _best(query, ids[row], scores[query, row], k)
                    yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": found, "score": score.astype(np.int64)})

    return (both.repartition("ring", "part").sortWithinPartitions("ring", "part", "asks")
            .mapInArrow(compare, "query_id long, vec_id long, score long"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(index: Index, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores of each query over all indexed rows but those with its own id.

    Columns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    ``queries`` has vec_id and vector; a repeated query id counts once.
    """
    queries = place_queries(index, queries.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]), k)
    parts = 1 + queries.count() // QUERY_PART
    found = None
    for share in STEPS:
        step = stored(_matches(index, visits(index, queries, share), parts, k), "vector-matches")
        found = step if found is None else found.union(step)
        if share < 1:
            kth = _ranked(found, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
            queries = stored(queries.withColumn("searched", _radius(index) * share).join(kth, "query_id", "left")
                             .withColumn("floor", F.greatest("floor", "kth")).drop("kth"), "vector-queries")
    return _ranked(found, k)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return search(index, index.rows.where("vec_id % 50 = 0"))


#: What nearest_vectors returns, for DuckDB over the view embeddings.
NEAREST_VECTORS_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS q FROM embeddings
           WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND len(embedding) > 0
             AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (SELECT a.vec_id AS query_id, b.vec_id, list_inner_product(a.q, b.q)::BIGINT AS score
           FROM v a JOIN v b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
