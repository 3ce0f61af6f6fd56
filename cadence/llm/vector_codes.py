"""Compress vectors to short codes: product quantization with exact integer k-means.

Vectors are cut into equal parts, and each part position has a codebook of its own.
The codebooks are refined in rounds of k-means that give exactly the result of
comparing every part with every entry, but compare few: each part keeps a lower bound
of its distance to its ``b`` closest entries and one outer bound for all others
(Drake and Hamerly). When entries move, the bounds shift by how far they moved, and
only entries whose bound falls below the distance to the part's own entry are measured
again, in whole numbers. The bounds are stored between rounds with the vectors, and
``b`` follows how many entries had to be measured.

Only codebooks and their sums, whose size is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import stored
from cadence.llm.vector_search import quantized

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: How many closest entries a part keeps bounds of: at first, and at least.
FIRST_BOUNDS, LEAST_BOUNDS = 24, 4
#: Vectors worked on together; a task holds distances of this many parts to all entries.
VECTORS_AT_ONCE = 4096
#: Stands for the bound of an entry that does not exist.
FAR = 1e18

#: What is stored of a vector between rounds, for its parts one after the other. ``asked``
#: is the most bounded entries that one of its parts had to measure, ``measured`` all it did.
STATE = ("vec_id long, vector array<double>, own array<int>, upper array<float>, near array<int>, "
         "lower array<float>, outer array<float>, asked int, measured long, error long")


@dataclass(frozen=True)
class Codes:
    """``rows`` with vec_id, codes and error, the codebooks (part, entry, position) and the distances measured a round."""

    rows: DataFrame
    codebooks: np.ndarray
    measured: list[int]


def _whole_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix of ``width`` columns, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(column)), lengths), place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each entry; exact for whole numbers, as all sums stay below 2^53."""
    return (points ** 2).sum(1)[:, None] + (entries ** 2).sum(1)[None, :] - 2 * points @ entries.T


def _below(x: np.ndarray) -> np.ndarray:
    """A 32-bit number that is surely not above ``x``."""
    return (x - np.abs(x) * 1e-6 - 1e-3).astype(np.float32)


def _above(x: np.ndarray) -> np.ndarray:
    return (x + np.abs(x) * 1e-6 + 1e-3).astype(np.float32)


def measure_all(points: np.ndarray, entries: np.ndarray, bounds: int) -> tuple[np.ndarray, ...]:
    """Own entry, its squared distance, the ``bounds`` next closest with their distances, and the outer bound."""
    squares = _squares(points, entries)
    own = squares.argmin(1)  # the first of equally near entries
    rows = np.arange(len(points))
    best = squares[rows, own]
    squares[rows, own] = FAR ** 2
    if len(entries) <= bounds + 1:
        near = np.argsort(squares, 1)[:, :max(len(entries) - 1, 0)]
        lower, outer = np.sqrt(np.take_along_axis(squares, near, 1)), np.full(len(points), FAR)
        missing = bounds - near.shape[1]
        return (own, best, np.pad(near, ((0, 0), (0, missing)), constant_values=-1),
                np.pad(lower, ((0, 0), (0, missing)), constant_values=FAR), outer)
    near = np.argpartition(squares, bounds, 1)[:, :bounds + 1]
    found = np.take_along_axis(squares, near, 1)
    order = np.argsort(found, 1)
    near, found = np.take_along_axis(near, order, 1), np.sqrt(np.take_along_axis(found, order, 1))
    return own, best, near[:, :-1], found[:, :-1], found[:, -1]


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, upper: np.ndarray,
             near: np.ndarray, lower: np.ndarray, outer: np.ndarray, bounds: int) -> tuple:
    """The nearest entry of each point after the entries moved by ``moved``, with shifted bounds.

    Returns (own, upper, near, lower, outer, asked, measured): the last two count, per
    point, the bounded entries in question and all distances worked out. Points whose bounds prove that
    their entry is still the nearest are not measured at all; if only bounded entries
    are in question these alone are; else all are, and the bounds are made anew.
    """
    upper = upper + moved[own]
    lower = np.where(near >= 0, lower - moved[near], FAR)
    outer = outer - moved.max(initial=0)
    near, lower, outer = _keep_closest(near, lower, outer, bounds)
    unsure = np.flatnonzero(np.minimum(lower[:, 0], outer) <= upper)
    asked, measured = np.zeros(len(points), np.int32), np.zeros(len(points), np.int64)
    measured[unsure] += 1
    exact = ((points[unsure] - entries[own[unsure]]) ** 2).sum(1)
    upper[unsure] = np.sqrt(exact) * (1 + 1e-9) + 1e-6
    asked[unsure] = (lower[unsure] <= upper[unsure][:, None]).sum(1)
    anew = outer[unsure] <= upper[unsure]
    some = ~anew & (asked[unsure] > 0)
    some, exact, full = unsure[some], exact[some], unsure[anew]
    if len(some):
        # Only entries with a bound of their own may be nearer or as near.
        row, column = np.nonzero(lower[some] <= upper[some][:, None])
        entry = near[some[row], column]
        squares = ((points[some[row]] - entries[entry]) ** 2).sum(1)
        lower[some[row], column] = np.sqrt(squares)
        measured[some] += asked[some]
        order = np.lexsort((entry, squares, row))
        first = order[np.searchsorted(row[order], np.arange(len(some)))]
        closer = (squares[first] < exact) | ((squares[first] == exact) & (entry[first] < own[some]))
        at, place = some[closer], column[first[closer]]
        # The former entry takes the place of the new one among the bounded.
        near[at, place], own[at] = own[at], near[at, place]
        lower[at, place], upper[at] = np.sqrt(exact[closer]), np.sqrt(squares[first[closer]])
    if len(full):
        measured[full] += len(entries)
        own[full], best, near[full], lower[full], outer[full] = measure_all(points[full], entries, bounds)
        upper[full] = np.sqrt(best)
    return own, upper, near, lower, outer, asked, measured


def _keep_closest(near: np.ndarray, lower: np.ndarray, outer: np.ndarray, bounds: int) -> tuple[np.ndarray, ...]:
    """Bounds in ascending order, ``bounds`` of them; those given up count for the outer bound."""
    order = np.argsort(lower, 1)
    near, lower = np.take_along_axis(near, order, 1), np.take_along_axis(lower, order, 1)
    outer = np.minimum(outer, lower[:, bounds:].min(1, initial=FAR))
    return near[:, :bounds].copy(), lower[:, :bounds].copy(), outer


def _assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, moved: np.ndarray | None, bounds: int) -> Iterator[pa.RecordBatch]:
    """The state of each vector after one assignment; without ``moved`` there is none yet."""
    parts, entries, width = codebooks.shape
    for whole in batches:
        for batch in (whole.slice(at, VECTORS_AT_ONCE) for at in range(0, len(whole), VECTORS_AT_ONCE)):
            vectors, n = _whole_vectors(batch["vector"], parts * width), len(batch)
            before = [] if moved is None else [batch[c].flatten().to_numpy().reshape(n, parts, -1)
                                               for c in ("own", "upper", "near", "lower", "outer")]
            found = []
            for p in range(parts):
                points = vectors[:, p * width:(p + 1) * width]
                if moved is None:
                    own, best, near, lower, outer = measure_all(points, codebooks[p], bounds)
                    counts = np.full(n, bounds, np.int32), np.full(n, entries, np.int64)
                    found.append((own, np.sqrt(best), near, lower, outer, *counts))
                else:
                    own, upper, near, lower, outer = (b[:, p] for b in before)
                    found.append(reassign(points, codebooks[p], moved[p], own[:, 0].copy(), upper[:, 0].astype(float), near,
                                          lower.astype(float), outer[:, 0].astype(float), bounds))
            own, upper, near, lower, outer, asked, measured = (np.stack(c, 1) for c in zip(*found))
            error = sum(((vectors[:, p * width:(p + 1) * width] - codebooks[p][own[:, p]]) ** 2).sum(1) for p in range(parts))

            def lists(values: np.ndarray, kind: type) -> pa.Array:
                size = values.size // n
                return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), pa.array(values.astype(kind).ravel()))

            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], lists(own, np.int32), lists(_above(upper), np.float32), lists(near, np.int32),
                 lists(_below(lower), np.float32), lists(_below(outer), np.float32), pa.array(asked.max(1)),
                 pa.array(measured.sum(1)), pa.array(error.astype(np.int64))],
                ["vec_id", "vector", "own", "upper", "near", "lower", "outer", "asked", "measured", "error"])


def _totals(state: DataFrame, shape: tuple[int, int, int], most_asked: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Component sums and sizes per entry, how many vectors asked for how many bounds, and all distances measured.

    Each task adds up its own vectors first, so what is shuffled depends on the
    size of the codebooks only.
    """
    parts, entries, width = shape
    sums, sizes = parts * entries * width, parts * entries

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sums + sizes + most_asked + 2, np.int64)
        for batch in batches:
            vectors = _whole_vectors(batch["vector"], parts * width).reshape(-1, parts, width).astype(np.int64)
            entry = batch["own"].flatten().to_numpy().reshape(-1, parts) + np.arange(parts) * entries
            np.add.at(total[:sums].reshape(sizes, width), entry.ravel(), vectors.reshape(-1, width))
            total[sums:sums + sizes] += np.bincount(entry.ravel(), minlength=sizes)
            total[sums + sizes:-1] += np.bincount(batch["asked"].to_numpy(), minlength=most_asked + 1)
            total[-1] += batch["measured"].to_numpy().sum()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "total"])

    summed = (state.select("vector", "own", "asked", "measured").mapInArrow(add, "cell long, total long")
              .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
    total = np.zeros(sums + sizes + most_asked + 2, np.int64)
    total[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    return (total[:sums].reshape(shape), total[sums:sums + sizes].reshape(parts, entries), total[sums + sizes:-1], int(total[-1]))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes | None:
    """Codes of every row of ``vectors`` (vec_id, vector), or None if there is no usable row.

    Components must be whole numbers, small enough for exact sums of squares in double
    precision (below 2^23 for up to 128 components a part). The codebooks start as
    the vectors of the smallest ids, are replaced ``rounds`` times by the rounded-down
    mean of their parts, and entries without parts stay. Of equally near entries the
    first is taken. Null vectors are dropped and shorter ones filled up with zeros.
    Each round is stored, so a lost executor costs at most the round at hand.
    """
    vectors = stored(vectors.where("vector is not null").select("vec_id", "vector"), "code-vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not longest:
        return None
    width = -(-longest // parts)
    first = vectors.where("vec_id is not null").orderBy("vec_id").limit(entries).toArrow().sort_by("vec_id")
    if not len(first):
        return None
    codebooks = _whole_vectors(first["vector"].combine_chunks(), parts * width).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    bounds, moved, state, measured = min(FIRST_BOUNDS, entries), None, vectors, []
    for round_ in range(rounds + 1):
        def assign(batches, codebooks=codebooks, moved=moved, bounds=bounds):
            return _assign(batches, codebooks, moved, bounds)

        state = stored(state.mapInArrow(assign, STATE), "code-bounds")
        if round_ == rounds:
            break
        sums, sizes, asked, n = _totals(state, codebooks.shape, FIRST_BOUNDS)
        measured.append(n)
        means = np.where(sizes[..., None] > 0, sums // np.maximum(sizes[..., None], 1), codebooks)
        moved, codebooks = np.sqrt(((means - codebooks) ** 2).sum(2)), means.astype(float)
        if round_:
            # As entries settle, fewer bounds do: keep what all but one in fifty vectors needed.
            enough = int(np.searchsorted(np.cumsum(asked), 0.98 * asked.sum()))
            bounds = min(bounds, max(LEAST_BOUNDS, enough))
    return Codes(state.select("vec_id", F.col("own").alias("codes"), "error"), codebooks, measured)


def hex_code(codes: Column) -> Column:
    """Two hexadecimal digits per part."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    found = compress(embeddings.select("vec_id", quantized(F.col("embedding"), SCALE).alias("vector")))
    if found is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    rows = found.rows.join(embeddings.select("vec_id", "label"), "vec_id")
    of_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", hex_code(F.col("codes")).alias("code"), "error", "label_error",
                    F.lit(codebook_digest(found.codebooks)).alias("codebooks_sha256")))
