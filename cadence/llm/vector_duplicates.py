"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the vectors in halves by their projection on a random direction, again
and again, until a leaf is small enough to compare in full. Vectors close to a cut go
to both sides, and several trees with other directions catch what one tree parts. Pairs
found in a leaf are united to groups at once, so no leaf lists its pairs.

The links of each vector are then counted within its group, where all of them are. What
lies within half the linking angle of the group's centre is linked with all that does,
whatever its number; only the vectors further out are compared one by one, in blocks.
A crowd of near copies therefore costs no more than its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tables import stored
from cadence.operators.graph import connected_components

SIMILARITY = 0.9
#: Vectors that a leaf may hold, and that each side of a block comparison may.
LEAF_VECTORS = 1000
#: Cuts made in one pass over the data; each pass turns a node into up to 2^CUTS nodes.
CUTS = 6
#: Share of the vectors on each side of a cut that goes to the other side too.
SPILL = 0.05
#: Vectors per node that its cuts are placed by.
SAMPLE_PER_NODE = 2000
#: How likely a cut leaves a pair together that is just similar enough, and how few such pairs all trees may miss.
TOGETHER, MISSED = 0.93, 0.001


def trees_needed(n_vectors: int, leaf: int = LEAF_VECTORS) -> int:
    """Trees until a pair at the bound of similarity is missed by all of them once in a thousand times."""
    depth = max(0, math.ceil(math.log2(max(n_vectors, 1) / leaf)))
    return 1 if not depth else math.ceil(math.log(MISSED) / math.log(1 - TOGETHER ** depth))


def _unit_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, scaled to length 1 in double precision; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(column)), lengths), place] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)  # first, so that no square is too large or small
    return out / np.sqrt((out ** 2).sum(1, keepdims=True))


def _projections(ids: np.ndarray, units: np.ndarray, tree: int, level: int) -> np.ndarray:
    """Position of each vector along the next CUTS directions of a tree.

    A trace of the id is added, so that equal vectors can be cut apart as well.
    """
    directions = np.random.default_rng([tree, level]).standard_normal((units.shape[1], CUTS))
    trace = ((ids.astype(np.uint64)[:, None] + np.arange(1, CUTS + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return units @ directions + trace.astype(float) * 1e-13


def place_cuts(positions: np.ndarray, expected: float, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the zones of the cuts of one node begin and end, as a heap, from a sample of its vectors.

    ``expected`` is how many vectors each one of the sample stands for. Nodes that are
    small enough are cut no further: all their vectors go to the first child.
    """
    low, high = np.full(2 ** CUTS - 1, np.inf), np.full(2 ** CUTS - 1, np.inf)
    inside = {0: np.arange(len(positions))}
    for at in range(2 ** CUTS - 1):
        rows = inside.pop(at, np.empty(0, int))
        if len(rows) < 2 or len(rows) * expected <= leaf:
            continue
        values = positions[rows, int(math.log2(at + 1))]
        low[at], middle, high[at] = np.quantile(values, [0.5 - SPILL, 0.5, 0.5 + SPILL])
        inside[2 * at + 1], inside[2 * at + 2] = rows[values <= middle], rows[values > middle]
    return low, high


def _descend(positions: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child) for each place a row ends in; ``low`` and ``high`` hold the cuts of each row's node."""
    row, at = np.arange(len(positions)), np.zeros(len(positions), int)
    for cut in range(CUTS):
        value = positions[row, cut]
        left, right = value <= high[row, at], value >= low[row, at]
        row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
    return row, at - (2 ** CUTS - 1)


def _split(rows: DataFrame, level: int, trees: int, width: int, n_rows: int, n_nodes: int, leaf: int) -> DataFrame:
    """``rows`` (node, vec_id, vector) moved CUTS levels down, those near a cut to both sides."""
    share = min(1.0, SAMPLE_PER_NODE * n_nodes / n_rows)
    # The tree is the root that a node's number started from.
    rows = rows.withColumn("tree", (F.shiftright("node", CUTS * level)).cast("int"))

    def fit(table: pa.Table) -> pa.Table:
        positions = _projections(table["vec_id"].to_numpy(), _unit_rows(table["vector"], width), table["tree"][0].as_py(), level)
        low, high = place_cuts(positions, 1 / share, leaf)
        return pa.table({"node": table["node"][:1], "low": [low.tolist()], "high": [high.tolist()]},
                        schema=pa.schema([("node", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, ids, tree = _unit_rows(batch["vector"], width), batch["vec_id"].to_numpy(), batch["tree"].to_numpy()
            low, high = (batch[c].flatten().to_numpy().reshape(len(batch), -1) for c in ("low", "high"))
            for t in np.unique(tree):
                of_tree = np.flatnonzero(tree == t)
                row, child = _descend(_projections(ids[of_tree], units[of_tree], int(t), level), low[of_tree], high[of_tree])
                moved = batch.select(["node", "vec_id", "vector"]).take(pa.array(of_tree[row]))
                node = pa.array((moved["node"].to_numpy() << CUTS) + child)
                yield pa.RecordBatch.from_arrays([node, moved["vec_id"], moved["vector"]], ["node", "vec_id", "vector"])

    draw = F.pmod(F.xxhash64("vec_id", "node"), F.lit(1 << 30)) < int(share * (1 << 30))
    cuts = stored(rows.where(draw).groupBy("node").applyInArrow(fit, "node long, low array<double>, high array<double>"), "vector-cuts")
    return rows.join(cuts, "node").mapInArrow(move, "node long, vec_id long, vector array<float>")


def _united(units: np.ndarray, ids: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(id, least id of its group) for all but the least of each group of linked vectors."""
    linked = units @ units.T >= similarity
    some = np.flatnonzero(linked.sum(1) > 1)
    linked, ids = linked[np.ix_(some, some)], ids[some]
    order = np.argsort(ids)
    linked, ids = linked[np.ix_(order, order)], ids[order]
    group, before = np.arange(len(ids)), None
    while before is None or (group != before).any():
        before = group
        group = np.where(linked, group[None, :], len(ids)).min(1, initial=len(ids))
        group = group[group]
    rest = group != np.arange(len(ids))
    return ids[rest], ids[group[rest]]


def forest_links(vectors: DataFrame, width: int, n_vectors: int, similarity: float, leaf: int) -> DataFrame:
    """Links (src, dst) that unite the vectors which some leaf of some tree finds similar."""
    trees = trees_needed(n_vectors, leaf)
    open_rows = vectors.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees))).alias("node"), "vec_id", "vector")
    n_rows, n_nodes, level, links = n_vectors * trees, trees, 0, None

    def compare(table: pa.Table) -> pa.Table:
        src, dst = _united(_unit_rows(table["vector"], width), table["vec_id"].to_numpy(), similarity)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    while True:
        if n_rows > n_nodes * leaf or level:
            open_rows = stored(_split(open_rows, level, trees, width, n_rows, n_nodes, leaf), "vector-leaves")
            level += 1
        sizes = stored(open_rows.groupBy("node").agg(F.count(F.lit(1)).alias("_n")), "vector-leaf-sizes")
        large = sizes.where(F.col("_n") > 2 * leaf)
        leaves = open_rows.join(large, "node", "left_anti")
        found = stored(leaves.groupBy("node").applyInArrow(compare, "src long, dst long").distinct(), "vector-links")
        links = found if links is None else links.union(found)
        n_nodes, n_rows = large.agg(F.count(F.lit(1)), F.sum("_n")).first()
        if not n_nodes:
            return links
        open_rows = open_rows.join(large.select("node"), "node", "left_semi")


def _centres(members: DataFrame, width: int) -> DataFrame:
    """(component, centre): the sum of each group's unit vectors, added up per batch before the shuffle."""
    def add(names: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
        found, place = np.unique(names, return_inverse=True)
        total = np.zeros((len(found), width))
        np.add.at(total, place, values)
        return pa.array(found), pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * width), pa.array(total.ravel()))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*add(batch["component"].to_numpy(), _unit_rows(batch["vector"], width))], ["component", "centre"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:  # ordered by component, so only the last one can go on in the next batch
            names, sums = batch["component"].to_numpy(), batch["centre"].flatten().to_numpy().reshape(-1, width)
            if held is not None:
                names, sums = np.concatenate([held[0], names]), np.vstack([held[1], sums])
            last = names == names[-1]
            if (~last).any():
                yield pa.RecordBatch.from_arrays([*add(names[~last], sums[~last])], ["component", "centre"])
            held = names[-1:], sums[last].sum(0, keepdims=True)
        if held is not None:
            yield pa.RecordBatch.from_arrays([*add(*held)], ["component", "centre"])

    schema = "component long, centre array<double>"
    return (members.select("component", "vector").mapInArrow(partial, schema)
            .repartition("component").sortWithinPartitions("component").mapInArrow(whole, schema))


def links_within(members: DataFrame, width: int, similarity: float, block: int) -> DataFrame:
    """(vec_id, n_links) of ``members`` (vec_id, vector, component), whose links all lie within their component."""
    half = math.cos(math.acos(similarity) / 2) + 1e-9

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre = batch["centre"].flatten().to_numpy().reshape(-1, width)
            length = np.sqrt((centre ** 2).sum(1))
            inner = (_unit_rows(batch["vector"], width) * centre).sum(1) >= half * np.maximum(length, 1e-9)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], batch["component"], pa.array(inner & (length > 1e-9))],
                                             ["vec_id", "vector", "component", "inner"])

    judged = stored(members.join(_centres(members, width), "component").select("vec_id", "vector", "component", "centre")
                    .mapInArrow(judge, "vec_id long, vector array<float>, component long, inner boolean"), "vector-members")
    sizes = stored(judged.groupBy("component").agg(F.count(F.lit(1)).alias("_n"), F.count_if("inner").alias("_inner")), "vector-group-sizes")
    sure = judged.where("inner").join(sizes, "component").select("vec_id", (F.col("_inner") - 1).alias("n"))

    # Outer vectors against all of their group, block by block.
    mixed = sizes.where("_n > _inner").select("component", F.ceil((F.col("_n") - F.col("_inner")) / block).alias("_outer_blocks"),
                                              F.ceil(F.col("_n") / block).alias("_blocks"))
    placed = judged.join(mixed, "component").withColumn("_h", F.xxhash64("vec_id"))
    own, other = F.pmod("_h", F.col("_outer_blocks")), F.pmod("_h", F.col("_blocks"))

    def each(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ["component", "one", "two", "vec_id", "vector", "inner", "outer_side"]
    one_side = placed.where("not inner").withColumn("one", own).withColumn("two", each("_blocks")).withColumn("outer_side", F.lit(True))
    two_side = placed.withColumn("two", other).withColumn("one", each("_outer_blocks")).withColumn("outer_side", F.lit(False))

    def count(table: pa.Table) -> pa.Table:
        units, ids = _unit_rows(table["vector"], width), table["vec_id"].to_numpy()
        side, inner = table["outer_side"].to_numpy(), table["inner"].to_numpy()
        linked = (units[side] @ units[~side].T >= similarity) & (ids[side][:, None] != ids[~side][None, :])
        # An inner vector's links with outer ones are counted here, its others are known.
        return pa.table({"vec_id": np.concatenate([ids[side], ids[~side & inner]]),
                         "n": np.concatenate([linked.sum(1), linked.sum(0)[inner[~side]]]).astype(np.int64)})

    compared = (one_side.select(*columns).union(two_side.select(*columns)).groupBy("component", "one", "two")
                .applyInArrow(count, "vec_id long, n long"))
    return sure.union(compared).groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, leaf: int = LEAF_VECTORS) -> DataFrame:
    """Per id of ``vectors`` (vec_id, vector): n_links, component_id and kept.

    Vectors are linked if their cosine, in double precision, is at least ``similarity``
    (0.9 or more: the number of trees is laid out for that). n_links counts the linked
    vectors, component_id is the least id reachable over links, and kept marks the vector
    that bears it. Vectors that are null, empty, zero or hold a null or non-finite
    component are linked with nothing. Shorter vectors count as filled up with zeros.
    Of rows that share an id the greatest vector counts; null ids are linked with nothing.
    Up to ``leaf`` vectors are compared in full at once; this changes the cost, not the links.
    """
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    ids = stored(vectors.groupBy("vec_id").agg(F.max(F.when(usable, F.col("vector").cast("array<float>"))).alias("vector")), "vectors")
    vectors = ids.where("vec_id is not null and vector is not null")
    width, n = vectors.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    if not n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = forest_links(vectors, width, n, similarity, leaf)
    groups = stored(connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links), "vector-groups")
    groups = groups.select(F.col("id").alias("vec_id"), "component")
    counts = links_within(stored(vectors.join(groups, "vec_id"), "vector-linked"), width, similarity, leaf)
    component = F.coalesce("component", "vec_id")
    return (ids.select("vec_id").join(groups, "vec_id", "left").join(counts, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, and which one of each group to keep."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return near_duplicate_vectors(embeddings.select("vec_id", F.col("embedding").alias("vector")))
