"""The follow graph: degrees, mutual follows, influence, suspicious clusters and neighbours' scores.

Edges are the distinct ``(follower_id, followee_id)`` pairs with self-follows
dropped; an edge downloaded several times counts once. Iterative algorithms
(PageRank, connected components) run as DataFrame iterations whose lineage is
cut with reliable ``checkpoint()`` into the session's checkpoint folder, so a
lost executor recomputes at most the last few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.profiles import verified_gate
from cadence.session import checkpoint_root
from cadence.operators.profiles import LATEST_BY_ID_CTE
from cadence.operators.timing import AUTOMATION_SCORE_CTES


def follow_edges(follows: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges, follower to followee, without self-follows."""
    return (follows.filter(F.col("follower_id") != F.col("followee_id"))
            .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
            .distinct())


def follow_nodes(follows: DataFrame) -> DataFrame:
    """Every id that appears on either end of a follow row (self-follows included)."""
    return (follows.select(F.col("follower_id").alias("id"))
            .union(follows.select(F.col("followee_id").alias("id"))).distinct())


def follow_degrees(follows: DataFrame) -> DataFrame:
    """Distinct followers and followed accounts of every id in the graph."""
    e = follow_edges(follows)
    ins = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_followers"))
    outs = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_friends"))
    return (follow_nodes(follows).join(ins, "id", "left").join(outs, "id", "left")
            .select("id", F.coalesce("n_followers", F.lit(0)).cast("bigint").alias("n_followers"),
                    F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends")))


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Pairs ``a_id < b_id`` that follow each other."""
    e = follow_edges(follows)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (e.filter(F.col("src") < F.col("dst")).join(back, ["src", "dst"])
            .select(F.col("src").alias("a_id"), F.col("dst").alias("b_id")))


def pagerank(follows: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300,
             check_every: int = 5) -> DataFrame:
    """Stationary PageRank of the follow graph: ``(id, rank)``, ranks summing to 1.

    Rank flows from follower to followee; a node without outgoing edges spreads
    its rank evenly over all nodes. With that rule the PageRank vector is the
    normalized solution of ``x = (1 - d) / N + d M x`` (``M`` follows real
    edges only), so no global total enters a step. ``x`` is kept only for nodes
    with incoming edges (every other node stays at ``(1 - d) / N``), and a step
    is one join of the weighted edges with ``x`` by source and one sum by
    destination, combined map-side. Every ``check_every`` steps ``x`` is
    checkpointed (cutting the lineage) and the L1 change of the last block is
    measured; iteration stops once it is below ``tol`` of the total.
    """
    checkpoint_root(follows.sparkSession)
    nodes = follow_nodes(follows).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    edges = follow_edges(follows)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("_w")).checkpoint())

    def step(x: DataFrame) -> DataFrame:
        src_x = x.select(F.col("id").alias("src"), "x")
        return (weighted.join(src_x, "src", "left")
                .groupBy(F.col("dst").alias("id"))
                .agg((F.lit(base) + F.sum(F.coalesce(F.col("x"), F.lit(base)) * F.col("_w"))).alias("x")))

    x = step(nodes.select("id", F.lit(base).alias("x"))).checkpoint()
    it = 1
    while it < max_iter:
        prev = x
        for _ in range(check_every):
            x = step(x)
            it += 1
        x = x.checkpoint()
        change = (x.join(prev.withColumnRenamed("x", "_old"), "id", "full")
                  .agg(F.sum(F.abs(F.coalesce(F.col("x"), F.lit(base)) - F.coalesce(F.col("_old"), F.lit(base)))))
                  .collect()[0][0])
        if change is None or change <= tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps: allow more, or a greater change than {tol}")
    full = nodes.join(x, "id", "left").select("id", F.coalesce(F.col("x"), F.lit(base)).alias("x"))
    return full.select("id", (F.col("x") / full.select(F.sum("x")).scalar()).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` with component = least id reachable.

    ``edges`` has ``(src, dst)`` between ids of ``nodes``; direction is
    ignored. Each round hangs every node's larger neighbours on the least
    node next to it, then its smaller ones likewise, so that trees flatten
    into stars in a number of rounds that grows with the logarithm of the
    longest chain. It ends when a round changes nothing, never earlier. Links
    are checkpointed every round.
    """
    checkpoint_root(nodes.sparkSession)

    def settle(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = links.filter(F.col("id") != F.col("near")).distinct().checkpoint()
        return links, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "near"))).first())

    links, state = settle(edges.select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("near")))
    before = None
    while state != before:
        both = links.union(links.select(F.col("near").alias("id"), F.col("id").alias("near")))
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("_least"))
        large = (both.filter(F.col("near") > F.col("id")).join(least, "id")
                 .select(F.col("near").alias("id"), F.col("_least").alias("near")))
        least = large.groupBy("id").agg(F.min("near").alias("_least"))
        small = large.join(least, "id")
        before = state
        links, state = settle(small.select("id", F.col("_least").alias("near"))
                              .union(small.select(F.col("near").alias("id"), F.col("_least").alias("near"))))
    return nodes.join(links, "id", "left").select("id", F.coalesce("near", "id").alias("component"))


def scored_ids(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(id, status, score)``: each profile id's automation score row via its latest screen name."""
    ids = verified_gate(profiles).select("id", "account")
    return ids.join(scores.select("account", "status", "score"), "account").select("id", "status", "score")


def suspicious_reach(follows: DataFrame, profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """``(id, score, rank, reach)`` of every scored id: its automation score weighed by its rank in the follow graph."""
    scored = scored_ids(scores, profiles).filter(F.col("status") == "scored").select("id", "score")
    rank = F.coalesce("rank", F.lit(0.0))
    return (scored.join(pagerank(follows), "id", "left")
            .select("id", "score", rank.alias("rank"), (F.col("score") * rank).alias("reach")))


def suspicious_follow_components(follows: DataFrame, profiles: DataFrame, scores: DataFrame,
                                 threshold: float = 0.5) -> DataFrame:
    """Clusters of high-scoring accounts linked by follows (either direction), two or more nodes."""
    hot = (scored_ids(scores, profiles)
           .filter((F.col("status") == "scored") & (F.col("score") >= threshold)).select("id").distinct())
    e = follow_edges(follows)
    e = (e.join(hot.select(F.col("id").alias("src")), "src", "left_semi")
         .join(hot.select(F.col("id").alias("dst")), "dst", "left_semi"))
    comp = connected_components(hot, e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").filter(F.col("size") >= 2).select("id", "component", "size")


def _neighbour_mean(follows: DataFrame, profiles: DataFrame, scores: DataFrame, own: str, other: str,
                    n_name: str, mean_name: str) -> DataFrame:
    e = follow_edges(follows).select(F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"))
    s = scored_ids(scores, profiles).select(F.col("id").alias(other), "status", "score")
    j = e.join(s, other, "left")
    agg = j.groupBy(own).agg(
        F.count(F.lit(1)).alias(n_name),
        F.count(F.when(F.col("status") == "scored", 1)).alias("n_scored"),
        F.avg(F.when(F.col("status") == "scored", F.col("score"))).alias(mean_name))
    everyone = follows.select(own).distinct()
    return (everyone.join(agg, own, "left")
            .select(own, F.coalesce(n_name, F.lit(0)).cast("bigint").alias(n_name),
                    F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), mean_name))


def follower_mean_score(follows: DataFrame, profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Per followee: distinct followers, how many are scored, and their mean score."""
    return _neighbour_mean(follows, profiles, scores, "followee_id", "follower_id", "n_followers",
                           "mean_follower_score")


def friend_mean_score(follows: DataFrame, profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Per follower: distinct followed accounts, how many are scored, and their mean score."""
    return _neighbour_mean(follows, profiles, scores, "follower_id", "followee_id", "n_friends",
                           "mean_friend_score")


def suspicion_propagation(follows: DataFrame, profiles: DataFrame, scores: DataFrame, threshold: float = 0.5,
                          decay: float = 0.5) -> DataFrame:
    """Suspicion spread one follow hop (either direction) from high-scoring accounts.

    Seeds are scored accounts with ``score >= threshold``. Every id linked to a
    seed gets ``decay`` times the highest seed score among its neighbours; a
    seed keeps at least its own score. Columns: ``id``, ``own_score`` (seed
    score or NULL), ``n_suspicious_neighbours``, ``suspicion``.
    """
    seeds = (scored_ids(scores, profiles)
             .filter((F.col("status") == "scored") & (F.col("score") >= threshold))
             .select("id", F.col("score").alias("own_score")))
    e = follow_edges(follows)
    und = e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    reached = (und.join(seeds.select(F.col("id").alias("src"), F.col("own_score").alias("_s")), "src")
               .groupBy(F.col("dst").alias("id"))
               .agg(F.count(F.lit(1)).alias("n_suspicious_neighbours"), F.max("_s").alias("_best")))
    out = seeds.join(reached, "id", "full")
    return out.select(
        "id", "own_score",
        F.coalesce("n_suspicious_neighbours", F.lit(0)).cast("bigint").alias("n_suspicious_neighbours"),
        F.greatest(F.coalesce("own_score", F.lit(0.0)), F.coalesce(F.col("_best") * decay, F.lit(0.0)))
        .alias("suspicion"))


# --- expected results in DuckDB SQL ---


EDGES_CTE = "e AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id <> followee_id)"

FOLLOW_DEGREES_SQL = f"""
WITH {EDGES_CTE},
nodes AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows)
SELECT nodes.id, (SELECT count(*) FROM e WHERE e.dst = nodes.id) AS n_followers,
       (SELECT count(*) FROM e WHERE e.src = nodes.id) AS n_friends
FROM nodes
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH {EDGES_CTE}
SELECT a.src AS a_id, a.dst AS b_id FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


def _neighbour_mean_sql(own: str, other: str, n_name: str, mean_name: str) -> str:
    return f"""
WITH {AUTOMATION_SCORE_CTES}, {LATEST_BY_ID_CTE}, {EDGES_CTE},
sid AS (SELECT l.id, s.status, s.score FROM latest_id l JOIN scores s ON s.account = l.acct),
x AS (SELECT e.{own} AS k, e.{other} AS o, sid.status, sid.score FROM e LEFT JOIN sid ON sid.id = e.{other}),
agg AS (SELECT k, count(*) AS n, count(*) FILTER (WHERE status = 'scored') AS ns,
               avg(score) FILTER (WHERE status = 'scored') AS m FROM x GROUP BY k),
everyone AS (SELECT DISTINCT {'followee_id' if own == 'dst' else 'follower_id'} AS k FROM follows)
SELECT everyone.k AS {'followee_id' if own == 'dst' else 'follower_id'}, coalesce(agg.n, 0) AS {n_name},
       coalesce(agg.ns, 0) AS n_scored, agg.m AS {mean_name}
FROM everyone LEFT JOIN agg USING (k)
"""


FOLLOWER_MEAN_SCORE_SQL = _neighbour_mean_sql("dst", "src", "n_followers", "mean_follower_score")
FRIEND_MEAN_SCORE_SQL = _neighbour_mean_sql("src", "dst", "n_friends", "mean_friend_score")
