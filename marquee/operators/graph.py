"""Graph algorithms as iterated DataFrame joins.

Vertices and edges are DataFrames; each round is a join and an aggregation
(map-side partial, so a vertex with a huge degree costs one partial row per
task), and each round's result is checkpointed to the shared checkpoint
folder so the lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a round's result; persisting first avoids computing it twice
    (once for the eager count, once for the checkpoint files)."""
    checkpoint_root(df.sparkSession)
    held = df.persist()
    cut = held.checkpoint(eager=True)
    held.unpersist()
    return cut


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (``id``) with the smallest id of its component.

    Alternates two steps until the edges no longer change.  The large-star
    step links each vertex's larger neighbours to its smallest neighbour, the
    small-star step links its smaller neighbours and itself to it.  Paths
    shrink at least by half, so chains take a number of rounds that grows
    with the logarithm of their length; every component ends as a star
    around its smallest id.  Ids of any orderable type work; edges must lead
    to ids in ``vertices``.
    """
    found = _cut(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .where(F.col("src") != F.col("dst")).distinct())
    before = None
    while (state := _summary(found)) != before:
        before = state
        found = _cut(_small_star(_large_star(found)))
    return (vertices.join(found.withColumnsRenamed({"src": "id", "dst": "smallest"}), "id", "left")
            .select("id", F.coalesce("smallest", "id").alias("label")))


def _summary(edges: DataFrame) -> tuple:
    """Row count and order-free digest: equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges (larger, smaller): each vertex's larger neighbours point to its smallest one."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges (larger, smaller): each vertex and its smaller neighbours point to the smallest one."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(smallest.withColumnRenamed("low", "dst")).distinct()


def bfs_hops(vertices: DataFrame, edges: DataFrame, source) -> DataFrame:
    """Fewest edges from ``source`` to every reachable vertex (``id``, ``hops``)."""
    e = _cut(undirected(edges))
    frontier = _cut(vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("hops")))
    levels, hop = [frontier], 0
    while not frontier.isEmpty():
        hop += 1
        # neighbours of a level lie in it, in the one before or in the next one
        recent = levels[-1] if hop == 1 else levels[-1].unionByName(levels[-2])
        frontier = _cut(e.join(frontier, e["src"] == frontier["id"]).select(F.col("dst").alias("id")).distinct()
                        .join(recent, "id", "left_anti").withColumn("hops", F.lit(hop)))
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def weighted_pagerank(vertices: DataFrame, weights: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-5) -> DataFrame:
    """PageRank over weighted directed edges (``src``, ``dst``, ``w``).

    A vertex passes its rank to its neighbours in proportion to the edge
    weights; vertices without edges spread theirs evenly over all vertices.
    Ranks sum to one.  Iterates until no rank changes by more than the
    relative ``tolerance``, which a damping below one guarantees to happen.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = _cut(weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    linked = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("linked"))
    ranks = _cut(vertices.select("id").join(linked, "id", "left")
                 .select("id", F.coalesce("linked", F.lit(False)).alias("linked"),
                         F.lit(1.0 / n).alias("rank")))
    delta = 1.0
    while delta > tolerance:
        dangling = ranks.where(~F.col("linked")).agg(F.sum("rank")).first()[0] or 0.0
        base = (1.0 - damping) / n + damping * dangling / n
        passed = (share.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                  .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.join(passed, ranks["id"] == passed["dst"], "left")
               .select("id", "linked", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = _cut(new)
        delta = (new.join(ranks.select("id", F.col("rank").alias("old")), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]) or 0.0
        ranks = new
    return ranks.select("id", "rank")
