"""Traversals of the road network as iterative DataFrame jobs.

* Connected components by alternating large-star and small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014):
  O(log^2 n) rounds of joins and grouped minima, never a traversal in one task.
* Shortest paths by frontier relaxation (Bellman-Ford restricted to the nodes
  improved in the previous round), for one or several labelled source sets.

Each round's result is checkpointed to the shared ``spark.checkpoint.dir``,
so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a < b, once each; self loops dropped."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    nbr = e.select(F.col("a").alias("x"), F.col("b").alias("y")).unionByName(
        e.select(F.col("b").alias("x"), F.col("a").alias("y")))
    m = nbr.groupBy("x").agg(F.min("y").alias("my")).select("x", F.least("x", "my").alias("m"))
    out = nbr.where(F.col("y") > F.col("x")).join(m, "x").select(F.col("y").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    nbr = e.select(F.col("b").alias("x"), F.col("a").alias("y"))  # y < x
    m = nbr.groupBy("x").agg(F.min("y").alias("my")).select("x", F.least("x", "my").alias("m"))
    out = nbr.join(m, "x").select(F.col("y").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("x").alias("src"), F.col("m").alias("dst")))
    return _undirected(out)


def _is_star_forest(e: DataFrame) -> bool:
    """Every edge joins a root to a leaf: no node is a leaf twice and no
    root is also a leaf."""
    leaf_twice = e.groupBy("b").count().where(F.col("count") > 1).limit(1).count()
    if leaf_twice:
        return False
    roots_as_leaves = e.select(F.col("a").alias("n")).distinct().join(
        e.select(F.col("b").alias("n")), "n", "left_semi").limit(1).count()
    return roots_as_leaves == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(noeud, composante, taille) for every node of the (src, dst) edge list,
    direction ignored; ``composante`` is the smallest node id of the component."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("noeud")).unionByName(edges.select(F.col("dst").alias("noeud"))) \
        .distinct()
    e = _undirected(edges).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    parent = e.select(F.col("b").alias("noeud"), F.col("a").alias("composante"))
    labelled = nodes.join(parent, "noeud", "left") \
        .withColumn("composante", F.coalesce("composante", "noeud"))
    sizes = labelled.groupBy("composante").agg(F.count(F.lit(1)).alias("taille"))
    return labelled.join(sizes, "composante").select("noeud", "composante", "taille")


SENT_ROWS = 50_000  # up to so many rows go to every task, so that the larger side of a join stays where it is
_MERGED_ROUNDS = 16


def _sent(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SENT_ROWS else df


def longer_paths(frontier: DataFrame, arcs: DataFrame, rows: int) -> DataFrame:
    """The best paths that are one arc longer than the ``rows`` paths of ``frontier``."""
    paths = frontier.select("label", F.col("node").alias("src"), F.col("cost").alias("c"), F.col("km").alias("k"), "arcs")
    return arcs.join(_sent(paths, rows), "src") \
        .groupBy("label", F.col("dst").alias("node")) \
        .agg(F.min(F.struct((F.col("c") + F.col("cost")).alias("cost"), (F.col("arcs") + 1).alias("arcs"),
                            (F.col("k") + F.col("km")).alias("km"))).alias("p")) \
        .select("label", "node", "p.cost", "p.km", "p.arcs")


def _least(paths: DataFrame) -> DataFrame:
    return paths.groupBy("label", "node").agg(F.min(F.struct("cost", "arcs", "km")).alias("p")) \
        .select("label", "node", "p.cost", "p.km", "p.arcs")


def shortest_paths(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Least-cost paths from labelled source nodes.

    ``arcs``: (src, dst, cost, km); ``sources``: (label, node). Returns
    (label, node, cost, km, arcs) with the least total cost from the label's
    sources and, among least-cost paths, the fewest arcs. Each round relaxes
    only the arcs leaving nodes improved in the previous round, until none
    improves. Arcs are stored once; costs must not be negative.

    A round stores only the paths it improves, and while these are few neither
    the arcs nor the earlier paths are shuffled for them.
    """
    checkpoint_dir(arcs.sparkSession)
    arcs = arcs.select("src", "dst", "cost", "km").repartition("src").checkpoint()
    frontier = found = sources.select("label", "node", F.lit(0.0).alias("cost"), F.lit(0.0).alias("km"),
                                      F.lit(0).cast("long").alias("arcs")).distinct().checkpoint()
    rounds = 0
    while rows := frontier.count():
        reached = longer_paths(frontier, arcs, rows).checkpoint()
        keys = _sent(reached.select("label", "node"), reached.count())
        known = found.join(keys, ["label", "node"], "left_semi") \
            .groupBy("label", "node").agg(F.min(F.struct("cost", "arcs")).alias("old"))
        frontier = reached.join(known, ["label", "node"], "left") \
            .where(F.col("old").isNull() | (F.struct("cost", "arcs") < F.col("old"))).drop("old").checkpoint()
        found, rounds = found.unionByName(frontier), rounds + 1
        if rounds % _MERGED_ROUNDS == 0:
            found = _least(found).checkpoint()
    return _least(found).checkpoint()


def follow_links(links: DataFrame) -> DataFrame:
    """Where chains of links end: (node, end, steps) from (node, next), with
    ``next`` null at an end. Nodes are distinct and chains have no cycle.

    Each round doubles the distance looked ahead, so a chain of n links takes
    about log2(n) rounds.
    """
    checkpoint_dir(links.sparkSession)
    found = links.select("node", F.coalesce("next", "node").alias("end"), F.col("next").isNotNull().cast("long").alias("steps")) \
        .checkpoint()
    while True:
        ahead = found.where("steps > 0").select(F.col("node").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        longer = found.join(ahead, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")).checkpoint()
        if longer.where("moved").isEmpty():
            return found
        found = longer.drop("moved")


def entering_arcs(best: DataFrame, arcs: DataFrame) -> DataFrame:
    """The arc by which each least-cost path reaches its node.

    ``best``: the result of :func:`shortest_paths`; ``arcs``: (src, dst, cost, km,
    name). Returns (label, node, src, name, position), the arc's position in the
    path counted from 1. Of paths of equal cost, arcs and length, the one over the
    arc with the smallest name is taken.
    """
    reached = best.select("label", F.col("node").alias("src"), F.col("cost").alias("c"), F.col("km").alias("k"), "arcs") \
        .join(arcs, "src")
    entering = reached.groupBy("label", F.col("dst").alias("node")).agg(F.min(F.struct(
        (F.col("c") + F.col("cost")).alias("cost"), F.col("arcs"), (F.col("k") + F.col("km")).alias("km"), "name", "src")).alias("a"))
    return best.where("arcs > 0").select("label", "node", F.col("arcs").alias("position")).join(entering, ["label", "node"]) \
        .select("label", "node", "a.src", "a.name", "position")


def chain_members(links: DataFrame, starts: DataFrame) -> DataFrame:
    """(start, node): every node on the chain that leads from each start, itself
    included. ``links``: (node, next), one row a node, without cycles.

    Jumps of 1, 2, 4, ... links are worked out first. Each node of a chain is then
    reached by exactly one sum of falling jumps, so a chain of n links takes about
    2 log2(n) rounds and gives no node twice.
    """
    checkpoint_dir(links.sparkSession)
    jumps = [links.select("node", "next").checkpoint()]
    while True:
        last = jumps[-1]
        longer = last.join(last.select(F.col("node").alias("next"), F.col("next").alias("further")), "next") \
            .select("node", F.col("further").alias("next")).checkpoint()
        if longer.isEmpty():
            break
        jumps.append(longer)
    members = starts.select(F.col("node").alias("start"), "node").checkpoint()
    for jump in reversed(jumps):
        members = members.unionByName(members.join(jump, "node").select("start", F.col("next").alias("node"))).checkpoint()
    return members


def walk_shares(arcs: DataFrame, follow: float = 0.85, error: float = 1e-8, unrolled: int = 8) -> DataFrame:
    """(node, share): how often an endless random walk over the arcs (src, dst)
    stands on each node.

    At each move the walker follows one of its node's arcs with probability
    ``follow``, all equally likely; otherwise, and where no arc starts, it jumps
    to any node. What arrives at a node is its part of the jumps and of the walks
    that led there in 1, 2, ... moves since, so the shares are a sum over lengths
    of walks, in which each further length counts ``follow`` times less. The sum
    stops where ``error`` of all walks are left.
    """
    checkpoint_dir(arcs.sparkSession)
    arcs = arcs.select("src", "dst")
    starts = arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select("node", F.lit(1.0).alias("weight")) \
        .checkpoint()
    leaving = arcs.groupBy("src").agg((F.lit(follow) / F.count("*")).alias("part"))
    steps = arcs.join(leaving, "src").groupBy("src", "dst").agg(F.sum("part").alias("part")).checkpoint()
    weights = starts
    for done in range(math.ceil(math.log(error) / math.log(follow))):
        arriving = steps.join(weights, steps["src"] == weights["node"]) \
            .select(F.col("dst").alias("node"), (F.col("part") * F.col("weight")).alias("weight"))
        weights = starts.unionAll(arriving).groupBy("node").agg(F.sum("weight").alias("weight"))
        if done % unrolled == unrolled - 1:
            weights = weights.checkpoint()
    weights = weights.checkpoint()
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("node", (F.col("weight") / F.lit(total)).alias("share"))
