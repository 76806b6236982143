"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest
node in O(log^2 n) rounds, so a chain of thousands of labels needs a handful of rounds
rather than one round per link. Each round is a few joins and aggregations; the edge
table is checkpointed between rounds so the lineage stays short and a lost executor
only repeats the current round. A node with very many neighbours is divided among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.text import quote_ident
from tablescrub.session import broadcast_if_small, cut_lineage


#: Edges up to which the smallest neighbour of every node goes to all tasks.
FEW_EDGES = 100_000

#: Neighbours of one node that one task handles; those of a hub are divided among several.
HUB = 100_000


def with_smallest(edges: DataFrame, node: str, other: str, few: bool) -> DataFrame:
    """Add ``m``, the smallest ``other`` next to the edge's ``node``, to every edge.

    The minima are taken map-side, so a hub costs one row per task there. Bringing them back
    to the edges is what would gather a hub: its edges are dealt out by a hash of the
    neighbour, and its minimum is copied once per part.
    """
    low = edges.groupBy(node).agg(F.min(other).alias("m"), F.ceil(F.count(F.lit(1)) / HUB).cast("int").alias("parts"))
    if few:
        return edges.join(F.broadcast(low.drop("parts")), node)
    low = cut_lineage(low, reuse_input=False)
    hubs = broadcast_if_small(low.where(F.col("parts") > 1).select(node, "parts"))
    part = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(other), F.col("parts")).cast("int"))
    dealt = edges.join(hubs, node, "left").withColumn("part", part).drop("parts")
    copies = low.select(node, "m", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(copies, [node, "part"]).drop("part")


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    return with_smallest(both, "a", "b", few).where(F.col("b") > F.col("a")).select(
        F.col("b").alias("u"), F.least("a", "m").alias("v")
    ).distinct()


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    linked = with_smallest(edges, "u", "v", few)
    # The smallest neighbour itself stays linked to the node; each other one to the smallest.
    return linked.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to exactly one root and roots point nowhere.

    One job: each source's out-degree, joined with the set of targets.
    """
    sources = edges.groupBy("u").agg(F.count(F.lit(1)).alias("out"))
    targets = edges.select(F.col("v").alias("u")).distinct().withColumn("is_target", F.lit(1))
    row = sources.join(targets, "u", "left").agg(
        F.sum(F.coalesce("is_target", F.lit(0))).alias("chained"), F.max("out").alias("most")
    ).first()
    return not row["chained"] and row["most"] in (None, 1)


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 200,
) -> DataFrame:
    """(node, component) for every node that has an edge; component = smallest node.

    Edges are undirected; self-loops and repeats are ignored. Nodes compare with the
    column type's natural order (code-point order for strings). Raises if the rounds
    run out instead of returning partial components.
    """
    e = edges.select(F.col(quote_ident(src)).alias("x"), F.col(quote_ident(dst)).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != F.col("y"))
    )
    # The edge list is computed once (it may come from an expensive join) and every
    # later step reads the checkpoint.
    current = cut_lineage(e.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct())
    nodes = current.select(F.col("u").alias("node")).unionByName(current.select(F.col("v").alias("node"))).distinct()
    few = current.count() <= FEW_EDGES
    for _ in range(max_rounds):
        # Each round goes to the checkpoint folder: the next round plans against a plain
        # scan, and a lost executor repeats at most one round.
        current = cut_lineage(_small_star(_large_star(current, few), few), reuse_input=False)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    result = nodes.join(current.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
    return result
