"""Connected components of the "have met" graph of teams.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join over the edge list, and the number of rounds grows
with the logarithm of the component size, not its diameter. Each round's edges
are checkpointed to the shared checkpoint folder so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links(edges: DataFrame) -> DataFrame:
    """Every linked pair of nodes once, whichever way round and however often it is given.

    src is the smaller node. Stored and shuffled so, a link costs one row, not one
    for each direction.
    """
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def _large_star(linked: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = linked.unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return links(linked.join(low, "src").select(F.col("m").alias("src"), "dst"))


def _small_star(linked: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = linked.groupBy("dst").agg(F.min("src").alias("m"))
    # Every link has a larger end, whose own step re-links it, so nothing else stays.
    return links(linked.join(low, "dst").select(F.col("m").alias("src"), F.col("src").alias("dst"))
                 .unionByName(low.select(F.col("m").alias("src"), "dst")))


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two lists of links, each link once, are equal."""
    return a.count() == b.count() and a.join(b, ["src", "dst"], "left_anti").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component, and its size.

    nodes: one column `node`; edges: columns src, dst (any orientation,
    self-links ignored). Returns node, cluster, size.
    """
    current = links(edges).checkpoint()
    while True:
        step = _small_star(_large_star(current)).checkpoint()
        if _same(step, current):
            break
        current = step
    # By now every link leads from the smallest node of a component to another of its nodes.
    best = current.groupBy("dst").agg(F.min("src").alias("m"))
    labelled = (nodes.join(best, nodes["node"] == best["dst"], "left")
                .select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("cluster")))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select("node", "cluster", "size")
