"""Connected components of a graph given as links, by repeated re-linking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node it can reach.

    Each round links the larger neighbours of every node to its smallest one, then
    the smaller ones, until each node points at its root. The number of rounds grows
    with the logarithm of the longest chain. All steps are joins and grouped minima;
    nothing is gathered on the driver. An empty graph has no rows.
    """
    edges = written(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
        edges = written(smaller.select("e.node", F.col("e.least").alias("root")).where("node != root").distinct(), "links")
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
