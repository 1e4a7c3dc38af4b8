"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link to another; root is the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the component size, a node's neighbours
    never meet in one task, and each round is written to the shared folder.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = edges.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node")
        edges = larger.select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        moved = edges.join(least, "node")
        edges = stored(moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
                       .union(least.select("node", F.col("least").alias("root")))
                       .filter("node != root").distinct(), "components")
