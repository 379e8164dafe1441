"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrolens.llm.tables import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    Alternates two rewirings until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shrink by half a step, so long chains need few rounds, and no component is
    ever gathered in one task.

    Returns ``node`` and ``component``; nodes without links, links of a node to
    itself and links with a null end are left out. No links give an empty table.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node > component").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node"))
        nearest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.where("component > node").join(nearest, "node")
                  .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
                  .distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "node")
        edges = stored(
            smaller.select("node", F.col("low").alias("component"))
            .union(smaller.where("component > low").select("component", "low"))
            .distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if after == before:
            return edges
        before = after
