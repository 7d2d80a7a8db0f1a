"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inloom.llm.steps import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``); root is the smallest node reachable.

    Alternates two rewirings until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. The
    number of passes grows with the logarithm of the graph's size, and a node
    with very many links is only ever aggregated or joined, never gathered.
    """
    edges = checkpointed(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        ways = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = ways.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        edges = ways.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = checkpointed(
            edges.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
