"""Connected components of a graph given as links, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is the component's smallest node.

    In turns, every node's larger neighbours and then its smaller ones are
    linked to the smallest node around, until all links lead to a root. The
    number of turns grows with the logarithm of the component sizes. Links of
    a node to itself are ignored.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = stored(smaller.select("l.*").filter("a <> b").distinct(), "links")
