"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.common import stage


def star_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every linked node.

    `links` has the columns a and b.  Alternates large stars (each node links
    its larger neighbours to its smallest one) and small stars (the same for
    the smaller neighbours) until nothing changes, which takes a number of
    passes logarithmic in the longest chain.  Links stay distributed; each pass
    is written to the shared folder.  Nodes without links are absent.
    """
    links = stage(links.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(moved.union(least.select("a", "least")).filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
