"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest of them all. Takes and returns (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    large = large.union(smallest.where("a > root")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return small.union(smallest).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links move to smaller nodes until each node hangs on the smallest of its component.
    Links of a node to itself don't count. Needs a checkpoint folder.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        new_state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            break
        state, now = new_state, _hang_on_smallest(now).checkpoint()
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select("b", "b").distinct())
