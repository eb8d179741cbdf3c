"""Connected components of a link table, by alternating star contractions.

In each turn every node hands its larger neighbours, and then its smaller
ones, to the smallest node it knows. The links shrink towards one star per
component, in a number of turns that grows with the logarithm of the longest
path; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.llm.intermediate import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Hand the neighbours of each node ``a`` on to the smallest node around it."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = links.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = least.select("a", F.col("root").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").union(own)


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is its component's smallest node."""
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger=True)
        links = stored(_to_smallest(large.where("a > b").distinct(), larger=False).distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
