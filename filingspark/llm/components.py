"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.text import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's links, with the smallest node among the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes of
    ``links`` (a, b) but the roots themselves.

    Rounds of re-linking neighbours to the smallest node around turn every component
    into a star; their number grows with the logarithm of the longest path.  Hubs
    are aggregated before the shuffle and joined, never gathered in one row.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours link to the smallest node around, then each node's smaller neighbours do.
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        moved = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(moved.where("a <> b").distinct(), "links")
