"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b); component is its smallest node.

    Each round points every larger neighbour of a node at the node's smallest neighbour, then does
    the same with the smaller neighbours. The number of links never grows and the rounds grow with
    the logarithm of the longest path. Only a checksum reaches the driver. Links of a node to
    itself and repeated links change nothing; an empty table gives an empty result.
    """
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    pairs = stored(pairs.distinct(), "links")
    state = _checksum(pairs)
    while state[0]:
        both = pairs.union(pairs.select("lo", "hi"))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least"))
        large = both.join(least, "hi").where(F.col("lo") > F.col("hi")).select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        pairs = stored(small.union(least).distinct(), "links")
        previous, state = state, _checksum(pairs)
        if state == previous:
            break
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(pairs.select("lo", "lo").distinct())


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
