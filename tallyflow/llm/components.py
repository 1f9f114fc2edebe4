"""Connected components of a table of links, by alternating star contraction.

Each round points every node at the smallest node it can see, first through its
larger neighbours and then through its smaller ones, until only stars remain.
Rounds grow with the logarithm of the longest chain. Links stay in Spark tables
throughout, and every round is written out, so a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.stages import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest node among itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest node, which has a row itself.
    Repeated links, links in either direction and links of a node to itself
    are fine. No links give no rows.
    """
    stars, seen = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(outer)
        inner = outer.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = stored(inner.where("a <> b").distinct(), "links")
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
