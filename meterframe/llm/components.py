"""Connected components of a large set of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.llm.tables import keep


def _smallest(links: DataFrame, name: str) -> DataFrame:
    """For every first node, the smallest node among itself and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # Kept apart, so that the join below can split a node with very many links over several tasks.
    return keep(least, name)


def roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between whole numbers, the smallest node reachable from every linked node.

    Returns (node, root) without the roots themselves. Each round links larger neighbours, then
    smaller ones, to the smallest of a neighbourhood, until every component is a star.
    """
    links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.toDF("node", "root")
        before = state
        both = links.union(links.select("b", "a").toDF("a", "b"))
        large = both.join(_smallest(both, "large"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = keep(large.distinct(), "links")
        small = large.join(_smallest(large, "small"), "a")
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").where("a != b")
        links = keep(small.distinct(), "links")
