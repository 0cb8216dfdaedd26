"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlog.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach, as (node, component).

    Each round links a node's neighbours to the smallest among them, first the
    larger ones and then the smaller ones, until only stars are left. The
    number of links never grows, and no node's neighbours meet in one task.
    """
    def toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a")
        moved = moved.where("b > a").select("b", "least") if larger else moved.select("b", "least").union(least.select("a", "least"))
        return moved.toDF("a", "b").where("a != b").distinct()

    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        links = staged(toward_smallest(toward_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
