"""Connected components of a graph of links, by rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.storage import materialize


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace every node's links by links to the smallest node that it touches."""
    if both_ways:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    met = links.join(smallest, links["high"] == smallest["node"]).select(
        "node", "low", F.least("node", "smallest").alias("smallest")
    )
    if both_ways:
        moved = met.where("low > node").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        own = met.where("smallest < node").select(F.col("node").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = met.where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        own = met.select(F.col("node").alias("high"), F.col("smallest").alias("low"))
    return moved.union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two integer columns, any order).

    ``component`` is the smallest node that can be reached.  Links are moved
    to ever smaller neighbours, alternately from all and from the smaller
    neighbours of each node, until every node points at its smallest; the
    number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is pre-aggregated before its minimum is taken.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        links = materialize(_towards_smallest(_towards_smallest(links, both_ways=True), both_ways=False))
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        state = found
