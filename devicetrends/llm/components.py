"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicetrends.session import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one integer type; order and repeats don't
    matter, and a row with a null or with two equal ends says nothing. Returns
    ``(node, component)``, where ``component`` is the smallest node reachable;
    a node without a link to another one is absent.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest neighbour. The number of links never grows, and the number of
    rounds grows with the logarithm of a component's size. A hub's smallest
    neighbour is a partial aggregate, and its links are joined to that one row,
    so they may be spread over many tasks.
    """
    a, b = links.columns
    edges = settled(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    )
    size = _digest(edges)
    while True:
        near = edges.toDF("far", "node").union(edges.select("low", "node"))
        lows = settled(near.groupBy("node").agg(F.min("far").alias("low")))
        larger = near.where("far > node").join(lows, "node")
        larger = settled(larger.select(F.col("far").alias("node"), F.least("low", "node").alias("low")).distinct())

        lows = settled(larger.groupBy("node").agg(F.min("low").alias("least")))
        smaller = larger.join(lows, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = settled(smaller.union(lows).where("node <> low").distinct())
        before, size = size, _digest(edges)
        if size == before:
            return edges.toDF("node", "component")


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
