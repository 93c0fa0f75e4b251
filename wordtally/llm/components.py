"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``(node, component)``.

    ``links`` has two bigint columns, the ends of undirected links. Nodes
    without a link to another node are absent from the result, as are links
    with a null end.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then does the same with its smaller
    neighbours. That takes a number of rounds logarithmic in the longest
    path and never makes more links than there were. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(edges)
    while now != before:
        ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        lowest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        stars = (
            ends.join(lowest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("lowest").alias("low"))
            .distinct()
        )
        lowest = stars.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = (
            stars.join(lowest, "high")
            .where(F.col("low") != F.col("lowest"))
            .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
            .unionByName(lowest.select("high", F.col("lowest").alias("low")))
            .distinct()
            .checkpoint()
        )
        before, now = now, _state(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
