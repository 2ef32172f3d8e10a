"""Connected components of links, by repeated joins.

Every round points each node at the smallest node near it: first the larger
neighbours of a node move to its smallest neighbour, then the smaller ones.
The links shrink to stars around the smallest node of each component within a
number of rounds that grows with the logarithm of the longest chain. Links
stay in tables; a node with very many links is one join key, which adaptive
execution splits, and its smallest neighbour is found with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root


def _hooked(links: DataFrame, upward: bool) -> DataFrame:
    """Move links (u > v) of each node to the smallest node beside it."""
    if upward:
        sides = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = links
    least = sides.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    if upward:
        moved = sides.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = (
            links.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
            .unionByName(least.select("u", F.col("low").alias("v")))
        )
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for every node of ``links`` (columns a, b).

    ``root`` is the smallest node reachable, itself included. Self-links,
    repeated links, either direction and NULL ends are accepted; a NULL end
    links nothing. No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    now = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = seen
        now = _hooked(_hooked(now, upward=True), upward=False).checkpoint()
