"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
    return (
        both.where("low > high").join(nearest, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .where("high != low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(nearest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(nearest.select("high", F.col("least").alias("low"))).where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``; loops, repeats and rows
    with a NULL end are ignored, and an empty table gives an empty result.
    Returns ``node, component``.  Each pass joins and aggregates whole edge
    tables, so no component is ever gathered in one task, and the number of
    passes grows with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = tuple(row)
        edges = stored(_small_star(_large_star(edges)))
