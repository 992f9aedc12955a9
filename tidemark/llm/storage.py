"""Lineage cuts and checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.lake import shared_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    A lost executor then costs only its running tasks, and later jobs start
    from the stored rows instead of computing them again.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
