"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: node, component (its smallest node).

    ``edges`` has columns a and b of one orderable type. Nodes are hooked onto the
    smallest node next to them, in turn over larger and over smaller neighbours, until
    every component is a star around its smallest node; the number of rounds grows with
    the logarithm of the component sizes. Minima are combined before each shuffle, and each
    round is written to the shared folder, so lost executors cost no recomputation.
    """
    current = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    before = None
    while True:
        # Larger neighbours of a node move to the smallest node that it knows.
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).union(current.select(F.col("low").alias("node"), F.col("high").alias("other")))
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
        large = both.where("other > node").join(nearest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("smallest"))
        moved = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low"))
        current = materialize(moved.where("high != low").distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())
        before = state
