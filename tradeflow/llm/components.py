"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a long, b long)`` with its component's
    smallest node: ``node, root``.

    Each pass links all larger neighbours of a node to the smallest one
    (large star), then all smaller ones (small star), until every edge points
    at a root; the number of passes grows with the logarithm of the longest
    chain. A pass is written to the shared checkpoint folder, so a lost
    executor costs no recomputation of earlier passes. Nodes without an edge
    to another node don't appear; repeated edges and loops are harmless.
    """
    shared_root(edges.sparkSession)  # registers the checkpoint folder
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Within the smaller neighbours, the node itself joins the smallest too.
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.where("a <> b").distinct().checkpoint()
        if state == (state := _state(edges)):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Equal before and after a pass only if nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
