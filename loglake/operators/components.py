"""Connected components of a link table, as repeated joins over a shrinking edge set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.operators.partitioning import join_per_key
from loglake.session import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node of its neighbourhood.

    With ``both_ways`` the larger neighbours move, otherwise the node and its
    smaller ones do.  The smallest node of a large component has most of its
    links, so they are not gathered by node.
    """
    if both_ways:
        ties = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ties = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = ties.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count(F.lit(1)).alias("ties"))
    joined = join_per_key(ties, smallest, "a", "ties")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Each pass moves links towards the smallest node of a neighbourhood until
    every component is a star.  Links with a null end and self-links are left
    out; nodes without any other link do not appear.
    """
    edges = edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = checkpointed(edges.distinct())
    before = _fingerprint(edges)
    while before[0]:
        edges = checkpointed(_towards_smallest(checkpointed(_towards_smallest(edges, True)), False))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
