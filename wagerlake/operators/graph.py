"""Connected groups of a graph, and where chains of pointers end.

Edges are replaced, round by round, by edges to smaller neighbours, until each
node points at the smallest one of its group. The number of rounds grows with
the logarithm of the longest chain. Each round is stored, so no round repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.session import fresh_dir
from wagerlake.sources.storage import stage


def _stored(df: DataFrame, name: str) -> DataFrame:
    return stage(df, fresh_dir(df.sparkSession, name))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the smallest node around it; then every
    node's smaller neighbours to the smallest of them. Groups stay what they are."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    across = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return across.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its group, of all nodes that have an edge to another one.

    ``edges``: two columns of ids; direction and repeats don't matter.
    """
    a, b = edges.columns
    edges = _stored(edges.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = _stored(_towards_smallest(edges), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def loop_heads(pointers: DataFrame) -> DataFrame:
    """``node`` and ``head``, the smallest node of the loop that a node's pointers lead into.

    ``pointers``: node and next, one row per node, each leading into a loop. Pointers are doubled, so a
    walk over all nodes takes as many rounds as their number has binary digits.
    """
    walked = _stored(pointers.select("node", "next", F.col("node").alias("least")), "walks")
    for _ in range(walked.count().bit_length()):
        onward = walked.select(F.col("node").alias("next"), F.col("next").alias("_next"), F.col("least").alias("_least"))
        walked = _stored(walked.join(onward, "next").select("node", F.col("_next").alias("next"), F.least("least", "_least").alias("least")), "walks")
    # every walk has ended up in its loop, and a node there has been all round it
    return walked.select("node", "next").join(walked.select(F.col("node").alias("next"), F.col("least").alias("head")), "next").select("node", "head")


def chain_heads(pointers: DataFrame) -> DataFrame:
    """``node`` and ``head``, where its pointers end: a node whose next is itself, null or not among the nodes, or
    the smallest node of a loop. ``pointers``: node and next, one row per node."""
    steps = pointers.where("next != node").join(pointers.select(F.col("node").alias("next")), "next", "left_semi")
    group = _stored(components(steps.select("node", "next")), "groups")
    ends = _stored(pointers.select("node").join(steps.select("node"), "node", "left_anti"), "ends")
    heads = group.join(ends, "node").select("component", F.col("node").alias("head"))
    looped = group.join(heads, "component", "left_anti").select("node")
    found = group.join(heads, "component").select("node", "head").unionByName(
        ends.join(group, "node", "left_anti").select("node", F.col("node").alias("head")))
    if looped.isEmpty():
        return found
    return found.unionByName(loop_heads(steps.join(looped, "node", "left_semi")))
