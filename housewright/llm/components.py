"""Connected components of an edge table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housewright.llm.tables import store


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node that an edge (``a``, ``b``; bigint) joins to another.

    ``component`` is one of the component's nodes.  Each round every node moves
    to the lowest-ranked of itself and its neighbours, with ranks drawn anew by
    a hash, so the graph shrinks by a constant factor whatever its shape.  Only
    edges between moved nodes go on; the moves are then followed backwards.
    No edges give no rows; self-loops and repeated edges change nothing.
    """
    edges = store(_plain(edges), "edges")
    moves = []
    while not edges.isEmpty():
        draw = F.lit(len(moves))
        both = edges.union(edges.select("b", "a")).withColumn("rank", F.xxhash64("b", draw))
        lowest = both.groupBy("a").agg(F.min("rank").alias("rank"), F.min_by("b", "rank").alias("b"))
        to = F.when(F.col("rank") < F.xxhash64("a", draw), F.col("b")).otherwise(F.col("a"))
        move = store(lowest.select(F.col("a").alias("node"), to.alias("to")), "moves")
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("y"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        edges = store(_plain(moved), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].select("node", F.col("to").alias("component"))
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("to"), "component")
        found = move.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return store(found, "components")


def _plain(edges: DataFrame) -> DataFrame:
    """Each edge once, smaller node first, without self-loops."""
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
