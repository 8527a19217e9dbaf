"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a BIGINT, b BIGINT) with one node of its component.

    Returns (node, root), one row per node that has an edge; nodes share a root
    exactly when a path joins them.  Self-loops, repeated edges and edges in
    either direction are fine; null ends are ignored; no edges give no rows.

    Each round folds every node into the neighbour (or itself) that comes first
    in a random order drawn for the round, and keeps the edges that still join
    two different nodes.  The graph shrinks by a constant factor on average, so
    long chains need few rounds.  Every round is checkpointed: its plan stays
    small, and a lost executor repeats at most one round.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct().checkpoint()
    folds = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(folds))).alias("rank"), F.col("b").alias("node"))
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = near.unionByName(near.select("a", F.col("a").alias("b")))
        fold = near.groupBy(F.col("a").alias("node")).agg(F.min(order)["node"].alias("into")).checkpoint()
        folds.append(fold)
        left = fold.select(F.col("node").alias("a"), F.col("into").alias("to_a"))
        right = fold.select(F.col("node").alias("b"), F.col("into").alias("to_b"))
        edges = (
            edges.join(left, "a")
            .join(right, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not folds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = folds[0].withColumnRenamed("into", "root")
    for fold in folds[1:]:
        step = fold.withColumnRenamed("node", "root")
        labels = labels.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
    return labels
