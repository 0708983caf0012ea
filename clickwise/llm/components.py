"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import cut_lineage


def join_labels(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the trees of each pair; every label points to a smaller or equal index."""
    while len(x):
        a, b = label[x], label[y]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]
        left = label[x] != label[y]
        x, y = x[left], y[left]


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest neighbour of a."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node that it
    reaches.

    Alternates two steps until nothing changes: neighbours above a node are linked to its
    smallest neighbour, then neighbours below it are. Both keep the components and flatten
    them to stars in a number of rounds that grows with the logarithm of the longest path.
    Minima are aggregated before the shuffle, and hubs meet them in joins that adaptive
    execution can split. Each round is written once, so a lost executor repeats one round.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    pairs = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b"), F.col("a")))
        up = _to_smallest(both).where(F.col("b") > F.col("a"))
        up = up.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        down = _to_smallest(up)
        down = (down.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(down.select("a", F.col("low").alias("b"))).distinct())
        pairs = cut_lineage(down)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
