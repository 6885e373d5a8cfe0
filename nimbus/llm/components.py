"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.frames import stored


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Point both ends of every pair, and all that point to the same places, to the smallest of them."""
    while (apart := root[i] != root[j]).any():
        i, j = i[apart], j[apart]
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, np.concatenate([root[i], root[j]]), np.concatenate([low, low]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Relink neighbours (a, b) of each a to the smallest id among them and a itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    moved = linked.where("b > a") if larger_only else linked
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``edges`` (a, b); the component is its smallest id.

    Alternately links the larger neighbours of each id, then the id and its
    smaller ones, to the smallest of them, until every id points straight at
    its component. No neighbourhood is ever gathered into one row. Null ends,
    loops and repeated edges are ignored.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_to_smallest(_to_smallest(both_ways, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
