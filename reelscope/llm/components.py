"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a task holds at a time, and at least reads where there are as many.
BLOCK_EDGES = 100_000


def stars(edges: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each other node is connected with by these edges."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in parent}


def shortened(edges: DataFrame) -> DataFrame:
    """Edges ``(low, high)`` that connect the same nodes, each block's nodes hung on their smallest one."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held += zip(batch.column("low").to_pylist(), batch.column("high").to_pylist(), strict=True)
            if len(held) >= BLOCK_EDGES:
                yield as_batch(stars(held))
                held = []
        yield as_batch(stars(held))

    def as_batch(found: dict[int, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.values(), pa.int64()), pa.array(found.keys(), pa.int64())], ["low", "high"])

    return edges.mapInArrow(shorten, "low bigint, high bigint").where("low < high")


def in_full_tasks(edges: DataFrame) -> DataFrame:
    """The stored edges, read by no more tasks than they fill."""
    return edges.coalesce(1 + edges.count() // BLOCK_EDGES)


def are_stars(edges: DataFrame) -> bool:
    """Whether every node is either a smallest one or hangs on a single one."""
    ends = edges.select("low", F.explode(F.array("low", "high")).alias("node"))
    return ends.groupBy("node").agg(F.min("low").alias("a"), F.max("low").alias("b")).where("a < b").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the edges ``(a, b)``; the component is its smallest node.

    Tasks first connect what their own edges connect. While that doesn't settle
    all nodes, every round hangs all neighbours on the smallest one, first the
    larger and then the smaller neighbours of each node. Smallest neighbours are
    aggregates, so a node with many edges needs no large group.
    """
    edges = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high")
    edges = shortened(in_full_tasks(shortened(edges).checkpoint())).distinct().checkpoint()
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("low").agg(F.least(F.min("high"), F.first("low")).alias("least"))
        outer = both.join(smallest, "low").where("high > low").select("least", "high").distinct()
        smallest = outer.groupBy("high").agg(F.min("least").alias("root"))
        inner = outer.join(smallest, "high").select(F.col("root").alias("low"), F.explode(F.array("least", "high")).alias("high"))
        edges = shortened(in_full_tasks(inner.where("low < high").checkpoint())).distinct().checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
