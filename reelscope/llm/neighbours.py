"""Nearest vectors by a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed under its
leaf. A query visits leaves in the order in which a priority queue over the
tree's nodes yields them. How many leaves it takes is calibrated: queries drawn
from the table are answered exactly, and visits are widened until the leaves seen
hold the wanted share of their true neighbours.

The first leaves of a query tell how far its k-th neighbour is at most. From the
others only closer vectors are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the tree is fitted on, and queries that the visits are calibrated on, at most.
SAMPLE_ROWS, CALIBRATION_ROWS = 20_000, 200
BRANCHES, LEAF_ROWS = 8, 300
RECALL = 0.98
#: Vectors of one leaf that a task compares at a time; a larger leaf is dealt over several groups.
GROUP_ROWS = 4096
#: Queries that meet a group of vectors in one task, about, and those compared at a time.
QUERY_ROWS, SLICE_ROWS = 20_000, 256
#: A task passes its queries' visits on as soon as there are so many.
VISIT_ROWS = 50_000


class Tree:
    """Centres of the nodes, the root first, and the children of each; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(0)], [[]]
        open_nodes = [(0, np.arange(len(sample)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                continue
            centres = sample[rng.choice(rows, BRANCHES, replace=False)]
            for _ in range(12):
                nearest = squared(sample[rows], centres).argmin(1)
                centres = np.array([sample[rows[nearest == k]].mean(0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            nearest = squared(sample[rows], centres).argmin(1)
            parts = [(k, rows[nearest == k]) for k in range(BRANCHES) if (nearest == k).any()]
            if len(parts) < 2:
                continue
            for k, part in parts:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), part))
                self.centres.append(centres[k])
                self.children.append([])
        self.centres = np.array(self.centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), "i8")
        todo = [0]
        while todo:
            node = todo.pop()
            if (below := self.children[node]) and len(rows := np.flatnonzero(at == node)):
                at[rows] = np.array(below)[squared(vectors[rows], self.centres[below]).argmin(1)]
                todo += below
        return at

    def leaves(self, distances: list[float]) -> Iterator[int]:
        """All leaves, the most promising node always opened first; ``distances`` are those to the centres."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if below := self.children[node]:
                for child in below:
                    heapq.heappush(queue, (distances[child], child))
            else:
                yield node


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def closest(queries: np.ndarray, vectors: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of queries and vectors, and their exact distances: at least the k nearest of each query that lie within ``most``."""
    for start in range(0, len(queries), SLICE_ROWS):
        own, within = queries[start : start + SLICE_ROWS], most[start : start + SLICE_ROWS] ** 2
        rough = squared(own, vectors)
        if k < len(vectors):
            within = np.minimum(within, np.partition(rough, k - 1, axis=1)[:, k - 1])
        query, vector = np.nonzero(rough <= (within + 1e-9 * (1 + np.abs(rough).max(1)))[:, None])
        yield start + query, vector, np.sqrt(((own[query] - vectors[vector]) ** 2).sum(1))


def in_portions(visits: Iterable[list[tuple]]) -> Iterator[list[tuple]]:
    """The visits of one query after the other, of several queries together but few at a time."""
    held = []
    for own in visits:
        held += own
        if len(held) >= VISIT_ROWS:
            yield held
            held = []
    yield held


def usable(vector: Column) -> Column:
    """Whether all components are finite and one at least isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    return np.array([*column], "f8")


def top(rows: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest other vectors of each query row, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows without an id, and vectors
    that are null, zero, hold null or non-finite components or differ in length
    from most, take no part. Equal vectors are compared once: of them only the k+1
    smallest ids can be among the nearest of any query. Fewer rows than k give all.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    result = "query bigint, vec_id bigint, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == lengths[0]["size"])
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    stored = rows.select("vec_id", "embedding", F.row_number().over(equal).alias("copy")).where(F.col("copy") <= k + 1)
    stored = stored.checkpoint()

    total = stored.count()
    drawn = lambda most, seed: stored.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1, most / total))).limit(most)
    tree = Tree(matrix(r[0] for r in drawn(SAMPLE_ROWS, 1).select("embedding").toLocalIterator()) if total > 1 else matrix([stored.first()["embedding"]]))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["vec_id", "embedding"]].assign(leaf=tree.leaf_of(matrix(batch.embedding)))

    filed = stored.mapInPandas(file, "vec_id bigint, embedding array<float>, leaf bigint").checkpoint()

    # Calibration: how far down each query's list of leaves do its true neighbours lie?
    probes = drawn(CALIBRATION_ROWS, 2).select("vec_id", "embedding").collect()

    asked = matrix(probe["embedding"] for probe in probes)
    names = np.array([probe["vec_id"] for probe in probes])

    def brute_force(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(asked):
                for query, found, score in closest(asked, matrix(batch.embedding), np.full(len(asked), np.inf), k + 1):
                    yield pd.DataFrame({"query": names[query], "vec_id": batch.vec_id.to_numpy()[found], "score": score, "leaf": batch.leaf.to_numpy()[found]})

    truth = top(filed.mapInPandas(brute_force, result + ", leaf bigint").where("query != vec_id"), k).select("query", "leaf").toPandas()
    depth = []
    for name, distances in zip(names, squared(asked, tree.centres).tolist() if probes else [], strict=True):
        order = {leaf: n for n, leaf in enumerate(tree.leaves(distances), 1)}
        depth += [order[leaf] for leaf in truth.leaf[truth["query"] == name]]
    visits = int(np.quantile(depth, RECALL, method="higher")) if depth else len(tree.centres)

    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    parts = {leaf: -(-n // GROUP_ROWS) for leaf, n in sizes.items()}

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every group of the leaves that it visits; ``first`` are those that hold k others for sure."""

        def visited(n: int, distances: list[float]) -> list[tuple]:
            own, seen, held = [], 0, 0
            for leaf in tree.leaves(distances):
                if seen >= visits and held > k:
                    break
                own += [(n, leaf, part, held <= k) for part in range(parts.get(leaf, 0))]
                seen, held = seen + 1, held + sizes.get(leaf, 0)
            return own

        for batch in batches:
            near = squared(matrix(batch.embedding), tree.centres) if len(batch) else []
            for rows in in_portions(visited(n, distances.tolist()) for n, distances in enumerate(near)):
                n, leaf, part, first = np.array(rows, "i8").reshape(-1, 4).T
                yield batch.iloc[n].assign(leaf=leaf, part=part, first=first == 1)

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
        if len(asked) and len(held):
            for query, found, score in closest(matrix(asked.embedding), matrix(held.embedding), asked.most.to_numpy(), k + 1):
                out.append(pd.DataFrame({"query": asked["query"].to_numpy()[query], "vec_id": held.vec_id.to_numpy()[found], "score": score}))
        return pd.concat(out[1:] or out)

    asking = rows.where("asks").select("vec_id", "embedding")
    distinct = asking.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    blocks = max(1, -(-asking.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    routed = distinct.select("query", "embedding", block).mapInPandas(route, "query bigint, embedding array<float>, block bigint, leaf bigint, part bigint, first boolean")
    part_of = F.create_map(*[F.lit(x) for item in parts.items() if item[1] > 1 for x in item]) if max(parts.values()) > 1 else F.create_map(F.lit(-1), F.lit(1))
    grouped = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.coalesce(part_of[F.col("leaf")], F.lit(1)).cast("bigint")))
    grouped = grouped.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    group = ["leaf", "part", "block"]
    visit = lambda asked: asked.groupBy(*group).cogroup(grouped.groupBy(*group)).applyInPandas(compare, result)
    near = top(visit(routed.where("first").withColumn("most", F.lit(float("inf")))), k + 1).checkpoint()
    reach = near.groupBy("query").agg(F.when(F.count("*") > k, F.max("score")).otherwise(float("inf")).alias("most"))
    further = visit(routed.where("not first").join(reach, "query"))
    found = top(near.select("query", "vec_id", "score").union(further), k + 1).select("query", "vec_id", "score")
    # Equal queries share an answer; each then leaves itself out.
    names = asking.join(distinct, "embedding").select("query", F.col("vec_id").alias("query_id"))
    own = found.join(names, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return own.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
