"""The vectors with the largest inner product with each query, exactly, by multi-resolution segment statistics.

Vectors are cut into segments. Means and deviations of two vectors' segments
bound their inner product from above, which is the same as a lower bound for their
distance. Coarse segments are compared first and finer ones after them, and
only pairs that could still enter a query's best are multiplied in full.

Candidates are dealt over the tasks and pass by in small slices, so a task holds a
bounded block of queries and their best candidates so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.ranking import number_rows, top_k_per_group

SCALE = 256
#: Components of a segment, from coarse to fine.
WIDTHS = (16, 4, 2)
#: Queries that a task holds at a time, and the sides of the blocks that it compares.
QUERY_ROWS = 20_000
SLICE_QUERIES, SLICE_CANDIDATES = 128, 256


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its size.

    The products of these rows bound the inner products of the vectors from above.
    """
    starts = np.arange(0, vectors.shape[1], width)
    sizes = np.diff([*starts, vectors.shape[1]])
    sums = np.add.reduceat(vectors, starts, axis=1)
    squares = np.add.reduceat(vectors**2, starts, axis=1)
    return np.hstack([sums / np.sqrt(sizes), np.sqrt(np.maximum(squares - sums**2 / sizes, 0))])


class Best:
    """The best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, width) for width in WIDTHS]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), "i8")

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with some more candidates."""
        levels = [segment_statistics(vectors, width) for width in WIDTHS]
        slack = 1e-9 * np.abs(vectors).max() * np.abs(self.vectors).max() * vectors.shape[1]
        for start in range(0, len(self.ids), SLICE_QUERIES):
            part = slice(start, start + SLICE_QUERIES)
            least = self.scores[part, -1]
            open_pairs = self.ids[part, None] != ids
            for own, other in zip(self.levels, levels, strict=True):
                open_pairs &= own[part] @ other.T >= least[:, None] - slack
            query, candidate = np.nonzero(open_pairs)
            scores = np.einsum("ij,ij->i", self.vectors[part][query], vectors[candidate])
            enters = scores >= least[query]
            if enters.any():
                self.keep(part, query[enters], scores[enters], ids[candidate[enters]])

    def keep(self, part: slice, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """The best k of each query among those known and the new ones, ties to the smaller id."""
        count = len(self.ids[part])
        query = np.concatenate([np.repeat(np.arange(count), self.k), query])
        scores = np.concatenate([self.scores[part].ravel(), scores])
        ids = np.concatenate([self.found[part].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        first = order[np.arange(len(query)) - np.searchsorted(query, query) < self.k]
        self.scores[part], self.found[part] = scores[first].reshape(count, self.k), ids[first].reshape(count, self.k)

    def rows(self) -> pa.RecordBatch:
        known = np.isfinite(self.scores)
        columns = [np.repeat(self.ids, self.k)[known.ravel()], self.found[known], self.scores[known].astype("i8")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best candidates, ties to the smaller id.

    A component x counts as the integer floor(256 * x), and the score is the inner
    product of these integers. It is exact below 2**53. Queries are compared with all vectors of their length but
    their own. Null, empty and non-finite vectors and those without an id take no
    part. Rows that repeat an id are one vector, the smallest of them.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")).cast("double"))

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        return kept.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(whole).alias("vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, queries, best = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("part", "block", "size", "candidate")])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(edges, edges[1:], strict=False):
                if start == end:
                    continue
                *key, candidate = keys[start].tolist()
                ids = batch.column("id").slice(start, end - start).to_numpy()
                rows = batch.column("vector").slice(start, end - start).flatten().to_numpy().reshape(len(ids), -1)
                if key != group:
                    if best:
                        yield best.rows()
                    group, queries, best = key, [], None
                if not candidate:
                    queries.append((ids, rows))
                    continue
                if queries:
                    best = Best(*map(np.concatenate, zip(*queries, strict=True)), k)
                    queries = []
                for at in range(0, len(ids) if best else 0, SLICE_CANDIDATES):
                    best.meet(ids[at : at + SLICE_CANDIDATES], rows[at : at + SLICE_CANDIDATES])
        if best:
            yield best.rows()

    queries = number_rows(usable(vectors.where(is_query)), ["id"], "place")
    blocks = -(-queries.count() // QUERY_ROWS)
    size = F.size("vector").alias("size")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))
    asked = queries.select(each(parts).alias("part"), F.floor((F.col("place") - 1) / QUERY_ROWS).cast("int").alias("block"), size, F.lit(0).alias("candidate"), "id", "vector")
    offered = usable(vectors).select(F.pmod(F.hash("id"), F.lit(parts)).alias("part"), each(blocks).alias("block"), size, F.lit(1).alias("candidate"), "id", "vector")
    pairs = asked.union(offered).repartition("part", "block").sortWithinPartitions("part", "block", "size", "candidate")
    found = pairs.mapInArrow(compare, "query_id long, vec_id long, score long")
    ranked = top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
