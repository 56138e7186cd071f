"""The largest inner products, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscope.llm import exact_search


def test_largest_inner_products_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 30)
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=(600, 19)), np.tile(rng.normal(size=(1, 19)), (150, 1)), np.zeros((3, 19))]).astype("f4")
    rows = [(i, v.tolist(), 7, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 19, [float("inf")] + [0.0] * 18, [None] * 19]
    rows += [(2000 + 10 * i, v, 7, "x") for i, v in enumerate(odd)] + [(None, [9.0] * 19, 7, "x"), rows[10], rows[11], (4000, [1.0, 2.0], 7, "x"), (4001, [3.0, 1.0], 7, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int, block string").repartition(6)
    found = exact_search.search(table, F.col("vec_id") % 10 == 0, 4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    whole = np.floor(256 * vectors.astype("f8"))
    expected = [(4000, 1, 4001, 256 * 256 * 5)]
    for query in range(0, len(whole), 10):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i != query][:4]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert exact_search.search(table.where("vec_id < 3"), F.lit(True), 4).count() == 6
    assert exact_search.search(table.where("false"), F.lit(True), 4).count() == 0


def test_segments_bound_products_from_above():
    rng = np.random.default_rng(5)
    a, b = np.floor(256 * rng.normal(size=(2, 50, 21)))
    products, before = a @ b.T, np.inf
    for width in (21, 16, 4, 2, 1):
        bound = exact_search.segment_statistics(a, width) @ exact_search.segment_statistics(b, width).T
        assert (bound >= products - 1e-6).all()
        assert width == 16 or bound.mean() <= before
        before = bound.mean()
