"""Building blocks on inputs built by the tests, including many partitions and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelscope import folder
from reelscope.operators.dedupe import keep_greatest
from reelscope.operators.partitioning import portions, spread
from reelscope.operators.ranking import number_rows, top_k_per_group
from tests.conftest import table_folder


def test_line_numbers_are_dense_and_ordered_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    numbered = number_rows(df, [F.asc("k")]).orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == list(range(1, 5001))
    assert [r.k for r in numbered] == list(range(5000))


def test_keep_greatest_prefers_non_null_and_later_fields(spark):
    rows = [(1, None, "b"), (1, "a", None), (1, "a", "c"), (2, None, None), (2, None, "x"), (3, "z", "y")]
    df = spark.createDataFrame(rows, "k INT, t STRING, g STRING").repartition(3)
    got = sorted(tuple(r) for r in keep_greatest(df, "k", ["t", "g"]).collect())
    assert got == [(1, "a", "c"), (2, None, "x"), (3, "z", "y")]


def test_top_k_per_group_cuts_ties_in_order(spark):
    rows = [("a", "w1", 3), ("a", "w2", 3), ("a", "w3", 3), ("a", "w0", 1), ("b", "x", 2)]
    df = spark.createDataFrame(rows, "g STRING, w STRING, n INT")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("w")], 2).collect())
    assert got == [("a", "w1", 3), ("a", "w2", 3), ("b", "x", 2)]


def test_spread_only_adds_partitions_when_there_are_too_few(spark):
    few = spark.range(100).coalesce(1)
    assert spread(few, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6


@pytest.mark.parametrize("name", ["rating_history_features", "movie_rating_shifts", "word_document_frequency", "user_genre_profile", "duplicate_rating_rows"])
def test_rows_are_dealt_out_by_their_number_before_grouping(spark, name):
    """Where there are nearly as many groups as rows, no task may hold more of them when the table grows."""
    plan = getattr(folder, name)(spark, table_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_portions_grow_with_the_table(spark):
    least = spark.sparkContext.defaultParallelism
    assert portions(spark.range(10)) == least
    assert portions(spark.range(1000), 10) == 100
